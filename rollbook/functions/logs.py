"""Expressions that format and parse the ledger's text log columns, `warnings` and `actions`."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    when,
)

from rollbook.functions.text import render
from rollbook.policy import Code, Policy


def format_log_entries(
    codes: Iterable[Code], policy: Policy, columns: Collection[str]
) -> Column:
    """Render the policy template of each code whose flag column is true, concatenated in order."""
    entries = (
        when(col(code.column), render(policy.template(code), columns)) for code in codes
    )
    return concat_ws("", *entries)


def logged_codes(log: Column | str) -> Column:
    """Extract all codes: maximal runs of A-Z and `_` that start with a letter and contain `_`."""
    return regexp_extract_all(log, lit("(?<![A-Z_])[A-Z]++_[A-Z_]*+"), 0)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    # Unlike array_compact, array_remove supports whole-stage code generation.
    return array_remove(array(*names), "")
