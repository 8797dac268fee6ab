"""String expressions for names, file names and email addresses.

Comparisons are exact: nothing is trimmed or case-folded unless a function documents it.
"""

import re
import string
from collections.abc import Collection, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    contains,
    left,
    length,
    lit,
    locate,
    octet_length,
    pandas_udf,
    regexp_extract,
    regexp_like,
    substring_index,
    translate,
    when,
)

from rollbook.policy import Policy

# Class-year suffix on the local part of an alumni email, regardless of the rest of the address.
CLASS_SUFFIX = r"\.[wW][A-Za-z]([0-9]{2})@"


def matches(text: Column | str, pattern: str) -> Column:
    """Check for a full regex match. Unlike `$`, this does not ignore a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace, including tabs and newlines."""
    return btrim(text, lit(string.whitespace))


def with_normalized_text(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add normalized text columns, where `columns` maps each output column to its source.

    Text is trimmed of ASCII whitespace, converted to Unicode NFC and lowercased. Spark cannot
    normalize Unicode, so the few rows with non-ASCII text go through a pandas UDF.
    """
    concatenated = concat_ws("", *columns.values())
    is_ascii = octet_length(concatenated) == length(concatenated)
    native_exprs, udf_exprs = (
        {name: lower(strip_whitespace(source)) for name, source in columns.items()}
        for lower in (F.lower, pandas_udf(_normalize_nfc_lower, "string"))
    )
    non_ascii_rows = df.where(~is_ascii).withColumns(udf_exprs)
    return df.where(is_ascii).withColumns(native_exprs).union(non_ascii_rows)


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last `/`."""
    return substring_index(path, "/", -1)


def file_tag(file_name: Column | str) -> Column:
    """Extract the text between a file name's first `_` and last `.`, or '' if there is none."""
    return regexp_extract(file_name, r"(?s)\A[^_]*_(.*)\.", 1)


def mailbox_name(email: Column | str) -> Column:
    """Extract the local part (shortest non-empty prefix before an `@`), or '' if there is none."""
    return left(email, locate("@", email, 2) - 1)


def mail_domain(email: Column | str) -> Column:
    """Extract the trimmed, ASCII-lowercased domain after the last `@`, or '' if there is no `@`."""
    domain = strip_whitespace(substring_index(email, "@", -1))
    lowercased = translate(domain, string.ascii_uppercase, string.ascii_lowercase)
    return when(contains(email, lit("@")), lowercased).otherwise("")


def is_alumni_address(email: Column | str, policy: Policy) -> Column:
    """Check whether an email matches the institution's alumni address pattern."""
    return matches(email, policy.alumni_address)


def render(template: str, columns: Collection[str]) -> Column:
    """Render a template, replacing each `{column}` listed in `columns` with the row's value.

    Other text, including unknown placeholders, is unchanged. Substitution is not recursive, and
    null values are omitted.
    """
    placeholders = {f"{{{name}}}": name for name in columns}
    tokens = [token for token in re.split(r"(\{\w+\})", template) if token]
    return concat_ws("", *(placeholders.get(token) or lit(token) for token in tokens))


def _normalize_nfc_lower(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC").str.lower()
