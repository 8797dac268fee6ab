"""Review reports: pending records, change history, edit conflicts and warning outcomes."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from rollbook.functions.cells import is_integer
from rollbook.functions.logs import true_condition_names
from rollbook.functions.text import matches
from rollbook.operators.ordering import with_neighbours, with_global_row_number
from rollbook.operators.review import aggregate_edits_by_row, diff_rows, diff_schemas
from rollbook.operators.rows import fill_null_strings, union_tables, find_new_keys
from rollbook.operators.rules import is_due, is_new
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import (
    DEFAULT_RUN_DATE,
    GRADUATED,
    NO,
    YEAR_NOT_APPLICABLE,
    YEAR_UNKNOWN,
    YES,
    Flag,
)
from rollbook.schema import LOOKUP_COLUMNS, NAME, PERSON_KEY
from rollbook.sources.tables import read_table, read_tables
from rollbook.sources.versioned import VersionedTable
from rollbook.sources.worksheets import MAX_CELL_CHARACTERS
from rollbook.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    stores_result,
)

log = logging.getLogger(__name__)

_CELL_KEY = ["row_id", "column_name"]
_EDIT_ORDER = ["edited_at", "edit_id"]


def review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row diff between `ledger` and `reviewed`, and log whether assessment may start."""
    before, after = read_tables(spark, data_dir, "ledger", "reviewed")
    if changed_columns := diff_schemas(before, after):
        log.warning(
            "The review added, dropped or retyped columns: %s",
            ", ".join(changed_columns),
        )
    changes = materialize(diff_rows(before, after))
    if changed_columns or not changes.isEmpty():
        log.info("The review changed the ledger, so assessment may start")
    else:
        log.warning("The review changed nothing, so assessment may not start")
    return changes


def find_incomplete_records(ledger: DataFrame, run_date: date) -> DataFrame:
    """Return new records with values that the rules cannot evaluate, ranked oldest first."""
    year = col("grad_year")
    pending = (col("followup_due") != "") & ~is_due(run_date)
    yes_no_columns = ("in_backend", "has_duplicate", "has_licenses")
    incomplete_checks = {
        "grad_year": ~year.isin(GRADUATED, YEAR_NOT_APPLICABLE, YEAR_UNKNOWN)
        & ~is_integer(year),
        **{name: ~col(name).isin(YES, NO) for name in yes_no_columns},
        "followup_due": pending,
    }
    incomplete = (
        fill_null_strings(ledger.filter(is_new()))
        .filter(greatest(*incomplete_checks.values()))
        .select(
            "row_id",
            "processed",
            true_condition_names(incomplete_checks).alias("open_columns"),
            pending.alias("skips_rules"),
        )
    )
    queue = with_global_row_number(
        incomplete, [asc_nulls_last("processed"), "row_id"], "queue_position"
    )
    return queue.select("row_id", "queue_position", "open_columns", "skips_rules")


def review_queue(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the records in `reviewed` that must be completed before assessment finalizes them."""
    return find_incomplete_records(read_table(spark, data_dir, "reviewed"), run_date)


def summarize_warning_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute review outcome counts and hit rates for each warning code on new records.

    A hit is a record that was deleted, has a duplicate account or belongs to a graduate. Records
    without any warning are counted as NONE.
    """
    outcomes = after.select(
        "row_id",
        col("has_duplicate").eqNullSafe(YES).alias("duplicate"),
        col("grad_year").eqNullSafe(GRADUATED).alias("graduate"),
    )
    warning_flags = (col("warnings").contains(code).alias(code.column) for code in Flag)
    new_records = fill_null_strings(before.filter(is_new())).select(
        "row_id", *warning_flags
    )
    deleted = isnull("duplicate")
    duplicate = col("duplicate")
    graduate = col("graduate")
    is_hit = deleted | duplicate | graduate

    def build_metrics(code: str, has_warning: Column) -> Column:
        hit_count = count_if(has_warning & is_hit)
        return struct(
            lit(code).alias("code"),
            count_if(has_warning).alias("row_count"),
            count_if(has_warning & deleted).alias("deleted"),
            count_if(has_warning & duplicate).alias("duplicates"),
            count_if(has_warning & graduate).alias("alumni"),
            try_divide(hit_count, count_if(has_warning)).alias("hit_rate"),
            try_divide(hit_count, count_if(is_hit)).alias("hit_coverage"),
        )

    conditions = {code.value: col(code.column) for code in Flag}
    conditions["NONE"] = ~greatest(*conditions.values())
    metrics = array(
        *(build_metrics(code, cond) for code, cond in conditions.items())
    ).alias("codes")
    summary = new_records.join(outcomes, "row_id", "left").select(metrics)
    return summary.select(inline("codes")).filter(col("row_count") > 0)


def warning_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hit rate of each warning in `ledger`, based on the outcomes in `reviewed`."""
    return summarize_warning_outcomes(
        *read_tables(spark, data_dir, "ledger", "reviewed")
    )


def find_edit_conflicts(edits: DataFrame) -> DataFrame:
    """Return the proposed values, reviewers and latest value of each cell whose edits conflict."""
    keyed_edits = edits.filter(isnotnull("row_id"))
    conflict_rows = aggregate_edits_by_row(keyed_edits).filter("contested")
    deduped = keyed_edits.dropDuplicates(["edit_id"])
    candidates = salted_lookup_join(
        deduped,
        conflict_rows,
        ["row_id"],
        "left_semi",
        spread_by="edit_id",
        like=keyed_edits,
    )
    value = col("value")
    reviewer = col("reviewer")
    cells = _unpivot_edits(candidates)
    per_cell = cells.groupBy(*_CELL_KEY).agg(
        count("*").alias("edit_count"),
        sort_array(collect_set(value)).alias("proposed"),
        sort_array(collect_set(when(reviewer != "", reviewer))).alias("reviewers"),
        max_by(value, struct(*_EDIT_ORDER)).alias("latest_value"),
    )
    return per_cell.filter(size("proposed") > 1)


def review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conflicts in `review_edits` for a supervisor to resolve."""
    return find_edit_conflicts(read_table(spark, data_dir, "review_edits"))


@stores_result
def rival_values(edits: DataFrame) -> DataFrame:
    """Return the same conflicts as `find_edit_conflicts`, with one row per cell and value.

    A cell can have any number of values. Each row holds the value's edit count and latest edit,
    and `is_latest` marks the cell's most recent value.
    """
    cells = _unpivot_edits(
        edits.filter(isnotnull("row_id")).dropDuplicates(["edit_id"])
    )
    latest = F.max(struct(*_EDIT_ORDER, "reviewer")).alias("latest")
    values = materialize(
        cells.groupBy(*_CELL_KEY, "value").agg(count("*").alias("edits"), latest)
    )
    latest_cell_edit = when(count("*") > 1, F.max("latest")).alias("last")
    conflict_cells = (
        values.groupBy(*_CELL_KEY).agg(latest_cell_edit).filter(isnotnull("last"))
    )
    conflicts = salted_lookup_join(
        values, conflict_cells, _CELL_KEY, "inner", spread_by="value"
    )
    return conflicts.select(
        *_CELL_KEY,
        "value",
        col("edits").alias("edit_count"),
        "latest.*",
        (col("latest.edit_id") == col("last.edit_id")).alias("is_latest"),
    )


def conflicting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conflicting value in `review_edits` and the reviewer who last proposed it."""
    return rival_values(read_table(spark, data_dir, "review_edits"))


@stores_result
def cell_changes(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each change to a lookup cell, with its old value, new value and validity interval."""
    baseline = fill_null_strings(ledger).select(
        "row_id", struct(*LOOKUP_COLUMNS).alias("stored")
    )
    deduped = edits.dropDuplicates(["edit_id"])
    matched = salted_lookup_join(
        deduped, baseline, ["row_id"], "inner", spread_by="edit_id", like=edits
    )
    original = (when(col("column_name") == c, col("stored")[c]) for c in LOOKUP_COLUMNS)
    cells = _unpivot_edits(matched).withColumn("original", coalesce(*original))
    cells = materialize(cells.drop("stored"))
    changes = (
        with_neighbours(cells, _CELL_KEY, _EDIT_ORDER, ["value"])
        .withColumn("old_value", coalesce("previous.value", "original"))
        .filter(col("value") != col("old_value"))
        .select(*_CELL_KEY, *_EDIT_ORDER, "reviewer", "old_value", "value")
    )
    return with_neighbours(changes, _CELL_KEY, _EDIT_ORDER, like=cells).select(
        "edit_id",
        "column_name",
        "row_id",
        coalesce("reviewer", lit("")).alias("reviewer"),
        "old_value",
        col("value").alias("new_value"),
        col("edited_at").alias("valid_from"),
        col("next.edited_at").alias("valid_to"),
    )


@scratch_scope()
def store_cell_history(ledger: DataFrame, edits: DataFrame, location: str) -> DataFrame:
    """Write `cell_changes` as the next version of the table at `location`, and return it."""
    history = VersionedTable(ledger.sparkSession, location)
    history.publish(cell_changes(ledger, edits))
    return history.read()


def review_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit trail of `review_edits` on `ledger`, which in-place updates would lose."""
    ledger, edits = read_tables(spark, data_dir, "ledger", "review_edits")
    return store_cell_history(ledger, edits, create_scratch_folder(spark, "history"))


@stores_result
def stray_lookups(
    lookups: DataFrame, signups: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each person in `lookups` who matches neither a sign-up nor a new ledger record.

    The review ignores unmatched lookups, which usually come from a mistyped name. If exactly one
    person has the same email address, the `likely_` columns suggest that person's name.
    """
    candidates = union_tables(
        signups.select(*PERSON_KEY), ledger.filter(is_new()).select(*PERSON_KEY)
    )
    unmatched = materialize(find_new_keys(lookups, candidates, PERSON_KEY, "lookup_id"))
    name = struct(*(col(column).alias(f"likely_{column}") for column in NAME))
    unique_name = when(F.min(name) == F.max(name), F.max(name))
    names_by_email = (
        candidates.filter(col("email") != "")
        .groupBy("email")
        .agg(unique_name.alias("owner"))
    )
    suggestions = salted_lookup_join(
        unmatched, names_by_email, ["email"], spread_by="lookup_id"
    )
    return suggestions.select("lookup_id", *PERSON_KEY, "owner.*")


def unmatched_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched `lookups`, whose results are lost unless fixed before the daily cycle."""
    return stray_lookups(*read_tables(spark, data_dir, "lookups", "signups", "ledger"))


def find_unsafe_cells(ledger: DataFrame) -> DataFrame:
    """Return the string cells that a spreadsheet would alter, classified by `hazard`.

    A spreadsheet evaluates `formula` cells, truncates `too_long` cells and coerces `digits` cells
    to numbers. Coercion drops padding, plus signs, exponents and redundant zeros, and keeps at
    most 15 digits.
    """
    text = col("text")
    is_number = matches(
        text, r" *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *"
    )
    is_canonical = matches(
        text, r"(?!-0\z|([-.]?[0-9]){16})-?(0|[1-9][0-9]*)(\.[0-9]*[1-9])?"
    )
    hazard = (
        when(text.rlike(r"(?s)\A[=+@-].") & ~is_number, "formula")
        .when(length(text) > MAX_CELL_CHARACTERS, "too_long")
        .when(is_number & ~is_canonical, "digits")
    )
    string_columns = [name for name, dtype in ledger.dtypes if dtype == "string"]
    cells = ledger.unpivot("row_id", string_columns, "column_name", "text")
    return cells.select("row_id", "column_name", hazard.alias("hazard")).dropna()


def spreadsheet_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cells that are unsafe to export from `ledger`, which holds unescaped patron input."""
    return find_unsafe_cells(read_table(spark, data_dir, "ledger"))


def _unpivot_edits(edits: DataFrame) -> DataFrame:
    """Unpivot each edit into one row per cell that it sets, with `column_name` and `value`."""
    id_columns = [name for name in edits.columns if name not in LOOKUP_COLUMNS]
    cells = edits.unpivot(id_columns, list(LOOKUP_COLUMNS), "column_name", "value")
    return cells.filter(col("value").isNotNull())
