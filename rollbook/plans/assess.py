"""Jobs that apply the assessment rules to the stored ledger after review."""

import logging
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_diff, lit, when

from rollbook.errors import ReviewUnchanged
from rollbook.functions.cells import iso_date
from rollbook.operators.ordering import with_file_order_row_number
from rollbook.operators.review import has_changed
from rollbook.operators.rows import fill_null_strings
from rollbook.operators.rules import assess, sort_for_sheet, is_due, raise_followups
from rollbook.plans.requirements import check_ledger_for_assessment
from rollbook.policy import CURRENT, DEFAULT_RUN_DATE, LEGACY, Policy
from rollbook.schema import ASSESS_COLUMNS, IDENTITY_KEY, INTAKE_COLUMNS, LOOKUP_COLUMNS
from rollbook.sources.ledger import Ledger, Stage, create_scratch_ledger
from rollbook.sources.tables import read_table, table_path
from rollbook.sources.versioned import Version
from rollbook.sources.worksheets import (
    MAX_SHEET_RECORDS,
    WorksheetExport,
    get_sheet_headers,
)
from rollbook.storage.scratch import create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)

# Annotation column written by the follow-up job: the date the row's follow-up became due.
BECAME_DUE = "_fell_due"

# After any of these stages, the ledger must be reviewed before it can be assessed.
_STAGES_REQUIRING_REVIEW = (
    Stage.IMPORT,
    Stage.INTAKE,
    Stage.STREAM_INTAKE,
    Stage.ASSESS,
    Stage.BACKFILL,
)


def can_start_assessment(ledger: Ledger) -> bool:
    """Return whether reviews have changed the ledger since the latest intake or assessment."""
    recent_versions = takewhile(
        lambda v: v.notes.get("stage") not in _STAGES_REQUIRING_REVIEW, ledger.lineage()
    )
    reviews = [
        version
        for version in recent_versions
        if version.notes.get("stage") == Stage.REVIEW
    ]
    if not reviews:
        return False
    return has_changed(*ledger.read_unshared(reviews[-1].parent, reviews[0].number))


@scratch_scope()
def run_assessment(
    spark: SparkSession, location: str, run_date: date, policy: Policy = CURRENT
) -> Version:
    """Apply the rules to the ledger at `location` and write a new, sorted version.

    Raises:
        ReviewUnchanged: Under the current rules, if no review changed the ledger. Assessment
            finalizes new rows, so it must not run before their lookups are applied or run twice.
    """
    ledger = Ledger(spark, location)
    ledger_df = ledger.rows()
    check_ledger_for_assessment(ledger_df, policy)
    if not policy.legacy and not can_start_assessment(ledger):
        raise ReviewUnchanged(
            "no review changed the ledger since its last intake or assessment"
        )

    assessed_df = sort_for_sheet(assess(ledger_df, run_date, policy), policy)
    return ledger.publish_settled(assessed_df, stage=Stage.ASSESS, run_date=run_date)


def run_followups(
    spark: SparkSession, location: str, run_date: date, policy: Policy = CURRENT
) -> Version:
    """Trigger due follow-ups and write a new ledger version. No prior review is required."""
    ledger = Ledger(spark, location)
    ledger_df = ledger.rows()
    check_ledger_for_assessment(ledger_df, policy)
    annotated_df = ledger_df.withColumn(
        BECAME_DUE, when(is_due(run_date), iso_date("followup_due"))
    )
    updated_df = raise_followups(annotated_df, run_date, policy)
    return ledger.publish(
        updated_df, [BECAME_DUE], stage=Stage.FOLLOWUPS, run_date=run_date
    )


@scratch_scope()
def run_assessed_export(
    reviewed: DataFrame,
    target: str,
    run_date: date,
    policy: Policy = CURRENT,
    records_per_file: int = MAX_SHEET_RECORDS,
) -> str:
    """Assess `reviewed`, publish it as the current export under `target` and return its folder.

    The files use the same headers as the administrators' worksheet. Records are sorted in
    ascending order by number or, under the legacy rules, by action text.
    """
    check_ledger_for_assessment(reviewed, policy)
    sheet_df = sort_for_sheet(
        assess(fill_null_strings(reviewed), run_date, policy), policy
    )
    export = WorksheetExport(reviewed.sparkSession, target, records_per_file)
    export.publish(
        sheet_df.toDF(*get_sheet_headers(sheet_df.columns).values()), run_date=run_date
    )
    return export.folders[0]


def export_assessed_sheet(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Assess and export `reviewed`, then read the worksheet back with ledger column names."""
    reviewed_df = read_table(spark, data_dir, "reviewed")
    target = create_scratch_folder(spark, "sheet")
    run_assessed_export(reviewed_df, target, run_date)
    extra_columns = ("department", "registered_at")
    columns = (
        "number",
        *IDENTITY_KEY,
        *extra_columns,
        *INTAKE_COLUMNS,
        *LOOKUP_COLUMNS,
        *ASSESS_COLUMNS,
    )
    aliased_columns = (
        col(header).alias(name) for name, header in get_sheet_headers(columns).items()
    )
    return (
        WorksheetExport(spark, target)
        .read_in_order()
        .select("row_id", "sheet_position", *aliased_columns)
    )


def assess_ledger(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the assessed `reviewed` table, or no rows if it is unchanged from `ledger`."""
    location = create_scratch_ledger(spark, data_dir)
    Ledger(spark, location).adopt(table_path(data_dir, "reviewed"), stage=Stage.REVIEW)
    was_assessed = True
    try:
        run_assessment(spark, location, run_date)
    except ReviewUnchanged as exc:
        log.warning("Nothing was assessed: %s", exc)
        was_assessed = False
    assessed_df = Ledger(spark, location).read().filter(lit(was_assessed))
    return assessed_df.select("row_id", "number", "label", "batch_id", *ASSESS_COLUMNS)


def legacy_assess(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Assess `reviewed` under the legacy rules and return it with each row's stored position."""
    location = create_scratch_ledger(spark, data_dir, "reviewed")
    run_assessment(spark, location, run_date, LEGACY)
    assessed_df = with_sheet_position(Ledger(spark, location))
    return assessed_df.select(
        "row_id", "sheet_position", "number", "label", "batch_id", *ASSESS_COLUMNS
    )


def due_followups(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the follow-up job and return the affected rows with their days overdue."""
    location = create_scratch_ledger(spark, data_dir)
    run_followups(spark, location, run_date)
    due_df = (
        Ledger(spark, location).read(annotated=True).filter(col(BECAME_DUE).isNotNull())
    )
    return due_df.select(
        "row_id",
        "email",
        col(BECAME_DUE).alias("due_date"),
        date_diff(lit(run_date), BECAME_DUE).alias("days_overdue"),
        *ASSESS_COLUMNS,
    )


def with_sheet_position(ledger: Ledger) -> DataFrame:
    """Read a newly assessed ledger and add `sheet_position`, the row number in file order."""
    return with_file_order_row_number(
        ledger.read(), col("_metadata.row_index"), "sheet_position"
    )
