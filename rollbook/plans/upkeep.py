"""Ledger maintenance jobs: initial import, merge, compaction and rollback."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from rollbook.errors import InvalidInput
from rollbook.operators.rules import is_new
from rollbook.operators.upkeep import (
    deduplicate_identities,
    merge_sheet,
    parse_sheet_rows,
)
from rollbook.policy import CURRENT, YES, Policy
from rollbook.schema import (
    IDENTITY_KEY,
    LEDGER_COLUMNS,
    LOOKUP_COLUMNS,
    SHEET_COLUMNS,
    require_columns,
)
from rollbook.sources.ledger import Ledger, Stage, create_scratch_ledger
from rollbook.sources.tables import read_table, read_tables
from rollbook.sources.versioned import Version
from rollbook.storage.scratch import create_scratch_folder, scratch_scope

# Annotation column on merged versions: whether the row was inserted, updated or unchanged.
OUTCOME = "_outcome"
# Annotation column on compacted versions: a summary of each surviving row's duplicate group.
MERGED = "_merged"

_SHEET_INPUT_COLUMNS = ("sheet_row", *SHEET_COLUMNS)


def run_import(sheet: DataFrame, location: str) -> Version:
    """Create a ledger from a worksheet of strings, quarantining invalid rows as `sheet_rows`."""
    ledger = Ledger(sheet.sparkSession, location)
    require_columns(sheet, _SHEET_INPUT_COLUMNS, "the worksheet")
    if ledger.exists:
        raise InvalidInput(
            f"{ledger.location} already holds a ledger; merge into it instead"
        )

    accepted_df, rejected_df = parse_sheet_rows(sheet)
    ledger.quarantine("sheet_rows", rejected_df)
    extra_columns = [name for name in accepted_df.columns if name not in LEDGER_COLUMNS]
    return ledger.publish(
        accepted_df.select(*LEDGER_COLUMNS, *extra_columns), stage=Stage.IMPORT
    )


@scratch_scope()
def run_merge(sheet: DataFrame, location: str, policy: Policy = CURRENT) -> Version:
    """Upsert another branch's worksheet into the ledger and publish a new version."""
    ledger = Ledger(sheet.sparkSession, location)
    ledger_df = ledger.rows()
    require_columns(sheet, [*_SHEET_INPUT_COLUMNS, *policy.identity], "the worksheet")
    require_columns(
        ledger_df, ["row_id", "number", *policy.identity, *LOOKUP_COLUMNS], "the ledger"
    )
    return ledger.publish(
        merge_sheet(ledger_df, sheet, OUTCOME, policy), [OUTCOME], stage=Stage.MERGE
    )


@scratch_scope()
def run_compaction(
    spark: SparkSession, location: str, policy: Policy = CURRENT
) -> Version:
    """Deduplicate to the latest row per identity, moving the rest to the `archive` side table."""
    ledger = Ledger(spark, location)
    ledger_df = ledger.rows()
    require_columns(
        ledger_df, ["row_id", "number", "processed", *policy.identity], "the ledger"
    )
    deduplicated_df, superseded_df = deduplicate_identities(ledger_df, MERGED, policy)
    ledger.side_table("archive").put(ledger.next_label, superseded_df)
    return ledger.publish(deduplicated_df, [MERGED], stage=Stage.COMPACT)


def run_restore(spark: SparkSession, location: str, version_number: int) -> Version:
    """Roll the ledger back to `version_number`. Intermediate versions remain readable."""
    return Ledger(spark, location).restore(version_number, stage=Stage.RESTORE)


def version_report(ledger: Ledger) -> DataFrame:
    """Scan every committed version and return its row counts."""
    stats_dfs = (
        ledger.read(version_number).select(
            lit(version_number).alias("version_no"),
            count("*").alias("row_count"),
            count_if(is_new()).alias("new_rows"),
            count_if(col("has_licenses") == YES).alias("licensed_rows"),
            F.max("number").alias("max_number"),
            lit(version_number == ledger.head.number).alias("is_current"),
        )
        for version_number in range(1, max(ledger.head.number, 1) + 1)
    )
    return reduce(DataFrame.union, stats_dfs)


def import_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a ledger from `ledger_sheet` and return the rows of its first version."""
    location = create_scratch_folder(spark, "ledger")
    run_import(read_table(spark, data_dir, "ledger_sheet"), location)
    return Ledger(spark, location).read().select(*LEDGER_COLUMNS)


def merge_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert `ledger_sheet` into the ledger and return each row with its merge outcome."""
    location = create_scratch_ledger(spark, data_dir)
    run_merge(read_table(spark, data_dir, "ledger_sheet"), location)
    merged_df = Ledger(spark, location).read(annotated=True)
    outcome = col(OUTCOME).alias("outcome")
    return merged_df.select("row_id", "number", *IDENTITY_KEY, *LOOKUP_COLUMNS, outcome)


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ledger row per identity, with the count and earliest date of its merged rows."""
    location = create_scratch_ledger(spark, data_dir)
    run_compaction(spark, location)
    compacted_df = Ledger(spark, location).read(annotated=True)
    return compacted_df.select(
        "row_id", "number", *IDENTITY_KEY, "actions", f"{MERGED}.*"
    )


def ledger_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from a failed write on cluster storage and report the resulting versions.

    Publishes `ledger` and `reviewed`, stages a third write without committing it, then reopens the
    ledger and rolls it back to version 1.
    """
    original_df, reviewed_df = read_tables(spark, data_dir, "ledger", "reviewed")
    ledger = Ledger(spark, create_scratch_folder(spark, "ledger"))
    first_version = ledger.publish(original_df, stage=Stage.IMPORT)
    ledger.publish(reviewed_df, stage=Stage.REVIEW)
    ledger.stage(ledger.read())
    run_restore(spark, ledger.location, first_version.number)
    return version_report(Ledger(spark, ledger.location))
