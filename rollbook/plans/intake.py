"""Ingest sign-ups into the stored ledger from a table or from vendor files."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.errors import UntaggedFeed
from rollbook.operators.intake import intake, tag_signups, untagged_signups
from rollbook.operators.upkeep import (
    get_columns_to_cast,
    cast_to_ledger_types,
    find_cast_failures,
)
from rollbook.plans.requirements import check_ledger_for_intake, check_signups
from rollbook.policy import CURRENT, DEFAULT_RUN_DATE, LEGACY, Policy
from rollbook.schema import IDENTITY_KEY, INTAKE_COLUMNS, require_columns
from rollbook.sources import feed
from rollbook.sources.archive import extract_archive
from rollbook.sources.csv_files import FileList, list_files
from rollbook.sources.ledger import Ledger, Stage, create_scratch_ledger
from rollbook.sources.tables import read_table
from rollbook.sources.versioned import Version
from rollbook.storage.scratch import scratch_scope

log = logging.getLogger(__name__)


@scratch_scope()
def run_intake(
    signups: DataFrame,
    location: str,
    run_date: date,
    policy: Policy = CURRENT,
    **notes: object,
) -> Version:
    """Append the admitted sign-ups to the ledger at `location` as a new version.

    The policy sets the alumni domain and the rule profile. Sign-ups from untagged files are
    quarantined as `signups`. A rerun adds no rows, as sign-ups are deduplicated against the ledger.
    Any `notes` are stored as version metadata.
    """
    ledger = Ledger(signups.sparkSession, location)
    ledger_df = ledger.rows()
    check_signups(signups, policy)
    check_ledger_for_intake(ledger_df, policy)
    tagged_df = tag_signups(signups, policy)

    ledger.quarantine("signups", untagged_signups(tagged_df))
    admitted_df = intake(tagged_df, ledger_df, run_date, policy)
    return ledger.append(admitted_df, stage=Stage.INTAKE, run_date=run_date, **notes)


@scratch_scope()
def run_file_intake(
    spark: SparkSession,
    files: Sequence[str] | FileList,
    location: str,
    run_date: date,
    policy: Policy = CURRENT,
) -> Version:
    """Ingest an ordered list of CSV paths, adding any extra columns to the ledger schema.

    Invalid files and overlong records are quarantined as `files`. Values that cannot be cast to the
    ledger's column type become null, and their original text is quarantined as `cells`.
    """
    file_list = files if isinstance(files, FileList) else list_files(spark, files)
    return run_feed_intake(
        feed.read_feed(file_list, policy), location, run_date, policy
    )


@scratch_scope()
def run_feed_intake(
    parsed: DataFrame,
    location: str,
    run_date: date,
    policy: Policy = CURRENT,
    **notes: object,
) -> Version:
    """Like `run_file_intake`, but for a feed that is already parsed and materialized."""
    ledger = Ledger(parsed.sparkSession, location)
    check_ledger_for_intake(ledger.read(), policy)
    admitted_df = intake(
        prepare_signups(parsed, ledger, policy), ledger.rows(), run_date, policy
    )
    return ledger.append(admitted_df, stage=Stage.INTAKE, run_date=run_date, **notes)


def prepare_signups(
    parsed: DataFrame,
    ledger: Ledger,
    policy: Policy,
    order: Sequence[str] = feed.FILE_ORDER,
    label: str | None = None,
) -> DataFrame:
    """Cast a parsed feed's sign-ups to the ledger's column types and quarantine invalid data."""
    tagged_df = feed.to_tagged_signups(parsed, order)
    ledger_df = ledger.read()
    require_columns(tagged_df, policy.identity, "the files")
    ledger.quarantine("files", feed.get_rejections(parsed), label)
    if get_columns_to_cast(tagged_df, ledger_df):
        cast_failures_df = find_cast_failures(tagged_df, ledger_df, "signup_id").select(
            *(f"signup_id.{name}" for name in feed.FILE_ORDER), "column_name", "text"
        )
        ledger.quarantine(
            "cells",
            cast_failures_df.withColumn("reason", lit("unreadable_value")),
            label,
        )
    return cast_to_ledger_types(tagged_df, ledger_df)


def with_campus(ledger: DataFrame) -> DataFrame:
    """Add an empty `campus` column if it is missing, since only some feed files include it."""
    return (
        ledger if "campus" in ledger.columns else ledger.withColumn("campus", lit(""))
    )


def daily_intake(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the ledger after intake drops duplicate and existing sign-ups and flags the rest."""
    location = create_scratch_ledger(spark, data_dir)
    run_intake(read_table(spark, data_dir, "signups"), location, run_date)
    ledger_df = Ledger(spark, location).rows()
    return ledger_df.select(
        "row_id", "number", *IDENTITY_KEY, "department", *INTAKE_COLUMNS
    )


def legacy_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after intake under the legacy rules, unchanged if the feed is rejected."""
    location = create_scratch_ledger(spark, data_dir)
    try:
        run_intake(
            read_table(spark, data_dir, "signups"), location, DEFAULT_RUN_DATE, LEGACY
        )
    except UntaggedFeed as exc:
        log.warning("Nothing was admitted: %s", exc)
    return (
        Ledger(spark, location)
        .rows()
        .select("row_id", *IDENTITY_KEY, "department", *INTAKE_COLUMNS)
    )


def intake_from_files(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Extract the archived `feed_files` to a folder, ingest them and return the ledger."""
    location = create_scratch_ledger(spark, data_dir)
    run_file_intake(
        spark,
        extract_archive(read_table(spark, data_dir, "feed_files")),
        location,
        run_date,
    )
    ledger_df = with_campus(Ledger(spark, location).rows())
    return ledger_df.select(
        "row_id", *IDENTITY_KEY, "department", "campus", *INTAKE_COLUMNS
    )
