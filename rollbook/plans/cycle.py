"""The daily cycle on the stored ledger: intake, lookup review, then assessment."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import ReviewUnchanged, UntaggedFeed
from rollbook.operators.review import (
    get_latest_lookups,
    has_lookup_changes,
    join_new_rows_to_findings,
)
from rollbook.operators.rows import checksum
from rollbook.plans.assess import run_assessment, with_sheet_position
from rollbook.plans.intake import run_feed_intake, run_intake, with_campus
from rollbook.plans.requirements import check_cycle, check_signups
from rollbook.plans.review import run_lookup_review
from rollbook.policy import CURRENT, DEFAULT_RUN_DATE, LEGACY, Policy
from rollbook.schema import ASSESS_COLUMNS, IDENTITY_KEY
from rollbook.sources.archive import extract_archive
from rollbook.sources.csv_files import FileList, list_files
from rollbook.sources.feed import read_feed
from rollbook.sources.ledger import Ledger, Stage, create_scratch_ledger
from rollbook.sources.tables import read_tables
from rollbook.sources.versioned import Version
from rollbook.storage.scratch import scratch_scope

log = logging.getLogger(__name__)

CYCLE_STAGES = (Stage.INTAKE, Stage.REVIEW, Stage.ASSESS)

# Ledger columns that report the outcome of a cycle.
OUTCOME_COLUMNS = (
    "row_id",
    "number",
    *IDENTITY_KEY,
    "batch_id",
    "warnings",
    "processed",
    *ASSESS_COLUMNS,
)


def run_cycle(
    signups: DataFrame,
    lookups: DataFrame,
    location: str,
    run_date: date,
    policy: Policy = CURRENT,
    only: Stage | None = None,
) -> list[Version]:
    """Run the day's pending stages, or just the `only` stage, and return the versions written.

    Each stage records its run date in its version, and intake also records an input checksum. An
    interrupted run therefore resumes when repeated, while different sign-ups for the same date
    start a new cycle. A stage that raises `UntaggedFeed` or `ReviewUnchanged` is logged and
    skipped, unless it was requested with `only`.
    """
    check_signups(signups, policy)
    return _run_stages(run_intake, signups, lookups, location, run_date, policy, only)


@scratch_scope()
def run_file_cycle(
    files: Sequence[str] | FileList,
    lookups: DataFrame,
    location: str,
    run_date: date,
    policy: Policy = CURRENT,
    only: Stage | None = None,
) -> list[Version]:
    """Like `run_cycle`, but ingest an ordered list of CSV paths as `run_file_intake` does."""
    file_list = (
        files
        if isinstance(files, FileList)
        else list_files(lookups.sparkSession, files)
    )
    parsed_df = read_feed(file_list, policy)
    return _run_stages(
        run_feed_intake, parsed_df, lookups, location, run_date, policy, only
    )


def get_pending_stages(
    ledger: Ledger, run_date: date, delivery: str
) -> tuple[Stage, ...]:
    """Return the stages still to run on `run_date` for the input with checksum `delivery`."""
    completed_count = 0
    for notes in (version.notes for version in ledger.lineage()):
        if (
            notes.get("stage") in CYCLE_STAGES
            and notes.get("run_date") == run_date.isoformat()
        ):
            completed_count = max(
                completed_count, CYCLE_STAGES.index(notes["stage"]) + 1
            )
            if notes.get("delivery") == delivery:
                return CYCLE_STAGES[completed_count:]
    return CYCLE_STAGES


def _run_stages(
    intake_fn: Callable[..., Version],
    input_df: DataFrame,
    lookups: DataFrame,
    location: str,
    run_date: date,
    policy: Policy,
    only: Stage | None,
) -> list[Version]:
    if only is not None and only not in CYCLE_STAGES:
        raise ValueError(f"{only} is not a stage of the daily cycle")
    ledger = Ledger(input_df.sparkSession, location)
    check_cycle(lookups, ledger.read(), policy)
    (input_checksum,) = input_df.select(checksum()).first()
    stage_runners = {
        Stage.INTAKE: lambda: intake_fn(
            input_df, location, run_date, policy, delivery=input_checksum
        ),
        Stage.REVIEW: lambda: run_lookup_review(lookups, location, run_date),
        Stage.ASSESS: lambda: run_assessment(ledger.spark, location, run_date, policy),
    }
    if only:
        return [stage_runners[only]()]

    pending_stages = get_pending_stages(ledger, run_date, input_checksum)
    # New lookups may have arrived since the review, especially if it left nothing to assess.
    if pending_stages == CYCLE_STAGES[2:]:
        if has_lookup_changes(
            join_new_rows_to_findings(ledger.read(), get_latest_lookups(lookups))
        ):
            pending_stages = CYCLE_STAGES[1:]
    versions = []
    for stage in pending_stages:
        try:
            versions.append(stage_runners[stage]())
        except (UntaggedFeed, ReviewUnchanged) as exc:
            log.warning("Skipped %s for %s: %s", stage, run_date, exc)
    return versions


def daily_cycle(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Ingest all `signups`, apply `lookups`, run assessment and return the ledger."""
    location = create_scratch_ledger(spark, data_dir)
    run_cycle(*read_tables(spark, data_dir, "signups", "lookups"), location, run_date)
    return Ledger(spark, location).read().select(*OUTCOME_COLUMNS)


def cycle_from_files(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Extract and ingest `feed_files`, apply `lookups`, run assessment and return the ledger."""
    location = create_scratch_ledger(spark, data_dir)
    archive_df, lookups_df = read_tables(spark, data_dir, "feed_files", "lookups")
    run_file_cycle(extract_archive(archive_df), lookups_df, location, run_date)
    columns = (
        "department",
        "campus",
        "batch_id",
        "warnings",
        "processed",
        *ASSESS_COLUMNS,
    )
    return with_campus(Ledger(spark, location).rows()).select(
        "row_id", "number", *IDENTITY_KEY, *columns
    )


def legacy_cycle(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the cycle under the legacy rules and return the ledger with stored row positions."""
    location = create_scratch_ledger(spark, data_dir)
    run_cycle(
        *read_tables(spark, data_dir, "signups", "lookups"), location, run_date, LEGACY
    )
    return with_sheet_position(Ledger(spark, location)).select(
        *OUTCOME_COLUMNS, "sheet_position"
    )
