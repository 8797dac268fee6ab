"""Subcommand handlers. Each handler's docstring is used as its CLI help text."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.errors import InvalidInput
from rollbook.operators.review import diff_rows
from rollbook.plans.assess import run_assessed_export, run_assessment, run_followups
from rollbook.plans.backfill import run_backfill
from rollbook.plans.cycle import run_cycle, run_file_cycle
from rollbook.plans.dispatch import read_assessment_input, run_outbox, run_worklist
from rollbook.plans.intake import run_file_intake, run_intake
from rollbook.plans.review import (
    run_edit_review,
    run_export,
    run_sheet_merge,
    run_sheet_review,
    run_stale_edit_review,
)
from rollbook.plans.staging import run_staging, run_validation
from rollbook.plans.upkeep import run_compaction, run_import, run_merge, run_restore
from rollbook.policy import Policy
from rollbook.reports.assessment import compare_policies
from rollbook.schema import SHEET_COLUMNS
from rollbook.sources import feed
from rollbook.sources.csv_files import list_files
from rollbook.sources.ledger import Ledger
from rollbook.sources.versioned import Version, VersionedTable
from rollbook.sources.worksheets import read_sheets
from rollbook.streaming.bursts import start_retry_bursts
from rollbook.streaming.files import start_file_intake
from rollbook.streaming.intake import start_intake
from rollbook.streaming.review import start_review_merge
from rollbook.streaming.runner import TriggerConfig
from rollbook.streaming.signups import (
    start_latest_signups,
    start_repeat_alerts,
    start_signup_volume,
)

LIVE_TABLES = {
    "latest": start_latest_signups,
    "volume": start_signup_volume,
    "alerts": start_repeat_alerts,
    "bursts": start_retry_bursts,
}


def import_sheets(spark: SparkSession, args: Namespace) -> None:
    """Start a ledger from a worksheet."""
    _print_versions(run_import(_load_sheets(spark, args), args.ledger))


def validate(spark: SparkSession, args: Namespace) -> None:
    """Check the vendor's files, and fail if one cannot be used."""
    report = run_validation(feed.read_feed(list_files(spark, args.files)), args.table)
    invalid_files = report.filter(col("status") != feed.OK)
    if count := invalid_files.count():
        invalid_files.show(truncate=False)
        raise InvalidInput(f"{count} of the files cannot be used")


def stage(spark: SparkSession, args: Namespace) -> None:
    """Read the vendor's files into a staging table."""
    staged = run_staging(feed.read_feed(list_files(spark, args.files)), args.table)
    print(f"{staged.count()} records")


def intake(spark: SparkSession, args: Namespace) -> None:
    """Take in the day's sign-ups."""
    if args.signups:
        _print_versions(
            run_intake(
                spark.read.parquet(args.signups),
                args.ledger,
                args.date,
                _resolve_policy(args),
            )
        )
    else:
        _print_versions(
            run_file_intake(
                spark, args.files, args.ledger, args.date, _resolve_policy(args)
            )
        )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write worksheets for reviewers, and print their folder."""
    print(run_export(spark, args.ledger, args.target))


def review(spark: SparkSession, args: Namespace) -> None:
    """Take in the reviewers' findings."""
    if args.sheets:
        _print_versions(
            run_sheet_review(spark, args.sheets, args.ledger, args.dates, args.missing)
        )
    elif args.saves:
        _print_versions(
            run_sheet_merge(spark.read.parquet(args.saves), args.ledger, args.dates)
        )
    elif args.seen is None:
        _print_versions(run_edit_review(spark.read.parquet(args.edits), args.ledger))
    else:
        _print_versions(
            run_stale_edit_review(
                spark.read.parquet(args.edits), args.seen, args.ledger
            )
        )


def assess(spark: SparkSession, args: Namespace) -> None:
    """Apply the rules to the reviewed ledger."""
    _print_versions(
        run_assessment(spark, args.ledger, args.date, _resolve_policy(args))
    )


def sheet(spark: SparkSession, args: Namespace) -> None:
    """Write a day's assessed ledger as worksheets for administrators, and print their folder."""
    reviewed = read_assessment_input(Ledger(spark, args.ledger), args.date)
    print(run_assessed_export(reviewed, args.target, args.date, _resolve_policy(args)))


def preview(spark: SparkSession, args: Namespace) -> None:
    """List the records that other settings would treat differently."""
    reviewed = read_assessment_input(Ledger(spark, args.ledger), args.date)
    _write_or_show(
        compare_policies(reviewed, args.date, args.proposed, _resolve_policy(args)),
        args,
    )


def followups(spark: SparkSession, args: Namespace) -> None:
    """Raise the follow-ups that are due."""
    _print_versions(run_followups(spark, args.ledger, args.date, _resolve_policy(args)))


def worklist(spark: SparkSession, args: Namespace) -> None:
    """List the administrators' tasks from a day's assessment."""
    tasks = run_worklist(
        *_load_dispatch_inputs(spark, args),
        args.table,
        args.date,
        _resolve_policy(args),
    )
    print(f"{tasks.count()} tasks")


def outbox(spark: SparkSession, args: Namespace) -> None:
    """Draft the messages to patrons from a day's assessment."""
    drafts = run_outbox(
        *_load_dispatch_inputs(spark, args),
        args.table,
        args.date,
        _resolve_policy(args),
    )
    print(f"{drafts.count()} drafts")


def cycle(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a whole day."""
    cycle_args = (
        spark.read.parquet(args.lookups),
        args.ledger,
        args.date,
        _resolve_policy(args),
        args.only,
    )
    if args.signups:
        _print_versions(*run_cycle(spark.read.parquet(args.signups), *cycle_args))
    else:
        _print_versions(*run_file_cycle(args.files, *cycle_args))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Run or resume one cycle per delivery day."""
    signups = spark.read.parquet(args.signups)
    lookups = spark.read.parquet(args.lookups)
    _print_versions(*run_backfill(signups, lookups, args.ledger, _resolve_policy(args)))


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep the ledger up to date as sign-ups or edits arrive."""
    paths = (args.drop_folder, args.ledger, args.progress)
    trigger = TriggerConfig(args.every)
    if args.edits:
        start_review_merge(spark, *paths, trigger).awaitTermination()
    else:
        start_stream = start_file_intake if args.csv else start_intake
        start_stream(spark, *paths, _resolve_policy(args), trigger).awaitTermination()


def live(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table of the arriving sign-ups."""
    paths = args.drop_folder, args.table, args.progress
    LIVE_TABLES[args.kind](spark, *paths, TriggerConfig(args.every)).awaitTermination()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge another branch's worksheet."""
    _print_versions(
        run_merge(_load_sheets(spark, args), args.ledger, _resolve_policy(args))
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Keep one row for each identity."""
    _print_versions(run_compaction(spark, args.ledger, _resolve_policy(args)))


def versions(spark: SparkSession, args: Namespace) -> None:
    """List the ledger's versions."""
    _print_versions(*Ledger(spark, args.ledger).versions())


def diff(spark: SparkSession, args: Namespace) -> None:
    """List the rows that differ between two versions of the ledger."""
    ledger = Ledger(spark, args.ledger)
    _write_or_show(diff_rows(ledger.read(args.before), ledger.read(args.after)), args)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Roll the ledger back to an earlier version."""
    _print_versions(run_restore(spark, args.ledger, args.version))


def read(spark: SparkSession, args: Namespace) -> None:
    """Read a ledger, a quarantine or any other table that a job keeps."""
    _write_or_show(VersionedTable(spark, args.table).read(args.version), args)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List a table's folders that only its older versions need. Nothing is deleted."""
    for folder in VersionedTable(spark, args.table).unused_folders(args.keep):
        print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a folder of tables."""
    _write_or_show(args.query(spark, args.data_dir), args)


def _resolve_policy(args: Namespace) -> Policy:
    """Return the configured policy with command-line overrides applied."""
    overrides = {
        "profile": args.profile,
        "identity": args.identity and tuple(args.identity),
        "alumni_domain": args.alumni_domain,
        "followup_days": args.followup_days,
    }
    return replace(
        args.policy,
        **{key: value for key, value in overrides.items() if value is not None},
    )


def _load_sheets(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_sheets(list_files(spark, args.sheets), SHEET_COLUMNS, args.dates)


def _load_dispatch_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_assessment_input(
        Ledger(spark, args.ledger), args.date
    ), spark.read.parquet(args.templates)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _print_versions(*table_versions: Version) -> None:
    for version in table_versions:
        print(f"version {version.number}:", *version.notes.values())
