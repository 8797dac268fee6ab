"""Argument parser definitions for the CLI subcommands."""

import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollbook.cli import commands
from rollbook.functions.cells import DateOrder
from rollbook.plans.cycle import CYCLE_STAGES
from rollbook.plans.review import MissingSheetPolicy
from rollbook.policy import CURRENT, Policy, Profile
from rollbook.sources.ledger import Stage

Command = Callable[[SparkSession, Namespace], None]
Arguments = Callable[[ArgumentParser], None]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rollbook", description="Audit self-service account sign-ups."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *shared_args: Arguments
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_arguments in shared_args:
            add_arguments(subparser)
        return subparser

    add_command(
        "import",
        commands.import_sheets,
        _add_ledger_argument,
        _add_sheets_argument,
        _add_date_order_argument,
    )
    add_command("validate", commands.validate, _add_table_argument, _add_files_argument)
    add_command("stage", commands.stage, _add_table_argument, _add_files_argument)

    add_command(
        "intake",
        commands.intake,
        _add_ledger_argument,
        _add_signup_source_arguments,
        _add_run_date_argument,
        _add_policy_arguments,
    )
    add_command("export", commands.export, _add_ledger_argument, _add_target_argument)

    review = add_command(
        "review", commands.review, _add_ledger_argument, _add_date_order_argument
    )
    source = review.add_mutually_exclusive_group(required=True)
    source.add_argument("--sheets", nargs="+", help="all exported worksheets, as saved")
    source.add_argument("--edits", help="Parquet table of row-level edits")
    source.add_argument(
        "--saves", help="Parquet table of saved worksheets, which may be damaged"
    )
    review.add_argument(
        "--seen", type=int, help="the version that the edits were made against"
    )
    review.add_argument(
        "--missing",
        type=MissingSheetPolicy,
        choices=list(MissingSheetPolicy),
        default=MissingSheetPolicy.REFUSE,
        help="what to do with the rows of an exported worksheet that is not among the sheets",
    )

    add_command(
        "assess",
        commands.assess,
        _add_ledger_argument,
        _add_run_date_argument,
        _add_policy_arguments,
    )
    add_command(
        "sheet",
        commands.sheet,
        _add_ledger_argument,
        _add_target_argument,
        _add_run_date_argument,
        _add_policy_arguments,
    )
    preview = add_command(
        "preview",
        commands.preview,
        _add_ledger_argument,
        _add_run_date_argument,
        _add_policy_arguments,
        _add_output_argument,
    )
    preview.add_argument(
        "proposed", type=_load_policy, help="TOML file of the settings to try"
    )
    add_command(
        "followups",
        commands.followups,
        _add_ledger_argument,
        _add_run_date_argument,
        _add_policy_arguments,
    )
    add_command(
        "worklist",
        commands.worklist,
        _add_ledger_argument,
        _add_table_argument,
        _add_templates_argument,
        _add_run_date_argument,
        _add_policy_arguments,
    )
    add_command(
        "outbox",
        commands.outbox,
        _add_ledger_argument,
        _add_table_argument,
        _add_templates_argument,
        _add_run_date_argument,
        _add_policy_arguments,
    )

    cycle = add_command(
        "cycle",
        commands.cycle,
        _add_ledger_argument,
        _add_signup_source_arguments,
        _add_lookups_argument,
        _add_run_date_argument,
        _add_policy_arguments,
    )
    cycle.add_argument(
        "--only", type=Stage, choices=CYCLE_STAGES, help="run just this stage"
    )
    backfill = add_command(
        "backfill",
        commands.backfill,
        _add_ledger_argument,
        _add_lookups_argument,
        _add_policy_arguments,
    )
    backfill.add_argument("--signups", required=True, help="Parquet table of sign-ups")

    source = add_command(
        "watch",
        commands.watch,
        _add_ledger_argument,
        _add_stream_arguments,
        _add_policy_arguments,
    ).add_mutually_exclusive_group()
    source.add_argument(
        "--csv", action="store_true", help="the vendor's raw files arrive instead"
    )
    source.add_argument(
        "--edits", action="store_true", help="reviewers' edits arrive instead"
    )

    live = add_command(
        "live", commands.live, _add_table_argument, _add_stream_arguments
    )
    live.add_argument("--kind", choices=commands.LIVE_TABLES, required=True)

    add_command(
        "merge",
        commands.merge,
        _add_ledger_argument,
        _add_sheets_argument,
        _add_date_order_argument,
        _add_policy_arguments,
    )
    add_command(
        "compact", commands.compact, _add_ledger_argument, _add_policy_arguments
    )
    add_command("versions", commands.versions, _add_ledger_argument)
    add_command("restore", commands.restore, _add_ledger_argument).add_argument(
        "version", type=int
    )

    diff = add_command(
        "diff", commands.diff, _add_ledger_argument, _add_output_argument
    )
    diff.add_argument("before", type=int, help="the earlier version")
    diff.add_argument("after", type=int, help="the later version")

    read = add_command("read", commands.read, _add_table_argument, _add_output_argument)
    read.add_argument("--version", type=int, help="by default the current one")

    unused = add_command("unused", commands.unused, _add_table_argument)
    unused.add_argument(
        "--keep", type=int, required=True, help="how many versions stay readable"
    )

    query = add_command("query", commands.query, _add_output_argument)
    query.add_argument(
        "query", type=_resolve_query, help="such as reports.ledger.number_gaps"
    )
    query.add_argument("data_dir", help="folder with the tables as <name>.parquet")
    return parser


def _add_ledger_argument(parser: ArgumentParser) -> None:
    parser.add_argument("ledger", help="location of the stored ledger")


def _add_table_argument(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="location of the stored table")


def _add_files_argument(parser: ArgumentParser) -> None:
    parser.add_argument("files", nargs="+", help="the vendor's CSV files, in order")


def _add_sheets_argument(parser: ArgumentParser) -> None:
    parser.add_argument("sheets", nargs="+", help="worksheets saved as CSV")


def _add_date_order_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dates",
        type=DateOrder,
        choices=list(DateOrder),
        default=DateOrder.YMD,
        help="the order in which the worksheets give year, month and day",
    )


def _add_run_date_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date", type=date.fromisoformat, required=True, help="the run date"
    )


def _add_policy_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--policy", type=_load_policy, default=CURRENT, help="TOML file of settings"
    )
    parser.add_argument("--profile", type=Profile, choices=list(Profile))
    parser.add_argument("--alumni-domain")
    parser.add_argument("--followup-days", type=int)
    parser.add_argument("--identity", nargs="+", metavar="COLUMN")


def _add_target_argument(parser: ArgumentParser) -> None:
    parser.add_argument("target", help="folder that holds the exports")


def _add_signup_source_arguments(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", nargs="+", help="the vendor's CSV files, in order")
    source.add_argument("--signups", help="Parquet table of sign-ups")


def _add_lookups_argument(parser: ArgumentParser) -> None:
    parser.add_argument("--lookups", required=True, help="Parquet table of lookups")


def _add_templates_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--templates", required=True, help="Parquet table of code and wording"
    )


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("drop_folder", help="where Parquet files of sign-ups arrive")
    parser.add_argument("progress", help="where the stream keeps its place")
    parser.add_argument(
        "--every", help="such as '5 minutes'; by default stop when caught up"
    )


def _add_output_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for all rows; by default show the first few"
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not KEY=VALUE")
    return key, value


def _load_policy(path: str) -> Policy:
    try:
        return Policy.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"rollbook.{name}")
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(f"there is no query {name}") from error
