"""Command-line interface with one subcommand per table job and one for running any query."""

import logging
import sys
from collections.abc import Sequence

from rollbook.cli.arguments import build_parser
from rollbook.errors import RollbookError
from rollbook.session import build_session, build_local_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a `RollbookError`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark_conf = dict(args.conf)
    spark = (
        build_local_session(args.local, spark_conf)
        if args.local
        else build_session(spark_conf)
    )
    try:
        args.command(spark, args)
    except RollbookError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0
