"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from mintmart.cli import batch, reports, streams
from mintmart.cli.options import OPTIONS, Context, UsageError
from mintmart.plans.transform import StepFailed
from mintmart.sources.warehouse import TableNotFoundError

_COMMANDS = {**batch.commands, **streams.commands, **reports.commands}
_MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on step failure, 2 on usage error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("mintmart").setLevel(logging.INFO)
    try:
        result = _COMMANDS[args.command].run(Context(args))
    except StepFailed as failure:
        failure.report.show(_MAX_DISPLAY_ROWS, truncate=False)
        print(failure, file=sys.stderr)
        return 1
    except (UsageError, TableNotFoundError) as error:
        print(f"mintmart {args.command}: {error}", file=sys.stderr)
        return 2
    if isinstance(result, DataFrame) and getattr(args, "output", None):
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    elif result is not None:
        print(result)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mintmart", description="From events to tested marts."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser
