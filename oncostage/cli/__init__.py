"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from oncostage.cli.commands import COMMANDS
from oncostage.cli.options import OPTIONS, Invocation
from oncostage.errors import OncostageError
from oncostage.session import build_session

EXIT_FAILURE = 1


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="oncostage", description="Cancer staging from a registry and its reports."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for name, command in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for option in (*command.required, *command.optional):
            subparser.add_argument(
                f"--{option}", required=option in command.required, **OPTIONS[option]
            )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("oncostage").setLevel(options.log_level)
    try:
        return (
            COMMANDS[options.command].run(Invocation(spark or build_session(), options))
            or 0
        )
    except (OncostageError, AnalysisException) as error:
        print(f"oncostage {options.command}: {error}", file=sys.stderr)
        return EXIT_FAILURE
