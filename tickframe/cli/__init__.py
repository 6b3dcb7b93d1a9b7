"""Command-line interface with one subcommand per job and options for all locations and limits."""

import argparse
import logging
from collections.abc import Sequence

from tickframe.cli import batch, queries, streams
from tickframe.session import build_session

COMMANDS = (*streams.COMMANDS, *batch.COMMANDS, *queries.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``run``."""
    parser = argparse.ArgumentParser(
        prog="tickframe", description="Market-tick ingestion, storage and analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler, options in COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, validating its arguments before starting Spark."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickframe").setLevel(logging.INFO)
    args.run(build_session(f"tickframe {args.command}"), args)
