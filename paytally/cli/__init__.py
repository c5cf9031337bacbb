"""Command-line interface with one subcommand per job, intended to be run by a scheduler.

A failed command reports its error, exits with a non-zero status and is safe to retry.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from paytally.cli.commands import COMMANDS
from paytally.cli.options import Context
from paytally.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each command's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "paytally", description="Payment feeds in, a dollar mart out."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, option_groups) in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, printing results to stdout and logging progress to stderr."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paytally").setLevel(logging.INFO)
    options.run(Context(build_session(f"paytally {options.command}"), options))
