"""Command-line interface: ``python -m sqlferry <command>``, or ``spark-submit`` on ``sqlferry/__main__.py``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from sqlferry.cli.commands import COMMANDS
from sqlferry.cli.options import CommandContext
from sqlferry.session import command_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        "sqlferry", description="Move tables between databases, files and a warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_sets) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_sets:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    options = build_parser().parse_args(argv)
    uses_warehouse = any(
        getattr(options, name, None)
        for name in ("output_table", "archive_table", "target_warehouse")
    )
    options.run(CommandContext(command_session(with_metastore=uses_warehouse), options))
