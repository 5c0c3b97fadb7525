"""``python -m sqlferry.loyalty --help`` lists the loyalty jobs; ``... <job> <location>`` runs one."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from sqlferry.cli.options import save_or_show, report_option
from sqlferry.loyalty.jobs import JOBS
from sqlferry.session import command_session
from sqlferry.sources.inventory import open_store


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show the first rows of its result or save the full result."""
    parser = argparse.ArgumentParser(
        prog="python -m sqlferry.loyalty",
        description="Run a job on the loyalty tables.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "location", help="a folder of <table>.parquet, or a JDBC URL"
        )
        report_option(subparser)
        if "store" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--store",
                help="where to write: a database of Spark's catalog, or a JDBC URL",
            )
    args = parser.parse_args(argv)

    store = getattr(args, "store", None)
    spark = command_session(with_metastore=store is not None)
    store_kwargs = {"store": open_store(spark, store)} if store else {}
    save_or_show(JOBS[args.job](spark, args.location, **store_kwargs), args.save)


if __name__ == "__main__":
    main()
