"""Command-line interface: `python -m linkloom <command> ...`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linkloom.jobs import journal, pipeline, stages
from linkloom.plans.scratch import temporary_tables
from linkloom.queries.catalog import all_queries
from linkloom.session import build_session


def run_query(spark: SparkSession, name: str, tables: str, output: str) -> None:
    """Run a catalog query on a directory of input tables and write the result as Parquet."""
    all_queries()[name](spark, tables).write.parquet(output)


COMMANDS: dict[str, Callable] = {
    "rank-pages": pipeline.rank_pages,
    "clean": stages.clean_dump,
    "seed": stages.seed_ranks,
    "step": stages.step_snapshot,
    "rank": stages.rank_graph,
    "continue": stages.continue_ranking,
    "journal": journal.continue_with_journal,
    "report": stages.report_top_pages,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Link analysis of large page collections."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].split(" Returns ")[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                choices = list(all_queries()) if parameter.name == "name" else None
                subparser.add_argument(
                    parameter.name, choices=choices, metavar=parameter.name
                )
            elif default is False:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a SparkSession if none is provided."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    spark = spark or build_session()
    with temporary_tables(spark):
        COMMANDS[arguments.pop("command")](spark, **arguments)
