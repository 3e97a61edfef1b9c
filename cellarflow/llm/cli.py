"""Command-line interface: ``python -m cellarflow.llm <query> <corpus folder> <output folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cellarflow.llm import queries
from cellarflow.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a corpus query and write the full result as Parquet."""
    arguments = _build_parser().parse_args(argv)
    arguments.query(spark or build_session(), arguments.data_dir).write.parquet(
        arguments.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m cellarflow.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if "data_dir" in inspect.signature(query).parameters:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "data_dir", help="folder of the corpus's Parquet tables"
            )
            subparser.add_argument(
                "output", help="folder for the result; it must not exist yet"
            )
            subparser.set_defaults(query=query)
    return parser
