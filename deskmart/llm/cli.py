"""CLI for applying one operator to a whole corpus and saving the result."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deskmart.llm import queries
from deskmart.session import build_session

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES = (
    queries.pseudonymized_documents,
    queries.exact_copy_groups,
    queries.document_licenses,
    queries.near_copy_components,
    queries.page_texts,
    queries.piece_digests,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.source_mix,
    queries.document_languages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m deskmart.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        _add_options(
            subparsers.add_parser(
                query.__name__, help=inspect.getdoc(query).replace("%", "%%")
            ),
            query,
        )
    _save(parser.parse_args(argv))


def run_as_command(query: Query, argv: Sequence[str] | None = None) -> None:
    """Run an externally defined query, such as a pipeline, with the standard CLI options."""
    parser = argparse.ArgumentParser(description=inspect.getdoc(query))
    _add_options(parser, query)
    _save(parser.parse_args(argv))


def _add_options(parser: argparse.ArgumentParser, query: Query) -> None:
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of the tables documents, labels and pages",
    )
    parser.add_argument(
        "--save-to",
        required=True,
        help="a new folder for the result, which is written as Parquet",
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default that of spark-submit",
    )
    parser.set_defaults(query=query)


def _save(args: argparse.Namespace) -> None:
    args.query(build_session(args.master), args.data_dir).write.parquet(args.save_to)
