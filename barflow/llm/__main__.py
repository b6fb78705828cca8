"""Command line: `python -m barflow.llm <query> --tables <folder> --result <new folder>`."""

import argparse
import inspect
from collections.abc import Sequence

from barflow.llm import queries
from barflow.session import build_session

QUERIES = (
    queries.document_licences,
    queries.nearest_embeddings,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.packed_documents,
    queries.document_fingerprints,
    queries.bpe_round_trip,
    queries.near_duplicate_classes,
    queries.language_model_scores,
    queries.document_languages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="barflow.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=inspect.getdoc(query)
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="folder with the Parquet tables that the query reads",
        )
        subparser.add_argument(
            "--result",
            required=True,
            help="new folder in which to save the rows as Parquet",
        )
        subparser.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine instead of the submitted cluster",
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = build_session(f"barflow {options.query.__name__}", options.local_cores)
    options.query(spark, options.tables).write.parquet(options.result)


if __name__ == "__main__":
    main()
