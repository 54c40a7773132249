"""Run one corpus query on a data directory and write its result: ``python -m hemline.llm``."""

import argparse
from collections.abc import Sequence

from hemline.llm import queries
from hemline.runtime import start_session
from hemline.sources.sinks import create_table

QUERIES = [
    queries.quality_grades,
    queries.document_fingerprints,
    queries.page_main_texts,
    queries.source_mix,
    queries.document_languages,
    queries.nearest_embeddings,
    queries.near_duplicate_documents,
    queries.personal_data_spans,
    queries.document_licences,
    queries.packed_pieces,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="hemline.llm", description="Run a corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = start_session(f"hemline {args.query.__name__}")
    create_table(args.query(spark, args.data), args.output)


if __name__ == "__main__":
    main()
