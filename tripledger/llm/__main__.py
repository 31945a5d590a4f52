"""Run a predefined corpus query on a data directory: ``python -m tripledger.llm QUERY --data IN --output OUT``."""

import argparse
from collections.abc import Sequence

from tripledger.llm import queries
from tripledger.session import create_session

QUERIES = (
    queries.quality_scores,
    queries.simhash_groups,
    queries.texts_without_repeats,
    queries.benchmark_overlap,
    queries.pseudonymized_texts,
    queries.predicted_languages,
    queries.license_labels,
    queries.nearest_embeddings,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tripledger.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            help="a folder with NAME.parquet for each input table",
        )
        subparser.add_argument(
            "--output", required=True, help="a new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    args.query(create_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
