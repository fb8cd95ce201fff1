"""Run a corpus query from the command line: ``python -m vitalake.llm NAME --data-dir FOLDER``."""

import argparse
from collections.abc import Sequence

from vitalake.llm import queries
from vitalake.session import build_session

QUERIES = [
    queries.document_token_counts,
    queries.nearest_embeddings,
    queries.document_languages,
    queries.token_records,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.document_secrets,
    queries.source_mix,
]


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m vitalake.llm",
        epilog="\n".join(
            f"{name:24} {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the corpus: one Parquet file or folder per table",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)

    result = queries_by_name[args.name](build_session(args.master), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
