"""Apply one corpus operator to the tables of a corpus folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.runtime import build_session

_QUERIES = (
    *(
        queries.main_texts,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
    ),
    *(
        queries.language_scores,
        queries.jaccard_classes,
        queries.benchmark_leaks,
        queries.secret_findings,
    ),
    *(queries.bpe_round_trip, queries.training_shards),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder with documents.parquet and the other tables",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master",
        help="where to run, such as local[*]; by default spark-submit decides",
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    query = queries_by_name[args.query]
    if query is queries.training_shards:
        query(spark, args.corpus, args.output)
    else:
        query(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
