"""Command-line interface: ``python -m fundloom.llm <query> <data_dir> <output>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fundloom.llm import queries

QUERIES = (
    queries.warc_round_trip,
    queries.url_verdicts,
    queries.page_main_text,
    queries.rule_votes,
    queries.cotrained_quality,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.embedding_groups,
    queries.personal_data_spans,
    queries.spelling_variants,
    queries.source_mixture,
    queries.retrieval_packing,
    queries.dataset_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "fundloom.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    builder = SparkSession.builder.config("spark.ui.enabled", "false")
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    options.query(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
