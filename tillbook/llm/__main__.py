"""Run a predefined corpus job on a folder of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import queries
from tillbook.session import create_session_builder

JOBS = (
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.contaminated_documents,
    queries.secret_spans,
    queries.packed_pieces,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the active Spark session, creating a session if needed."""
    parser = argparse.ArgumentParser(prog="python -m tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument("tables", help="the folder that holds documents.parquet")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or create_session_builder("corpus").getOrCreate()
    )
    args.job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
