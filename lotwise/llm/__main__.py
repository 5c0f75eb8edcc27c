"""Command-line interface: ``python -m lotwise.llm <job> --source <folder> --result <location>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lotwise.llm import exports, jobs
from lotwise.session import build_session

JOBS = (
    jobs.quality_scores,
    jobs.url_verdicts,
    jobs.deduplicated_lines,
    jobs.repeated_passages,
    jobs.similar_documents,
    jobs.mixed_sources,
    jobs.token_round_trip,
    jobs.token_trees,
    jobs.approximate_neighbours,
    jobs.exact_neighbours,
    exports.good_documents,
    exports.unique_documents,
    exports.texts_without_repeats,
    exports.mixed_blocks,
    exports.encoded_documents,
)


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="lotwise.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        job_parser.add_argument(
            "--result",
            required=True,
            help="Parquet location to write, which must not exist yet",
        )
        job_parser.set_defaults(job=job)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    args.job(spark, args.source).write.parquet(args.result)


if __name__ == "__main__":
    chosen = parse()
    with build_session() as session:
        run(session, chosen)
