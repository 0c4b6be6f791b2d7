"""Command-line interface for the corpus jobs. Each job reads a data directory and writes its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm import queries
from ridelake.session import build_session
from ridelake.sources import files

Job = Callable[[SparkSession, str], DataFrame]

OPERATORS: tuple[Job, ...] = (
    queries.sampled_segmentations,
    queries.quality_scores,
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.stored_tokens,
    queries.nearest_vectors,
    queries.token_totals,
    queries.sharded_documents,
)


def main(jobs: Sequence[Job] = OPERATORS, argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, failing fast if the output directory already exists."""
    parser = argparse.ArgumentParser(description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        command = commands.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        command.add_argument(
            "--data",
            required=True,
            help="the folder with documents, labels and embeddings",
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)

    logging.basicConfig(
        level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s"
    )
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    args.job(spark, args.data).write.parquet(args.output)
