"""Run one corpus job from the command line: ``python -m ridelens.llm JOB --input FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ridelens.llm import queries
from ridelens.sources.results import publishing

JOBS = {
    job.__name__: job
    for job in (
        queries.url_verdicts,
        queries.language_guesses,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.document_fingerprints,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.source_mix,
        queries.packed_pieces,
        queries.shard_layout,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and publish its result. Spark settings come from ``spark-submit`` or Spark's defaults."""
    parser = argparse.ArgumentParser(
        prog="python -m ridelens.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="this job's own folder for results"
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"ridelens {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with publishing(spark, args.output) as results:
        results.write(args.job, JOBS[args.job](spark, args.input))
    print(f"The result is in {results.path(args.job)}")


if __name__ == "__main__":
    main()
