"""Command-line interface to list jobs, or run a job and save its result."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from ridelens.catalog import JOBS
from ridelens.sources.results import publishing


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridelens", description="Ride, review and rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from 'ridelens list'"
    )
    run_parser.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="this job's own folder for results"
    )
    run_parser.add_argument(
        "--as-of",
        type=_parse_date,
        help="the day on which ages are taken, as YYYY-MM-DD; by default today",
    )
    run_parser.add_argument(
        "--model",
        help="the folder of a saved model, for a job that can use one instead of fitting",
    )
    run_parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while the job runs"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. The master and other Spark settings come from ``spark-submit`` or Spark's defaults."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:28} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
        return

    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    for flag, name, value in (
        ("--as-of", "as_of", args.as_of),
        ("--model", "model_dir", args.model),
    ):
        if value and name not in job_params:
            parser.error(f"{args.job} does not take {flag}")
    cli_options = {
        "output_dir": args.output,
        "as_of": args.as_of,
        "model_dir": args.model,
    }
    job_options = {
        name: value for name, value in cli_options.items() if name in job_params
    }

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ridelens").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"ridelens {args.job}").config(
        "spark.ui.enabled", args.ui
    )
    spark = builder.getOrCreate()
    result_df = job(spark, args.input, **job_options)
    with publishing(spark, f"{args.output}/result") as results:
        saved_df = results.write(args.job, result_df)
    saved_df.show()
    print(f"The whole result is in {results.path(args.job)}")
