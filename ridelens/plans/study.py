"""End-to-end study pipeline, from the source tables to the evaluation of both models."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ridelens.functions.numeric import count_where
from ridelens.plans.classification.training import high_rating_classification
from ridelens.plans.exploration.report import exploration_report
from ridelens.plans.features.encoding import ride_feature_table
from ridelens.plans.regression.training import rating_regression
from ridelens.plans.reviews.word_ratings import review_word_study
from ridelens.runtime import make_unique_path, run_concurrently
from ridelens.settings import STUDY_DATE
from ridelens.sources import files
from ridelens.sources.results import get_latest_results
from ridelens.sources.tables import read_tables

logger = logging.getLogger(__name__)

INPUT_TABLES = (
    "rides",
    "drivers",
    "riders",
    "ride_reviews",
    "joined_all",
    "stop_words",
)


def _init_or_resume_study(
    spark: SparkSession, output_dir: str, data_dir: str, as_of: date | None
) -> date:
    """Write the metadata for a new study, or validate this run's parameters against the existing metadata.

    Returns the stored as-of date, so a study that defaulted to the current date can be resumed on a later day.
    """
    path = f"{output_dir}/study.json"
    if not files.exists(spark, path):
        files.write_json(
            spark,
            path,
            {"data_dir": data_dir, "as_of": (as_of or date.today()).isoformat()},
        )
    metadata = files.read_json(spark, path)
    study_date = date.fromisoformat(metadata["as_of"])
    if metadata["data_dir"] != data_dir or as_of not in (None, study_date):
        raise ValueError(
            f"{output_dir} holds the study of {metadata['data_dir']} as of {study_date}; choose another folder."
        )
    return study_date


def summarize_study(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return a single row of summary metrics from the published results of a completed study."""

    def read_result(job_name: str, result_name: str) -> DataFrame:
        return get_latest_results(spark, f"{output_dir}/{job_name}").read(result_name)

    inactive_count = (
        read_result("exploration", "report")
        .filter(col("section") == "inactive_drivers")
        .select("n")
    )
    top_term = (
        read_result("review_words", "vocabulary")
        .filter(col("term_index") == 0)
        .select("term")
    )
    completed_count = read_result("features", "funnel").agg(
        count_where(col("completed"), "n_rides")
    )
    slot_count = read_result("features", "slots").agg(count("*").cast("int"))
    return read_result("regression", "summary").select(
        inactive_count.scalar().alias("n_inactive_drivers"),
        top_term.scalar().alias("top_term"),
        completed_count.scalar().alias("n_completed"),
        slot_count.scalar().alias("n_slots"),
        "n_train",
        "n_test",
        "test_rmse",
        read_result("classification", "summary")
        .select("auc")
        .scalar()
        .alias("test_auc"),
    )


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
) -> DataFrame:
    """Run the exploration, word study, feature, regression and classification jobs, and return summary metrics.

    All input schemas are validated up front. Each job publishes its results to its own subdirectory.
    Rerunning with the same ``output_dir`` skips jobs that have already completed.
    """
    read_tables(spark, data_dir, *INPUT_TABLES)
    output_dir = output_dir or make_unique_path(spark, "study")
    study_date = _init_or_resume_study(
        spark, output_dir, str(data_dir).rstrip("/"), as_of
    )
    jobs = {
        "exploration": exploration_report,
        "review_words": review_word_study,
        "features": partial(ride_feature_table, as_of=study_date),
        "regression": partial(rating_regression, as_of=study_date),
        "classification": partial(high_rating_classification, as_of=study_date),
    }
    pending_jobs = [
        name
        for name in jobs
        if get_latest_results(spark, f"{output_dir}/{name}") is None
    ]
    logger.info(
        "Jobs left to run in %s: %s", output_dir, ", ".join(pending_jobs) or "none"
    )
    run_concurrently(
        spark,
        [
            partial(jobs[name], spark, data_dir, f"{output_dir}/{name}")
            for name in pending_jobs
        ],
    )
    return summarize_study(spark, output_dir)
