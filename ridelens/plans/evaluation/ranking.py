"""Ranking and calibration metrics for each model's detection of low-rated rides.

The score is the logged probability of a low rating, and low ratings are the positive class.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, floor, least, lit

from ridelens.functions.dates import month_start
from ridelens.functions.rides import LOW, is_high_rating
from ridelens.operators.joins import join_dimension
from ridelens.operators.roc import (
    ScoreRanking,
    compute_score_boundaries,
    score_label_pairs,
)
from ridelens.operators.sketches import estimate_roc_auc, coalesce_for_sketching
from ridelens.plans.evaluation.errors import get_account_per_ride
from ridelens.sources.tables import read_table, read_tables

_CLASS_COUNT_RENAMES = {"n_positive": "n_low", "n_negative": "n_high"}


def _read_score_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_label_pairs(
        read_table(spark, data_dir, "ride_scores"), is_high_rating().cast("int"), LOW
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve for detecting low ratings, with a point at every distinct score."""
    return ScoreRanking(
        _read_score_label_pairs(spark, data_dir), ["model_version"]
    ).curve()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each model's ROC curve."""
    return (
        ScoreRanking(_read_score_label_pairs(spark, data_dir), ["model_version"])
        .area()
        .withColumnsRenamed(_CLASS_COUNT_RENAMES)
    )


def best_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert threshold with the best F1 for each model. Rides scoring at or above it are flagged."""
    return ScoreRanking(
        _read_score_label_pairs(spark, data_dir), ["model_version"]
    ).best_f1()


def auc_by_rider_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC by rider student status and sex, to compare performance across groups.

    Scores with no matching ride or rider are grouped under null ``student`` and ``sex``.
    """
    pairs = _read_score_label_pairs(spark, data_dir)
    rides, riders = read_tables(spark, data_dir, "rides", "riders")
    with_rider_id = join_dimension(
        pairs, get_account_per_ride(rides, "rider_id"), "ride_id", "left"
    )
    enriched = join_dimension(
        with_rider_id,
        riders.withColumnRenamed("id", "rider_id"),
        "rider_id",
        "left",
        skewed_like=rides,
    )
    ranking = ScoreRanking(
        enriched,
        ["model_version", "student", "sex"],
        cuts=compute_score_boundaries(pairs),
    )
    return ranking.area().withColumnsRenamed(_CLASS_COUNT_RENAMES)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly and overall ROC AUC in a single pass, for routine monitoring.

    The overall row has a null ``month_start``.
    """
    pairs = _read_score_label_pairs(spark, data_dir).withColumn(
        "month_start", month_start("scored_at")
    )
    monthly_keys = ["model_version", "month_start"]
    aucs = estimate_roc_auc(
        coalesce_for_sketching(pairs).groupingSets(
            [monthly_keys, ["model_version"]], *monthly_keys
        )
    )
    return aucs.withColumnsRenamed({**_CLASS_COUNT_RENAMES, "auc": "approx_auc"})


def score_calibration(
    spark: SparkSession, data_dir: str, *, n_bands: int = 10
) -> DataFrame:
    """Compare each model's predicted probability of a low rating with the observed rate, in equal-width bins."""
    pairs = _read_score_label_pairs(spark, data_dir).filter(col("score").between(0, 1))
    band = least(floor(col("score") * n_bands), lit(n_bands - 1)).cast("int")
    band_stats = pairs.groupBy("model_version", band.alias("band")).agg(
        count("*").alias("n_scored"),
        count_if("is_positive").alias("n_low"),
        avg("score").alias("mean_score"),
    )
    return band_stats.withColumn("low_share", col("n_low") / col("n_scored"))
