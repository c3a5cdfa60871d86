"""Regression and classification error metrics for each model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, when

from ridelens.functions.numeric import is_finite
from ridelens.functions.rides import HIGH, LOW, is_high_rating
from ridelens.operators.joins import join_dimension
from ridelens.operators.metrics import (
    confusion_counts,
    regression_figures,
    with_classification_metrics,
)
from ridelens.sources.tables import read_table, read_tables


def predicts_high() -> Column:
    """Return whether the logged prediction is ``HIGH``, or null if it is neither ``LOW`` nor ``HIGH``."""
    return when(col("prediction").isin(LOW, HIGH), col("prediction") == HIGH)


def rating_error() -> Column:
    """Return the predicted rating minus the actual rating, or null unless both are non-null and finite."""
    return when(
        is_finite("predicted_rating"), col("predicted_rating") - col("star_rating")
    )


def get_account_per_ride(rides: DataFrame, account_col: str) -> DataFrame:
    """Return one row per ``ride_id`` with its ``account_col``, so duplicate rides do not cause join fan-out."""
    return rides.select(col("id").alias("ride_id"), account_col).dropDuplicates(
        ["ride_id"]
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared for each model's predicted ratings."""
    scores = read_table(spark, data_dir, "ride_scores")
    return regression_figures(
        scores, "star_rating", "predicted_rating", ["model_version"]
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and derived metrics, with high ratings as the positive class."""
    valid_scores = read_table(spark, data_dir, "ride_scores").filter(
        is_high_rating().isNotNull() & predicts_high().isNotNull()
    )
    return with_classification_metrics(
        valid_scores.groupBy("model_version").agg(
            *confusion_counts(is_high_rating(), predicts_high())
        )
    )


def prediction_error_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean signed error and RMSE by vehicle make. Unknown makes are grouped under null."""
    scores, rides, drivers = read_tables(
        spark, data_dir, "ride_scores", "rides", "drivers"
    )
    errors = scores.select(
        "model_version", "ride_id", rating_error().alias("error")
    ).dropna(subset="error")
    error = col("error")
    # Pre-aggregate by driver to reduce each fleet account to one row per model, avoiding skew in the second join.
    per_driver = (
        join_dimension(
            errors,
            get_account_per_ride(rides, "driver_id"),
            "ride_id",
            "left",
            skewed_like=scores,
        )
        .groupBy("model_version", "driver_id")
        .agg(
            count("*").alias("n"),
            F.sum(error).alias("errors"),
            F.sum(error * error).alias("squares"),
        )
    )
    with_make = per_driver.join(
        drivers.withColumnRenamed("id", "driver_id"), "driver_id", "left"
    )
    return with_make.groupBy("model_version", "vehicle_make").agg(
        F.sum("n").alias("n_scored"),
        (F.sum("errors") / F.sum("n")).alias("mean_error"),
        sqrt(F.sum("squares") / F.sum("n")).alias("rmse"),
    )
