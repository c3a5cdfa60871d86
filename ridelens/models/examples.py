"""Feature engineering and training example selection for rides."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ridelens.functions.dates import age_in_years
from ridelens.functions.rides import is_completed, is_reviewed, rating_class
from ridelens.models.layout import Features

RIDE_FEATURES = Features(
    numeric=("reviewed", "age", "driver_median_income", "vehicle_year"),
    categorical=("vehicle_color", "vehicle_make"),
)

# Driver columns in the wide table. All are required to build the features.
DRIVER_COLUMNS = (
    "driver_birth_date",
    "driver_median_income",
    "vehicle_year",
    "vehicle_color",
    "vehicle_make",
)


def driver_attributes(drivers_df: DataFrame) -> DataFrame:
    """Select the driver columns, renamed to match the wide table."""
    renames = {
        "id": "driver_id",
        "birth_date": "driver_birth_date",
        "median_income": "driver_median_income",
    }
    return drivers_df.withColumnsRenamed(renames).select("driver_id", *DRIVER_COLUMNS)


def with_features(wide_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add the derived features ``reviewed`` and ``age``. Age is computed at ``as_of``, which defaults to today."""
    derived_cols = {
        "reviewed": is_reviewed().cast("int"),
        "age": age_in_years("driver_birth_date", as_of),
    }
    return wide_df.withColumns(derived_cols)


def has_features() -> Column:
    """Return a condition that is true when all required driver columns are non-null."""
    all_non_null = lit(True)
    for column in DRIVER_COLUMNS:
        all_non_null &= col(column).isNotNull()
    return all_non_null


def labelled_examples(wide_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return completed, rated rides with no missing features, and add the ``high_rating`` label."""
    eligible_df = wide_df.filter(
        is_completed() & col("star_rating").isNotNull() & has_features()
    )
    return with_features(eligible_df, as_of).withColumn("high_rating", rating_class())


def _ride_status() -> Column:
    return (
        when(is_completed().isNull(), "unknown_status")
        .when(~is_completed(), "cancelled")
        .when(col("star_rating").isNull(), "unrated")
        .when(~has_features(), "missing_feature")
        .otherwise("example")
    )


def excluded_rides(wide_df: DataFrame) -> DataFrame:
    """Return the completed rides excluded from the examples, with the reason in ``status``."""
    status_df = wide_df.filter(is_completed()).select(
        "ride_id", _ride_status().alias("status")
    )
    return status_df.filter(col("status") != "example")


def ride_funnel(wide_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Count rides by ``status``, which is ``example`` or the first matching exclusion reason.

    Pass additional grouping columns as ``extra_keys`` to get other counts in the same pass. See ``funnel_totals``.
    """
    completed = coalesce(is_completed(), lit(False)).alias("completed")
    return wide_df.groupBy(_ride_status().alias("status"), completed, *extra_keys).agg(
        count("*").alias("n_rides")
    )


def funnel_totals(funnel_df: DataFrame) -> DataFrame:
    """Roll up a funnel with extra grouping columns to totals by ``status`` and ``completed``."""
    return funnel_df.groupBy("status", "completed").agg(
        F.sum("n_rides").alias("n_rides")
    )
