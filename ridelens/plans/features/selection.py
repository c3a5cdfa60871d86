"""Profiling of candidate rating features in the wide table. All statistics include duplicate rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    lit,
    posexplode,
    struct,
)

from ridelens.functions.rides import is_completed, is_reviewed
from ridelens.models.examples import RIDE_FEATURES, with_features
from ridelens.operators.profiles import (
    aggregate_by_each,
    rating_profile,
    rating_summary,
)
from ridelens.operators.sketches import approx_bin_edges, coalesce_for_sketching
from ridelens.operators.statistics import compute_pairwise_correlations
from ridelens.settings import STUDY_DATE
from ridelens.sources.tables import read_table

INCOME_BIN_WIDTH = 10_000
BINNED_FEATURES = ("age", "driver_median_income", "vehicle_year")


def read_completed_rides(
    spark: SparkSession, data_dir: str, as_of: date | None = STUDY_DATE
) -> DataFrame:
    """Read completed rides from the wide table and add derived features."""
    return with_features(
        read_table(spark, data_dir, "joined_all").filter(is_completed()), as_of
    )


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides with and without a review, including cancelled rides."""
    records = read_table(spark, data_dir, "joined_all")
    return records.groupBy(is_reviewed().alias("reviewed")).agg(
        count("*").alias("n_rides")
    )


def rating_by_reviewed(
    spark: SparkSession, data_dir: str, *, view: str = "rating_by_reviewed"
) -> DataFrame:
    """Compare the ratings of completed rides with and without a review.

    Also registers the profile as a temporary view with the name given by ``view``.
    """
    rating_profile(
        read_completed_rides(spark, data_dir), "reviewed"
    ).createOrReplaceTempView(view)
    return spark.sql("SELECT * FROM IDENTIFIER(:view)", args={"view": view})


def rating_by_vehicle_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ratings of completed rides by the vehicle's model year, in ascending order."""
    return rating_profile(read_completed_rides(spark, data_dir), "vehicle_year")


def feature_rating_profiles(
    spark: SparkSession, data_dir: str, *, as_of: date | None = STUDY_DATE
) -> DataFrame:
    """Profile the ratings of completed rides against all six candidate features in one pass."""
    income_bin = (
        floor(col("driver_median_income") / INCOME_BIN_WIDTH) * INCOME_BIN_WIDTH
    )
    rides = read_completed_rides(spark, data_dir, as_of).withColumn(
        "driver_median_income", income_bin
    )
    return aggregate_by_each(rides, RIDE_FEATURES.names, rating_summary())


def feature_correlations(
    spark: SparkSession, data_dir: str, *, as_of: date | None = STUDY_DATE
) -> DataFrame:
    """Compute pairwise correlations of the numeric features and rating to find predictive and redundant features."""
    rides = read_completed_rides(spark, data_dir, as_of)
    return compute_pairwise_correlations(
        rides, [*RIDE_FEATURES.numeric, "star_rating"]
    ).withColumnRenamed("n", "n_rides")


def approx_feature_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = STUDY_DATE,
    n_bins: int = 32,
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each numeric feature of the completed rides."""
    summaries = [
        struct(
            lit(feature).alias("feature"),
            approx_bin_edges(col(feature).cast("bigint"), n_bins).alias("cuts"),
            count(feature).alias("n_values"),
        )
        for feature in BINNED_FEATURES
    ]
    rides = coalesce_for_sketching(read_completed_rides(spark, data_dir, as_of))
    feature_stats = rides.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
    bin_edges = feature_stats.select(
        "feature", posexplode("cuts").alias("place", "cut_value"), "n_values"
    )
    return bin_edges.select(
        "feature", (col("place") + 1).alias("cut_no"), "cut_value", "n_values"
    )
