"""Joins between reviews and rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ridelens.functions.rides import is_reviewed
from ridelens.operators.joins import HotKeys, join_dimension, repeat_rows
from ridelens.sources.tables import read_tables


def _get_ride_ratings(rides: DataFrame) -> DataFrame:
    """Return one row per ride with its rating and source row count (``n_pairs``)."""
    return rides.groupBy(col("id").alias("ride_id")).agg(
        F.max("star_rating").alias("star_rating"), count("*").alias("n_pairs")
    )


def join_reviews_to_ratings(reviews: DataFrame, rides: DataFrame) -> DataFrame:
    """Left join reviews to ride ratings. Unmatched reviews get a null rating.

    Duplicate rides do not fan out; ``n_pairs`` holds the number of rows a plain left join would produce.
    """
    return join_dimension(reviews, _get_ride_ratings(rides), "ride_id", "left").fillna(
        {"n_pairs": 1}
    )


def get_rated_reviews(reviews: DataFrame, rides: DataFrame) -> DataFrame:
    """Return the reviews of rated rides with their ratings."""
    return join_dimension(
        reviews,
        _get_ride_ratings(rides.dropna(subset="star_rating")).drop("n_pairs"),
        "ride_id",
    )


def with_reviewed_flag(rides: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add a 0/1 ``reviewed`` flag to a DataFrame with one row per ``ride_id``."""
    reviewed = (
        reviews.filter(is_reviewed())
        .select("ride_id")
        .distinct()
        .withColumn("reviewed", lit(1))
    )
    return rides.join(reviewed, "ride_id", "left").fillna({"reviewed": 0})


def reviews_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the star rating to each review, keeping reviews with no matching ride.

    As in a plain left join, duplicate rides produce one output row per match.
    """
    reviews, rides = read_tables(spark, data_dir, "ride_reviews", "rides")
    joined = join_reviews_to_ratings(reviews, rides).select(
        "ride_id", "review", "star_rating", "n_pairs"
    )
    return repeat_rows(
        joined, "n_pairs", may_be_huge=bool(HotKeys.of(rides, "id").values)
    )
