"""Ride timing patterns for students and other riders."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, dayofweek, try_divide, when

from ridelens.functions.dates import DAY_PARTS, WEEKDAYS, day_part
from ridelens.functions.rides import completed_rating, is_completed
from ridelens.operators.crosstabs import pivot_counts
from ridelens.operators.joins import join_dimension
from ridelens.sources.tables import read_tables


def with_time_features(rides: DataFrame) -> DataFrame:
    """Add ``day_part``, ``day_of_week`` (1 is Sunday) and ``month_of_year``."""
    return rides.withColumns(
        {
            "day_part": day_part("date_time"),
            "day_of_week": dayofweek("date_time"),
            "month_of_year": F.month("date_time"),
        }
    )


def join_riders(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Inner join rides to rider attributes on ``rider_id``."""
    return join_dimension(rides, riders.withColumnRenamed("id", "rider_id"), "rider_id")


def filter_students_with_known_sex(riders: DataFrame) -> DataFrame:
    """Return the ``id`` and ``sex`` of student riders whose sex is not null."""
    return riders.filter("student").dropna(subset="sex").select("id", "sex")


def count_student_rides(
    rides: DataFrame, riders: DataFrame, *time_features: str
) -> DataFrame:
    """Count student rides by sex and the given time features, including cancelled rides and duplicate rows."""
    student_rides = with_time_features(
        join_riders(rides, filter_students_with_known_sex(riders))
    )
    return student_rides.groupBy("sex", *time_features).agg(count("*").alias("n_rides"))


def _pivot_student_rides(
    spark: SparkSession, data_dir: str, feature: str, col_names: Mapping[Any, str]
) -> DataFrame:
    counts = count_student_rides(
        *read_tables(spark, data_dir, "rides", "riders"), feature
    )
    return pivot_counts(counts, "sex", feature, "n_rides", col_names)


def ride_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rider attributes, weekday, month and day part for each ride with a matching rider."""
    rides = with_time_features(
        join_riders(*read_tables(spark, data_dir, "rides", "riders"))
    )
    return rides.select(
        col("id").alias("ride_id"),
        "rider_id",
        "student",
        "sex",
        "day_part",
        "day_of_week",
        "month_of_year",
    )


def student_rides_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student rides by sex and day part."""
    return _pivot_student_rides(
        spark, data_dir, "day_part", {part: part for part in DAY_PARTS}
    )


def student_rides_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student rides by sex and month of the year."""
    col_names = {month: f"month_{month}" for month in range(1, 13)}
    return _pivot_student_rides(
        spark, data_dir, "month_of_year", {**col_names, None: "no_time"}
    )


def student_rides_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student rides by sex and weekday."""
    col_names = dict(enumerate(WEEKDAYS, start=1))
    return _pivot_student_rides(
        spark, data_dir, "day_of_week", {**col_names, None: "no_time"}
    )


def rider_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare students with other riders by weekday and day part.

    Rides are deduplicated and must have a matching rider. Distance and rating are averaged over completed rides.
    """
    rides, riders = read_tables(spark, data_dir, "rides", "riders")
    time_columns = ["day_of_week", "day_part"]
    facts = with_time_features(rides).select(
        "id",
        "rider_id",
        *time_columns,
        "cancelled",
        when(is_completed(), col("distance")).alias("distance"),
        completed_rating().alias("rating"),
    )
    # Pre-aggregate by rider and time bucket to avoid join skew and a distinct count of riders.
    per_rider = (
        facts.distinct()
        .groupBy("rider_id", *time_columns)
        .agg(
            count("*").alias("n_rides"),
            count_if("cancelled").alias("n_cancelled"),
            count("distance").alias("n_measured"),
            F.sum("distance").alias("distance"),
            count("rating").alias("n_rated"),
            F.sum("rating").alias("rating"),
        )
    )
    joined = per_rider.join(riders.withColumnRenamed("id", "rider_id"), "rider_id")
    return joined.groupBy("student", *time_columns).agg(
        F.sum("n_rides").alias("n_rides"),
        count("*").alias("n_riders"),
        F.sum("n_cancelled").alias("n_cancelled"),
        try_divide(F.sum("distance"), F.sum("n_measured")).alias("mean_distance"),
        try_divide(F.sum("rating"), F.sum("n_rated")).alias("mean_rating"),
    )
