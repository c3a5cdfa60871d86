"""Analysis of ratings by vehicle attribute."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ridelens.operators.crosstabs import fill_missing_combinations, pivot_counts
from ridelens.operators.small_tables import TooLargeError
from ridelens.operators.statistics import run_chi_square_tests
from ridelens.runtime import run_concurrently
from ridelens.sources.results import publishing
from ridelens.sources.tables import read_tables

logger = logging.getLogger(__name__)

VEHICLE_FEATURES = ("vehicle_make", "vehicle_color", "vehicle_year")


def count_rides_by_driver_and_rating(
    rides: DataFrame, *extra_group_columns: Column
) -> DataFrame:
    """Count rides by driver and rating. Pre-aggregating avoids join skew from high-volume fleet accounts."""
    return rides.groupBy("driver_id", "star_rating", *extra_group_columns).agg(
        count("*").alias("n_rides")
    )


def _join_vehicles(counts: DataFrame, drivers: DataFrame) -> DataFrame:
    return counts.join(drivers.withColumnRenamed("id", "driver_id"), "driver_id")


def count_rides_by_rating_and_make(counts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Sum the output of ``count_rides_by_driver_and_rating`` for each observed combination of rating and make."""
    return (
        _join_vehicles(counts, drivers)
        .groupBy("star_rating", "vehicle_make")
        .agg(F.sum("n_rides").alias("n_rides"))
    )


def rating_by_make(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate star rating and vehicle make to compare ratings across makes.

    Returns every combination, with a null count for unobserved ones. Publishes the observed counts as ``cells`` and
    a pivot table with one column per make as ``wide``. If the number of makes exceeds ``spark.sql.pivotMaxValues``,
    ``wide`` is skipped with a warning; the return value and ``cells`` are unaffected.
    """
    dimensions = ("star_rating", "vehicle_make")
    rides, drivers = read_tables(spark, data_dir, "rides", "drivers")

    def publish_wide() -> None:
        try:
            results.write("wide", pivot_counts(cells, *dimensions, "n_rides"))
        except TooLargeError as exc:
            logger.warning("%s The wide table is left out.", exc)

    with publishing(spark, output_dir) as results:
        cells = results.write(
            "cells",
            count_rides_by_rating_and_make(
                count_rides_by_driver_and_rating(rides), drivers
            ),
        )
        return run_concurrently(
            spark, [lambda: fill_missing_combinations(cells, *dimensions), publish_wide]
        )[0]


def vehicle_rating_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of independence between the rating and vehicle make, colour and year.

    Uses deduplicated, rated rides with a matching driver.
    """
    rides, drivers = read_tables(spark, data_dir, "rides", "drivers")
    rated_rides = rides.select("id", "driver_id", "star_rating").dropna().distinct()
    counts = _join_vehicles(count_rides_by_driver_and_rating(rated_rides), drivers)
    test_results = run_chi_square_tests(
        counts, VEHICLE_FEATURES, "star_rating", "n_rides"
    )
    return test_results.withColumnRenamed("n", "n_rides")
