"""Ride validation and quarantine of invalid records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from ridelens.functions.rides import is_completed
from ridelens.operators.joins import join_dimension
from ridelens.runtime import cached
from ridelens.sources.results import publishing
from ridelens.sources.tables import read_tables

VALID = "valid"


def _validation_status() -> Column:
    """Return the first failed rule, or ``VALID``. Only cancelled rides may have a null driver or distance."""
    needs_driver = is_completed() | col("driver_id").isNotNull()
    return (
        when(isnull("cancelled"), "no_status")
        .when(isnull("date_time"), "no_time")
        .when(isnull("known_rider_id"), "unknown_rider")
        .when(needs_driver & isnull("known_driver_id"), "unknown_driver")
        .when(
            (col("distance") < 0) | (is_completed() & isnull("distance")),
            "bad_distance",
        )
        .when(~col("star_rating").between(1, 5), "bad_rating")
        .otherwise(VALID)
    )


def judge_rides(rides: DataFrame, drivers: DataFrame, riders: DataFrame) -> DataFrame:
    """Deduplicate rides and add their occurrence count (``n_copies``) and validation status (``verdict``)."""
    unique_rides = rides.groupBy(*rides.columns).agg(count("*").alias("n_copies"))
    for key, dimension in (("driver_id", drivers), ("rider_id", riders)):
        known_ids = dimension.select(
            col("id").alias(key), lit(True).alias(f"known_{key}")
        )
        unique_rides = join_dimension(
            unique_rides, known_ids, key, "left", skewed_like=rides
        )
    return unique_rides.select(
        *rides.columns, "n_copies", _validation_status().alias("verdict")
    )


def validate_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the data quality rules and return each ride's validation status.

    Publishes valid rides as ``clean`` and invalid rides, with their ``verdict``, as ``quarantine``. Both
    tables are deduplicated and published in one atomic commit.
    """
    validated = judge_rides(*read_tables(spark, data_dir, "rides", "drivers", "riders"))
    is_valid = col("verdict") == VALID
    with publishing(spark, output_dir) as results, cached(validated):
        saved = results.write_all(
            clean=validated.filter(is_valid).drop("verdict"),
            quarantine=validated.filter(~is_valid),
        )
    combined = (
        saved["clean"]
        .withColumn("verdict", lit(VALID))
        .unionByName(saved["quarantine"])
    )
    return combined.select(col("id").alias("ride_id"), "verdict", "n_copies")
