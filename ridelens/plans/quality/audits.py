"""Null and referential integrity audits. All counts include duplicate rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ridelens.functions.rides import is_completed
from ridelens.operators.audits import check_referential_integrity, null_counts
from ridelens.sources.tables import read_table, read_tables

AUDITED_TABLES = ("rides", "drivers", "riders", "ride_reviews", "joined_all")


def count_null_distances(rides: DataFrame) -> DataFrame:
    """Count rides with a null distance, grouped by ``cancelled``."""
    return (
        rides.filter(col("distance").isNull())
        .groupBy("cancelled")
        .agg(count("*").alias("n_rides"))
    )


def null_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that only cancelled rides have a null distance. Rows where ``cancelled`` is not true are violations."""
    return count_null_distances(read_table(spark, data_dir, "rides"))


def column_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the source tables, both overall and for completed rides."""
    audits = []
    for name, table in zip(
        AUDITED_TABLES, read_tables(spark, data_dir, *AUDITED_TABLES)
    ):
        counts = null_counts(
            table, is_completed() if "cancelled" in table.columns else None
        )
        audits.append(counts.select(lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, audits).withColumnRenamed(
        "n_null_in_subset", "n_null_completed"
    )


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit join keys for row loss and skew: null keys, orphaned keys, unreferenced IDs and the most frequent key."""
    rides, drivers, riders, reviews = read_tables(
        spark, data_dir, "rides", "drivers", "riders", "ride_reviews"
    )
    metrics_by_key = {
        "rides.driver_id": check_referential_integrity(rides, "driver_id", drivers),
        "rides.rider_id": check_referential_integrity(rides, "rider_id", riders),
        "ride_reviews.ride_id": check_referential_integrity(reviews, "ride_id", rides),
    }
    audits = [
        metrics.select(lit(foreign_key).alias("link"), "*")
        for foreign_key, metrics in metrics_by_key.items()
    ]
    return reduce(DataFrame.unionByName, audits)
