"""Driver rating reports. All jobs in this module deduplicate rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc

from ridelens.functions.rides import completed_rating, is_completed, is_high_rating
from ridelens.operators.effects import adjusted_means
from ridelens.operators.ranking import top_per_group
from ridelens.plans.reviews.matching import with_reviewed_flag
from ridelens.sources.tables import read_table, read_tables


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered driver with ride, cancellation, review and rating metrics."""
    drivers, rides, reviews = read_tables(
        spark, data_dir, "drivers", "rides", "ride_reviews"
    )
    assigned_rides = (
        rides.dropna(subset="driver_id")
        .withColumnRenamed("id", "ride_id")
        .dropDuplicates(["ride_id"])
    )
    ride_facts = with_reviewed_flag(assigned_rides, reviews).withColumn(
        "rating", completed_rating()
    )
    count_exprs = {
        "n_rides": count("*"),
        "n_cancelled": count_if("cancelled"),
        "n_reviewed": F.sum("reviewed"),
        "n_rated": count("rating"),
        "n_low": count_if(~is_high_rating("rating")),
    }
    driver_metrics = ride_facts.groupBy("driver_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        avg("rating").alias("mean_rating"),
        F.max("date_time").alias("last_ride"),
    )
    all_drivers = drivers.select(col("id").alias("driver_id"))
    return all_drivers.join(driver_metrics, "driver_id", "left").fillna(
        0, list(count_exprs)
    )


def lowest_rated_drivers(
    spark: SparkSession, data_dir: str, *, per_make: int = 10, min_rated: int = 10
) -> DataFrame:
    """List the lowest-rated drivers per vehicle make, among those with at least ``min_rated`` rated rides.

    When mean ratings tie, the driver with more rated rides ranks first.
    """
    rides, drivers = read_tables(spark, data_dir, "rides", "drivers")
    rated_rides = (
        rides.filter(is_completed())
        .select("id", "driver_id", "star_rating")
        .dropna()
        .distinct()
    )
    means = rated_rides.groupBy("driver_id").agg(
        count("*").alias("n_rated"), avg("star_rating").alias("mean_rating")
    )
    makes = drivers.select(col("id").alias("driver_id"), "vehicle_make")
    eligible = means.filter(col("n_rated") >= min_rated).join(makes, "driver_id")
    lowest_rated = top_per_group(
        eligible,
        ["vehicle_make"],
        ["mean_rating", desc("n_rated"), "driver_id"],
        per_make,
    )
    return lowest_rated.select(
        "vehicle_make", "place", "driver_id", "n_rated", "mean_rating"
    )


def adjusted_driver_ratings(
    spark: SparkSession, data_dir: str, *, penalty: float = 5.0
) -> DataFrame:
    """Compute driver ratings adjusted for each rider's rating bias.

    ``penalty`` shrinks each driver and rider towards the global mean, equivalent to adding that many average rides.
    """
    rides = read_table(spark, data_dir, "rides").filter(is_completed())
    ratings = rides.select("id", "driver_id", "rider_id", "star_rating").distinct()
    adjusted = adjusted_means(ratings, "driver_id", "rider_id", "star_rating", penalty)
    return adjusted.toDF("driver_id", "n_rated", "mean_rating", "adjusted_rating")
