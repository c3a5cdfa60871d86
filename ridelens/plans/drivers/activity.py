"""Driver inactivity reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, lead, lit, stack

from ridelens.functions.dates import month_start
from ridelens.functions.numeric import total
from ridelens.sources.results import publishing
from ridelens.sources.tables import read_tables


def find_drivers_without_rides(drivers: DataFrame, rides: DataFrame) -> DataFrame:
    """Return the ``driver_id`` of each driver with no rides. Cancelled rides count as activity."""
    # Deduplicate first to avoid skew: otherwise all rides of a fleet account would be shuffled to one task.
    active = rides.select("driver_id").distinct()
    return drivers.select(col("id").alias("driver_id")).join(
        active, "driver_id", "left_anti"
    )


def inactive_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find registered drivers who have never been assigned a ride.

    Publishes the returned ``drivers`` and a ``summary`` with their count.
    """
    with publishing(spark, output_dir) as results:
        inactive = results.write(
            "drivers",
            find_drivers_without_rides(
                *read_tables(spark, data_dir, "drivers", "rides")
            ),
        )
        results.write("summary", inactive.agg(count("*").alias("n_inactive")))
    return inactive


def monthly_inactive_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, inactive and newly lapsed drivers for each month with rides."""
    rides, drivers = read_tables(spark, data_dir, "rides", "drivers")
    driver_months = (
        rides.dropna(subset="date_time")
        .select("driver_id", month_start("date_time").alias("month"))
        .distinct()
    )
    next_month = add_months("month", 1)
    next_active_month = lead("month").over(
        Window.partitionBy("driver_id").orderBy("month")
    )
    with_lapse_flag = driver_months.withColumn(
        "stops", ~next_active_month.eqNullSafe(next_month)
    )

    is_registered = col("id").isNotNull()
    monthly_counts = (
        with_lapse_flag.join(
            drivers.select("id"), col("driver_id") == col("id"), "left"
        )
        .groupBy("month")
        .agg(
            count_if(is_registered).alias("n_active"),
            count_if(is_registered & col("stops")).alias("n_stopping"),
        )
    )
    # Emit two rows per month: its own active count, and the lapsed count attributed to the next month.
    null_count = lit(None).cast("bigint")
    stacked_counts = stack(
        lit(2), "month", "n_active", null_count, next_month, null_count, "n_stopping"
    )
    totals = (
        monthly_counts.select(
            stacked_counts.alias("month_start", "n_active", "n_lapsed")
        )
        .groupBy("month_start")
        .agg(F.sum("n_active").alias("n_active"), total("n_lapsed").alias("n_lapsed"))
        .dropna(subset="n_active")
    )
    n_drivers = drivers.agg(count("*")).scalar()
    return totals.select(
        "month_start",
        "n_active",
        (n_drivers - col("n_active")).alias("n_inactive"),
        "n_lapsed",
    )
