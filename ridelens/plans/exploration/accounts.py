"""Active account counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ridelens.functions.dates import day_of, month_start
from ridelens.operators.sketches import distinct_estimate, distinct_sketch
from ridelens.operators.small_tables import create_local_df
from ridelens.sources.tables import read_table


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active riders and drivers per day, per month and overall.

    Rides are scanned once to build daily sketches, which are merged for the monthly and overall counts, so
    account IDs are never shuffled.
    """
    rides = read_table(spark, data_dir, "rides").dropna(subset="date_time")
    daily_sketches = rides.groupBy(day_of("date_time").alias("day")).agg(
        count("*").alias("n_rows"),
        distinct_sketch("rider_id").alias("riders"),
        distinct_sketch("driver_id").alias("drivers"),
    )
    period_starts = [
        "day",
        month_start("day").alias("month"),
        lit(None).cast("date").alias("all"),
    ]
    period_sketches = daily_sketches.unpivot(
        ["n_rows", "riders", "drivers"], period_starts, "grain", "period_start"
    )
    # A zero-count placeholder ensures the overall row exists even when there are no rides.
    empty_total = create_local_df(spark, [("all", 0)], "grain string, n_rows bigint")
    return (
        period_sketches.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            distinct_estimate("riders").alias("approx_riders"),
            distinct_estimate("drivers").alias("approx_drivers"),
        )
    )
