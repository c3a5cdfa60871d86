"""Point-in-time driver and rider history features, computed as of booking time to prevent target leakage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, unix_date, when

from ridelens.functions.dates import day_of
from ridelens.functions.rides import completed_rating, is_completed
from ridelens.runtime import materialize
from ridelens.sources.tables import read_table

_NULL_HOUR_SENTINEL = -(2**62)


def ride_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver's and rider's prior ride count, cancellation count and mean rating for each completed ride.

    Rides are deduplicated. Rides with the same timestamp are excluded from each other's history. Rides with a
    null timestamp have no history and do not contribute to that of other rides.
    """
    columns = ["id", "driver_id", "rider_id", "date_time", "cancelled", "star_rating"]
    rides = materialize(
        read_table(spark, data_dir, "rides").select(*columns).distinct(), "rides"
    )
    enriched = with_history_features(
        with_history_features(rides, rides, "driver"), rides, "rider"
    )
    feature_columns = enriched.columns[len(columns) :]
    return enriched.filter(is_completed()).select(
        col("id").alias("ride_id"), "star_rating", *feature_columns
    )


def with_history_features(df: DataFrame, rides: DataFrame, role: str) -> DataFrame:
    """Add ``driver`` or ``rider`` history features to ``df``, which must contain the same rows as ``rides``.

    To avoid skew from high-volume fleet accounts, running sums are partitioned by account and hour, then
    offset by the account's cumulative totals from prior hours.
    """
    account_id = col(f"{role}_id")
    increments = _history_increments()
    has_history = account_id.isNotNull() & col("date_time").isNotNull()
    hour = unix_date(day_of("date_time")).cast("long") * 24 + F.hour("date_time")
    # Isolate each ride with a null account or timestamp in its own window partition so it shares no history.
    partition_keys = {
        "_account": when(has_history, account_id).otherwise(col("id")),
        "_hour": when(has_history, hour).otherwise(_NULL_HOUR_SENTINEL),
    }

    sum_exprs = [F.sum(value).alias(name) for name, value in increments.items()]
    hourly_totals = (
        rides.filter(has_history)
        .withColumns(partition_keys)
        .groupBy(*partition_keys)
        .agg(*sum_exprs)
    )
    prior_hours = (
        Window.partitionBy("_account")
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = hourly_totals.select(
        *partition_keys,
        *(F.sum(name).over(prior_hours).alias(name) for name in increments),
    )

    running_window = Window.partitionBy(*partition_keys).orderBy("date_time")
    same_time_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    prior_totals = {
        name: coalesce(name, lit(0))
        + F.sum(value).over(running_window)
        - F.sum(value).over(same_time_window)
        for name, value in increments.items()
    }
    return (
        df.withColumns(partition_keys)
        .join(offsets, list(partition_keys), "left")
        .select(
            *df.columns,
            prior_totals["_rides"].alias(f"{role}_rides"),
            prior_totals["_cancelled"].alias(f"{role}_cancelled"),
            try_divide(prior_totals["_stars"], prior_totals["_rated"]).alias(
                f"{role}_mean_rating"
            ),
        )
    )


def _history_increments() -> dict[str, Column]:
    """Return expressions for one ride's contribution to each running total."""
    return {
        "_rides": lit(1),
        "_cancelled": col("cancelled").eqNullSafe(True).cast("int"),
        "_rated": completed_rating().isNotNull().cast("int"),
        "_stars": coalesce(completed_rating(), lit(0)),
    }
