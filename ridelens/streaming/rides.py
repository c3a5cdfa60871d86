"""Streaming jobs for rides. Rides are deduplicated by id, no matter how late a duplicate arrives."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, try_divide

from ridelens.functions.dates import day_of, day_part, week_start
from ridelens.functions.rides import completed_rating
from ridelens.plans.exploration.riders import (
    filter_students_with_known_sex,
    join_riders,
)
from ridelens.runtime import run_concurrently
from ridelens.sources import files
from ridelens.sources.sinks import InsertOnlyTable, KeyedTable, arranged_once
from ridelens.sources.tables import read_stream, read_table, get_schema_ddl
from ridelens.streaming.base import DeduplicatedAggregationJob, StreamJob


def _get_seen_rides_table(job: StreamJob) -> KeyedTable:
    schema = "id bigint, ride_date date"
    return KeyedTable(
        job.spark,
        f"{job.output_dir}/seen",
        schema,
        ["id"],
        part="ride_date",
        id_column="id",
    )


class RideIngest(StreamJob):
    """Writes each ride exactly once: to ``accepted``, or to ``quarantine`` if not cancelled and distance is null."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, output_dir)
        schema = f"{get_schema_ddl('rides')}, ride_date date"
        self.accepted = InsertOnlyTable(
            spark, f"{self.output_dir}/accepted", schema, ["id"], "ride_date"
        )
        self.quarantine = InsertOnlyTable(
            spark, f"{self.output_dir}/quarantine", schema, ["id"], "ride_date"
        )
        self.seen = _get_seen_rides_table(self)

    def source(self, max_files: int | None) -> DataFrame:
        return read_stream(self.spark, self.data_dir, "rides", max_files).withColumn(
            "ride_date", day_of("date_time")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Only a replayed batch can have already written rides that are not yet recorded as seen.
        start_marker = f"{self.output_dir}/begun/{batch_id}"
        if files.exists(self.spark, start_marker):
            write_fn = InsertOnlyTable.insert_unseen
        else:
            files.write_json(self.spark, start_marker, {})
            write_fn = InsertOnlyTable.append

        is_invalid = isnull("distance") & ~col("cancelled").eqNullSafe(True)
        with arranged_once(self.seen.unseen(batch_df), "ride_date", ["id"]) as (
            new_rides,
            partition_sizes,
        ):
            writes = (self.accepted, new_rides.filter(~is_invalid)), (
                self.quarantine,
                new_rides.filter(is_invalid),
            )
            run_concurrently(
                self.spark, [partial(write_fn, table, rides) for table, rides in writes]
            )
            self.seen.upsert(
                new_rides.select("id", "ride_date"), batch_id, partition_sizes
            )

    def result(self) -> DataFrame:
        accepted = self.accepted.read().withColumn("is_accepted", lit(True))
        all_rides = accepted.unionByName(
            self.quarantine.read().withColumn("is_accepted", lit(False))
        )
        is_accepted = col("is_accepted")
        return all_rides.groupBy("ride_date").agg(
            count_if(is_accepted).alias("n_accepted"),
            count_if(~is_accepted).alias("n_quarantined"),
            count_if(is_accepted & col("cancelled")).alias("n_cancelled"),
        )


class StudentRides(DeduplicatedAggregationJob):
    """Counts students' rides by week, sex and part of the day."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, output_dir)
        schema = "week_start date, sex string, day_part string, n_rides bigint"
        self.totals = KeyedTable(
            spark,
            f"{self.output_dir}/counts",
            schema,
            ["week_start", "sex", "day_part"],
        )
        self.seen = _get_seen_rides_table(self)
        self._students = filter_students_with_known_sex(
            read_table(spark, data_dir, "riders")
        )

    def source(self, max_files: int | None) -> DataFrame:
        rides = read_stream(self.spark, self.data_dir, "rides", max_files).dropna(
            subset=["rider_id", "date_time"]
        )
        date_fns = {"ride_date": day_of, "week_start": week_start, "day_part": day_part}
        return rides.select(
            "id",
            "rider_id",
            *(fn("date_time").alias(name) for name, fn in date_fns.items()),
        )

    def relevant(self, batch_df: DataFrame) -> DataFrame:
        return join_riders(batch_df, self._students)

    def contributions(self, new_rows: DataFrame) -> DataFrame:
        return new_rows.groupBy(*self.totals.key).agg(count("*").alias("n_rides"))

    def combined(self) -> Sequence[Column]:
        return [F.sum("n_rides").alias("n_rides")]

    def result(self) -> DataFrame:
        return self.totals.read()


class DriverActivity(DeduplicatedAggregationJob):
    """Maintains each driver's ride count, first and last ride timestamps, and running mean rating."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, output_dir)
        schema = (
            "driver_id bigint, n_rides bigint, first_ride timestamp_ntz, last_ride timestamp_ntz, "
            "n_rated bigint, stars bigint"
        )
        self.totals = KeyedTable(
            spark, f"{self.output_dir}/activity", schema, ["driver_id"]
        )
        self.seen = _get_seen_rides_table(self)
        self._drivers = read_table(spark, data_dir, "drivers").select(
            col("id").alias("driver_id")
        )

    def source(self, max_files: int | None) -> DataFrame:
        rides = read_stream(self.spark, self.data_dir, "rides", max_files).dropna(
            subset="driver_id"
        )
        ride_date = day_of("date_time").alias("ride_date")
        return rides.select(
            "id",
            "driver_id",
            "date_time",
            completed_rating().alias("rating"),
            ride_date,
        )

    def contributions(self, new_rows: DataFrame) -> DataFrame:
        return new_rows.groupBy("driver_id").agg(
            count("*").alias("n_rides"),
            F.min("date_time").alias("first_ride"),
            F.max("date_time").alias("last_ride"),
            count("rating").alias("n_rated"),
            F.sum("rating").alias("stars"),
        )

    def combined(self) -> Sequence[Column]:
        sums = [
            F.sum(column).alias(column) for column in ("n_rides", "n_rated", "stars")
        ]
        return [
            *sums,
            F.min("first_ride").alias("first_ride"),
            F.max("last_ride").alias("last_ride"),
        ]

    def result(self) -> DataFrame:
        all_drivers = self._drivers.join(
            self.totals.read(), "driver_id", "left"
        ).fillna(0, ["n_rides", "n_rated"])
        return all_drivers.select(
            "driver_id",
            (col("n_rides") == 0).alias("inactive"),
            "n_rides",
            "first_ride",
            "last_ride",
            "n_rated",
            try_divide("stars", "n_rated").alias("mean_rating"),
        )


def stream_ride_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new rides exactly once into date-partitioned tables and return the tables' daily row counts."""
    return RideIngest(spark, data_dir, output_dir).catch_up()


def stream_student_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update weekly student ride counts by sex and part of the day. Weeks start on Sunday."""
    return StudentRides(spark, data_dir, output_dir).catch_up()


def stream_driver_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each registered driver's activity and running mean rating, and flag inactive drivers."""
    return DriverActivity(spark, data_dir, output_dir).catch_up()
