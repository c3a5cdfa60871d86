"""Incremental refresh of the wide modelling table from its sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from ridelens.functions.rides import is_reviewed
from ridelens.models.examples import driver_attributes
from ridelens.operators.joins import join_dimension
from ridelens.runtime import make_unique_path
from ridelens.sources.sinks import KeyedTable
from ridelens.sources.tables import SCHEMAS, read_table, read_tables, get_schema_ddl

_VALUE_COLUMNS = [column for column in SCHEMAS["joined_all"] if column != "ride_id"]


def compute_upserts(
    target: DataFrame, rides: DataFrame, drivers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``target``, a wide table with one row per ride.

    Existing reviews are preserved. Otherwise, the ride's first review in byte order is used.
    """
    ride_facts = rides.select(
        col("id").alias("ride_id"), "driver_id", "date_time", "cancelled", "star_rating"
    )
    first_reviews = (
        reviews.filter(is_reviewed())
        .groupBy("ride_id")
        .agg(F.min("review").alias("review"))
    )
    existing = target.select("ride_id", struct(*_VALUE_COLUMNS).alias("held"))
    merged = (
        join_dimension(
            ride_facts.dropDuplicates(["ride_id"]),
            driver_attributes(drivers),
            "driver_id",
            "left",
            rides,
        )
        .join(first_reviews, "ride_id", "left")
        .join(existing, "ride_id", "left")
        .withColumn("review", coalesce("held.review", "review"))
    )
    change_kind = when(isnull("held"), "insert").otherwise("update")
    changed = merged.filter(~col("held").eqNullSafe(struct(*_VALUE_COLUMNS)))
    return changed.select("ride_id", change_kind.alias("change_kind"), *_VALUE_COLUMNS)


def get_refreshed_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the copy of the wide table that ``joined_all_refresh`` maintains in ``output_dir``."""
    return KeyedTable(
        spark, f"{output_dir}/joined_all", get_schema_ddl("joined_all"), ["ride_id"]
    )


def joined_all_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert missing rides and late-arriving ratings and reviews into a copy of the wide table; return the changes.

    The first run creates the copy. Subsequent runs atomically write only the changed rows.
    The refresh is idempotent: rerunning it on unchanged sources produces no changes.
    """
    sources = read_tables(spark, data_dir, "rides", "drivers", "ride_reviews")
    target = get_refreshed_table(
        spark, output_dir or make_unique_path(spark, "refresh")
    )
    if not target.exists():
        target.replace(
            read_table(spark, data_dir, "joined_all")
            .select("ride_id", *_VALUE_COLUMNS)
            .distinct()
        )
    return target.upsert(compute_upserts(target.read(), *sources))
