"""Categorical encoding and feature vector assembly."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    posexplode_outer,
    size,
    unwrap_udt,
    when,
)

from ridelens.functions.dates import is_before
from ridelens.functions.rides import is_completed
from ridelens.models.examples import (
    RIDE_FEATURES,
    funnel_totals,
    labelled_examples,
    ride_funnel,
    excluded_rides,
)
from ridelens.models.layout import FeatureLayout, category_codes, with_codes
from ridelens.operators.small_tables import create_local_df
from ridelens.plans.features.preparation import read_examples
from ridelens.runtime import cached
from ridelens.settings import GO_LIVE_DATE, STUDY_DATE
from ridelens.sources.results import publishing
from ridelens.sources.tables import read_table


def vehicle_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency-ordered colour and make codes used for one-hot encoding."""
    return category_codes(read_examples(spark, data_dir), RIDE_FEATURES.categorical)


def encode_vehicles(rides: DataFrame, codes: DataFrame) -> DataFrame:
    """Encode each ride's vehicle colour and make, with a ``status`` distinguishing nulls from unseen categories."""
    vehicles = rides.select("ride_id", "vehicle_color", "vehicle_make").distinct()
    encoded = with_codes(
        vehicles, codes, {"vehicle_color": "color_index", "vehicle_make": "make_index"}
    )
    status = (
        when(isnull("vehicle_color") | isnull("vehicle_make"), "missing")
        .when(isnull("color_index") | isnull("make_index"), "unseen")
        .otherwise("ok")
    )
    return encoded.select(
        "ride_id", "color_index", "make_index", status.alias("status")
    )


def encode_later_rides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    go_live: date = GO_LIVE_DATE
) -> DataFrame:
    """Fit colour and make codes on completed rides before ``go_live`` and apply them to those on or after it.

    Publishes the ``codes`` for reuse with ``encode_vehicles``.
    """
    completed = read_table(spark, data_dir, "joined_all").filter(is_completed())
    before_go_live = is_before("date_time", go_live)
    with publishing(spark, output_dir) as results:
        codes = results.write(
            "codes",
            category_codes(completed.filter(before_go_live), RIDE_FEATURES.categorical),
        )
    return encode_vehicles(completed.filter(~before_go_live), codes)


def explode_nonzero_features(examples: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return feature vectors in long format, with one row per ride and non-zero slot.

    Rows are deduplicated before encoding to avoid shuffling vectors.
    """
    deduplicated = examples.select(
        "ride_id", *RIDE_FEATURES.names, "star_rating", "high_rating"
    ).distinct()
    rides = layout.encode(deduplicated).withColumn("vector", unwrap_udt("features"))
    exploded = rides.select(
        "*", posexplode_outer("vector.values").alias("place", "slot_value")
    )
    # Sparse vectors store their indices and size; for dense vectors, derive both from the values array.
    return exploded.filter(col("slot_value") != 0).select(
        "ride_id",
        coalesce(get("vector.indices", "place"), "place").alias("slot"),
        "slot_value",
        coalesce("vector.size", size("vector.values")).alias("n_slots"),
        "star_rating",
        "high_rating",
    )


def ride_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE
) -> DataFrame:
    """Build labelled feature vectors from completed rides and return one row per non-zero slot.

    Publishes the ``vectors``, their feature names (``slots``), the excluded rides (``set_aside``) and
    ride counts by status (``funnel``).
    """
    records = read_table(spark, data_dir, "joined_all")
    examples = labelled_examples(records, as_of)
    with publishing(spark, output_dir) as results, cached(
        ride_funnel(records, *RIDE_FEATURES.categorical)
    ) as counts:
        layout = FeatureLayout.learn(
            counts.filter(col("status") == "example"), RIDE_FEATURES, "n_rides"
        )
        results.write_all(
            vectors=layout.encode(examples).select(
                "ride_id", "features", "star_rating", "high_rating"
            ),
            slots=create_local_df(
                spark,
                enumerate(slot.name for slot in layout.slots),
                "slot int, name string",
            ),
            set_aside=excluded_rides(records),
            funnel=funnel_totals(counts),
        )
    return explode_nonzero_features(examples, layout)
