"""Preparation of labelled examples and train/test splits from the wide table."""

from datetime import date

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from ridelens.functions.numeric import count_where
from ridelens.functions.rides import HIGH, LOW, is_completed, rating_class
from ridelens.models.examples import (
    RIDE_FEATURES,
    labelled_examples,
    ride_funnel,
    with_features,
)
from ridelens.operators.splits import DEFAULT_SPLITTER, HashSplitter, split_without_key
from ridelens.runtime import ScratchSpace
from ridelens.settings import SPLIT_SEED, STUDY_DATE, TRAIN_FRACTION
from ridelens.sources.results import publishing
from ridelens.sources.tables import read_table

# The cast supports both boolean and 0/1 flags. Rides with a null flag are also dropped.
COMPLETED_RIDES_SQL = "SELECT * FROM __THIS__ WHERE NOT CAST(cancelled AS BOOLEAN)"


def read_examples(
    spark: SparkSession, data_dir: str, as_of: date | None = STUDY_DATE
) -> DataFrame:
    """Read the wide table and return the labelled examples usable for modelling."""
    return labelled_examples(read_table(spark, data_dir, "joined_all"), as_of)


def create_ride_filter(statement: str = COMPLETED_RIDES_SQL) -> SQLTransformer:
    """Create an MLlib pipeline stage that filters rows with a SQL statement over ``__THIS__``."""
    return SQLTransformer(statement=statement)


def completed_rides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    statement: str = COMPLETED_RIDES_SQL,
) -> DataFrame:
    """Filter out cancelled rides with a SQL statement and count the retained and dropped rows.

    Publishes the retained ``rides`` with all their columns.
    """
    records = read_table(spark, data_dir, "joined_all")
    with publishing(spark, output_dir) as results:
        completed = results.write(
            "rides", create_ride_filter(statement).transform(records)
        )
    n_records = records.agg(count("*")).scalar()
    return completed.agg(count("*").alias("n_completed")).withColumn(
        "n_dropped", n_records - col("n_completed")
    )


def example_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows of the wide table by status: usable example or exclusion reason."""
    return ride_funnel(read_table(spark, data_dir, "joined_all"))


def compute_driver_ages(records: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the driver's ``age`` in whole years on ``as_of`` (default: today) for each completed ride."""
    return with_features(records.filter(is_completed()), as_of).select("ride_id", "age")


def driver_age(
    spark: SparkSession, data_dir: str, *, as_of: date | None = STUDY_DATE
) -> DataFrame:
    """Return the driver's age in whole years on ``as_of`` (default: the study date) for each completed ride."""
    return compute_driver_ages(read_table(spark, data_dir, "joined_all"), as_of)


def build_label_crosstab(rating_counts: DataFrame) -> DataFrame:
    """Cross-tabulate completed rides by star rating and label, given ``n_rides`` by rating and ``completed``."""
    aggs = [count_where(rating_class() == label, "n_rides") for label in (LOW, HIGH)]
    return (
        rating_counts.filter("completed")
        .groupBy("star_rating")
        .agg(*aggs)
        .toDF("star_rating", "n_low", "n_high")
    )


def rating_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the high-rating label and star rating. Four-star and null ratings are both labelled low."""
    by_rating = read_table(spark, data_dir, "joined_all").groupBy(
        is_completed().alias("completed"), "star_rating"
    )
    return build_label_crosstab(by_rating.agg(count("*").alias("n_rides")))


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: HashSplitter = DEFAULT_SPLITTER,
) -> DataFrame:
    """Deterministically split completed rides into train and test, with holdout and fold assignments for train.

    Publishes the ``train`` and ``test`` rows as separate tables.
    """
    completed = read_table(spark, data_dir, "joined_all").filter(is_completed())
    with publishing(spark, output_dir) as results:
        results.write_all(
            train=split.training_rows(completed), test=split.test_rows(completed)
        )
    return split.assign(completed.select(split.key).distinct())


def keyless_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
    shares: tuple[float, float] = (TRAIN_FRACTION, 1 - TRAIN_FRACTION),
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Deterministically split the examples' features and ratings into train and test sets without a key column.

    Publishes the ``train`` and ``test`` tables and returns their row counts for each distinct combination of values.
    """
    examples = read_examples(spark, data_dir, as_of).select(
        *RIDE_FEATURES.names, "star_rating"
    )
    with publishing(spark, output_dir) as results, ScratchSpace(spark) as scratch:
        train, test = split_without_key(examples, shares, seed, scratch)
        saved = results.write_all(train=train, test=test)
    rows = (
        saved["train"]
        .withColumn("is_train", lit(True))
        .union(saved["test"].withColumn("is_train", lit(False)))
    )
    is_train = col("is_train")
    return rows.groupBy(*examples.columns).agg(
        count("*").alias("n_rows"),
        count_if(is_train).alias("n_train"),
        count_if(~is_train).alias("n_test"),
    )
