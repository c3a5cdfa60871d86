"""Streaming jobs for ride reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from ridelens.operators.joins import join_dimension, prefilter_by_keys
from ridelens.operators.ranking import top_k
from ridelens.operators.terms import vocabulary_sort_order
from ridelens.plans.reviews.words import explode_content_terms, read_stop_words
from ridelens.runtime import cached, default_settings
from ridelens.settings import VOCABULARY_SIZE
from ridelens.sources.sinks import KeyedTable
from ridelens.sources.tables import read_stream
from ridelens.streaming.base import StreamJob

# Id ranges map round-robin to this many partitions, which bounds the directory count even if ids are random.
_MAX_PARTITIONS = 256

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class ReviewRatings(StreamJob):
    """Joins reviews to rides, regardless of arrival order.

    Spark's stream-stream outer join requires a watermark, but rides may arrive arbitrarily late. An unmatched
    review is therefore stored in ``reviews`` with ``ride_found`` false, and is updated when its ride arrives.
    Both tables are partitioned by ranges of ``ids_per_range`` ride ids, and a micro-batch reads and writes only
    the affected ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        ids_per_range: int = 1 << 24,
    ) -> None:
        super().__init__(spark, data_dir, output_dir)
        ride_ddl = "driver_id bigint, star_rating int"
        review_ddl = f"ride_id bigint, review string, ride_found boolean, {ride_ddl}"
        layout = {
            "part": f"pmod(ride_id DIV {ids_per_range}, {_MAX_PARTITIONS})",
            "id_column": "ride_id",
        }
        self.rides = KeyedTable(
            spark,
            f"{self.output_dir}/rides",
            f"ride_id bigint, {ride_ddl}",
            ["ride_id"],
            **layout,
        )
        self.reviews = KeyedTable(
            spark,
            f"{self.output_dir}/reviews",
            review_ddl,
            ["ride_id", "review"],
            **layout,
        )

    def source(self, max_files: int | None) -> DataFrame:
        # Union both inputs into one query with a shared checkpoint, since two separate queries could miss a match.
        rides = read_stream(self.spark, self.data_dir, "rides", max_files).select(
            col("id").alias("ride_id"),
            "driver_id",
            "star_rating",
            lit(True).alias("is_ride"),
        )
        reviews = read_stream(self.spark, self.data_dir, "ride_reviews", max_files)
        return rides.unionByName(
            reviews.withColumn("is_ride", lit(False)), allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_rides = (
            batch_df.filter("is_ride")
            .select("ride_id", "driver_id", "star_rating")
            .distinct()
        )
        self.rides.upsert(new_rides, batch_id)
        # This may include reviews that have since been matched. Matching them again is idempotent.
        unmatched = self.reviews.read_near(batch_df.filter("is_ride")).filter(
            ~col("ride_found")
        )
        to_retry = join_dimension(
            unmatched.select("ride_id", "review"),
            new_rides.select("ride_id"),
            "ride_id",
        )
        to_match = (
            batch_df.filter(~col("is_ride"))
            .select("ride_id", "review")
            .unionByName(to_retry)
        )
        with cached(to_match.distinct()) as reviews:
            self.reviews.upsert(self._match(reviews), batch_id)

    def result(self) -> DataFrame:
        return self.reviews.read()

    def _match(self, reviews: DataFrame) -> DataFrame:
        rides = prefilter_by_keys(
            self.rides.read_near(reviews), reviews, ["ride_id"]
        ).distinct()
        joined = join_dimension(
            reviews, rides.withColumn("ride_found", lit(True)), "ride_id", "left"
        )
        return joined.fillna({"ride_found": False})


class ReviewVocabulary(StreamJob):
    """Counts every content word in the state store and publishes the top terms after each micro-batch."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        size: int = VOCABULARY_SIZE,
    ) -> None:
        super().__init__(spark, data_dir, output_dir)
        schema = "term_index int, term string, n_occurrences bigint"
        self.leaders = KeyedTable(
            spark, f"{self.output_dir}/top_terms", schema, ["term_index"]
        )
        self._size = size

    def source(self, max_files: int | None) -> DataFrame:
        reviews = read_stream(self.spark, self.data_dir, "ride_reviews", max_files)
        terms = explode_content_terms(
            reviews, read_stop_words(self.spark, self.data_dir)
        )
        return terms.groupBy("term").agg(count("*").alias("n_occurrences"))

    def start(
        self, trigger_interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        # The number of distinct terms is unbounded, so use RocksDB rather than hold all state in executor memory.
        with default_settings(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return super().start(trigger_interval, max_files)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts only increase, so the new top k come from the previous top k and the top k of the updated terms.
        top_updated_terms = batch_df.orderBy(*vocabulary_sort_order()).limit(self._size)
        candidates = top_updated_terms.unionByName(
            self.leaders.read().drop("term_index")
        )
        counts = candidates.groupBy("term").agg(
            F.max("n_occurrences").alias("n_occurrences")
        )
        ranked = top_k(counts, vocabulary_sort_order(), self._size)
        self.leaders.replace(
            ranked.select(
                (col("place") - 1).alias("term_index"), "term", "n_occurrences"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


def stream_review_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join incoming reviews to incoming rides, keeping each distinct review even if its ride never arrives."""
    return ReviewRatings(spark, data_dir, output_dir).catch_up()


def stream_review_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ten most frequent content words and their exact counts."""
    return ReviewVocabulary(spark, data_dir, output_dir).catch_up()
