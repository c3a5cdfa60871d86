"""Streaming jobs for rating profiles, model scoring and model monitoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide

from ridelens.functions.dates import day_of, is_before
from ridelens.functions.rides import is_completed, is_high_rating
from ridelens.models.examples import with_features
from ridelens.models.linear import LinearModel
from ridelens.operators.metrics import confusion_counts
from ridelens.operators.profiles import rating_summary
from ridelens.plans.evaluation.errors import predicts_high, rating_error
from ridelens.plans.features.preparation import read_examples
from ridelens.plans.regression.serving import fit_rating_model
from ridelens.runtime import cached
from ridelens.settings import GO_LIVE_DATE, STUDY_DATE
from ridelens.sources.results import get_latest_results, publishing
from ridelens.sources.sinks import KeyedTable
from ridelens.sources.tables import read_stream
from ridelens.streaming.base import DeduplicatedAggregationJob, StreamJob


class RatingProfile(StreamJob):
    """Maintains the rating profile of completed rides, by review flag and vehicle year, in a temporary view."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        view: str = "live_rating_profile",
    ) -> None:
        super().__init__(spark, data_dir, output_dir)
        schema = "reviewed int, vehicle_year int, n_rated bigint, mean_rating double, stddev_rating double"
        self.profile = KeyedTable(
            spark, f"{self.output_dir}/profile", schema, ["reviewed", "vehicle_year"]
        )
        self._view = view
        self.result().createOrReplaceTempView(view)

    def source(self, max_files: int | None) -> DataFrame:
        completed = read_stream(
            self.spark, self.data_dir, "joined_all", max_files
        ).filter(is_completed())
        return (
            with_features(completed).groupBy(*self.profile.key).agg(*rating_summary())
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profile.replace(batch_df, batch_id)
        self.result().createOrReplaceTempView(self._view)

    def result(self) -> DataFrame:
        return self.profile.read()


class RideScoring(StreamJob):
    """Scores each completed ride from ``go_live`` onward exactly once, using a lasso trained on earlier rides.

    The rating model is fitted and saved on the first run. Later runs load the saved model, so that all
    predictions come from the same model.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        go_live: date = GO_LIVE_DATE,
        as_of: date = STUDY_DATE,
    ) -> None:
        super().__init__(spark, data_dir, output_dir)
        schema = "ride_id bigint, prediction double, ride_date date"
        path = f"{self.output_dir}/predictions"
        self.predictions = KeyedTable(
            spark, path, schema, ["ride_id"], part="ride_date", id_column="ride_id"
        )
        self._is_earlier = is_before("date_time", go_live)
        self._as_of = as_of

    def model(self) -> LinearModel:
        """Load the saved model, fitting and saving one first if none exists."""
        model_dir = f"{self.output_dir}/model"
        if get_latest_results(self.spark, model_dir) is None:
            examples = read_examples(self.spark, self.data_dir, self._as_of).filter(
                self._is_earlier
            )
            with publishing(self.spark, model_dir) as results:
                fit_rating_model(examples).save(self.spark, results.folder)
        return LinearModel.load(
            self.spark, get_latest_results(self.spark, model_dir).folder
        )

    def source(self, max_files: int | None) -> DataFrame:
        records = read_stream(self.spark, self.data_dir, "joined_all", max_files)
        rides = with_features(
            records.filter(is_completed() & ~self._is_earlier), self._as_of
        )
        prediction = self.model().prediction().alias("prediction")
        return rides.select(
            "ride_id", prediction, day_of("date_time").alias("ride_date")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.predictions.unseen(batch_df)) as new_predictions:
            self.predictions.upsert(new_predictions, batch_id)

    def result(self) -> DataFrame:
        return self.predictions.read().drop("ride_date")


class ModelMonitor(DeduplicatedAggregationJob):
    """Maintains daily confusion counts and squared errors per model, deduplicated by model version and ride id."""

    _COUNTS = ("n_scored", "tp", "tn", "fp", "fn")

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, output_dir)
        totals_ddl = (
            "model_version string, score_date date, n_scored bigint, "
            "tp bigint, tn bigint, fp bigint, fn bigint, n_errors bigint, squared_errors double"
        )
        seen_ddl = "model_version string, ride_id bigint, score_date date"
        key = ["model_version", "ride_id"]
        self.totals = KeyedTable(
            spark,
            f"{self.output_dir}/days",
            totals_ddl,
            ["model_version", "score_date"],
        )
        self.seen = KeyedTable(
            spark,
            f"{self.output_dir}/seen",
            seen_ddl,
            key,
            part="score_date",
            id_column="ride_id",
        )

    def source(self, max_files: int | None) -> DataFrame:
        return read_stream(self.spark, self.data_dir, "ride_scores", max_files).select(
            "model_version",
            "ride_id",
            day_of("scored_at").alias("score_date"),
            is_high_rating().alias("is_high"),
            predicts_high().alias("predicts_high"),
            rating_error().alias("error"),
        )

    def contributions(self, new_rows: DataFrame) -> DataFrame:
        return new_rows.groupBy(*self.totals.key).agg(
            count("*").alias("n_scored"),
            *confusion_counts(col("is_high"), col("predicts_high")),
            count("error").alias("n_errors"),
            F.sum(col("error") * col("error")).alias("squared_errors"),
        )

    def combined(self) -> Sequence[Column]:
        return [
            F.sum(column).alias(column)
            for column in (*self._COUNTS, "n_errors", "squared_errors")
        ]

    def result(self) -> DataFrame:
        rmse = sqrt(try_divide("squared_errors", "n_errors")).alias("rmse")
        return self.totals.read().select(*self.totals.key, *self._COUNTS, rmse)


def stream_rating_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the rating profile by review flag and vehicle year, exposed as the view ``live_rating_profile``."""
    return RatingProfile(spark, data_dir, output_dir).catch_up()


def stream_score_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new rides with a saved lasso model trained on rides before the go-live date."""
    return RideScoring(spark, data_dir, output_dir).catch_up()


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's daily confusion counts and RMSE from the logged scores."""
    return ModelMonitor(spark, data_dir, output_dir).catch_up()
