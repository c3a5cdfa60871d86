"""Batch scoring and backtesting for the lasso rating model."""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from ridelens.functions.dates import age_in_years, month_start
from ridelens.functions.rides import is_completed
from ridelens.models.examples import RIDE_FEATURES, driver_attributes
from ridelens.models.lasso import LassoTrainer, lasso_trainer
from ridelens.models.linear import LinearModel
from ridelens.operators.joins import join_dimension
from ridelens.operators.small_tables import create_local_df
from ridelens.plans.features.preparation import read_examples
from ridelens.plans.reviews.matching import with_reviewed_flag
from ridelens.settings import DEFAULT_REG_PARAM, STUDY_DATE
from ridelens.sources.results import publishing
from ridelens.sources.tables import read_tables

# Large enough to shrink every coefficient to zero, so the model predicts the mean rating.
_INTERCEPT_ONLY_REG_PARAM = 1e12


def fit_rating_model(
    examples: DataFrame, reg_param: float = DEFAULT_REG_PARAM
) -> LinearModel:
    """Fit a lasso model and its category codes on all the given examples."""
    trainer = lasso_trainer(examples, RIDE_FEATURES, "star_rating")
    return trainer.fit(trainer.layout(), reg_param)


def predict_unrated(
    model: LinearModel,
    rides: DataFrame,
    drivers: DataFrame,
    reviews: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Predict ratings for completed, unrated rides. The prediction is null if driver attributes are missing."""
    unrated = rides.filter(is_completed() & col("star_rating").isNull())
    deduped = unrated.select(col("id").alias("ride_id"), "driver_id").dropDuplicates(
        ["ride_id"]
    )
    df = join_dimension(
        with_reviewed_flag(deduped, reviews),
        driver_attributes(drivers),
        "driver_id",
        "left",
        unrated,
    )
    features = df.withColumn("age", age_in_years("driver_birth_date", as_of))
    return features.select(
        "ride_id", "reviewed", model.prediction().alias("prediction")
    )


def score_unrated_rides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict ratings for completed, unrated rides in the current source tables.

    Loads the model from ``model_dir`` if given; otherwise fits one on all examples and publishes it as ``model``.
    Publishes and returns the ``predictions``.
    """
    sources = read_tables(spark, data_dir, "rides", "drivers", "ride_reviews")
    with publishing(spark, output_dir) as results:
        if model_dir is None:
            model_dir = results.path("model")
            fit_rating_model(read_examples(spark, data_dir, as_of)).save(
                spark, model_dir
            )
        return results.write(
            "predictions",
            predict_unrated(LinearModel.load(spark, model_dir), *sources, as_of),
        )


def _backtest_month(trainer: LassoTrainer, month: date, reg_param: float) -> tuple:
    def is_prior_month(group: Row) -> bool:
        return group.month < month

    models = trainer.fit_path(
        trainer.layout(is_prior_month),
        [reg_param, _INTERCEPT_ONLY_REG_PARAM],
        is_prior_month,
    )
    lasso_metrics, baseline_metrics = trainer.measure(
        models, lambda group: group.month == month
    )
    return (
        month,
        trainer.count(is_prior_month),
        lasso_metrics.n,
        lasso_metrics.rmse,
        baseline_metrics.rmse,
    )


def monthly_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = STUDY_DATE,
    reg_param: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Run a monthly expanding-window backtest of the lasso model against a mean-rating baseline.

    Models and category codes are fitted on prior months only. A single pass over the data covers all months.
    """
    examples = read_examples(spark, data_dir, as_of).dropna(subset="date_time")
    by_month = examples.withColumn("month", month_start("date_time"))
    trainer = lasso_trainer(by_month, RIDE_FEATURES, "star_rating", ["month"])
    rows = [
        _backtest_month(trainer, group.month, reg_param)
        for group in sorted(trainer.sizes)[1:]
    ]
    schema = "month_start date, n_train bigint, n_test bigint, test_rmse double, baseline_rmse double"
    return create_local_df(spark, rows, schema)
