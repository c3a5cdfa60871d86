"""Feature importances, ride predictions and driver risk scores from a newly fitted or saved random forest."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from ridelens.functions.dates import is_before
from ridelens.functions.rides import HIGH, LOW, is_completed
from ridelens.models.examples import RIDE_FEATURES, has_features, with_features
from ridelens.models.forest import Forest
from ridelens.models.forest_training import forest_trainer
from ridelens.operators.roc import ScoreRanking, score_label_pairs
from ridelens.operators.small_tables import create_local_df
from ridelens.operators.splits import DEFAULT_SPLITTER, HashSplitter
from ridelens.plans.features.preparation import read_examples
from ridelens.settings import GO_LIVE_DATE, STUDY_DATE
from ridelens.sources.results import publishing
from ridelens.sources.tables import read_table


def fit_high_rating_forest(train_df: DataFrame, as_of: date | None) -> Forest:
    """Fit a forest with default parameters on examples whose ages were computed at ``as_of`` (today if None)."""
    with forest_trainer(
        train_df, RIDE_FEATURES, "high_rating", as_of=as_of or date.today()
    ) as trainer:
        return trainer.fit()


def _get_forest_and_test_set(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None,
    split: HashSplitter,
    model_dir: str | None,
) -> tuple[Forest, DataFrame]:
    """Load the forest from ``model_dir`` or fit one on the training set; return it with the test set at its as-of date."""
    if model_dir is None:
        forest = fit_high_rating_forest(
            split.training_rows(read_examples(spark, data_dir, as_of)), as_of
        )
    else:
        forest = Forest.load(spark, model_dir)
    return forest, split.test_rows(
        read_examples(spark, data_dir, forest.as_of or as_of)
    )


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    model_dir: str | None = None,
) -> DataFrame:
    """Report the importance of each of the six features, using the forest saved in ``model_dir`` if given."""
    forest, _ = _get_forest_and_test_set(spark, data_dir, as_of, split, model_dir)
    return create_local_df(
        spark, forest.importances().items(), "feature string, importance double"
    )


def predict_high_rating(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the low- and high-rating probabilities and the predicted class for each test ride.

    If ``model_dir`` is given, loads the saved forest instead of fitting one.
    """
    forest, test_df = _get_forest_and_test_set(spark, data_dir, as_of, split, model_dir)
    rides = test_df.select("ride_id", "high_rating", *RIDE_FEATURES.names).distinct()
    probability = col("probability")
    return forest.score(rides).select(
        "ride_id",
        "high_rating",
        probability[LOW].alias("p_low"),
        probability[HIGH].alias("p_high"),
        "prediction",
    )


def driver_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each driver's mean low-rating probability (``risk``) and actual low-rating count on the test set.

    If ``model_dir`` is given, loads the saved forest instead of fitting one.
    """
    forest, test_df = _get_forest_and_test_set(spark, data_dir, as_of, split, model_dir)
    rides = test_df.select("driver_id", "high_rating", *RIDE_FEATURES.names).dropna()
    return (
        forest.score(rides)
        .groupBy("driver_id")
        .agg(
            count("*").alias("n_test"),
            count_if(col("high_rating") == LOW).alias("n_low"),
            avg(col("probability")[LOW]).alias("risk"),
        )
    )


def forest_roc_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the forest's exact ROC curve on the test set, with low ratings as the positive class.

    If ``model_dir`` is given, loads the saved forest instead of fitting one. Publishes the test ``scores``, the
    returned ``curve`` and its AUC (``area``). If there are no scores, the curve contains only the origin.
    """
    forest, test_df = _get_forest_and_test_set(spark, data_dir, as_of, split, model_dir)
    scored = forest.score(
        test_df.select("ride_id", "high_rating", *RIDE_FEATURES.names)
    )
    with publishing(spark, output_dir) as results:
        scores = results.write(
            "scores", scored.select("ride_id", "high_rating", "probability")
        )
        pairs = score_label_pairs(scores, col("high_rating"), LOW)
        ranking = ScoreRanking(pairs)
        curve = ranking.curve()
        if pairs.isEmpty():
            curve = create_local_df(
                spark, [(None, 0, 0, None, None)], curve.schema.toNullable().toDDL()
            )
        return results.write_all(curve=curve, area=ranking.area())["curve"]


def score_rides(forest: Forest, records: DataFrame) -> DataFrame:
    """Deduplicate and score denormalised ride records, returning ``p_high``, ``prediction`` and ``status``.

    The status is ``missing`` if a ride lacks a feature and cannot be scored, and ``unseen`` if its vehicle
    colour or make did not appear in the training data.
    """
    rides = with_features(records, forest.as_of).select(
        "ride_id", *RIDE_FEATURES.names, has_features().alias("usable")
    )
    has_known_categories = reduce(
        and_,
        [
            col(feature).isin(list(values))
            for feature, values in forest.layout.categories.items()
        ],
    )
    scored = forest.score(rides.filter("usable").distinct()).select(
        "ride_id",
        when(has_known_categories, "ok").otherwise("unseen").alias("status"),
        col("probability")[HIGH].alias("p_high"),
        "prediction",
    )
    unscored = (
        rides.filter(~col("usable"))
        .select("ride_id", lit("missing").alias("status"))
        .distinct()
    )
    return scored.unionByName(unscored, allowMissingColumns=True)


def saved_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
    go_live: date = GO_LIVE_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all completed rides on or after ``go_live`` with a saved forest trained on earlier rides.

    If ``model_dir`` is given, loads that forest and computes ages at its as-of date. Otherwise fits one and
    publishes it as ``model``. Publishes the returned ``predictions``.
    """
    is_before_go_live = is_before("date_time", go_live)
    rides_to_score = read_table(spark, data_dir, "joined_all").filter(
        is_completed() & ~is_before_go_live
    )
    with publishing(spark, output_dir) as results:
        if model_dir is None:
            model_dir, examples = results.path("model"), read_examples(
                spark, data_dir, as_of
            ).filter(is_before_go_live)
            fit_high_rating_forest(examples, as_of).save(spark, model_dir)
        return results.write(
            "predictions", score_rides(Forest.load(spark, model_dir), rides_to_score)
        )
