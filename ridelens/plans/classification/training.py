"""Cross-validation, hyperparameter tuning and test evaluation of the high-rating random forest."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from ridelens.functions.rides import HIGH, LOW
from ridelens.models.examples import (
    RIDE_FEATURES,
    funnel_totals,
    labelled_examples,
    ride_funnel,
    excluded_rides,
)
from ridelens.models.forest import Forest
from ridelens.models.forest_training import (
    ForestTrainer,
    fold_means,
    forest_trainer,
    parameter_grid,
)
from ridelens.operators.metrics import confusion_counts, with_classification_metrics
from ridelens.operators.roc import (
    ScoreRanking,
    compute_score_boundaries,
    score_label_pairs,
)
from ridelens.operators.small_tables import create_local_df
from ridelens.operators.splits import DEFAULT_SPLITTER, HashSplitter
from ridelens.plans.features.preparation import build_label_crosstab, read_examples
from ridelens.runtime import cached, run_concurrently
from ridelens.settings import DEPTH_GRID, STUDY_DATE
from ridelens.sources.results import Results, publishing
from ridelens.sources.tables import read_table


def _create_cv_trainer(
    examples: DataFrame, split: HashSplitter, as_of: date | None
) -> AbstractContextManager[ForestTrainer]:
    folds = split.training_folds(examples)
    return forest_trainer(
        folds, RIDE_FEATURES, "high_rating", "fold", as_of=as_of or date.today()
    )


def _cross_validate(
    trainer: ForestTrainer, split: HashSplitter, results: Results
) -> DataFrame:
    fold_metrics = results.write(
        "validation", trainer.cross_validate([{}], split.n_folds).drop("candidate")
    )
    results.write("validation_mean", fold_metrics.agg(*fold_means(split.n_folds)))
    return fold_metrics


def _refit(trainer: ForestTrainer, results: Results) -> Forest:
    forest = trainer.fit()
    forest.save(results.spark, results.path("model"))
    return forest


def forest_kfold_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
) -> DataFrame:
    """Cross-validate the forest on the training set, reporting per-fold AUC for predicted classes and probabilities.

    Publishes the returned ``validation``, its ``validation_mean``, and the ``model`` refitted on the full training set.
    """
    examples = read_examples(spark, data_dir, as_of)
    with publishing(spark, output_dir) as results, _create_cv_trainer(
        examples, split, as_of
    ) as trainer:
        return run_concurrently(
            spark,
            [
                partial(_cross_validate, trainer, split, results),
                partial(_refit, trainer, results),
            ],
        )[0]


def forest_depth_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    depths: Sequence[int] = DEPTH_GRID,
    metric: str = "hard_auc",
) -> DataFrame:
    """Tune the forest's maximum depth with k-fold cross-validation and return the tuning curve.

    Selects the depth with the best mean ``metric`` (``hard_auc`` or ``score_auc``); ties go to the smallest depth.
    Publishes the best ``model``, refitted on the full training set.
    """
    candidates = parameter_grid({"maxDepth": sorted(depths)})
    examples = read_examples(spark, data_dir, as_of)
    with publishing(spark, output_dir) as results, _create_cv_trainer(
        examples, split, as_of
    ) as trainer:
        tuning = trainer.tune(candidates, split.n_folds, metric)
        tuning.winner.save(spark, results.path("model"))
    rows = [
        (
            point.params["maxDepth"],
            trainer.n_examples,
            point.hard_auc,
            point.score_auc,
            point is tuning.best,
        )
        for point in tuning.curve
    ]
    return create_local_df(
        spark,
        rows,
        "max_depth int, n_train bigint, hard_auc double, score_auc double, is_best boolean",
    )


def _summarize_test_metrics(
    predictions: DataFrame,
    ranking: ScoreRanking,
    distinct_ranking: ScoreRanking,
    n_train: int,
) -> DataFrame:
    is_high = col("high_rating") == HIGH
    counts = predictions.agg(
        count("*").alias("n_test"),
        count_if(is_high).alias("n_test_high"),
        *confusion_counts(is_high, col("prediction") == HIGH),
    )
    return with_classification_metrics(counts).select(
        lit(n_train).cast("bigint").alias("n_train"),
        "n_test",
        "n_test_high",
        ranking.area().select("auc").scalar().alias("auc"),
        *("tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1"),
        distinct_ranking.area().select("auc").scalar().alias("distinct_auc"),
    )


def high_rating_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
) -> DataFrame:
    """Cross-validate and fit the high-rating forest, and report its AUC and confusion matrix metrics on the test set.

    The confusion matrix treats high ratings as the positive class. The ROC curve uses low ratings because it is
    used to choose an alert threshold; the AUC is the same either way. ``distinct_auc`` counts each ride once.

    Publishes the ``model``, per-fold ``validation`` metrics and ``validation_mean``; the test ``predictions``
    and their ``roc_curve``; the rating-by-label crosstab (``labels``); and the excluded rides (``set_aside``),
    which are counted in ``funnel``.
    """
    records = read_table(spark, data_dir, "joined_all")
    examples = labelled_examples(records, as_of)

    def write_data_profile() -> None:
        with cached(ride_funnel(records, "star_rating")) as counts:
            results.write("labels", build_label_crosstab(counts))
            results.write_all(
                funnel=funnel_totals(counts), set_aside=excluded_rides(records)
            )

    def refit_and_evaluate() -> DataFrame:
        test_df = split.test_rows(examples).select(
            "ride_id", "high_rating", *RIDE_FEATURES.names
        )
        predictions = results.write(
            "predictions",
            _refit(trainer, results).score(test_df).drop(*RIDE_FEATURES.names),
        )
        pairs = score_label_pairs(predictions, col("high_rating"), LOW).select(
            "ride_id", "score", "is_positive"
        )
        boundaries = compute_score_boundaries(pairs)
        ranking = ScoreRanking(pairs, cuts=boundaries)
        distinct_ranking = ScoreRanking(pairs.distinct(), cuts=boundaries)
        summary = _summarize_test_metrics(
            predictions, ranking, distinct_ranking, trainer.n_examples
        )
        return results.write_all(summary=summary, roc_curve=ranking.curve())["summary"]

    with publishing(spark, output_dir) as results, _create_cv_trainer(
        examples, split, as_of
    ) as trainer:
        return run_concurrently(
            spark,
            [
                refit_and_evaluate,
                partial(_cross_validate, trainer, split, results),
                write_data_profile,
            ],
        )[0]
