"""Train, cross-validate and tune MLlib random forests on pre-aggregated examples.

Tree splits depend only on a numeric feature's bin, so examples are binned first and counted per *cell*: a
combination of bins, categories, fold and label. The number of cells is bounded by feature cardinality rather
than data volume. The input is scanned twice regardless of how many forests are trained, and a fold is
validated by scoring each of its cells once.

Bootstrap sampling always draws individual examples. A small training set is expanded back to one row per
example for MLlib. A large one stays aggregated (``counted_forest``) and is trained with the same split rules
and sampling probabilities.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce
from itertools import product
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from ridelens.functions.rides import HIGH
from ridelens.models.binning import Bins, bin_columns, learn_bins, with_bins
from ridelens.models.counted_forest import grow_trees
from ridelens.models.forest import Forest, encode_binned
from ridelens.models.layout import FeatureLayout, Features
from ridelens.models.trees import write_trees
from ridelens.operators.joins import repeat_rows, split_counts
from ridelens.operators.metrics import confusion_counts, with_classification_metrics
from ridelens.operators.roc import ScoreRanking, score_label_pairs
from ridelens.operators.small_tables import create_local_df
from ridelens.runtime import (
    cached,
    checkpoint_table,
    make_unique_path,
    materialize,
    run_concurrently,
)
from ridelens.settings import DEFAULT_FOREST_PARAMS

# Parameters of MLlib's ``RandomForestClassifier``, by name.
Params = Mapping[str, Any]

# With 100 trees, MLlib caches nearly 2 kB per example and rescans the cache for every tree level.
MAX_UNAGGREGATED_EXAMPLES = 200_000

# Before expansion, cells are distributed across partitions in chunks of at most this many examples.
_EXAMPLES_PER_CHUNK = 1000

_METRICS = ("hard_auc", "score_auc")

# Declare both classes so the model outputs two probabilities even if the data contains only one class.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class _ForestModel(RandomForestClassificationModel):
    """Creates Python tree wrappers lazily. PySpark creates them eagerly, which takes thousands of JVM calls."""

    @property
    def trees(self) -> list:
        return super().trees


class _ForestEstimator(RandomForestClassifier):
    """A ``RandomForestClassifier`` that returns a ``_ForestModel``."""

    def _create_model(self, java_model: JavaObject) -> _ForestModel:
        return _ForestModel(java_model)


def parameter_grid(grid: Mapping[str, Sequence[Any]]) -> list[Params]:
    """Return every combination of the parameter values. Raise ``ValueError`` for unknown parameter names.

    MLlib's tuners silently ignore parameters of other estimators and would train the same forest each time.
    """
    unknown_params = sorted(
        set(grid) - {param.name for param in RandomForestClassifier().params}
    )
    if unknown_params:
        raise ValueError(
            f"A random forest has no parameter {', '.join(unknown_params)}."
        )
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def fold_means(n_folds: int) -> list[Column]:
    """Build aggregates that average each AUC metric across folds; null if any fold has no value."""
    return [
        when(count(metric) == n_folds, avg(metric)).alias(metric) for metric in _METRICS
    ]


class CurvePoint(NamedTuple):
    """A candidate's AUC metrics, averaged across folds; None if any fold is missing a class."""

    params: Params
    hard_auc: float | None
    score_auc: float | None


class ForestTuning(NamedTuple):
    """Tuning results: metrics for all candidates, the best one, and its forest refitted on the full training set."""

    curve: list[CurvePoint]
    best: CurvePoint
    winner: Forest


class ForestTrainer:
    """Trains and validates forests on one pre-aggregated training set. Create it with ``forest_trainer``."""

    def __init__(
        self,
        cells: DataFrame,
        features: Features,
        bins: Bins,
        as_of: date | None,
        max_unfolded: int,
    ) -> None:
        self._cells = cells
        self._bins = bins
        self._as_of = as_of
        self._max_unfolded = max_unfolded
        self._layout = FeatureLayout.learn(cells, features, "n")
        self._fold_sizes = dict(cells.groupBy("fold").sum("n").collect())
        self.n_examples = sum(self._fold_sizes.values())

    def fit(self, params: Params | None = None) -> Forest:
        """Fit a forest on the full training set. ``params`` override ``DEFAULT_FOREST_PARAMS``."""
        return self._grow([params or {}])[0]

    def cross_validate(self, candidates: Sequence[Params], n_folds: int) -> DataFrame:
        """Run k-fold cross-validation for each candidate parameter set.

        Return one row per ``candidate`` index and ``fold``, with ``n_validation``, ``n_high``, ``hard_auc``
        (ROC AUC of the predicted classes) and ``score_auc`` (ROC AUC of the probabilities).
        """
        spark = self._cells.sparkSession
        trial_keys = ["candidate", "fold"]
        fold_dfs = run_concurrently(
            spark,
            [partial(self._score_fold, candidates, fold) for fold in range(n_folds)],
        )
        scored_df = reduce(DataFrame.unionByName, fold_dfs)
        counts_df = scored_df.groupBy(*trial_keys).agg(
            F.sum("n").alias("n_validation"),
            F.sum(col("n") * col("label")).alias("n_high"),
            *confusion_counts(col("label") == HIGH, col("prediction") == HIGH, "n"),
        )
        auc_df = ScoreRanking(
            score_label_pairs(scored_df, col("label"), HIGH), trial_keys, "n"
        ).area()
        return (
            create_local_df(
                spark,
                product(range(len(candidates)), range(n_folds)),
                "candidate int, fold int",
            )
            .join(with_classification_metrics(counts_df), trial_keys, "left")
            .join(auc_df, trial_keys, "left")
            .select(
                *trial_keys,
                "n_validation",
                "n_high",
                "hard_auc",
                col("auc").alias("score_auc"),
            )
            .fillna(0, ["n_validation", "n_high"])
        )

    def tune(
        self, candidates: Sequence[Params], n_folds: int, metric: str = "hard_auc"
    ) -> ForestTuning:
        """Select and refit the candidate with the highest mean ``metric`` across folds. Ties go to the first."""
        if metric not in _METRICS:
            raise ValueError(f"The metric must be one of {', '.join(_METRICS)}.")
        rows = sorted(
            self.cross_validate(candidates, n_folds)
            .groupBy("candidate")
            .agg(*fold_means(n_folds))
            .collect()
        )
        curve = [
            CurvePoint(params, row.hard_auc, row.score_auc)
            for params, row in zip(candidates, rows)
        ]
        best = max(curve, key=lambda point: getattr(point, metric) or 0.0)
        return ForestTuning(curve, best, self.fit(best.params))

    def _score_fold(self, candidates: Sequence[Params], fold: int) -> DataFrame:
        # Sorting speeds up scoring because similar cells follow the same decision paths.
        validation_df = self._cells.filter(col("fold") == fold).sortWithinPartitions(
            self._cells.columns
        )
        scored_dfs = [
            forest.score_binned(validation_df).withColumn(
                "candidate", lit(candidate_index)
            )
            for candidate_index, forest in enumerate(
                self._grow(candidates, without_fold=fold)
            )
        ]
        group_cols = ["candidate", "fold", "label", "probability", "prediction"]
        counts_df = (
            reduce(DataFrame.unionByName, scored_dfs)
            .groupBy(*group_cols)
            .agg(F.sum("n").alias("n"))
        )
        return materialize(counts_df, "validation")

    def _grow(
        self, candidates: Sequence[Params], without_fold: int | None = None
    ) -> list[Forest]:
        n_examples = self.n_examples - self._fold_sizes.get(without_fold, 0)
        if not n_examples:
            return [
                Forest(self._layout, self._bins, None, self._as_of) for _ in candidates
            ]
        estimators = [
            _ForestEstimator(
                **{**DEFAULT_FOREST_PARAMS, "cacheNodeIds": True, **params}
            )
            for params in candidates
        ]
        cells = self._cells.filter(~col("fold").eqNullSafe(without_fold))
        # If maxBins is below the cells' bin count, MLlib has to re-bin the examples.
        n_bins = max(map(len, self._bins.values()), default=0) + 1
        if self.n_examples > self._max_unfolded and all(
            estimator.getMaxBins() >= n_bins for estimator in estimators
        ):
            models = self._grow_on_cells(cells, n_examples, estimators)
        else:
            train_df = self._unfolded(cells, n_examples)
            models = run_concurrently(
                cells.sparkSession,
                [partial(estimator.fit, train_df) for estimator in estimators],
            )
        # Copying drops the training summary, which would otherwise serialise the session into every scoring task.
        return [
            Forest(self._layout, self._bins, model.copy(), self._as_of)
            for model in models
        ]

    def _grow_on_cells(
        self, cells: DataFrame, n_examples: int, estimators: Sequence[_ForestEstimator]
    ) -> list[RandomForestClassificationModel]:
        """Train on aggregated cells. For forests that differ only in depth, train the deepest once and prune it."""
        spark = cells.sparkSession
        tree_cache = {}
        models = {}
        for estimator in sorted(
            estimators, key=_ForestEstimator.getMaxDepth, reverse=True
        ):
            params = {
                param.name: value
                for param, value in estimator.extractParamMap().items()
            }
            cache_key = repr(sorted((params | {"maxDepth": None}).items()))
            path = make_unique_path(spark, "trees")
            if cache_key not in tree_cache:
                min_size = math.ceil(params["minWeightFractionPerNode"] * n_examples)
                adjusted = estimator.copy(
                    {
                        estimator.minInstancesPerNode: max(
                            params["minInstancesPerNode"], min_size
                        )
                    }
                )
                tree_cache[cache_key] = grow_trees(cells, self._layout, adjusted)
            write_trees(
                spark, path, tree_cache[cache_key], len(self._layout.slots), estimator
            )
            models[estimator] = RandomForestClassificationModel.load(path)
        return [models[estimator] for estimator in estimators]

    def _unfolded(self, cells: DataFrame, n_examples: int) -> DataFrame:
        """Expand the cells into one labelled feature vector per example for MLlib."""
        # Each partition adds its own histograms to every pass, so limit parallelism for small training sets.
        parallelism = min(
            math.sqrt(n_examples / 1000),
            cells.sparkSession.sparkContext.defaultParallelism,
        )
        n_partitions = math.ceil(
            max(parallelism, n_examples / MAX_UNAGGREGATED_EXAMPLES)
        )
        key_cols = [column for column in cells.columns if column not in ("fold", "n")]
        chunks_df = split_counts(
            cells.groupBy(*key_cols).agg(F.sum("n").alias("n")),
            "n",
            _EXAMPLES_PER_CHUNK,
            "lot",
        )
        # Bootstrap sampling is positional. Fix the row order so it is stable across retries and input partitionings.
        sorted_df = chunks_df.repartition(
            n_partitions, *key_cols, "lot"
        ).sortWithinPartitions(*key_cols, "lot")
        label = (
            col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        vectors_df = checkpoint_table(
            encode_binned(sorted_df, self._layout).select("features", label, "n")
        )
        return repeat_rows(vectors_df, "n", may_be_huge=False)


@contextmanager
def forest_trainer(
    training: DataFrame,
    features: Features,
    label: str,
    fold: str | None = None,
    n_bins: int = DEFAULT_FOREST_PARAMS["maxBins"],
    as_of: date | None = None,
    max_unfolded: int = MAX_UNAGGREGATED_EXAMPLES,
) -> Iterator[ForestTrainer]:
    """Aggregate the training set into cells and yield a trainer, caching the cells for the ``with`` block.

    Examples must have no nulls and a label of 0 or 1. ``fold`` names the cross-validation fold column. Bins and
    category codes do not depend on the label, so they are fitted once on all folds. Each forest stores ``as_of``,
    the features' reference date. Above ``max_unfolded`` examples, trees are trained directly on the cells.
    """
    bins = learn_bins(training, features.numeric, n_bins)
    fold_col = lit(0) if fold is None else col(fold)
    group_cols = [
        *bin_columns(bins),
        *features.categorical,
        fold_col.alias("fold"),
        col(label).alias("label"),
    ]
    with cached(
        with_bins(training, bins).groupBy(*group_cols).agg(count("*").alias("n"))
    ) as cells:
        yield ForestTrainer(cells, features, bins, as_of, max_unfolded)
