"""Fit and evaluate multiple lasso models on subsets of one dataset.

Lasso minimises half the mean squared error plus ``reg_param`` times the L1 norm of the coefficients of the
standardised features. Tuning fits dozens of models on overlapping subsets of the same rows. With few features,
a single pass computes the moments of every subset, and all fits and metrics are derived from them. When there
are too many categories for that, MLlib fits each model on the individual rows.
"""

import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_, or_

import pandas as pd
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, lit, posexplode, struct

from ridelens.models.layout import FeatureLayout, Features
from ridelens.models.linear import RegressionMetrics, LinearModel
from ridelens.models.moments import Moments, moment_cells
from ridelens.operators.metrics import regression_figures
from ridelens.operators.small_tables import TooLargeError, collect_at_most
from ridelens.runtime import cached, materialize, run_concurrently

logger = logging.getLogger(__name__)

# Size limits for summary statistics processed in driver memory.
MAX_CELLS = 100_000
MAX_SUMMARISED_CATEGORIES = 500

# Selects subsets of the examples. Receives a subset key: a Row with the values of the ``parts`` columns.
RowPredicate = Callable[[Row], bool]


def every_part(_: Row) -> bool:
    """Select all examples."""
    return True


class LassoTrainer(ABC):
    """Base trainer for examples split into a few subsets, such as folds or months. ``sizes`` holds their row counts."""

    sizes: dict[Row, int]

    def count(self, predicate: RowPredicate = every_part) -> int:
        """Return the number of selected examples."""
        return sum(n for subset_key, n in self.sizes.items() if predicate(subset_key))

    def fit(
        self,
        layout: FeatureLayout,
        reg_param: float,
        predicate: RowPredicate = every_part,
    ) -> LinearModel:
        """Fit one lasso model on the selected examples."""
        return self.fit_path(layout, [reg_param], predicate)[0]

    def fit_path(
        self,
        layout: FeatureLayout,
        reg_params: Sequence[float],
        predicate: RowPredicate = every_part,
    ) -> list[LinearModel]:
        """Fit a regularisation path, one model per penalty, on the selected examples."""
        if min(reg_params) < 0:
            raise ValueError("A penalty cannot be negative.")
        if not self.count(predicate):
            return [LinearModel.unfitted(layout, reg_param) for reg_param in reg_params]
        return self._fit_path(layout, reg_params, predicate)

    def measure(
        self, models: Sequence[LinearModel], predicate: RowPredicate
    ) -> list[RegressionMetrics]:
        """Evaluate the models from one regularisation path on the selected examples."""
        n = self.count(predicate)
        if not n or models[0].intercept is None:
            return [RegressionMetrics(n, None, None) for _ in models]
        return self._measure(models, predicate)

    @abstractmethod
    def layout(self, predicate: RowPredicate = every_part) -> FeatureLayout:
        """Build a feature layout from the categories in the selected examples."""

    @abstractmethod
    def _fit_path(
        self,
        layout: FeatureLayout,
        reg_params: Sequence[float],
        predicate: RowPredicate,
    ) -> list[LinearModel]: ...

    @abstractmethod
    def _measure(
        self, models: Sequence[LinearModel], predicate: RowPredicate
    ) -> list[RegressionMetrics]: ...


class MomentTrainer(LassoTrainer):
    """Trains from moments computed in one pass. Raises ``TooLargeError`` if they exceed the size limits."""

    def __init__(
        self,
        examples_df: DataFrame,
        features: Features,
        label: str,
        parts: Sequence[str] = (),
    ) -> None:
        summary_df = moment_cells(examples_df, features, label, parts).withColumn(
            "part", struct(*parts)
        )
        rows = collect_at_most(
            summary_df, MAX_CELLS, "combinations of parts and categories"
        )
        # Sort so that the pooled sums do not depend on task completion order.
        rows.sort(key=repr)
        self._features = features
        self._cells = pd.DataFrame(rows, columns=summary_df.columns)
        if (
            sum(self._cells[feature].nunique() for feature in features.categorical)
            > MAX_SUMMARISED_CATEGORIES
        ):
            raise TooLargeError(
                f"There are more than {MAX_SUMMARISED_CATEGORIES} categories."
            )
        self.sizes = Counter()
        for row in rows:
            self.sizes[row.part] += row.n

    def layout(self, predicate: RowPredicate = every_part) -> FeatureLayout:
        cells = self._select(predicate)
        counts = {
            feature: cells.groupby(feature)["n"].sum().to_dict()
            for feature in self._features.categorical
        }
        return FeatureLayout.from_counts(self._features.numeric, counts)

    def _fit_path(
        self,
        layout: FeatureLayout,
        reg_params: Sequence[float],
        predicate: RowPredicate,
    ) -> list[LinearModel]:
        moments = Moments.of_cells(self._select(predicate), layout)
        return [moments.fit_lasso(reg_param) for reg_param in reg_params]

    def _measure(
        self, models: Sequence[LinearModel], predicate: RowPredicate
    ) -> list[RegressionMetrics]:
        moments = Moments.of_cells(self._select(predicate), models[0].layout)
        return [moments.measure(model) for model in models]

    def _select(self, predicate: RowPredicate) -> pd.DataFrame:
        selected_keys = set(filter(predicate, self.sizes))
        return self._cells.loc[
            [subset_key in selected_keys for subset_key in self._cells["part"]]
        ]


class RowTrainer(LassoTrainer):
    """Trains with MLlib's ``LinearRegression`` on sparse vectors. Each fit takes several passes over the examples."""

    def __init__(
        self,
        examples_df: DataFrame,
        features: Features,
        label: str,
        parts: Sequence[str] = (),
    ) -> None:
        self._features, self._label = features, label
        self._examples = materialize(
            examples_df.select(*parts, *features.names, label), "examples"
        )
        self.sizes = dict(
            self._examples.groupBy(*parts)
            .count()
            .select(struct(*parts), "count")
            .collect()
        )

    def layout(self, predicate: RowPredicate = every_part) -> FeatureLayout:
        return FeatureLayout.learn(self._select(predicate), self._features)

    def _fit_path(
        self,
        layout: FeatureLayout,
        reg_params: Sequence[float],
        predicate: RowPredicate,
    ) -> list[LinearModel]:
        lasso = LinearRegression(
            labelCol=self._label, elasticNetParam=1.0, tol=1e-12, maxIter=1000
        )
        grid = ParamGridBuilder().addGrid(lasso.regParam, list(reg_params)).build()
        with cached(
            layout.encode(self._select(predicate)).select("features", self._label)
        ) as train_df:
            models = run_concurrently(
                train_df.sparkSession,
                [partial(lasso.fit, train_df, params) for params in grid],
            )
        return [
            LinearModel(
                layout,
                reg_param,
                model.intercept,
                model.coefficients.toArray().tolist(),
            )
            for reg_param, model in zip(reg_params, models)
        ]

    def _measure(
        self, models: Sequence[LinearModel], predicate: RowPredicate
    ) -> list[RegressionMetrics]:
        predictions = posexplode(array(*[model.prediction() for model in models]))
        scored_df = self._select(predicate).select(
            self._label, predictions.alias("model", "prediction")
        )
        metrics_df = regression_figures(scored_df, self._label, "prediction", ["model"])
        return [
            RegressionMetrics(row.n_scored, row.rmse, row.r2)
            for row in sorted(metrics_df.collect())
        ]

    def _select(self, predicate: RowPredicate) -> DataFrame:
        def matches_key(key: Row) -> Column:
            return reduce(
                and_,
                [col(name).eqNullSafe(value) for name, value in key.asDict().items()],
                lit(True),
            )

        return self._examples.where(
            reduce(or_, map(matches_key, filter(predicate, self.sizes)), lit(False))
        )


def lasso_trainer(
    examples_df: DataFrame, features: Features, label: str, parts: Sequence[str] = ()
) -> LassoTrainer:
    """Create a ``MomentTrainer``, falling back to the slower ``RowTrainer`` if the summary is too large.

    Examples must have no nulls. The values of the ``parts`` columns define the subsets.
    """
    try:
        return MomentTrainer(examples_df, features, label, parts)
    except TooLargeError as error:
        logger.warning(
            "%s Each lasso will be fitted on the rows, which takes far longer.", error
        )
        return RowTrainer(examples_df, features, label, parts)
