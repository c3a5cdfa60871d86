"""Means and covariances of the features and label, computed in a single aggregation.

These are sufficient statistics for both fitting and evaluating a linear model. Spark groups the examples
into *cells* by subset and combination of categories. One-hot indicators are constant within a cell, so only
the few numeric columns need to be aggregated. The moments of any union of cells can then be computed without
rescanning the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop

from ridelens.models.layout import FeatureLayout, Features
from ridelens.models.linear import RegressionMetrics, LinearModel

# A standard deviation this small relative to the mean is treated as rounding error in a constant column.
_ROUNDING_TOLERANCE = 1e-13

# Relative singular value cutoff below which the standardised features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-11

_CELL_BATCH_SIZE = 1000
_TOLERANCE = 1e-12
_MAX_SWEEPS = 100_000


def _column_pairs(n_columns: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_columns), 2))


def moment_cells(
    examples_df: DataFrame, features: Features, label: str, subset_cols: Sequence[str]
) -> DataFrame:
    """Compute each cell's row count and the means and covariances of its label and numeric features."""
    columns = [label, *features.numeric]
    return examples_df.groupBy(*subset_cols, *features.categorical).agg(
        count("*").alias("n"),
        *[avg(column).alias(f"mean_{i}") for i, column in enumerate(columns)],
        *[
            covar_pop(columns[i], columns[j]).alias(f"cov_{i}_{j}")
            for i, j in _column_pairs(len(columns))
        ],
    )


def _cell_means(cells: pd.DataFrame, layout: FeatureLayout) -> np.ndarray:
    """Return a matrix of label and slot means, with one row per cell."""
    means = [cells[f"mean_{i}"] for i in range(1 + len(layout.numeric))]
    indicators = [
        cells[slot.feature] == slot.category
        for slot in layout.slots[len(layout.numeric) :]
    ]
    return np.column_stack(means + indicators)


@dataclass(frozen=True)
class Moments:
    """The population moments of ``n`` rows. The label is at index 0, followed by the layout's slots."""

    layout: FeatureLayout
    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of_cells(cls, cells: pd.DataFrame, layout: FeatureLayout) -> "Moments":
        """Pool one or more cells, adding the between-cell covariance to the weighted mean within-cell covariance."""
        n = int(cells["n"].sum())
        weights = cells["n"].to_numpy() / n
        batches = [
            slice(start, start + _CELL_BATCH_SIZE)
            for start in range(0, len(cells), _CELL_BATCH_SIZE)
        ]
        mean = sum(
            weights[batch] @ _cell_means(cells[batch], layout) for batch in batches
        )
        covariance = np.zeros((len(mean), len(mean)))
        for batch in batches:
            deviations = _cell_means(cells[batch], layout) - mean
            covariance += deviations.T @ (deviations * weights[batch, None])
        for i, j in _column_pairs(1 + len(layout.numeric)):
            covariance[i, j] = covariance[j, i] = (
                covariance[i, j] + weights @ cells[f"cov_{i}_{j}"].to_numpy()
            )
        has_variance = np.diag(covariance) > (_ROUNDING_TOLERANCE * mean) ** 2
        return cls(layout, n, mean, covariance * np.outer(has_variance, has_variance))

    def fit_lasso(self, reg_param: float) -> LinearModel:
        """Fit a lasso model from the moments. Constant features get a coefficient of 0."""
        std = np.sqrt(np.diag(self.covariance))
        varying = 1 + np.flatnonzero(std[1:])
        corr = self.covariance[np.ix_(varying, varying)] / np.outer(
            std[varying], std[varying]
        )
        coefficients = np.zeros_like(self.mean)
        coefficients[varying] = (
            _solve_lasso(corr, self.covariance[0, varying] / std[varying], reg_param)
            / std[varying]
        )
        intercept = float(self.mean[0] - coefficients @ self.mean)
        return LinearModel(self.layout, reg_param, intercept, coefficients[1:].tolist())

    def measure(self, model: LinearModel) -> RegressionMetrics:
        """Compute RMSE and R-squared from the moments, equivalent to scoring every row."""
        residual_weights = np.array([-1.0, *model.coefficients])
        bias = model.intercept + residual_weights @ self.mean
        mse = max(
            float(residual_weights @ self.covariance @ residual_weights + bias**2), 0.0
        )
        variance = float(self.covariance[0, 0])
        return RegressionMetrics(
            self.n, math.sqrt(mse), 1 - mse / variance if variance else None
        )


def _solve_lasso(corr: np.ndarray, target: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise ``w'Cw / 2 - target'w + penalty * |w|`` by coordinate descent, or least squares if the penalty is 0."""
    if penalty == 0:
        return np.linalg.lstsq(corr, target, rcond=_COLLINEARITY_TOLERANCE)[0]
    weights = np.zeros_like(target)
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for i, row in enumerate(corr):
            unpenalised_weight = target[i] - row @ weights + weights[i]
            weights[i] = unpenalised_weight - min(
                max(unpenalised_weight, -penalty), penalty
            )
        if np.linalg.norm(weights - prev_weights) <= _TOLERANCE * np.linalg.norm(
            target
        ):
            return weights
    raise ArithmeticError(f"The lasso did not converge with the penalty {penalty}.")
