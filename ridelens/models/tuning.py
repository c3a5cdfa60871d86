"""Tune the lasso regularization parameter on the training set with holdout or k-fold cross-validation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, Row

from ridelens.models.lasso import RowPredicate, lasso_trainer
from ridelens.models.layout import Features
from ridelens.models.linear import RegressionMetrics, LinearModel
from ridelens.operators.splits import DEFAULT_SPLITTER, HashSplitter
from ridelens.settings import REG_PARAM_GRID, DEFAULT_REG_PARAM


def is_training(part: Row) -> bool:
    """Return whether ``part`` belongs to the training set."""
    return part.split_name == "train"


def is_test(part: Row) -> bool:
    """Return whether ``part`` belongs to the test set."""
    return part.split_name == "test"


def is_holdout(part: Row) -> bool:
    """Return whether ``part`` belongs to the training subset held out for validation."""
    return part.holdout_role == "validation"


def in_fold(fold: int) -> RowPredicate:
    """Return a predicate that selects one fold of the training set."""
    return lambda part: part.fold == fold


@dataclass(frozen=True)
class TuningResult:
    """Validation RMSE per regularization parameter, and the best model refitted on the full training set."""

    curve: dict[float, float | None]
    winner: LinearModel
    training_fit: RegressionMetrics


class LassoStudy:
    """Fit and evaluate lasso models on a train/test split.

    Category indices are built from the full dataset, so every model has the same feature layout. Test labels
    are used only by ``test_fit``.
    """

    _PARTS: tuple[str, ...] = ("split_name",)

    def __init__(
        self,
        df: DataFrame,
        features: Features,
        label: str,
        splitter: HashSplitter = DEFAULT_SPLITTER,
    ) -> None:
        self.split = splitter
        self.trainer = lasso_trainer(splitter.assign(df), features, label, self._PARTS)
        self.layout = self.trainer.layout()

    def fit(self, reg_param: float = DEFAULT_REG_PARAM) -> LinearModel:
        """Fit a lasso model on the full training set."""
        return self.trainer.fit(self.layout, reg_param, is_training)

    def penalty_path(
        self, grid: Sequence[float] = REG_PARAM_GRID
    ) -> list[tuple[LinearModel, RegressionMetrics]]:
        """Fit one model per ``grid`` value on the full training set and return each with its training metrics."""
        models = self.trainer.fit_path(self.layout, grid, is_training)
        return list(zip(models, self.trainer.measure(models, is_training)))

    def test_fit(self, model: LinearModel) -> RegressionMetrics:
        """Evaluate a model on the test set."""
        return self.trainer.measure([model], is_test)[0]


class LassoTuner(LassoStudy):
    """A ``LassoStudy`` that also splits the training set for holdout and k-fold cross-validation."""

    _PARTS = ("split_name", "holdout_role", "fold")

    def tune_by_holdout(self, grid: Sequence[float] = REG_PARAM_GRID) -> TuningResult:
        """Select the regularization parameter with the lowest holdout RMSE."""
        return self._tune(grid, [is_holdout])

    def tune_by_folds(self, grid: Sequence[float] = REG_PARAM_GRID) -> TuningResult:
        """Select the regularization parameter with the lowest unweighted mean RMSE across folds."""
        return self._tune(grid, [in_fold(fold) for fold in range(self.split.n_folds)])

    def _tune(
        self, grid: Sequence[float], validation_filters: Sequence[RowPredicate]
    ) -> TuningResult:
        rmses_by_param = zip(
            *[
                self._held_out_rmse(grid, is_validation)
                for is_validation in validation_filters
            ]
        )
        mean_rmse = {
            param: None if None in rmses else fmean(rmses)
            for param, rmses in zip(grid, rmses_by_param)
        }
        best_param = min(
            grid,
            key=lambda param: (
                math.inf if mean_rmse[param] is None else mean_rmse[param],
                param,
            ),
        )
        return TuningResult(mean_rmse, *self.penalty_path([best_param])[0])

    def _held_out_rmse(
        self, grid: Sequence[float], is_validation: RowPredicate
    ) -> list[float | None]:
        models = self.trainer.fit_path(
            self.layout,
            grid,
            lambda part: is_training(part) and not is_validation(part),
        )
        return [metrics.rmse for metrics in self.trainer.measure(models, is_validation)]
