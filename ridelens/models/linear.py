"""A fitted linear model that scores rows with a native Spark column expression."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from ridelens.models.layout import FeatureLayout, Slot
from ridelens.sources import files


class RegressionMetrics(NamedTuple):
    """Evaluation metrics over ``n`` rows. Undefined metrics are None."""

    n: int
    rmse: float | None
    r2: float | None


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per vector slot, on the original feature scale.

    If the training set was empty, the model has no intercept and predicts null.
    """

    layout: FeatureLayout
    reg_param: float
    intercept: float | None
    coefficients: Sequence[float]

    @classmethod
    def unfitted(cls, layout: FeatureLayout, reg_param: float) -> "LinearModel":
        """Create a placeholder model for an empty training set."""
        return cls(layout, reg_param, None, [0.0] * len(layout.slots))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model."""
        model_data = files.read_json(spark, f"{path}/model.json")
        return cls(layout=FeatureLayout(**model_data.pop("layout")), **model_data)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its category codes to a new directory."""
        files.write_json(spark, f"{path}/model.json", asdict(self))

    @property
    def n_nonzero(self) -> int:
        """The number of non-zero coefficients."""
        return sum(coefficient != 0 for coefficient in self.coefficients)

    def terms(self) -> list[tuple[str, float | None]]:
        """Return ``(name, value)`` pairs for the intercept and each coefficient."""
        slot_names = [slot.name for slot in self.layout.slots]
        return [("intercept", self.intercept), *zip(slot_names, self.coefficients)]

    def prediction(self) -> Column:
        """Build the unclipped prediction expression. Null features yield null; unseen categories contribute 0."""
        weights = dict(zip(self.layout.slots, self.coefficients))
        prediction_expr = lit(self.intercept).cast("double")
        for feature in self.layout.numeric:
            prediction_expr += weights[Slot(feature)] * col(feature)
        for feature in self.layout.categories:
            effects = {
                slot.category: weight
                for slot, weight in weights.items()
                if slot.feature == feature and weight
            }
            effect_map = map_from_arrays(
                lit(list(effects)), lit(list(effects.values()))
            )
            effect = try_element_at(
                effect_map.cast("map<string, double>"), col(feature)
            )
            prediction_expr += when(
                col(feature).isNotNull(), coalesce(effect, lit(0.0))
            )
        return prediction_expr
