"""Brute-force, single-machine reference implementations of the library's computations on row-level data."""

from collections import Counter

import numpy as np
import pandas as pd

from tests.support import connect_duckdb, split_hash_fraction

NUMERIC_FEATURES = ["reviewed", "age", "driver_median_income", "vehicle_year"]
CATEGORICAL_FEATURES = ["vehicle_color", "vehicle_make"]
REG_PARAMS = [0.0, 0.02, 0.04, 0.06, 0.08, 0.1]

_AGE_SQL = "2024 - year(driver_birth_date) - (strftime(driver_birth_date, '%m-%d') > '05-01')::INT"


def query_with_features(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query that returns denormalized ride rows and add the derived features."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"SELECT *, (review IS NOT NULL)::INT AS reviewed, {_AGE_SQL} AS age FROM ({query})"
        ).df()


def examples(data_dir: str) -> pd.DataFrame:
    """Return the labelled examples with their default training, holdout and fold assignments."""
    completed = query_with_features(data_dir, "FROM joined_all WHERE NOT cancelled")
    df = completed.dropna(
        subset=["star_rating", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    )
    tuning_hash = np.array(
        [split_hash_fraction(54321, ride_id) for ride_id in df.ride_id]
    )
    return df.assign(
        high_rating=(df.star_rating > 4).astype(int),
        training=[split_hash_fraction(12345, ride_id) < 0.8 for ride_id in df.ride_id],
        holdout=tuning_hash >= 0.75,
        fold=(3 * tuning_hash).astype(int),
    )


def get_one_hot_categories(df: pd.DataFrame) -> list[tuple[str, str]]:
    """Return the (feature, value) pairs to one-hot encode, dropping the least frequent colour and make."""
    categories = []
    for feature in CATEGORICAL_FEATURES:
        ranked = sorted(
            Counter(df[feature]).items(), key=lambda item: (-item[1], item[0].encode())
        )
        categories += [(feature, value) for value, _ in ranked[:-1]]
    return categories


class ReferenceLasso:
    """A lasso fitted by proximal gradient descent on row-level data, independent of the library's solver."""

    def __init__(
        self,
        df: pd.DataFrame,
        slots: list[tuple[str, str]],
        reg_param: float,
        label: str = "star_rating",
    ):
        self.slots, self.label = slots, label
        x, y = self._design(df), df[label].to_numpy(float)
        scale = np.where(x.std(axis=0) > 0, x.std(axis=0), np.inf)
        z = (x - x.mean(axis=0)) / scale
        y_centred = y - y.mean()
        weights = np.linalg.lstsq(z, y_centred, rcond=1e-8)[0]
        step_size = len(y) / np.linalg.norm(z, 2) ** 2
        while reg_param:
            updated = weights - step_size * z.T @ (z @ weights - y_centred) / len(y)
            previous = weights
            weights = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * reg_param, 0
            )
            if np.abs(weights - previous).max() < 1e-12:
                break
        self.coefficients = weights / scale
        self.intercept = float(y.mean() - x.mean(axis=0) @ self.coefficients)

    def terms(self) -> list[tuple[str, float]]:
        names = NUMERIC_FEATURES + [
            f"{feature}={value}" for feature, value in self.slots
        ]
        return [("intercept", self.intercept), *zip(names, self.coefficients.tolist())]

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return self.intercept + self._design(df) @ self.coefficients

    def predict_or_null(self, df: pd.DataFrame) -> list[float | None]:
        complete_mask = df[NUMERIC_FEATURES + CATEGORICAL_FEATURES].notna().all(axis=1)
        return [
            value if is_complete else None
            for value, is_complete in zip(self.predict(df).tolist(), complete_mask)
        ]

    def rmse(self, df: pd.DataFrame) -> float:
        return float(
            np.sqrt(np.mean((self.predict(df) - df[self.label].to_numpy(float)) ** 2))
        )

    def r2(self, df: pd.DataFrame) -> float:
        return float(1 - self.rmse(df) ** 2 / df[self.label].to_numpy(float).var())

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        numeric_columns = [
            df[feature].to_numpy(float, na_value=np.nan) for feature in NUMERIC_FEATURES
        ]
        return np.column_stack(
            numeric_columns + [df[feature] == value for feature, value in self.slots]
        )


def auc(scores, is_positive) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores, float)
    is_positive = np.asarray(is_positive, bool)
    positives = scores[is_positive, None]
    negatives = scores[None, ~is_positive]
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)
