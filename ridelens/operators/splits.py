"""Deterministic train/test, holdout and k-fold splits."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnull,
    lit,
    md5,
    pmod,
    struct,
    when,
    xxhash64,
)

from ridelens.operators.joins import repeat_rows
from ridelens.runtime import ScratchSpace
from ridelens.settings import (
    FIT_FRACTION,
    N_FOLDS,
    SPLIT_SEED,
    TRAIN_FRACTION,
    TUNING_SEED,
)


def _is_hash_below(hex_hash: Column, fraction: float | Fraction) -> Column:
    """Check whether an eight-digit hex hash, divided by 2^32, is below ``fraction``.

    Equal-length hex strings sort in numeric order, so comparing strings avoids a per-row conversion.
    """
    return hex_hash <= f"{math.ceil(fraction * 2**32) - 1:08x}"


@dataclass(frozen=True)
class HashSplitter:
    """Splits rows by seeded MD5 hashes of their key.

    Assignment depends only on the key, not on partitioning, retries or other rows. Duplicates of a ride
    therefore never leak across splits, and existing assignments stay stable as more data arrives.
    """

    key: str = "ride_id"
    train_share: float = TRAIN_FRACTION
    split_seed: int = SPLIT_SEED
    fit_share: float = FIT_FRACTION
    n_folds: int = N_FOLDS
    tuning_seed: int = TUNING_SEED

    def __post_init__(self) -> None:
        if not (0 < self.train_share <= 1 and 0 < self.fit_share <= 1):
            raise ValueError("Shares must be above 0 and at most 1.")
        if self.n_folds < 2:
            raise ValueError("Validation needs at least two folds.")

    def training_rows(self, df: DataFrame) -> DataFrame:
        """Return the training set."""
        return df.filter(self._is_training())

    def test_rows(self, df: DataFrame) -> DataFrame:
        """Return the test set, held out for final evaluation."""
        return df.filter(~self._is_training())

    def training_folds(self, df: DataFrame) -> DataFrame:
        """Return the training set with a ``fold`` column."""
        hashed = self.training_rows(df).withColumn(
            "_draw", self._draw(self.tuning_seed)
        )
        return hashed.withColumn("fold", self._fold(col("_draw"))).drop("_draw")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``split_name`` and, for training rows, ``holdout_role`` and ``fold``."""
        with_split = df.withColumn(
            "split_name", when(self._is_training(), "train").otherwise("test")
        )
        hashed = with_split.withColumn(
            "_draw", when(col("split_name") == "train", self._draw(self.tuning_seed))
        )
        in_fit = _is_hash_below(col("_draw"), self.fit_share)
        role = when(in_fit, "fit").when(~in_fit, "validation")
        return hashed.withColumns(
            {"holdout_role": role, "fold": self._fold(col("_draw"))}
        ).drop("_draw")

    def _fold(self, hex_hash: Column) -> Column:
        return sum(
            (~_is_hash_below(hex_hash, Fraction(fold, self.n_folds))).cast("int")
            for fold in range(1, self.n_folds)
        )

    def _draw(self, seed: int) -> Column:
        return md5(concat(lit(f"{seed}:"), col(self.key).cast("string"))).substr(1, 8)

    def _is_training(self) -> Column:
        return _is_hash_below(self._draw(self.split_seed), self.train_share)


DEFAULT_SPLITTER = HashSplitter()


def split_without_key(
    df: DataFrame, weights: Sequence[float], seed: int, scratch: ScratchSpace
) -> list[DataFrame]:
    """Split a DataFrame by assigning each row independently, with probabilities proportional to ``weights``.

    Duplicate rows are counted and indexed, and each row is assigned by a hash of its values and index. Unlike
    ``randomSplit``, the result is unaffected by input partitioning, row order or retries.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("Shares cannot be negative, and one must be positive.")
    row_counts = scratch.write(
        df.select(struct("*").alias("row")).groupBy("row").agg(count("*").alias("n"))
    )
    fields = [col("row")[name] for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    row_hash = pmod(xxhash64(lit(seed), *fields, *map(isnull, fields), "copy"), 2**32)
    hashed = repeat_rows(row_counts, "n", "copy").withColumn("draw", row_hash)
    bounds = [
        round(2**32 * cum_weight / sum(weights))
        for cum_weight in accumulate(weights, initial=0)
    ]
    return [
        hashed.filter(col("draw").between(low, high - 1)).select("row.*")
        for low, high in pairwise(bounds)
    ]
