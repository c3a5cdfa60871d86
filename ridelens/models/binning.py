"""Quantile binning of numeric features for tree models."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend

from ridelens.operators.sketches import approx_bin_edges, coalesce_for_sketching

# Maps each feature to the ascending lower bounds of its bins, excluding the first bin.
Bins = Mapping[str, Sequence[float]]

_QUANTILES_PER_BIN = 32


def _bin_starts(quantiles: Sequence[float], n_bins: int) -> list[float]:
    """Start with one bin per distinct quantile and merge the smallest adjacent pair until at most ``n_bins`` remain.

    Unlike splitting at evenly spaced quantiles, this does not waste bins on a very frequent value.
    """
    starts, weights = (
        list(column) for column in zip(*sorted(Counter(map(float, quantiles)).items()))
    )
    while len(starts) > n_bins:
        right = min(range(1, len(starts)), key=lambda i: weights[i - 1] + weights[i])
        weights[right - 1] += weights[right]
        del starts[right], weights[right]
    # A feature that looks constant may still have rare larger values, such as a flag that is almost never set.
    return starts[1:] or [math.nextafter(starts[0], math.inf)]


def learn_bins(examples: DataFrame, columns: Sequence[str], n_bins: int) -> Bins:
    """Compute up to ``n_bins`` bins of similar frequency per column. Low-cardinality columns get one bin per value."""
    # Prepending the minimum makes each quantile the lower bound of an equal-frequency interval.
    n_buckets = n_bins * _QUANTILES_PER_BIN
    sketches = [
        array_prepend(approx_bin_edges(column, n_buckets), F.min(column)).alias(column)
        for column in columns
    ]
    quantiles = coalesce_for_sketching(examples).agg(*sketches).first()
    return {column: _bin_starts(quantiles[column] or [0], n_bins) for column in columns}


def bin_columns(features: Iterable[str]) -> list[str]:
    """Return the names of the bin index columns added by ``with_bins``."""
    return [f"{feature}_bin" for feature in features]


def with_bins(df: DataFrame, bins: Bins) -> DataFrame:
    """Add a bin index column for each numeric feature."""
    splits = [[-math.inf, *starts, math.inf] for starts in bins.values()]
    return Bucketizer(
        splitsArray=splits, inputCols=list(bins), outputCols=bin_columns(bins)
    ).transform(df)
