"""Approximate aggregations using mergeable sketches, computed in one pass with fixed memory per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    try_divide,
    when,
)

from ridelens.runtime import get_shuffle_partitions

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

# HyperLogLog sketches use 2^15 registers, for a standard error of 0.6%.
_REGISTER_BITS = 15

_QUANTILES_PER_CLASS = 1000

# This many sketches are cheap to merge, so allow them even if the cluster's executors are not yet allocated.
_MAX_SKETCH_PARTITIONS = 4096


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    Each task builds its own sketches and a single task merges them, so the partition count should scale with
    cluster size rather than data size.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(
            2 * spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(spark),
            _MAX_SKETCH_PARTITIONS,
        )
    )


def distinct_sketch(column: str) -> Column:
    """Return an aggregate that builds a HyperLogLog sketch of a column's non-null values."""
    return hll_sketch_agg(column, _REGISTER_BITS)


def distinct_estimate(sketch_col: str) -> Column:
    """Return an aggregate that merges sketches into a distinct count estimate, independent of row order."""
    merged = hll_union_agg(sketch_col)
    # A sketch's estimate depends on its update order. A union with itself discards that order-dependent state.
    return hll_sketch_estimate(hll_union(merged, merged))


def _quantiles(column: Column | str, probabilities: Sequence[float]) -> Column:
    # Build one SQL expression, because ``lit`` would make a JVM call for each of a thousand probabilities.
    probability_array = expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")
    return percentile_approx(column, probability_array, _QUANTILE_ACCURACY)


def approx_bin_edges(column: Column | str, n_bins: int) -> Column:
    """Return an aggregate for the ``n_bins - 1`` ascending edges that split a column into equal-frequency bins."""
    return _quantiles(column, [i / n_bins for i in range(1, n_bins)])


def find_frequent_items(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support``, without counting every distinct value.

    All such values are returned, and none with a frequency below ``min_support / 2``. The error in ``estimate``
    is less than ``min_support * n_items / 4``, where ``n_items`` is the exact non-null count.
    """
    # The sketch error is at most 3.5 * n_items / size, and its size is at least 4/3 of the number of tracked items.
    n_tracked = round(12 / min_support)
    top_items = call_function(
        "approx_top_k", col(column), lit(n_tracked), lit(n_tracked)
    )
    summary = coalesce_for_sketching(df).agg(
        top_items.alias("leaders"), count(column).alias("n_items")
    )
    estimates = summary.select(
        inline("leaders").alias(column, "estimate"), "n_items"
    ).dropna()
    return estimates.filter(col("estimate") >= 0.75 * min_support * col("n_items"))


def estimate_roc_auc(grouped_pairs: GroupedData) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and an ``auc`` within 0.002 of the exact value for each group.

    The input needs ``score`` and ``is_positive`` columns and may use any grouping, including grouping sets.
    Each class's scores are approximated by 1,000 evenly spaced quantiles. The CDF error is at most 0.0006 per
    class, even with clustered or tied scores, and the AUC error is at most the sum of the two.
    """
    midpoints = [(i + 0.5) / _QUANTILES_PER_CLASS for i in range(_QUANTILES_PER_CLASS)]
    is_positive = col("is_positive")
    summaries = grouped_pairs.agg(
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
        _quantiles(when(is_positive, col("score")), midpoints).alias("positive_scores"),
        _quantiles(when(~is_positive, col("score")), midpoints).alias(
            "negative_scores"
        ),
    )
    group_cols = summaries.columns[:-2]
    exploded_scores = posexplode_outer(
        concat("positive_scores", "negative_scores")
    ).alias("place", "score")
    is_positive_quantile = col("place") < _QUANTILES_PER_CLASS
    score_counts = (
        summaries.select(*group_cols, exploded_scores)
        .groupBy(*group_cols, "score")
        .agg(
            count_if(is_positive_quantile).alias("positives"),
            count_if(~is_positive_quantile).alias("negatives"),
        )
    )
    cumulative_positives = F.sum("positives").over(
        Window.partitionBy(*group_cols).orderBy(desc("score"))
    )
    concordance_df = score_counts.withColumn(
        "wins", col("negatives") * (cumulative_positives - col("positives") / 2)
    )
    auc = try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    return concordance_df.groupBy(*group_cols).agg(auc.alias("auc"))
