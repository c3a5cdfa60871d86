"""Measures of association between columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    least,
    lit,
    sqrt,
    stack,
    stddev_pop,
    try_divide,
    when,
)

from ridelens.functions.numeric import has_multiple_values
from ridelens.operators.profiles import aggregate_by_each
from ridelens.operators.small_tables import create_local_df
from ridelens.runtime import materialize


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over the ``n`` rows where neither value is missing.

    The correlation is null if either column is constant. All pairs are computed in a single pass.
    """
    pairs = [
        (pair_id, *pair)
        for pair_id, pair in enumerate(combinations(sorted(columns), 2))
    ]
    numeric_df = df.select(*[col(column).cast("double") for column in columns])
    stack_args = [
        arg for pair_id, a, b in pairs for arg in (lit(pair_id), col(a), col(b))
    ]
    points = numeric_df.select(
        stack(lit(len(pairs)), *stack_args).alias("pair", "x", "y")
    ).dropna()
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations = points.groupBy("pair").agg(
        count("*").alias("n"),
        when(has_multiple_values("x") & has_multiple_values("y"), pearson).alias(
            "correlation"
        ),
    )
    pairs_df = create_local_df(
        df.sparkSession, pairs, "pair int, feature_a string, feature_b string"
    )
    return pairs_df.join(correlations, "pair", "left").drop("pair").fillna({"n": 0})


def run_chi_square_tests(
    counts: DataFrame, features: Sequence[str], outcome_col: str, weight_col: str
) -> DataFrame:
    """Run Pearson's chi-square test of ``outcome_col`` against each feature, with Cramer's V as the effect size.

    ``weight_col`` holds the number of observations in each row of ``counts``. Each test excludes rows with a
    null feature or outcome, and its statistics are null unless both have at least two distinct values.
    """
    contingency = aggregate_by_each(
        counts, features, [F.sum(weight_col).alias("observed")], [outcome_col]
    )
    cells = materialize(contingency.dropna(), "cells")
    outcome_totals = cells.groupBy("feature", outcome_col).agg(
        F.sum("observed").alias("outcome_total")
    )
    feature_window = Window.partitionBy("feature")
    marginals = outcome_totals.withColumns(
        {
            "n": F.sum("outcome_total").over(feature_window),
            "n_outcomes": count("*").over(feature_window),
        }
    )
    value_total = F.sum("observed").over(Window.partitionBy("feature", "feature_value"))
    expected = cells.join(marginals, ["feature", outcome_col]).withColumn(
        "expected", value_total / col("n") * col("outcome_total")
    )

    # An empty cell contributes exactly its expected count, so empty cells can be summed without generating their rows.
    nonempty_term = F.sum((col("observed") - col("expected")) ** 2 / col("expected"))
    empty_term = F.sum("observed") / col("n") * (col("n") - F.sum("outcome_total"))
    contributions = expected.groupBy("feature", "feature_value", "n", "n_outcomes").agg(
        (nonempty_term + empty_term).alias("part")
    )
    test_stats = contributions.groupBy("feature", "n", "n_outcomes").agg(
        F.sum("part").alias("statistic"), count("*").alias("n_values")
    )

    min_dof = least("n_outcomes", "n_values") - 1
    is_testable = min_dof > 0
    features_df = create_local_df(
        counts.sparkSession, [(feature,) for feature in features], "feature string"
    )
    return features_df.join(test_stats, "feature", "left").select(
        "feature",
        coalesce("n", lit(0)).alias("n"),
        when(is_testable, col("statistic")).alias("chi_square"),
        when(is_testable, (col("n_outcomes") - 1) * (col("n_values") - 1)).alias("dof"),
        when(is_testable, sqrt(col("statistic") / col("n") / min_dof)).alias(
            "cramers_v"
        ),
    )
