"""Estimate the effects of two crossed factors: the rated subject and the rater.

The model is ``value = mean + subject effect + rater effect``, with a ridge penalty on all effects. Given the
subject effects, each optimal rater effect is a shrunken mean. Substituting it leaves a symmetric positive
definite system in the subject effects, which the conjugate gradient method solves in about ten iterations.
Vectors are stored as DataFrames, and each iteration joins twice to the subject-rater pairs. Only five
aggregates per iteration are collected to the driver.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ridelens.operators.joins import HotKeys
from ridelens.runtime import ScratchSpace, cached, get_shuffle_partitions

# Joins a DataFrame with one row per subject, or per rater, to the subject-rater pairs.
_JoinToPairs = Callable[[DataFrame], DataFrame]


class ConvergenceError(RuntimeError):
    """The solver did not reach the requested tolerance within the iteration limit."""


def adjusted_means(
    df: DataFrame,
    subject_col: str,
    rater_col: str,
    value_col: str,
    reg_param: float,
    tolerance: float = 1e-7,
    max_steps: int = 500,
) -> DataFrame:
    """Compute the observation count ``n``, raw ``mean`` and ``adjusted_mean`` for each subject.

    The adjusted mean is the overall mean plus the subject effect. The effects minimize the sum of squared errors
    plus ``reg_param`` times the sum of squared effects. Each effect is within ``tolerance`` of its optimal value.
    """
    if reg_param <= 0:
        raise ValueError("The effects are unique only with a positive penalty.")
    ratings = (
        df.select(subject_col, rater_col, value_col)
        .toDF("subject", "rater", "value")
        .dropna()
    )
    pair_stats = ratings.groupBy("subject", "rater").agg(
        count("*").alias("n"), F.sum("value").alias("total")
    )
    with ScratchSpace(df.sparkSession) as scratch:
        pairs = scratch.write(pair_stats)
        (overall_mean,) = pairs.agg(
            coalesce(F.sum("total") / F.sum("n"), lit(0.0))
        ).first()
        with _partition_and_sort_by(
            pairs, "subject"
        ) as join_on_subject, _partition_and_sort_by(pairs, "rater") as join_on_rater:
            state = checkpoint = scratch.write(
                _initial_state(pairs, join_on_rater, overall_mean, reg_param)
            )
            for _ in range(max_steps):
                previous, checkpoint = checkpoint, scratch.write(
                    _with_matvec_product(
                        state, join_on_subject, join_on_rater, reg_param
                    )
                )
                scratch.release(previous)
                state, error_bound = _run_solver_step(checkpoint)
                if error_bound <= tolerance:
                    scratch.retain(checkpoint)
                    adjusted_mean = (overall_mean + col("effect")).alias(
                        "adjusted_mean"
                    )
                    return state.select(
                        col("subject").alias(subject_col), "n", "mean", adjusted_mean
                    )
    raise ConvergenceError(f"The effects have not settled after {max_steps} steps.")


@contextmanager
def _partition_and_sort_by(pairs: DataFrame, key: str) -> Iterator[_JoinToPairs]:
    """Cache the pairs partitioned and sorted by ``key``, and yield a join function that avoids reshuffling them."""
    hot_keys = HotKeys.of(pairs, key)
    partitioned_df = pairs.filter(~hot_keys.matches()).repartition(
        get_shuffle_partitions(pairs.sparkSession), key
    )
    with cached(pairs.filter(hot_keys.matches())) as hot_df, cached(
        partitioned_df.sortWithinPartitions(key)
    ) as non_hot_df:
        yield lambda dimension: hot_keys.join(hot_df, non_hot_df, dimension, "inner")


def _initial_state(
    pairs: DataFrame, join_on_rater: _JoinToPairs, overall_mean: float, reg_param: float
) -> DataFrame:
    """Initialize all effects to 0. ``diagonal`` and ``row_sum`` describe the subject's row of the system matrix."""
    n = col("n")
    centered_sum = F.sum("total") - F.sum(n) * overall_mean
    rater_stats = pairs.groupBy("rater").agg(
        (1 / (F.sum(n) + reg_param)).alias("shrinkage"),
        centered_sum.alias("rater_surplus"),
    )
    weight = n * col("shrinkage")
    subject_stats = (
        join_on_rater(rater_stats)
        .groupBy("subject")
        .agg(
            F.sum(n).alias("n"),
            (F.sum("total") / F.sum(n)).alias("mean"),
            (F.sum(n * (1 - weight)) + reg_param).alias("diagonal"),
            ((F.sum(weight) + 1) * reg_param).alias("row_sum"),
            (centered_sum - F.sum(weight * col("rater_surplus"))).alias("residual"),
        )
    )
    return subject_stats.withColumns(
        {"effect": lit(0.0), "direction": col("residual") / col("diagonal")}
    )


def _with_matvec_product(
    state: DataFrame,
    join_on_subject: _JoinToPairs,
    join_on_rater: _JoinToPairs,
    reg_param: float,
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the search direction."""
    n, direction = col("n"), col("direction")
    pair_directions = join_on_subject(state.select("subject", "direction"))
    rater_means = pair_directions.groupBy("rater").agg(
        (F.sum(n * direction) / (F.sum(n) + reg_param)).alias("absorbed")
    )
    corrections = (
        join_on_rater(rater_means)
        .groupBy("subject")
        .agg(F.sum(n * col("absorbed")).alias("returned"))
    )
    matvec = (n + reg_param) * direction - col("returned")
    return (
        state.join(corrections, "subject").withColumn("image", matvec).drop("returned")
    )


def _run_solver_step(state: DataFrame) -> tuple[DataFrame, float]:
    """Run one conjugate gradient iteration. Return the new state and a bound on each effect's error before the update.

    The bound holds because the matrix has positive row sums and no positive off-diagonal entries.
    """
    residual, direction, matvec, diagonal = map(
        col, ("residual", "direction", "image", "diagonal")
    )
    stats = state.agg(
        F.max(F.abs(residual) / col("row_sum")).alias("error_bound"),
        F.sum(direction * matvec).alias("curvature"),
        F.sum(residual * residual / diagonal).alias("residual_norm"),
        F.sum(residual * matvec / diagonal).alias("overlap"),
        F.sum(matvec * matvec / diagonal).alias("image_norm"),
    ).first()
    if not stats.curvature:
        return state, 0.0

    step_size = stats.residual_norm / stats.curvature
    next_norm = (
        stats.residual_norm
        - 2 * step_size * stats.overlap
        + step_size**2 * stats.image_norm
    )
    next_residual = residual - step_size * matvec
    updates = {
        "effect": col("effect") + step_size * direction,
        "residual": next_residual,
        "direction": next_residual / diagonal
        + max(next_norm, 0.0) / stats.residual_norm * direction,
    }
    return state.withColumns(updates).drop("image"), stats.error_bound
