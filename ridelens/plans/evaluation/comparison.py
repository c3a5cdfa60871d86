"""Pairwise statistical comparison of models by ROC AUC for detecting low-rated rides."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from ridelens.functions.rides import LOW, is_high_rating
from ridelens.operators.joins import join_dimension
from ridelens.operators.roc import ScoreRanking, score_label_pairs
from ridelens.runtime import ScratchSpace, materialize
from ridelens.sources.tables import read_table

_MODEL_COLUMNS = ("model_a", "model_b")
_SIDES = ("a", "b")


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the AUCs of each model pair on the rides both scored, with the standard error of the difference.

    Uses DeLong's method to account for both models being evaluated on the same rides. Rides are deduplicated.
    """
    pairs = score_label_pairs(
        read_table(spark, data_dir, "ride_scores"), is_high_rating().cast("int"), LOW
    )
    with ScratchSpace(spark) as scratch:
        paired_scores = scratch.write(_get_paired_scores(pairs))
        unpivoted = paired_scores.unpivot(
            [*_MODEL_COLUMNS, "is_positive"], list(_SIDES), "side", "score"
        )
        placements = ScoreRanking(unpivoted, [*_MODEL_COLUMNS, "side"]).placements()
        placement_lookup = scratch.write(
            placements.select(
                _score_key(col("side"), "score"), "of_positive", "of_negative"
            )
        )

        paired_placements = paired_scores
        for side in _SIDES:
            join_key = _score_key(lit(side), side)
            joined = join_dimension(
                paired_placements.select("*", join_key),
                placement_lookup,
                "key",
                skewed_like=paired_scores.select(join_key),
            )
            placement = when(col("is_positive"), col("of_positive")).otherwise(
                col("of_negative")
            )
            paired_placements = joined.withColumn(side, placement).select(
                *paired_scores.columns
            )
        return materialize(
            _compute_aucs_and_std_error(paired_placements), "head-to-head"
        )


def _get_paired_scores(pairs: DataFrame) -> DataFrame:
    """Return each ride's scores ``a`` and ``b`` for every pair of models that logged it with the same rating."""
    join_keys = ["ride_id", "star_rating", "is_positive"]
    # Adding zero normalises -0.0 to 0.0.
    deduplicated = pairs.select(
        *join_keys, "model_version", col("score") + 0.0
    ).distinct()
    joined = deduplicated.toDF(*join_keys, "model_a", "a").join(
        deduplicated.toDF(*join_keys, "model_b", "b"), join_keys
    )
    return joined.filter(col("model_a") < col("model_b")).select(
        *_MODEL_COLUMNS, "is_positive", *_SIDES
    )


def _score_key(side: Column, score_col: str) -> Column:
    return concat_ws(
        "/", *map(F.hex, _MODEL_COLUMNS), side, col(score_col).cast("string")
    ).alias("key")


def _compute_aucs_and_std_error(paired_placements: DataFrame) -> DataFrame:
    is_low = col("is_positive")
    diff = col("a") - col("b")
    var_low, var_high = (
        try_divide(var_samp(when(in_class, diff)), count_if(in_class))
        for in_class in (is_low, ~is_low)
    )
    return paired_placements.groupBy(*_MODEL_COLUMNS).agg(
        count_if(is_low).alias("n_low"),
        count_if(~is_low).alias("n_high"),
        *(avg(side).alias(f"auc_{side}") for side in _SIDES),
        sqrt(var_low + var_high).alias("gap_std_error"),
    )
