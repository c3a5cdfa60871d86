"""Compute exact ROC curves and AUC without sorting a group's scores in a single task.

The input is score-label *pairs*: rows with a finite ``score`` and a boolean ``is_positive``. They are counted
per distinct score, so ties collapse to one row. Scores are then bucketed into ranges with roughly equal row
counts. Cumulative sums are computed within each range and offset by the totals of the higher ranges.
The range boundaries affect only load balancing, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, get, try_divide

from ridelens.functions.numeric import count_where, is_finite, total
from ridelens.operators.ranking import top_per_group
from ridelens.operators.sketches import coalesce_for_sketching
from ridelens.runtime import get_shuffle_partitions

_MIN_RANGES, _MAX_RANGES = 64, 10_000
_RANGES_PER_PARTITION = 4


def score_label_pairs(
    df: DataFrame,
    label: Column,
    positive_class: int,
    probability_col: str = "probability",
) -> DataFrame:
    """Add ``score``, the probability of ``positive_class``, and ``is_positive``.

    ``probability_col`` holds an array or an MLlib vector. Rows without a label or a finite score are dropped.
    """
    is_vector = isinstance(df.schema[probability_col].dataType, VectorUDT)
    probabilities = (
        vector_to_array(col(probability_col)) if is_vector else col(probability_col)
    )
    pairs = df.withColumns(
        {
            "score": get(probabilities, positive_class),
            "is_positive": label == positive_class,
        }
    )
    return pairs.filter(is_finite("score") & col("is_positive").isNotNull())


def compute_score_boundaries(pairs: DataFrame) -> list[float]:
    """Return score quantiles that split the rows into roughly equal ranges, a few per shuffle partition."""
    target_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(pairs.sparkSession)
    n_ranges = min(max(target_ranges, _MIN_RANGES), _MAX_RANGES)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    return sorted(
        set(
            coalesce_for_sketching(pairs).approxQuantile(
                "score", probabilities, 0.5 / n_ranges
            )
        )
    )


def _cumulative_sum_desc(
    count_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(desc_nulls_first(order_col))
    return F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


class ScoreRanking:
    """Rank score-label pairs within each group to compute ROC metrics.

    ``weight`` names an optional frequency weight column. If ``pairs`` is expensive to compute, pass range
    boundaries as ``cuts`` from a cheaper DataFrame with similar scores to avoid evaluating it twice.
    """

    def __init__(
        self,
        pairs: DataFrame,
        group_cols: Sequence[str] = (),
        weight: str | None = None,
        cuts: Sequence[float] | None = None,
    ) -> None:
        self._by = list(group_cols)
        self._by_range = ["score_range", *group_cols]
        counts = pairs.groupBy(*group_cols, "score").agg(
            count_where(col("is_positive"), weight).alias("positives"),
            count_where(~col("is_positive"), weight).alias("negatives"),
        )
        boundaries = compute_score_boundaries(pairs) if cuts is None else cuts
        splits = [-math.inf, *(boundaries or [0.0]), math.inf]
        self._steps = Bucketizer(
            splits=splits, inputCol="score", outputCol="score_range"
        ).transform(counts)

    def area(self) -> DataFrame:
        """Compute ``n_positive``, ``n_negative`` and ``auc`` per group. ``auc`` is null if either class is absent.

        AUC is the probability that a positive scores higher than a negative, with ties counted as 0.5.
        """
        positives_above = (
            _cumulative_sum_desc("positives", self._by_range, "score")
            - col("positives") / 2
        )
        score_counts = self._steps.withColumn(
            "wins", col("negatives") * positives_above
        )
        range_totals = self._range_totals(score_counts, "wins")
        u_statistic = F.sum(
            col("wins") + col("negatives") * col("positives_above").cast("double")
        )
        n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
        return range_totals.groupBy(*self._by).agg(
            total("positives").alias("n_positive"),
            total("negatives").alias("n_negative"),
            try_divide(u_statistic, n_pairs).alias("auc"),
        )

    def curve(self) -> DataFrame:
        """Return the ROC curve: ``tp``, ``fp`` and their rates at each distinct score ``threshold`` (inclusive).

        The origin has a null threshold. ``tpr`` is null for groups with no positives, and ``fpr`` is null for
        groups with no negatives.
        """
        rates = {
            "tpr": try_divide("tp", "n_positive"),
            "fpr": try_divide("fp", "n_negative"),
        }
        return (
            self._points()
            .withColumns(rates)
            .select(*self._by, "threshold", "tp", "fp", *rates)
        )

    def placements(self) -> DataFrame:
        """Compute DeLong placement values for each distinct ``score``.

        ``of_positive`` is the fraction of negatives below the score, and ``of_negative`` is the fraction of
        positives above it. Ties count as 0.5, so the mean over either class equals the AUC.
        """
        return (
            self._points()
            .dropna(subset="threshold")
            .select(
                *self._by,
                col("threshold").alias("score"),
                (1 - try_divide(col("fp") - col("negatives") / 2, "n_negative")).alias(
                    "of_positive"
                ),
                try_divide(col("tp") - col("positives") / 2, "n_positive").alias(
                    "of_negative"
                ),
            )
        )

    def best_f1(self) -> DataFrame:
        """Return the threshold that maximizes F1 in each group, breaking ties by highest threshold."""
        tp, fp = col("tp"), col("fp")
        fn = col("n_positive") - tp
        candidates = self._points().dropna(subset="threshold")
        f1_df = candidates.withColumns({"fn": fn, "f1": 2 * tp / (2 * tp + fp + fn)})
        best_df = top_per_group(f1_df, self._by, [desc("f1"), desc("threshold")], 1)
        return best_df.select(*self._by, "threshold", "tp", "fp", "fn", "f1")

    def _points(self) -> DataFrame:
        """Compute cumulative counts at each threshold, with both class totals on every row.

        Each range starts with a null-score offset row that seeds its cumulative sums with the counts of all
        higher ranges. The offset row of the highest range becomes the ROC origin; the others are dropped.
        """
        offset_cols = [
            col(f"{column}_above").alias(column)
            for column in ("positives", "negatives")
        ]
        offsets = self._range_totals(self._steps).select(
            *self._by_range, *offset_cols, "n_positive", "n_negative"
        )
        sum_cols = {
            "tp": "positives",
            "fp": "negatives",
            "n_positive": "n_positive",
            "n_negative": "n_negative",
        }
        points = self._steps.unionByName(offsets, allowMissingColumns=True).select(
            *self._by,
            col("score").alias("threshold"),
            "positives",
            "negatives",
            *[
                _cumulative_sum_desc(column, self._by_range, "score").alias(name)
                for name, column in sum_cols.items()
            ],
        )
        return points.filter(
            col("threshold").isNotNull() | (col("tp") + col("fp") == 0)
        )

    def _range_totals(self, score_counts: DataFrame, *extra_cols: str) -> DataFrame:
        """Aggregate to one row per range, adding the class counts of all higher ranges and of the whole group."""
        sums = [
            F.sum(column).alias(column)
            for column in ("positives", "negatives", *extra_cols)
        ]
        group_window = Window.partitionBy(*self._by)
        window_cols = {
            "positives_above": _cumulative_sum_desc(
                "positives", self._by, "score_range"
            )
            - col("positives"),
            "negatives_above": _cumulative_sum_desc(
                "negatives", self._by, "score_range"
            )
            - col("negatives"),
            "n_positive": F.sum("positives").over(group_window),
            "n_negative": F.sum("negatives").over(group_window),
        }
        return score_counts.groupBy(*self._by_range).agg(*sums).withColumns(window_cols)
