"""Tests for ROC curves and classification metrics, using cases that can be verified by hand."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from ridelens.operators.metrics import (
    confusion_counts,
    regression_figures,
    with_classification_metrics,
)
from ridelens.operators.roc import (
    ScoreRanking,
    compute_score_boundaries,
    score_label_pairs,
)
from ridelens.operators.small_tables import create_local_df
from tests.brute_force import auc
from tests.support import assert_rows, collect_sorted_rows

SCORES = [0.9, 0.8, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1]
LABELS = [True, True, False, True, False, True, False, False]


@pytest.fixture(scope="module")
def pairs(spark):
    return create_local_df(
        spark, zip(SCORES, LABELS), "score double, is_positive boolean"
    )


@pytest.mark.parametrize("cuts", [None, [], [0.8], [0.15, 0.35, 0.36, 0.85, 2.0]])
def test_roc_curve_is_independent_of_score_boundaries(pairs, cuts):
    ranking = ScoreRanking(pairs.repartition(3), cuts=cuts)
    points = [
        (None, 0, 0),
        (0.9, 1, 0),
        (0.8, 2, 1),
        (0.6, 3, 1),
        (0.4, 3, 2),
        (0.3, 4, 2),
        (0.2, 4, 3),
        (0.1, 4, 4),
    ]
    assert_rows(
        ranking.curve(),
        [(threshold, tp, fp, tp / 4, fp / 4) for threshold, tp, fp in points],
    )
    assert_rows(ranking.area(), [(4, 4, 0.78125)])
    assert_rows(ranking.best_f1(), [(0.3, 4, 2, 0, 0.8)])


def test_auc_matches_mllib(pairs):
    df = pairs.withColumns(
        {"label": col("is_positive").cast("double"), "hard": F.round("score")}
    )
    counts_df = df.agg(*confusion_counts(col("is_positive"), col("hard") == 1))
    actual = (
        ScoreRanking(pairs).area().first().auc,
        with_classification_metrics(counts_df).first().hard_auc,
    )
    evaluators = [
        BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0)
        for column in ("score", "hard")
    ]
    assert actual == pytest.approx([evaluator.evaluate(df) for evaluator in evaluators])


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.floats(allow_nan=False, allow_infinity=False),
            st.booleans(),
            st.integers(1, 4),
        )
    )
)
def test_weighted_auc_matches_brute_force(spark, rows):
    rows = [*rows, (0.0, True, 1), (-0.0, False, 2)]
    df = create_local_df(spark, rows, "score double, is_positive boolean, n int")
    scores, labels = zip(
        *[(score, label) for score, label, weight in rows for _ in range(weight)]
    )
    assert ScoreRanking(df, weight="n").area().first().auc == pytest.approx(
        auc(scores, labels)
    )


def test_auc_does_not_overflow_when_pair_count_exceeds_int64(pairs):
    weighted_df = pairs.withColumn("n", lit(10**13))
    assert_rows(
        ScoreRanking(weighted_df, weight="n").area(),
        [(4 * 10**13, 4 * 10**13, 0.78125)],
    )


def test_roc_curve_keeps_null_group_key(pairs):
    grouped_df = pairs.withColumn("group", explode(array(lit(None), lit("a"))))
    points = collect_sorted_rows(ScoreRanking(pairs).curve())
    assert_rows(
        ScoreRanking(grouped_df, ["group"]).curve(),
        [(key, *point) for key in (None, "a") for point in points],
    )


def test_best_f1_breaks_ties_by_highest_threshold(spark):
    df = create_local_df(
        spark,
        [(4, True), (3, False), (2, False), (1, True)],
        "score double, is_positive boolean",
    )
    assert ScoreRanking(df).best_f1().first().threshold == 4


def test_score_boundaries_partition_clustered_scores_evenly(spark):
    clustered_df = spark.range(64_000).select((0.5 + col("id") * 1e-14).alias("score"))
    ranks = [
        round((boundary - 0.5) / 1e-14)
        for boundary in compute_score_boundaries(clustered_df)
    ]
    assert max(end - start for start, end in zip([0, *ranks], [*ranks, 64_000])) <= 2000


def test_either_class_can_be_positive(pairs):
    scored_df = pairs.select(
        array_to_vector(array(1 - col("score"), "score")).alias("probability"),
        col("is_positive").cast("int").alias("label"),
    )
    for positive in (0, 1):
        assert (
            ScoreRanking(score_label_pairs(scored_df, col("label"), positive))
            .area()
            .first()
            .auc
            == 0.78125
        )


@pytest.mark.parametrize(
    ("cut", "figures"),
    [
        (0.5, (3, 3, 1, 1, 0.75, 0.75, 0.75, 0.75, 0.75)),
        (0.25, (4, 2, 2, 0, 0.75, 2 / 3, 1.0, 0.8, 0.75)),
        (0.95, (0, 4, 0, 4, 0.5, None, 0.0, None, 0.5)),
    ],
)
def test_classification_metrics(pairs, cut, figures):
    counts_df = pairs.agg(*confusion_counts(col("is_positive"), col("score") > cut))
    assert_rows(with_classification_metrics(counts_df), [figures])


def test_regression_metrics(spark):
    rows = [
        (1, 2.0),
        (3, 3.0),
        (5, 4.0),
        (None, 1.0),
        (1, None),
        (1, math.nan),
        (1, -math.inf),
    ]
    assert_rows(
        regression_figures(create_local_df(spark, rows, "y int, p double"), "y", "p"),
        [(3, (2 / 3) ** 0.5, 0.75)],
    )
