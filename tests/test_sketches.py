"""Tests that each approximate result is within its documented error bound of the exact value."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, floor, posexplode, rand, randn, when

from ridelens.operators.roc import ScoreRanking
from ridelens.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    estimate_roc_auc,
    find_frequent_items,
)
from ridelens.plans.evaluation.ranking import approx_roc_auc
from ridelens.plans.exploration.accounts import approx_active_accounts
from ridelens.plans.features.selection import approx_feature_bins
from ridelens.plans.reviews.words import approx_frequent_terms
from tests.brute_force import auc, query_with_features
from tests.support import assert_rows, connect_duckdb, collect_sorted_rows, write_tables


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_query(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def test_approx_active_accounts(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT rider_id), count(DISTINCT driver_id) FROM rides WHERE date_time IS NOT NULL"
    exact_rows = run_query(
        data_dir,
        f"""SELECT 'day', date_time::DATE, {counts_sql} GROUP BY ALL
            UNION ALL SELECT 'month', date_trunc('month', date_time)::DATE, {counts_sql} GROUP BY ALL
            UNION ALL SELECT 'all', NULL, {counts_sql}""",
    )
    estimates = approx_active_accounts(spark, data_dir).collect()
    assert len(estimates) == len(exact_rows)
    estimates_by_period = {row[:3]: row[3:] for row in estimates}
    for row in exact_rows:
        assert estimates_by_period[row[:3]] == pytest.approx(row[3:], rel=0.03, abs=1)


def test_distinct_estimates_are_independent_of_duplicates_and_row_order(
    spark, tmp_path
):
    rides = [
        (n, n, 7 * n, datetime(2024, 1, 1 + n % 3), 1, False, 5) for n in range(40_000)
    ]
    unique_dir = write_tables(tmp_path / "once", {"rides": rides})
    shuffled_dir = write_tables(
        tmp_path / "shuffled", {"rides": rides[::-1] + rides[::2]}, n_files=5
    )
    expected_df, actual_df = (
        approx_active_accounts(spark, path).drop("n_rows")
        for path in (unique_dir, shuffled_dir)
    )
    assert_rows(actual_df, collect_sorted_rows(expected_df))


@pytest.mark.parametrize("n", [3100, 20_000, 3_000_000])
def test_merged_distinct_sketches_at_high_cardinality(spark, n):
    sketches_df = (
        spark.range(n).groupBy(col("id") % 5).agg(distinct_sketch("id").alias("sketch"))
    )
    assert sketches_df.agg(distinct_estimate("sketch")).first()[0] == pytest.approx(
        n, rel=0.03
    )


def test_approx_feature_bins(spark, data_dir):
    rides = query_with_features(data_dir, "FROM joined_all WHERE NOT cancelled")
    boundaries = sorted(approx_feature_bins(spark, data_dir).collect())
    features = ["age", "driver_median_income", "vehicle_year"] if len(rides) else []
    assert [row[:2] for row in boundaries] == [
        (feature, index) for feature in features for index in range(1, 32)
    ]
    for feature, index, boundary, n_values in boundaries:
        values = rides[feature].dropna()
        assert n_values == len(values)
        assert (
            (values < boundary).mean() - 0.002
            <= index / 32
            <= (values <= boundary).mean() + 0.002
        )


def assert_frequent(estimates, exact_counts, min_support):
    n_items = sum(exact_counts.values())
    assert {item for item, n in exact_counts.items() if n >= min_support * n_items} <= {
        row[0] for row in estimates
    }
    for item, estimate, total in estimates:
        assert total == n_items
        assert exact_counts[item] >= min_support / 2 * n_items
        assert abs(estimate - exact_counts[item]) <= min_support / 4 * n_items


def test_approx_frequent_terms(spark, data_dir):
    exact_counts = run_query(
        data_dir,
        """SELECT term, count(*)
           FROM (SELECT unnest(regexp_extract_all(lower(review), '[a-z0-9_]+')) AS term FROM ride_reviews)
           WHERE term NOT IN (FROM stop_words) GROUP BY term""",
    )
    assert_frequent(
        approx_frequent_terms(spark, data_dir).collect(), dict(exact_counts), 0.001
    )


def test_finds_frequent_items_in_long_tailed_data(spark):
    item_col = (
        when(col("id") % 2 == 0, floor(1 / rand(1)))
        .otherwise(-col("id"))
        .cast("string")
    )
    items_df = spark.range(600_000, numPartitions=5).select(item_col.alias("item"))
    exact_counts = dict(items_df.groupBy("item").count().collect())
    assert_frequent(
        find_frequent_items(items_df, "item", 0.001).collect(), exact_counts, 0.001
    )


def test_approx_roc_auc_by_month(spark, data_dir):
    groups = run_query(
        data_dir,
        """SELECT model_version, date_trunc('month', scored_at)::DATE AS month_start,
                  list(probability[1]), list(star_rating <= 4)
           FROM ride_scores WHERE star_rating IS NOT NULL AND isfinite(probability[1])
           GROUP BY GROUPING SETS ((model_version, month_start), (model_version))""",
    )
    expected = [
        (
            model,
            month,
            sum(labels),
            len(labels) - sum(labels),
            auc(scores, labels) if len(set(labels)) == 2 else None,
        )
        for model, month, scores, labels in groups
    ]
    assert_rows(approx_roc_auc(spark, data_dir), expected, 0.002)


def test_approx_roc_auc_across_score_distributions(spark):
    is_positive = rand(1) < 0.2
    signal = randn(2) + is_positive.cast("int")
    base_df = spark.range(200_000, numPartitions=16).select(
        is_positive.alias("is_positive"), signal.alias("signal")
    )
    signal = col("signal")
    scores = array(
        signal,
        0.5 + signal * 1e-12,
        F.round(signal),
        when(signal > 1, exp(signal * 50)).otherwise(0),
    )
    pairs_df = base_df.select("is_positive", posexplode(scores).alias("shape", "score"))
    exact = np.array(sorted(ScoreRanking(pairs_df, ["shape"]).area().collect()))
    assert np.array(
        sorted(estimate_roc_auc(pairs_df.groupBy("shape")).collect())
    ) == pytest.approx(exact, abs=0.002)
