"""Tests for randomly splitting rows that have no unique key."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from ridelens.models.examples import RIDE_FEATURES
from ridelens.operators.splits import split_without_key
from ridelens.plans.features.preparation import keyless_split
from ridelens.runtime import ScratchSpace
from ridelens.sources.results import get_latest_results
from tests import brute_force


def test_duplicate_rows_are_assigned_independently_regardless_of_partitioning(spark):
    input_df = spark.range(330_000).select(when(col("id") % 11 == 0, "rare").alias("n"))

    def split_and_count(df, seed):
        with ScratchSpace(spark) as scratch:
            splits = split_without_key(df, [5, 3, 2], seed, scratch)
            return [
                dict(split_df.groupBy("n").count().collect()) for split_df in splits
            ]

    per_split = split_and_count(input_df, 1)
    for value, n_rows in ((None, 300_000), ("rare", 30_000)):
        assert sum(counts[value] for counts in per_split) == n_rows
        assert [counts[value] / n_rows for counts in per_split] == pytest.approx(
            [0.5, 0.3, 0.2], abs=2 / n_rows**0.5
        )
    assert (
        split_and_count(input_df.repartition(3), 1)
        == per_split
        != split_and_count(input_df, 2)
    )


def test_each_example_is_written_to_exactly_one_split(spark, sample_dir, tmp_path):
    columns = [*RIDE_FEATURES.names, "star_rating"]
    expected = Counter(
        brute_force.examples(sample_dir)[columns].itertuples(index=False, name=None)
    )
    counts = keyless_split(spark, sample_dir, str(tmp_path)).collect()
    results = get_latest_results(spark, str(tmp_path))
    train, test = (
        Counter(map(tuple, results.read(name).collect())) for name in ("train", "test")
    )
    assert train + test == expected
    assert {row[:7]: row[7:] for row in counts} == {
        key: (n, train[key], test[key]) for key, n in expected.items()
    }
    assert train.total() == pytest.approx(
        0.8 * expected.total(), abs=2 * expected.total() ** 0.5
    )
