"""Tests that join operators match a plain join while distributing hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from ridelens.operators.joins import (
    HotKeys,
    join_null_safe,
    join_dimension,
    repeat_rows,
    split_counts,
)
from ridelens.operators.small_tables import create_local_df
from ridelens.runtime import ScratchSpace
from tests.support import assert_rows, get_physical_plan, settings

N_FACT_ROWS = 120_000


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7, a sixth an unmatched key and a sixth a null key."""
    remainder = col("id") % 6
    key = when(remainder < 2, 7).when(remainder == 2, -1).when(remainder > 3, col("id"))
    return spark.range(N_FACT_ROWS, numPartitions=8).select("id", key.alias("key"))


@pytest.fixture(scope="module")
def dimension(spark):
    return spark.range(N_FACT_ROWS // 2).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_detects_hot_keys(facts, no_broadcasts):
    assert set(HotKeys.of(facts, "key").values) == {7, -1, None}
    assert HotKeys.of(facts, "id").values == ()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_matches_plain_join(facts, dimension, no_broadcasts, how):
    actual_df = join_dimension(facts, dimension, "key", how)
    expected_df = facts.join(dimension, "key", how)
    assert (
        actual_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(actual_df).isEmpty()
    )


def test_hot_keys_are_distributed_across_partitions(
    spark, facts, dimension, no_broadcasts
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_size(facts.join(dimension, "key", "left")) > N_FACT_ROWS / 3
        )
        assert (
            max_partition_size(join_dimension(facts, dimension, "key", "left"))
            < N_FACT_ROWS / 8
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bucketed_dimension_join_uses_bucketed_scan_and_avoids_skew(
    spark, facts, dimension, no_broadcasts, how
):
    with ScratchSpace(spark) as scratch, settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        actual_df = join_dimension(
            facts,
            scratch.write(dimension, bucket_by="key"),
            "key",
            how,
            is_bucketed=True,
        )
        expected_df = facts.join(dimension, "key", how)
        assert (
            actual_df.exceptAll(expected_df).isEmpty()
            and expected_df.exceptAll(actual_df).isEmpty()
        )
        assert (
            "Bucketed: true" in get_physical_plan(actual_df)
            and max_partition_size(actual_df) < N_FACT_ROWS / 8
        )


def test_small_dimension_is_joined_without_shuffle(facts, dimension):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        join_dimension(facts, dimension, "key")
    )


def test_null_safe_join(spark):
    left_df = create_local_df(
        spark, [(None, 1), ("a", 2), ("b", 3)], "key string, x int"
    )
    right_df = create_local_df(spark, [(None, 10), ("a", 20)], "key string, y int")
    assert_rows(
        join_null_safe(left_df, right_df, ["key"]), [(None, 1, 10), ("a", 2, 20)]
    )
    assert_rows(join_null_safe(left_df, right_df, ["key"], "left_anti"), [("b", 3)])


def test_split_counts(spark):
    counts_df = create_local_df(
        spark, [("a", 0), ("b", 1), ("c", 3), ("d", 7)], "key string, n bigint"
    )
    assert_rows(
        split_counts(counts_df, "n", 3),
        [("b", 1, 0), ("c", 3, 0), ("d", 3, 0), ("d", 3, 1), ("d", 1, 2)],
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    repeated_df = repeat_rows(
        create_local_df(
            spark, [("hot", 2_000_001), ("cold", 1)], "key string, n bigint"
        ),
        "n",
    )
    assert_rows(repeated_df.groupBy("key").count(), [("hot", 2_000_001), ("cold", 1)])
    assert max_partition_size(repeated_df) <= 400_000
