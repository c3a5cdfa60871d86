"""Sharding tests: shards must cover all rows in global sort order, with contiguous slots and balanced sizes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ridelens.llm.queries import shard_layout
from ridelens.llm.sharding import shard_documents, write_shards
from tests.llm import corpus
from tests.llm.corpus import create_documents
from tests.support import get_physical_plan, collect_sorted_rows, settings


def assert_contiguous_slots(sharded):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded.groupby("shard").slot
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed documents where a third of the rows have the same text."""
    rng = random.Random(1)
    return create_documents(
        spark,
        ["é" * 40 if i % 3 == 0 else f"{i} " * rng.randrange(30) for i in range(6000)],
    )


def test_hot_key_is_split_to_keep_shards_balanced(skewed):
    sharded = shard_documents(skewed, 7).toPandas()
    sizes = sharded.groupby("shard")["size"].sum()
    assert sorted(sharded.doc_id) == list(range(6000)) and list(sizes.index) == list(
        range(7)
    )
    assert (sharded["size"] == sharded.text.str.encode("utf-8").str.len() + 1).all()
    assert (sizes - sizes.mean()).abs().max() <= max(
        0.002 * sizes.mean(), sharded["size"].max()
    )
    assert_contiguous_slots(sharded)


def test_zero_tolerance_boundaries_match_global_sort(skewed):
    sharded = shard_documents(skewed, 4, [3000 - col("doc_id")], tolerance=0).toPandas()
    ordered = sharded.sort_values(["shard", "slot"])
    assert list(ordered.doc_id) == list(range(5999, -1, -1))
    end_offsets = ordered["size"].cumsum().to_numpy()
    for shard in range(3):
        target = end_offsets[-1] * (shard + 1) / 4
        assert (
            abs(end_offsets[ordered.shard <= shard][-1] - target)
            == abs(end_offsets - target).min()
        )


def test_splitting_shards_across_tasks_does_not_change_output(spark, skewed):
    expected = collect_sorted_rows(shard_documents(skewed, 2))
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        sharded = shard_documents(skewed.coalesce(1), 2)
        assert collect_sorted_rows(sharded) == expected
        assert (
            sharded.groupBy(spark_partition_id())
            .agg(F.sum("size").alias("n"), F.max("slot"))
            .count()
            >= 13
        )


def test_written_shards_read_back_in_slot_order(skewed, tmp_path):
    write_shards(shard_documents(skewed, 3), str(tmp_path / "shards"))
    files = [
        sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        for shard in range(3)
    ]
    slots = [
        [
            slot
            for path in paths
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        for paths in files
    ]
    assert sum(map(len, slots)) == 6000 and all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    sharded = shard_documents(corpus.create_edge_case_documents(spark), 30)
    rows = sharded.collect()
    assert len(rows) == len(corpus.make_edge_case_rows()) and all(
        0 <= row.shard < 30 for row in rows
    )
    assert {row.size for row in rows if not row.text} == {1}
    assert len({row.shard for row in rows if row.doc_id == 100}) == 1
    assert_contiguous_slots(sharded.select("shard", "slot").toPandas())
    corpus.assert_columns_preserved(sharded, rows, {"size", "slot"})
    assert shard_documents(create_documents(spark, []), 8).collect() == []


def test_plan_has_one_shuffle_and_one_scan(spark, sample_dir):
    plan = get_physical_plan(shard_layout(spark, sample_dir))
    assert plan.count(" Exchange ") == 1 and plan.count("FileScan") == 1
