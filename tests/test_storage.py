"""Tests for result publishing, streaming sink tables and the shared directory."""

import shutil
from datetime import date, timedelta
from types import SimpleNamespace

import pytest

from ridelens.operators.small_tables import create_local_df
from ridelens.runtime import (
    ScratchSpace,
    default_settings,
    materialize,
    run_concurrently,
    get_shared_dir,
)
from ridelens.sources import files
from ridelens.sources.results import get_latest_results, publishing
from ridelens.sources.sinks import InsertOnlyTable, KeyedTable
from tests.support import assert_rows, get_physical_plan

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_interrupted_publish_keeps_previous_results(spark, tmp_path):
    output_dir = str(tmp_path)
    assert get_latest_results(spark, output_dir) is None
    with publishing(spark, output_dir) as results:
        results.write_all(a=spark.range(1), b=spark.range(1))
    with pytest.raises(KeyboardInterrupt), publishing(spark, output_dir) as results:
        results.write("a", spark.range(2))
        raise KeyboardInterrupt
    assert get_latest_results(spark, output_dir).read("a").count() == 1
    with publishing(spark, output_dir) as results:
        results.write("a", spark.range(3))
    assert get_latest_results(spark, output_dir).read("a").count() == 3


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.write_json(spark, path, {"é": 0.1})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"é": 0.1}


def test_upserts_keep_one_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], max_layers=4
    )
    expected = {}
    for batch_id, keys in enumerate(
        [["a", None], ["b"], [None], ["a", "c"], [], ["a"], ["a", None]]
    ):
        updates = dict.fromkeys(keys, batch_id)
        table.upsert(
            create_local_df(spark, updates.items(), table.schema), batch_id=batch_id
        )
        expected |= updates
        assert_rows(table.read(), expected.items())
        assert_rows(
            table.read_keys(create_local_df(spark, [(None,), ("x",)], "key string")),
            [(None, expected[None])],
        )
        assert table.last_batch_id() == batch_id
        assert len({path.split("/rows/")[0] for path in table.read().inputFiles()}) < 4


def test_late_rows_do_not_rewrite_or_fully_scan_closed_partition(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, day date", ["id"], "day", "id", max_layers=3
    )
    table.upsert(
        create_local_df(
            spark,
            [(i, MONDAY) for i in range(100)] + [(500, TUESDAY), (600, None)],
            table.schema,
        )
    )
    base_files = set(table.read().inputFiles())
    for late_id in range(100, 104):
        table.upsert(create_local_df(spark, [(late_id, MONDAY)], table.schema))
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == len(base_files) + 1
    )

    incoming_df = create_local_df(
        spark, [(103, MONDAY), (104, MONDAY), (600, None)], table.schema
    )
    pruned_df = table.read_near(incoming_df)
    assert_rows(pruned_df, [(103, MONDAY), (600, None)])
    assert "GreaterThanOrEqual(id," in get_physical_plan(pruned_df) and not any(
        "2024-01-02" in path for path in pruned_df.inputFiles()
    )
    assert_rows(table.unseen(incoming_df), [(104, MONDAY)])


def test_multi_partition_write_is_parallel_and_limits_file_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, day date", ["id"], "day", "id")
    rows = [(i, MONDAY + timedelta(i % 60)) for i in range(600)]
    table.upsert(create_local_df(spark, rows, table.schema))
    assert_rows(table.read(), rows)
    file_task_ids = [
        path.split("/")[-1].split("-")[1] for path in table.read().inputFiles()
    ]
    assert len(set(file_task_ids)) == 3 and len(file_task_ids) <= 62


@pytest.fixture
def daily(spark, tmp_path):
    table = InsertOnlyTable(
        spark, str(tmp_path / "daily"), "id int, day date", ["id"], "day"
    )
    table.insert_unseen(
        create_local_df(
            spark, [(1, MONDAY), (1, MONDAY), (2, TUESDAY), (3, None)], table.schema
        )
    )
    return table


def test_each_key_is_inserted_once(spark, daily):
    daily.insert_unseen(
        create_local_df(spark, [(1, MONDAY), (3, None), (4, None)], daily.schema)
    )
    assert_rows(daily.read(), [(1, MONDAY), (2, TUESDAY), (3, None), (4, None)])


def test_existing_key_lookup_prunes_partitions(spark, daily):
    new_rows_df = daily.unseen(
        create_local_df(spark, [(2, TUESDAY), (5, TUESDAY)], daily.schema)
    )
    assert {path.split("/")[-2] for path in new_rows_df.inputFiles()} == {
        "day=2024-01-02"
    }
    assert_rows(new_rows_df, [(5, TUESDAY)])


def test_files_staged_by_aborted_write_are_not_committed(spark, daily, tmp_path):
    staging_dir = (
        tmp_path
        / "daily"
        / "_temporary"
        / "0"
        / "task_202401010000_0001_m_000000"
        / "day=2024-01-02"
    )
    shutil.copytree(tmp_path / "daily" / "day=2024-01-01", staging_dir)
    daily.insert_unseen(create_local_df(spark, [(4, TUESDAY)], daily.schema))
    assert sorted(row.id for row in daily.read().collect()) == [1, 2, 3, 4]


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_dir_must_be_configured_on_cluster():
    assert (
        get_shared_dir(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in path
        for path in materialize(spark.range(10), "numbers").inputFiles()
    )


def test_scratch_tables_are_deleted_on_exit_unless_retained(spark):
    with pytest.raises(KeyboardInterrupt), ScratchSpace(spark) as scratch:
        released_df, retained_df, unreleased_df = (
            scratch.write(spark.range(3)) for _ in range(3)
        )
        paths = [df.inputFiles()[0] for df in (released_df, retained_df, unreleased_df)]
        scratch.release(released_df)
        scratch.retain(retained_df)
        assert [files.exists(spark, path) for path in paths] == [False, True, True]
        raise KeyboardInterrupt
    assert [files.exists(spark, path) for path in paths] == [False, True, False]


def test_bucketed_scratch_table_avoids_shuffle_and_is_cleaned_up(spark, no_broadcasts):
    tables_before = spark.catalog.listTables()
    rows = [(1,), (1,), (2,), (None,)]
    with ScratchSpace(spark) as scratch:
        bucketed_df = scratch.write(
            create_local_df(spark, rows, "id bigint"), bucket_by="id"
        )
        paths = bucketed_df.inputFiles()
        assert_rows(bucketed_df, rows)
        assert_rows(bucketed_df.join(bucketed_df, "id"), [(1,)] * 4 + [(2,)])
        assert "Exchange" not in get_physical_plan(bucketed_df.join(bucketed_df, "id"))
        assert spark.catalog.listTables() == tables_before
    assert not any(files.exists(spark, path) for path in paths)


def test_default_settings_do_not_override_session_config(spark):
    defaults = {"spark.sql.shuffle.partitions": "3", "spark.sql.pivotMaxValues": "5"}
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "5"]
    assert [spark.conf.get(key) for key in defaults] == ["8", "10000"]


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
