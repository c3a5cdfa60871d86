"""Tests for input validation and idempotent job reruns on the same output directory."""

import pytest
from pyspark.sql.functions import col, lit

from ridelens.plans.features.selection import rating_by_reviewed
from ridelens.plans.quality.refresh import joined_all_refresh, get_refreshed_table
from ridelens.plans.quality.validation import validate_rides
from ridelens.sources import files
from ridelens.sources.results import get_latest_results
from ridelens.sources.tables import SchemaError, conform_to_schema, read_table
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows


def test_schema_error_reports_all_mismatches(spark, odd_dir):
    invalid_df = (
        read_table(spark, odd_dir, "rides")
        .drop("distance")
        .withColumn("star_rating", lit("five"))
    )
    with pytest.raises(
        SchemaError,
        match="distance should be int but is missing; star_rating .* is string",
    ):
        conform_to_schema(invalid_df, "rides")


def test_numeric_flags_give_same_result_as_booleans(spark, odd_dir, tmp_path):
    numeric_df = read_table(spark, odd_dir, "joined_all").withColumn(
        "cancelled", col("cancelled").cast("int")
    )
    numeric_df.write.parquet(str(tmp_path / "joined_all.parquet"))
    assert_matches_sql(
        rating_by_reviewed(spark, str(tmp_path)), rating_by_reviewed, odd_dir
    )


def test_validation_splits_clean_and_quarantined_rides_idempotently(
    spark, odd_dir, tmp_path
):
    rides_df = read_table(spark, odd_dir, "rides").distinct()
    for _ in range(2):
        status_df = validate_rides(spark, odd_dir, str(tmp_path)).withColumnRenamed(
            "ride_id", "id"
        )
        validated_df = rides_df.join(status_df, "id")
        results = get_latest_results(spark, str(tmp_path))
        for table_name, predicate in (
            ("clean", "verdict = 'valid'"),
            ("quarantine", "verdict <> 'valid'"),
        ):
            stored_df = results.read(table_name)
            assert_rows(
                stored_df,
                collect_sorted_rows(
                    validated_df.filter(predicate).select(*stored_df.columns)
                ),
            )


def test_refresh_upserts_changes_idempotently(spark, odd_dir, tmp_path):
    changes_df = joined_all_refresh(spark, odd_dir, str(tmp_path)).drop("change_kind")
    expected_by_id = {
        row[0]: row
        for row in collect_sorted_rows(read_table(spark, odd_dir, "joined_all"))
        + collect_sorted_rows(changes_df)
    }
    assert_rows(
        get_refreshed_table(spark, str(tmp_path)).read(), expected_by_id.values()
    )
    assert joined_all_refresh(spark, odd_dir, str(tmp_path)).isEmpty()
    assert_rows(
        get_refreshed_table(spark, str(tmp_path)).read(), expected_by_id.values()
    )


def test_interrupted_refresh_leaves_snapshot_readable(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write_json = files.write_json

    def interrupt_before_incremental_commit(session, path, metadata):
        if not metadata["snapshot"]:
            raise KeyboardInterrupt
        original_write_json(session, path, metadata)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_json", interrupt_before_incremental_commit)
        joined_all_refresh(spark, odd_dir, str(tmp_path))
    original_df = read_table(spark, odd_dir, "joined_all").distinct()
    assert_rows(
        get_refreshed_table(spark, str(tmp_path)).read(),
        collect_sorted_rows(original_df),
    )
    assert_matches_sql(
        joined_all_refresh(spark, odd_dir, str(tmp_path)), joined_all_refresh, odd_dir
    )
