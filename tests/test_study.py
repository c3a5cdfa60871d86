"""Tests for the end-to-end study pipeline and the CLI."""

import shutil
from datetime import date

import pytest

from ridelens.catalog import JOBS
from ridelens.cli import main
from ridelens.plans import study
from ridelens.sources.results import get_latest_results
from ridelens.sources.tables import SchemaError
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)


def test_input_schemas_are_validated_before_processing(spark, odd_dir, tmp_path):
    shutil.copytree(
        odd_dir, tmp_path / "in", ignore=shutil.ignore_patterns("riders.parquet")
    )
    spark.range(3).write.parquet(str(tmp_path / "in" / "riders.parquet"))
    with pytest.raises(SchemaError, match="riders: student"):
        study.full_study_run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_full_study_handles_empty_tables(spark, empty_dir):
    assert_rows(
        study.full_study_run(spark, empty_dir), [(0, None, 0, 4, 0, 0, None, None)]
    )


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.parametrize("name", ["review_coverage", "inactive_drivers"])
def test_cli_publishes_job_result(spark, odd_dir, tmp_path, name):
    main(["run", name, "--input", odd_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        get_latest_results(spark, str(tmp_path / "result")).read(name),
        JOBS[name],
        odd_dir,
    )


def test_cli_passes_as_of_date_to_job(spark, odd_dir, tmp_path):
    options = ["--input", odd_dir, "--output", str(tmp_path), "--as-of", "2101-01-01"]
    main(["run", "driver_age", *options])
    assert (
        get_latest_results(spark, str(tmp_path / "result"))
        .read("driver_age")
        .filter("age < 70")
        .isEmpty()
    )
    with pytest.raises(SystemExit):
        main(["run", "review_coverage", *options])


def test_cli_as_of_defaults_to_current_date(spark, odd_dir, tmp_path):
    main(["run", "driver_age", "--input", odd_dir, "--output", str(tmp_path)])
    ages_df = get_latest_results(spark, str(tmp_path / "result")).read("driver_age")
    assert_rows(
        ages_df,
        collect_sorted_rows(
            JOBS["driver_age"](
                spark, odd_dir, as_of=spark.sql("SELECT current_date()").first()[0]
            )
        ),
    )
