"""Tests for the query plan properties that jobs rely on at scale."""

import re

import pytest

from ridelens.catalog import JOBS
from ridelens.plans.quality.validation import judge_rides
from ridelens.sources.tables import read_tables
from tests.support import executed_plans, get_physical_plan, settings


def get_scanned_columns(plan):
    return sorted(
        tuple(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("review_coverage", [("review",)]),
        ("rating_by_reviewed", [("cancelled", "star_rating", "review")]),
        ("null_distance_audit", [("distance", "cancelled")]),
        (
            "student_rides_by_month",
            [("id", "student", "sex"), ("rider_id", "date_time")],
        ),
        ("review_vocabulary", [("review",)]),
        ("classification_metrics", [("model_version", "star_rating", "prediction")]),
        (
            "approx_roc_auc",
            [("model_version", "scored_at", "star_rating", "probability")],
        ),
        (
            "lowest_rated_drivers",
            [("id", "driver_id", "cancelled", "star_rating"), ("id", "vehicle_make")],
        ),
    ],
)
def test_tables_are_scanned_once_with_column_pruning(spark, sample_dir, name, scans):
    assert (
        get_scanned_columns(get_physical_plan(JOBS[name](spark, sample_dir))) == scans
    )


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("null_distance_audit", "IsNull(distance)"),
        ("student_rides_by_weekday", "EqualTo(student,true)"),
        ("rating_by_vehicle_year", "EqualTo(cancelled,"),
        ("csv_upload_load", "EqualTo(line_no,1)"),
    ],
)
def test_predicates_are_pushed_down(spark, sample_dir, name, condition):
    assert condition in get_physical_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "lowest_rated_drivers",
        "top_terms_by_rating",
        "review_vocabulary",
        "best_alert_threshold",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    ["review_tokens", "review_vocabulary", "review_term_counts", "top_terms_by_rating"],
)
def test_reviews_are_tokenized_once(spark, sample_dir, name):
    assert (
        get_physical_plan(JOBS[name](spark, sample_dir)).count("regexp_extract_all")
        == 1
    )


@pytest.fixture
def plans_of(spark, odd_dir, no_broadcasts):
    """Return a function that runs a job as if its tables were large and collects its plans, except hot-key sampling."""

    def capture_plans(job_name):
        conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with settings(spark, conf), executed_plans(spark) as plans:
            JOBS[job_name](spark, odd_dir).collect()
        return [plan for plan in plans if "Sample" not in plan]

    return capture_plans


def count_scans(plan, table_name):
    return len(re.findall(rf"Location: .*/{table_name}\.parquet", plan))


def test_exploration_report_scans_rides_twice(plans_of):
    assert (
        sum(count_scans(plan, "rides") for plan in plans_of("exploration_report")) == 2
    )


def test_validation_scans_rides_once(spark, sample_dir, no_broadcasts):
    plan = get_physical_plan(
        judge_rides(*read_tables(spark, sample_dir, "rides", "drivers", "riders"))
    )
    assert "_salt" in plan and [
        len(columns) for columns in get_scanned_columns(plan)
    ] == [1, 1, 7]


def test_reviews_are_shuffled_only_for_their_join(spark, sample_dir, no_broadcasts):
    plan = get_physical_plan(JOBS["reviews_with_ratings"](spark, sample_dir))
    assert "RoundRobin" not in plan and plan.count("FileScan") == 2


def test_feature_vectors_are_neither_sorted_nor_shuffled(plans_of):
    plans = "\n".join(plans_of("ride_feature_table"))
    assert "SortAggregate" not in plans and not re.search(
        r"Exchange\nInput.*features#", plans
    )


def test_classification_writes_test_rows_once(plans_of):
    writes = [
        plan
        for plan in plans_of("high_rating_classification")
        if "InsertIntoHadoopFsRelationCommand" in plan
    ]
    assert (
        len(
            [
                plan
                for plan in writes
                if re.search(r"WriteFiles\nInput.*ride_id#.*high_rating#", plan)
            ]
        )
        == 1
    )
