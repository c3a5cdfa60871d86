"""Tests for the outputs that jobs publish in addition to the returned DataFrame. The reviews are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from ridelens.operators.small_tables import create_local_df
from ridelens.plans.drivers.activity import inactive_drivers
from ridelens.plans.exploration.report import WIDE_SECTIONS, exploration_report
from ridelens.plans.exploration.vehicles import rating_by_make
from ridelens.plans.features.encoding import (
    encode_later_rides,
    encode_vehicles,
    ride_feature_table,
)
from ridelens.plans.features.preparation import (
    completed_rides,
    create_ride_filter,
    train_test_split,
)
from ridelens.plans.features.selection import rating_by_reviewed, rating_by_vehicle_year
from ridelens.plans.reviews.word_ratings import review_word_study
from ridelens.sources.results import get_latest_results
from ridelens.sources.tables import read_table
from tests import brute_force
from tests.support import assert_rows, collect_sorted_rows, settings, write_tables


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Provide a job runner that returns the DataFrame and published results, using the edge-case tables by default."""

    def run_job(job, data_dir=odd_dir, **options):
        df = job(spark, data_dir, str(tmp_path / "out"), **options)
        return df, get_latest_results(spark, str(tmp_path / "out"))

    return run_job


def test_summary_contains_inactive_driver_count(run):
    inactive_df, results = run(inactive_drivers)
    assert_rows(results.read("summary"), [(inactive_df.count(),)])


def test_pivot_has_unique_column_per_make(run):
    long_df, results = run(rating_by_make)
    column_aliases = {
        None: "null",
        "null": "null_2",
        "": "_2",
        "alba": "alba_2",
        "star_rating": "star_rating_2",
    }
    wide_by_rating = {row.star_rating: row for row in results.read("wide").collect()}
    assert len(wide_by_rating) * (len(wide_by_rating[5]) - 1) == long_df.count()
    for rating, make, n_rides in long_df.collect():
        assert wide_by_rating[rating][column_aliases.get(make, make)] == n_rides


def test_long_table_is_complete_when_makes_exceed_pivot_limit(spark, tmp_path, caplog):
    drivers = [(i, None, None, f"make {i}", None, None) for i in range(5)]
    rides = [(i, i, None, None, None, False, 4 + i % 2) for i in range(5)]
    with settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        long_df = rating_by_make(
            spark, write_tables(tmp_path, {"drivers": drivers, "rides": rides})
        )
    assert_rows(
        long_df,
        [
            (4 + parity, f"make {i}", 1 if i % 2 == parity else None)
            for i in range(5)
            for parity in (0, 1)
        ],
    )
    assert "wide table is left out" in caplog.text


def test_wide_tables_match_report_counts(run):
    report_df, results = run(exploration_report)
    assert results.read("student_month").columns == ["sex", "null", "2", "3", "4", "12"]
    for section in WIDE_SECTIONS:
        cells = Counter(
            (str(row[0]), n)
            for row in results.read(section).collect()
            for n in row[1:]
            if n
        )
        assert cells == Counter(
            (str(row.row_value), row.n)
            for row in report_df.collect()
            if row.section == section
        )


def test_completed_rides_preserves_all_columns(spark, odd_dir, run):
    _, results = run(completed_rides)
    assert_rows(
        results.read("rides"),
        collect_sorted_rows(
            read_table(spark, odd_dir, "joined_all").filter("NOT cancelled")
        ),
    )


def test_ride_filter_applies_custom_and_default_sql(spark, run):
    counts_df, _ = run(completed_rides, statement="SELECT * FROM __THIS__ WHERE false")
    assert counts_df.first().n_completed == 0
    flags_df = create_local_df(
        spark, [(1, 0), (2, 1), (3, None)], "id int, cancelled int"
    )
    assert_rows(create_ride_filter().transform(flags_df), [(1, 0)])


def test_review_profile_is_registered_as_view(spark, odd_dir):
    profile_df = rating_by_reviewed(spark, odd_dir, view="by_review")
    assert spark.sql("SELECT * FROM by_review").collect() == profile_df.collect()


def test_vehicle_years_are_sorted_nulls_first(spark, odd_dir):
    first, *years = [
        row.vehicle_year for row in rating_by_vehicle_year(spark, odd_dir).collect()
    ]
    assert first is None and years == sorted(years)


def test_train_and_test_splits_are_published_separately(spark, odd_dir, run):
    assignments_df, results = run(train_test_split)
    completed_df = read_table(spark, odd_dir, "joined_all").filter("NOT cancelled")
    for split_name in ("train", "test"):
        expected_df = completed_df.join(
            assignments_df.filter(col("split_name") == split_name),
            "ride_id",
            "left_semi",
        )
        assert_rows(results.read(split_name), collect_sorted_rows(expected_df))


def test_saved_category_codes_encode_new_rides(spark, run):
    _, results = run(encode_later_rides)
    rows = [(1, "red", "Alba"), (2, "red", "never seen"), (3, None, "never seen")]
    rides_df = create_local_df(
        spark, rows, "ride_id int, vehicle_color string, vehicle_make string"
    )
    encoded_df = encode_vehicles(rides_df, results.read("codes"))
    assert_rows(
        encoded_df.select("ride_id", "status"),
        [(1, "ok"), (2, "unseen"), (3, "missing")],
    )


def test_feature_table_publishes_slot_names_and_vector_per_example(odd_dir, run):
    _, results = run(ride_feature_table)
    examples = brute_force.examples(odd_dir)
    slot_names = brute_force.NUMERIC_FEATURES + [
        f"{feature}={value}"
        for feature, value in brute_force.get_one_hot_categories(examples)
    ]
    assert_rows(results.read("slots"), enumerate(slot_names))
    vectors = results.read("vectors").collect()
    assert Counter(row.ride_id for row in vectors) == Counter(examples.ride_id)
    assert {row.features.size for row in vectors} == {len(slot_names)}


def test_review_word_study_matches_hand_computed_results(run, tmp_path):
    reviews = [
        "The car was clean, clean!",
        "The driver was rude",
        "Clean car",
        "",
        "the car",
    ]
    tables = {
        "ride_reviews": list(enumerate(reviews)),
        "rides": [
            (ride_id, 1, 1, None, 1, False, stars)
            for ride_id, stars in enumerate([5, 1, 4, 3, None])
        ],
        "stop_words": [("the",), ("was",)],
    }
    ratings_df, results = run(
        review_word_study, write_tables(tmp_path / "in", tables), size=3
    )
    assert_rows(results.read("vocabulary"), [(0, "car"), (1, "clean"), (2, "the")])
    assert_rows(
        ratings_df,
        [
            (0, "car", True, 2, 4.5),
            (0, "car", False, 2, 2.0),
            (1, "clean", True, 2, 4.5),
            (1, "clean", False, 2, 2.0),
            (2, "the", False, 4, 3.25),
        ],
    )
    vectors = {
        row.ride_id: list(row.term_counts.toArray())
        for row in results.read("term_vectors").collect()
    }
    assert vectors == {
        0: [1, 2, 1],
        1: [0, 0, 1],
        2: [1, 1, 0],
        3: [0, 0, 0],
        4: [1, 0, 1],
    }
