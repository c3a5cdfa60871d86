"""Check jobs against hand-computed results on tiny tables. All rows are synthetic."""

import math
from datetime import date, datetime

import pytest

from ridelens.catalog import JOBS
from tests.support import assert_rows, write_tables

MONDAY_NOON = datetime(2024, 1, 1, 12, 59)
THURSDAY_EVENING = datetime(2024, 2, 1, 19)
APRIL_NIGHT = datetime(2024, 4, 7, 5, 59)

DRIVERS = [
    (1, None, None, "Alba", 2020, "red"),
    (2, None, None, "Brio", 2020, "Red"),
    (3, None, None, "Alba", 2021, "red"),
    (4, None, None, "Brio", None, None),
]
RIDERS = [(1, True, "female"), (2, True, None), (3, None, "male"), (4, False, "male")]

# Columns: ride ID, driver ID, rider ID, timestamp, distance, cancelled, rating.
# Ride 10 is duplicated, and account ID 9 has no matching driver or rider.
RIDES = [
    (10, 1, 1, MONDAY_NOON, 1000, False, 5),
    (10, 1, 1, MONDAY_NOON, 1000, False, 5),
    (11, 1, 2, MONDAY_NOON, 3000, False, 4),
    (12, 2, 1, MONDAY_NOON, 9000, True, 4),
    (13, 1, 3, THURSDAY_EVENING, None, False, 5),
    (14, 4, 9, APRIL_NIGHT, 500, None, 4),
    (15, 9, 1, None, 700, False, None),
    (16, None, None, APRIL_NIGHT, None, True, None),
    (17, 2, 1, THURSDAY_EVENING, 200, False, None),
]
REVIEWS = [
    (10, "good"),
    (10, "again"),
    (11, ""),
    (13, None),
    (99, "lost"),
    (99, "lost"),
]


def make_wide_row(ride_id, rating, review, birth_date, income, cancelled=False):
    return (
        ride_id,
        1,
        None,
        cancelled,
        rating,
        review,
        birth_date,
        income,
        2020,
        "red",
        "Alba",
    )


# The drivers are aged 30, 40 and 50 on the study date.
JOINED = [
    make_wide_row(1, 1, "bad", date(1994, 5, 1), 10),
    make_wide_row(2, 3, None, date(1983, 5, 2), None),
    make_wide_row(3, 2, None, date(1974, 1, 1), 30),
    make_wide_row(4, 5, "never took place", date(1950, 1, 1), 99, cancelled=True),
]


def make_score_row(ride_id, model, rating, p_low):
    return (ride_id, model, MONDAY_NOON, rating, None, [p_low, 1 - p_low], None)


SCORES = [
    *(
        make_score_row(ride_id, "a", rating, p)
        for ride_id, rating, p in [(1, 2, 1.0), (1, 2, 1.0), (2, 4, 0.9), (3, 5, 0.9)]
    ),
    *(
        make_score_row(ride_id, "a", rating, p)
        for ride_id, rating, p in [(4, 5, 0.0), (5, None, 0.5), (6, 5, 1.5)]
    ),
    *(
        make_score_row(ride_id, "b", rating, p)
        for ride_id, rating, p in [(1, 2, 0.25), (2, 4, 0.75), (3, 5, 0.5), (4, 5, 0.5)]
    ),
]

EXPECTED = {
    "driver_scorecard": [
        (1, 3, 0, 2, 3, 1, 14 / 3, THURSDAY_EVENING),
        (2, 2, 1, 0, 0, 0, None, THURSDAY_EVENING),
        (3, 0, 0, 0, 0, 0, None, None),
        (4, 1, 0, 0, 0, 0, None, APRIL_NIGHT),
    ],
    # March has no rides, so no driver is newly inactive in April.
    "monthly_inactive_drivers": [
        (date(2024, 1, 1), 2, 2, 0),
        (date(2024, 2, 1), 2, 2, 0),
        (date(2024, 4, 1), 1, 3, 0),
    ],
    "key_integrity_audit": [
        ("rides.driver_id", 9, 1, 1, 1, 1, 4),
        ("rides.rider_id", 9, 1, 1, 1, 1, 5),
        ("ride_reviews.ride_id", 6, 0, 2, 1, 5, 2),
    ],
    # The four- and five-star counts are (1, 2) and (2, 0) by make, and (1, 2) and (1, 0) by color.
    "vehicle_rating_independence": [
        ("vehicle_make", 5, 20 / 9, 1, 2 / 3),
        ("vehicle_color", 4, 4 / 3, 1, math.sqrt(1 / 3)),
        ("vehicle_year", 4, None, None, None),
    ],
    "rider_segment_profile": [
        (True, 2, "morning", 3, 2, 1, 2000.0, 4.5),
        (True, 5, "evening", 1, 1, 0, 200.0, None),
        (True, None, "midnight", 1, 1, 0, 700.0, None),
        (None, 5, "evening", 1, 1, 0, None, 5.0),
    ],
    "feature_correlations": [
        ("age", "driver_median_income", 2, 1.0),
        ("age", "reviewed", 3, -math.sqrt(3) / 2),
        ("age", "star_rating", 3, 0.5),
        ("age", "vehicle_year", 3, None),
        ("driver_median_income", "reviewed", 2, -1.0),
        ("driver_median_income", "star_rating", 2, 1.0),
        ("driver_median_income", "vehicle_year", 2, None),
        ("reviewed", "star_rating", 3, -math.sqrt(3) / 2),
        ("reviewed", "vehicle_year", 3, None),
        ("star_rating", "vehicle_year", 3, None),
    ],
    "score_calibration": [
        ("a", 9, 4, 3, 0.95, 0.75),
        ("a", 0, 1, 0, 0.0, 0.0),
        ("b", 2, 1, 1, 0.25, 1.0),
        ("b", 5, 2, 0, 0.5, 0.0),
        ("b", 7, 1, 1, 0.75, 1.0),
    ],
    # The DeLong placement values differ by 1 and -1/4 for low-rated rides, and by 1/4 and 1/2 for high-rated rides.
    "model_head_to_head": [("a", "b", 2, 2, 0.875, 0.5, math.sqrt(25 / 64 + 1 / 64))],
    "ride_history_features": [
        (10, 5, 0, 0, None, 0, 0, None),
        (11, 4, 0, 0, None, 0, 0, None),
        (13, 5, 2, 0, 4.5, 0, 0, None),
        (15, None, 0, 0, None, 0, 0, None),
        (17, None, 1, 1, None, 2, 1, 5.0),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    tables = {
        "drivers": DRIVERS,
        "riders": RIDERS,
        "rides": RIDES,
        "ride_reviews": REVIEWS,
    }
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        {**tables, "joined_all": JOINED, "ride_scores": SCORES},
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(spark, tiny_dir, name):
    assert_rows(JOBS[name](spark, tiny_dir), EXPECTED[name])


def test_driver_is_newly_inactive_in_month_after_last_ride(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"drivers": DRIVERS, "rides": RIDES[:5]})
    expected = [(date(2024, 1, 1), 2, 2, 0), (date(2024, 2, 1), 1, 3, 1)]
    assert_rows(JOBS["monthly_inactive_drivers"](spark, data_dir), expected)
