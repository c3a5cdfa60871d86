"""Tests that job results are unchanged when executors repeatedly lose their cached blocks and shuffle output."""

import pytest

from ridelens.catalog import JOBS
from tests.support import assert_rows, losing_executors, collect_sorted_rows


@pytest.mark.parametrize(
    "name",
    [
        "adjusted_driver_ratings",
        "predict_high_rating",
        "validate_rides",
        "stream_driver_activity",
    ],
)
def test_job_recovers_from_lost_blocks_and_shuffle_output(
    spark, odd_dir, no_broadcasts, name
):
    expected_rows = collect_sorted_rows(JOBS[name](spark, odd_dir))
    with losing_executors(spark):
        assert_rows(JOBS[name](spark, odd_dir), expected_rows)
