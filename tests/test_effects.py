"""Tests comparing adjusted ratings with a direct solution of the penalised least-squares problem."""

import numpy as np
import pytest

from ridelens.operators.effects import ConvergenceError, adjusted_means
from ridelens.operators.small_tables import create_local_df
from ridelens.plans.drivers.ratings import adjusted_driver_ratings
from ridelens.runtime import get_shared_dir
from ridelens.sources.files import list_directory
from tests.support import assert_rows, connect_duckdb

SCHEMA = "driver bigint, rider bigint, stars int"


def solve_reference_effects(rides, penalty):
    drivers, riders, stars = map(np.array, zip(*rides))
    driver_ids, driver_idx = np.unique(drivers, return_inverse=True)
    rider_ids, rider_idx = np.unique(riders, return_inverse=True)
    effect_indices = (driver_idx, rider_idx + len(driver_ids))
    lhs = penalty * np.eye(len(driver_ids) + len(rider_ids))
    rhs = np.zeros(len(driver_ids) + len(rider_ids))
    for row_idx in effect_indices:
        np.add.at(rhs, row_idx, stars - stars.mean())
        for col_idx in effect_indices:
            np.add.at(lhs, (row_idx, col_idx), 1)
    adjusted = stars.mean() + np.linalg.solve(lhs, rhs)
    counts = np.bincount(driver_idx)
    return zip(
        driver_ids.tolist(),
        counts.tolist(),
        (np.bincount(driver_idx, stars) / counts).tolist(),
        adjusted.tolist(),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_driver_ratings_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as connection:
        rides = connection.sql(
            "SELECT driver_id, rider_id, star_rating FROM (SELECT DISTINCT * FROM rides) WHERE NOT cancelled"
        ).fetchall()
    expected_rows = solve_reference_effects(
        [ride for ride in rides if None not in ride], 5
    )
    assert_rows(adjusted_driver_ratings(spark, data_dir), expected_rows, 1e-7)


def test_skewed_driver_and_rider_keys(spark, no_broadcasts):
    rng = np.random.default_rng(0)
    pairs = (
        [(0, n) for n in range(2000)]
        + [(n, 0) for n in range(2000)]
        + rng.integers(2000, size=(2000, 2)).tolist()
    )
    rides = [(driver, rider, int(rng.integers(1, 6))) for driver, rider in pairs]
    adjusted_df = adjusted_means(
        create_local_df(spark, rides, SCHEMA), "driver", "rider", "stars", 5
    )
    assert_rows(adjusted_df, solve_reference_effects(rides, 5), 1e-7)


@pytest.mark.parametrize(
    "rides", [[(1, 1, 4)], [(1, 1, 3), (2, 1, 3), (2, 2, 3)], [(1, 1, 1), (2, 2, 5)]]
)
def test_handles_immediate_convergence(spark, rides):
    adjusted_df = adjusted_means(
        create_local_df(spark, rides, SCHEMA), "driver", "rider", "stars", 5
    )
    assert_rows(adjusted_df, solve_reference_effects(rides, 5))


def test_raises_when_solver_does_not_converge(spark):
    rides_df = create_local_df(
        spark, [(1, 1, 5), (1, 2, 1), (2, 2, 2), (3, 2, 5), (3, 1, 4)], SCHEMA
    )
    with pytest.raises(ConvergenceError):
        adjusted_means(rides_df, "driver", "rider", "stars", 0.1, max_steps=1)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert adjusted_driver_ratings(spark, empty_dir).count() == 0


def test_only_final_solver_state_remains_on_disk(spark, odd_dir):
    scratch_dir = f"{get_shared_dir(spark)}/ridelens"
    existing_entries = set(list_directory(spark, scratch_dir))
    ratings_df = adjusted_driver_ratings(spark, odd_dir)
    (new_entry,) = set(list_directory(spark, scratch_dir)) - existing_entries
    assert (
        all(new_entry in path for path in ratings_df.inputFiles())
        and ratings_df.count()
    )
