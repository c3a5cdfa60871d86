"""Tests comparing the lasso jobs with an independent reference implementation fitted on row-level data."""

from datetime import date, datetime

import numpy as np
import pytest

from ridelens.models.linear import LinearModel
from ridelens.plans.regression import serving, training
from ridelens.sources.results import get_latest_results
from ridelens.streaming.modelling import stream_score_rides
from tests import brute_force
from tests.brute_force import REG_PARAMS, ReferenceLasso, get_one_hot_categories
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows,
    split_hash_fraction,
    collect_sorted_rows,
    write_tables,
)

TOLERANCE = 1e-7


class ReferenceStudy:
    """Brute-force reference models and tuning results for one data directory."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.examples = brute_force.examples(data_dir)
        self.slots = get_one_hot_categories(self.examples)
        self.train, self.test = (
            self.examples[self.examples.training],
            self.examples[~self.examples.training],
        )
        self.path = {
            penalty: ReferenceLasso(self.train, self.slots, penalty)
            for penalty in REG_PARAMS
        }
        self.curves = {
            "holdout": self._curve([self.train.holdout]),
            "kfold": self._curve([self.train.fold == fold for fold in range(3)]),
        }
        self.best = {
            tuner: min(curve, key=curve.get) for tuner, curve in self.curves.items()
        }

    def _curve(self, val_masks):
        def compute_rmse(penalty, val_mask):
            return ReferenceLasso(self.train[~val_mask], self.slots, penalty).rmse(
                self.train[val_mask]
            )

        return {
            penalty: float(np.mean([compute_rmse(penalty, mask) for mask in val_masks]))
            for penalty in REG_PARAMS
        }


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def expected(request):
    return ReferenceStudy(request.getfixturevalue(request.param))


def test_coefficients(spark, expected):
    assert_rows(
        training.lasso_coefficients(spark, expected.data_dir),
        expected.path[0.02].terms(),
        TOLERANCE,
    )


def test_penalty_path(spark, expected):
    expected_rows = [
        (
            penalty,
            model.rmse(expected.train),
            model.r2(expected.train),
            int(np.count_nonzero(model.coefficients)),
        )
        for penalty, model in expected.path.items()
    ]
    assert_rows(
        training.lasso_penalty_path(spark, expected.data_dir), expected_rows, TOLERANCE
    )


def test_holdout_tuning_saves_refitted_best_model(spark, expected, tmp_path):
    best_penalty = expected.best["holdout"]
    n_validation = int(expected.train.holdout.sum())
    expected_rows = [
        (
            penalty,
            len(expected.train) - n_validation,
            n_validation,
            rmse,
            penalty == best_penalty,
        )
        for penalty, rmse in expected.curves["holdout"].items()
    ]
    assert_rows(
        training.lasso_holdout_tuning(spark, expected.data_dir, str(tmp_path)),
        expected_rows,
        TOLERANCE,
    )
    saved_model = LinearModel.load(
        spark, get_latest_results(spark, str(tmp_path)).path("model")
    )
    assert dict(saved_model.terms()) == pytest.approx(
        dict(expected.path[best_penalty].terms()), abs=TOLERANCE
    )


def test_kfold_tuning(spark, expected):
    expected_rows = [
        (penalty, rmse, penalty == expected.best["kfold"])
        for penalty, rmse in expected.curves["kfold"].items()
    ]
    assert_rows(
        training.lasso_kfold_tuning(spark, expected.data_dir), expected_rows, TOLERANCE
    )


def test_tuned_model_summary_covers_holdout_and_kfold(spark, expected, tmp_path):
    best_models = {
        tuner: (penalty, expected.path[penalty])
        for tuner, penalty in expected.best.items()
    }
    expected_rows = [
        (t, penalty, model.rmse(expected.train), model.r2(expected.train))
        for t, (penalty, model) in best_models.items()
    ]
    assert_rows(
        training.tuned_model_summary(spark, expected.data_dir, str(tmp_path)),
        expected_rows,
        TOLERANCE,
    )
    expected_terms = [
        (tuner, *term)
        for tuner, (_, model) in best_models.items()
        for term in model.terms()
    ]
    assert_rows(
        get_latest_results(spark, str(tmp_path)).read("coefficients"),
        expected_terms,
        TOLERANCE,
    )


def test_predictions_for_test_rides(spark, expected):
    rides = expected.test.drop_duplicates("ride_id")
    expected_rows = zip(
        rides.ride_id.tolist(),
        rides.star_rating.tolist(),
        expected.path[0.02].predict(rides).tolist(),
    )
    assert_rows(
        training.predict_rating(spark, expected.data_dir), expected_rows, TOLERANCE
    )


def test_rating_regression_end_to_end(spark, expected, tmp_path):
    train = expected.train
    test = expected.test
    best_penalty = expected.best["kfold"]
    model = expected.path[best_penalty]
    expected_row = (
        best_penalty,
        len(train),
        len(test),
        model.rmse(train),
        model.r2(train),
        model.rmse(test),
        model.r2(test),
    )
    assert_rows(
        training.rating_regression(spark, expected.data_dir, str(tmp_path)),
        [expected_row],
        TOLERANCE,
    )

    results = get_latest_results(spark, str(tmp_path))
    predictions = zip(
        test.ride_id.tolist(), test.star_rating.tolist(), model.predict(test).tolist()
    )
    assert_rows(results.read("predictions"), predictions, TOLERANCE)
    assert results.read("tuning_curves").count() == 2 * len(REG_PARAMS)
    status_counts = dict(results.read("funnel").select("status", "n_rides").collect())
    assert status_counts["example"] == len(expected.examples)
    assert (
        results.read("set_aside").count()
        == status_counts["unrated"] + status_counts["missing_feature"]
    )


def test_monthly_backtest(spark, expected):
    dated_examples = expected.examples.dropna(subset="date_time")
    months = dated_examples.date_time.dt.to_period("M")
    expected_rows = []
    for month in sorted(set(months))[1:]:
        train = dated_examples[months < month]
        test = dated_examples[months == month]
        baseline_rmse = float(
            np.sqrt(((test.star_rating - train.star_rating.mean()) ** 2).mean())
        )
        model = ReferenceLasso(train, get_one_hot_categories(train), 0.02)
        expected_rows.append(
            (
                month.start_time.date(),
                len(train),
                len(test),
                model.rmse(test),
                baseline_rmse,
            )
        )
    assert_rows(
        serving.monthly_backtest(spark, expected.data_dir), expected_rows, TOLERANCE
    )


def test_unrated_rides_are_scored_with_saved_model(
    spark, expected, no_broadcasts, tmp_path, monkeypatch
):
    rides = brute_force.query_with_features(
        expected.data_dir,
        """SELECT DISTINCT rides.id AS ride_id, birth_date AS driver_birth_date, median_income AS driver_median_income,
                  vehicle_year, vehicle_color, vehicle_make,
                  (SELECT min(review) FROM ride_reviews WHERE ride_reviews.ride_id = rides.id) AS review
           FROM rides LEFT JOIN drivers ON driver_id = drivers.id
           WHERE NOT cancelled AND star_rating IS NULL""",
    )
    predictions = ReferenceLasso(
        expected.examples, expected.slots, 0.02
    ).predict_or_null(rides)
    expected_rows = list(
        zip(rides.ride_id.tolist(), rides.reviewed.tolist(), predictions)
    )
    assert_rows(
        serving.score_unrated_rides(spark, expected.data_dir, str(tmp_path)),
        expected_rows,
        TOLERANCE,
    )

    monkeypatch.delattr(serving, "fit_rating_model")
    model_dir = get_latest_results(spark, str(tmp_path)).path("model")
    assert_rows(
        serving.score_unrated_rides(spark, expected.data_dir, model_dir=model_dir),
        expected_rows,
        TOLERANCE,
    )


def test_stream_scoring_uses_model_trained_on_earlier_months(spark, expected):
    train = expected.examples[expected.examples.date_time < datetime(2024, 4, 1)]
    rides = brute_force.query_with_features(
        expected.data_dir,
        "SELECT DISTINCT * FROM joined_all WHERE NOT cancelled AND date_time >= '2024-04-01'",
    )
    expected_rows = zip(
        rides.ride_id.tolist(),
        ReferenceLasso(train, get_one_hot_categories(train), 0.02).predict_or_null(
            rides
        ),
    )
    assert_rows(stream_score_rides(spark, expected.data_dir), expected_rows, TOLERANCE)


def test_tuning_has_no_leakage_from_test_labels(spark, odd_dir, tmp_path):
    modified_rows = [
        (
            (*row[:4], 1, *row[5:])
            if row[4] is not None and split_hash_fraction(12345, row[0]) >= 0.8
            else row
        )
        for row in generate_edge_case_tables()["joined_all"]
    ]
    modified_dir = write_tables(tmp_path, {"joined_all": modified_rows})
    assert_rows(
        training.lasso_kfold_tuning(spark, modified_dir),
        collect_sorted_rows(training.lasso_kfold_tuning(spark, odd_dir)),
    )


def test_constant_ratings_and_features(spark, tmp_path):
    rows = [
        (
            ride_id,
            1,
            None,
            False,
            3,
            None,
            date(1980, 1, 1),
            47_123,
            2015,
            "red",
            "Alba",
        )
        for ride_id in range(300)
    ]
    data_dir = write_tables(tmp_path, {"joined_all": rows}, n_files=7)
    zero_coefficients = [(feature, 0.0) for feature in brute_force.NUMERIC_FEATURES]
    assert_rows(
        training.lasso_coefficients(spark, data_dir, reg_param=0.0),
        [("intercept", 3.0), *zero_coefficients],
    )
    summary_df = training.rating_regression(spark, data_dir).drop("n_train", "n_test")
    assert_rows(summary_df, [(0.0, 0.0, None, 0.0, None)])


def test_empty_input_returns_null_metrics(spark, empty_dir):
    assert_rows(
        training.rating_regression(spark, empty_dir),
        [(0.0, 0, 0, None, None, None, None)],
    )
    for job in (
        training.predict_rating,
        serving.monthly_backtest,
        serving.score_unrated_rides,
        stream_score_rides,
    ):
        assert job(spark, empty_dir).count() == 0
