"""Tests for the random forest jobs: counts are exact and held-out performance is close to a least-squares baseline."""

import os
import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from ridelens.models.binning import learn_bins
from ridelens.models.examples import RIDE_FEATURES
from ridelens.models.forest import Forest
from ridelens.models.forest_training import (
    ForestTrainer,
    forest_trainer,
    parameter_grid,
)
from ridelens.models.layout import FeatureLayout, Features
from ridelens.operators.small_tables import create_local_df
from ridelens.operators.splits import DEFAULT_SPLITTER
from ridelens.plans.classification import predictions, training
from ridelens.plans.features.preparation import read_examples
from ridelens.settings import GO_LIVE_DATE, STUDY_DATE
from ridelens.sources.results import get_latest_results
from tests import brute_force
from tests.brute_force import ReferenceLasso, auc, get_one_hot_categories
from tests.support import assert_rows, collect_sorted_rows, write_tables

SMALL_FOREST_PARAMS = {"numTrees": 5, "maxDepth": 3}
TOY_FEATURES = Features(("x",), ("kind",))


@pytest.fixture(scope="module")
def train(sample_dir):
    return brute_force.examples(sample_dir).query("training")


@pytest.fixture(scope="module")
def held_out(sample_dir):
    return brute_force.examples(sample_dir).query("not training")


@pytest.fixture(scope="module")
def toy(spark):
    rng = random.Random(3)
    rows = [
        (x := rng.random(), rng.choice("abc"), int(rng.random() < x))
        for _ in range(3000)
    ]
    return create_local_df(
        spark, rows + [(0.5, "a", 1)] * 1500, "x double, kind string, y int"
    )


def predict_least_squares(train_pdf, test_pdf):
    return ReferenceLasso(
        train_pdf, get_one_hot_categories(train_pdf), 0.0, "high_rating"
    ).predict(test_pdf)


def least_squares_auc_by_fold(train):
    folds = [
        (train[train.fold != fold], train[train.fold == fold]) for fold in range(3)
    ]
    return [
        auc(predict_least_squares(train_pdf, val_pdf), val_pdf.high_rating)
        for train_pdf, val_pdf in folds
    ]


def test_classification_end_to_end(spark, sample_dir, train, held_out, tmp_path):
    (summary,) = training.high_rating_classification(
        spark, sample_dir, str(tmp_path)
    ).collect()
    assert (summary.n_train, summary.n_test) == (len(train), len(held_out))
    assert summary.n_test_high == held_out.high_rating.sum()
    assert (
        summary.auc
        > auc(predict_least_squares(train, held_out), held_out.high_rating) - 0.03
    )

    results = get_latest_results(spark, str(tmp_path))
    scored = results.read("predictions").toPandas()
    p_high = np.array([probs[1] for probs in scored.probability])
    is_high = scored.high_rating == 1
    assert summary.auc == pytest.approx(auc(p_high, is_high))
    assert (summary.tp, summary.fp) == (
        (is_high & (p_high > 0.5)).sum(),
        (~is_high & (p_high > 0.5)).sum(),
    )
    assert (summary.tp + summary.fn, summary.tn + summary.fp) == (
        is_high.sum(),
        (~is_high).sum(),
    )
    assert summary.accuracy == pytest.approx((is_high == (p_high > 0.5)).mean())

    roc_curve = results.read("roc_curve").toPandas().sort_values(["fp", "tp"])
    assert roc_curve.tp.max() == (~is_high).sum()
    assert np.trapezoid(roc_curve.tpr, roc_curve.fpr) == pytest.approx(summary.auc)
    dedup_mask = ~scored.ride_id.duplicated()
    assert summary.distinct_auc == pytest.approx(
        auc(p_high[dedup_mask], is_high[dedup_mask])
    )
    folds = results.read("validation").toPandas()
    assert len(folds) == 3
    assert_rows(
        results.read("validation_mean"),
        [(folds.hard_auc.mean(), folds.score_auc.mean())],
    )

    test_df = DEFAULT_SPLITTER.test_rows(read_examples(spark, sample_dir, STUDY_DATE))
    rescored = Forest.load(spark, results.path("model")).score(test_df)
    assert_rows(
        rescored.select(*scored.columns),
        collect_sorted_rows(results.read("predictions")),
    )


def test_kfold_validation(spark, sample_dir, train):
    folds = sorted(training.forest_kfold_validation(spark, sample_dir).collect())
    expected_counts = train.groupby("fold").high_rating.agg(["size", "sum"])
    assert [fold[:3] for fold in folds] == list(expected_counts.itertuples(name=None))
    for fold, baseline_auc in zip(folds, least_squares_auc_by_fold(train)):
        assert fold.score_auc > baseline_auc - 0.03
        assert 0.5 < fold.hard_auc < fold.score_auc


def test_depth_tuning_refits_best_model(spark, sample_dir, train, tmp_path):
    tuning_curve = sorted(
        training.forest_depth_tuning(spark, sample_dir, str(tmp_path)).collect()
    )
    assert [point[:2] for point in tuning_curve] == [
        (depth, len(train)) for depth in (3, 5, 8)
    ]
    assert (
        min(point.score_auc for point in tuning_curve)
        > np.mean(least_squares_auc_by_fold(train)) - 0.05
    )
    (best,) = [point for point in tuning_curve if point.is_best]
    assert best.hard_auc == max(point.hard_auc for point in tuning_curve)
    saved_forest = Forest.load(
        spark, get_latest_results(spark, str(tmp_path)).path("model")
    )
    assert (saved_forest.trees.getNumTrees, saved_forest.trees.getMaxDepth()) == (
        100,
        best.max_depth,
    )


def test_probabilities_for_test_rides(spark, sample_dir, train, held_out):
    rides = held_out.drop_duplicates("ride_id").sort_values("ride_id")
    scored = (
        predictions.predict_high_rating(spark, sample_dir)
        .toPandas()
        .sort_values("ride_id")
    )
    assert (
        scored[["ride_id", "high_rating"]].values.tolist()
        == rides[["ride_id", "high_rating"]].values.tolist()
    )
    assert np.allclose(scored.p_low + scored.p_high, 1)
    assert (scored.prediction == (scored.p_high > scored.p_low)).all()
    assert abs(scored.p_high.mean() - train.high_rating.mean()) < 0.05
    assert (
        auc(scored.p_high, scored.high_rating)
        > auc(predict_least_squares(train, rides), rides.high_rating) - 0.03
    )
    assert (
        rides.merge(scored, on="ride_id")
        .groupby(list(RIDE_FEATURES.names))
        .p_high.nunique()
        .max()
        == 1
    )


def test_driver_risk(spark, sample_dir, train, held_out):
    rides = held_out.assign(
        low=1 - held_out.high_rating, bar=1 - predict_least_squares(train, held_out)
    )
    expected = rides.groupby("driver_id").agg(
        n_test=("low", "size"), n_low=("low", "sum"), bar=("bar", "mean")
    )
    risks = (
        predictions.driver_risk_scores(spark, sample_dir)
        .toPandas()
        .sort_values("driver_id")
    )
    assert (
        risks.drop(columns="risk").values.tolist()
        == expected.reset_index().drop(columns="bar").values.tolist()
    )

    def weighted_mse(risk):
        return np.average(
            (risk.to_numpy() - expected.n_low / expected.n_test) ** 2,
            weights=expected.n_test,
        )

    assert weighted_mse(risks.risk) < 1.15 * weighted_mse(expected.bar)


def test_importances_match_mllib_forest_fit_on_raw_rows(spark, sample_dir):
    examples = DEFAULT_SPLITTER.training_rows(
        read_examples(spark, sample_dir, STUDY_DATE)
    )
    layout = FeatureLayout.learn(examples, RIDE_FEATURES)
    mllib_model = RandomForestClassifier(
        labelCol="high_rating", numTrees=100, seed=1
    ).fit(layout.encode(examples))
    importances = dict(
        predictions.forest_feature_importance(spark, sample_dir).collect()
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert importances == pytest.approx(
        Forest(layout, {}, mllib_model).importances(), abs=0.1
    )


def test_large_training_set_matches_baseline_auc_and_mllib_importances(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    examples_pdf = brute_force.examples(data_dir)
    examples = read_examples(spark, data_dir, STUDY_DATE)
    train_pdf = examples_pdf[examples_pdf.training]
    test_pdf = examples_pdf[~examples_pdf.training]
    train_df = DEFAULT_SPLITTER.training_rows(examples)
    assert len(train_pdf) > 90_000

    forest = predictions.fit_high_rating_forest(train_df, STUDY_DATE)
    scored = (
        forest.score(DEFAULT_SPLITTER.test_rows(examples))
        .select(col("probability")[1], "high_rating")
        .toPandas()
    )
    baseline_auc = auc(predict_least_squares(train_pdf, test_pdf), test_pdf.high_rating)
    assert auc(scored.iloc[:, 0], scored.high_rating) > baseline_auc - 0.03
    encoded_df = forest.layout.encode(train_df.repartition(8, "ride_id"))
    mllib_model = RandomForestClassifier(
        labelCol="high_rating", numTrees=100, seed=1
    ).fit(encoded_df)
    assert forest.importances() == pytest.approx(
        Forest(forest.layout, {}, mllib_model).importances(), abs=0.1
    )


def test_bootstrap_samples_duplicate_examples_individually(spark):
    examples = spark.range(400_000).selectExpr("0D AS x", "'a' AS kind", "id % 2 AS y")
    with forest_trainer(examples, TOY_FEATURES, "y") as trainer:
        trees = trainer.fit({"numTrees": 30, "maxDepth": 0}).trees.trees
    positive_rates = [
        tree.predictProbability(Vectors.dense([0.0]))[1] for tree in trees
    ]
    assert np.std(positive_rates) == pytest.approx(0.5 / 400_000**0.5, rel=0.5)


def test_roc_curve_is_correct_and_jobs_reuse_saved_forest(
    spark, sample_dir, train, held_out, tmp_path, monkeypatch
):
    roc_curve = predictions.forest_roc_curve(spark, sample_dir, str(tmp_path / "out"))
    points = roc_curve.toPandas().sort_values(["fp", "tp"])
    results = get_latest_results(spark, str(tmp_path / "out"))
    scores = results.read("scores").toPandas()
    p_low = np.array([probs[0] for probs in scores.probability])
    is_low = scores.high_rating == 0
    expected_counts = [
        [((p_low >= threshold) & mask).sum() for mask in (is_low, ~is_low)]
        for threshold in np.unique(p_low)[::-1]
    ]
    assert len(scores) == len(held_out) and points[["tp", "fp"]].values.tolist() == [
        [0, 0],
        *expected_counts,
    ]
    roc_auc = np.trapezoid(points.tpr, points.fpr)
    assert roc_auc == pytest.approx(auc(p_low, is_low)) and roc_auc == pytest.approx(
        results.read("area").first().auc
    )
    assert (
        roc_auc
        > auc(predict_least_squares(train, held_out), held_out.high_rating) - 0.03
    )

    model_dir = str(tmp_path / "model")
    examples = read_examples(spark, sample_dir, STUDY_DATE)
    predictions.fit_high_rating_forest(
        DEFAULT_SPLITTER.training_rows(examples), STUDY_DATE
    ).save(spark, model_dir)
    monkeypatch.delattr(ForestTrainer, "fit")
    assert_rows(
        predictions.forest_roc_curve(
            spark, sample_dir, as_of=None, model_dir=model_dir
        ),
        collect_sorted_rows(roc_curve),
    )
    for job in (
        predictions.predict_high_rating,
        predictions.driver_risk_scores,
        predictions.forest_feature_importance,
    ):
        assert not job(spark, sample_dir, model_dir=model_dir).isEmpty()


def test_saved_forest_scores_rides_since_go_live(
    spark, sample_dir, tmp_path, monkeypatch
):
    train_pdf = brute_force.examples(sample_dir).query(f"date_time < '{GO_LIVE_DATE}'")
    new_rides_sql = f"SELECT DISTINCT * FROM joined_all WHERE NOT cancelled AND date_time >= '{GO_LIVE_DATE}'"
    result = predictions.saved_forest_scoring(spark, sample_dir, str(tmp_path))
    scored = brute_force.query_with_features(sample_dir, new_rides_sql).merge(
        result.toPandas(), "outer", "ride_id", validate="1:1"
    )

    is_missing = scored[list(RIDE_FEATURES.names)].isna().any(axis=1)
    is_known = scored.vehicle_color.isin(
        train_pdf.vehicle_color
    ) & scored.vehicle_make.isin(train_pdf.vehicle_make)
    assert list(scored.status) == list(
        np.select([is_missing, is_known], ["missing", "ok"], "unseen")
    )
    assert set(scored.status) == {"missing", "ok", "unseen"}
    assert (scored.p_high.isna() == is_missing).all() and (
        scored.prediction.isna() == is_missing
    ).all()
    rated = scored[~is_missing].dropna(subset="star_rating")
    assert (rated.prediction == (rated.p_high > 0.5)).all()
    is_high = (rated.star_rating > 4).astype(int)
    assert (
        auc(rated.p_high, is_high)
        > auc(predict_least_squares(train_pdf, rated), is_high) - 0.03
    )

    monkeypatch.delattr(ForestTrainer, "fit")
    model_dir = get_latest_results(spark, str(tmp_path)).path("model")
    assert_rows(
        predictions.saved_forest_scoring(
            spark, sample_dir, as_of=None, model_dir=model_dir
        ),
        collect_sorted_rows(result),
    )


def test_forest_is_independent_of_partitioning(toy):
    def fit_and_score(df):
        with forest_trainer(
            df.withColumn("x", F.round("x", 1)), TOY_FEATURES, "y"
        ) as trainer:
            return collect_sorted_rows(trainer.fit(SMALL_FOREST_PARAMS).score(toy))

    assert fit_and_score(toy.coalesce(1)) == fit_and_score(toy.repartition(7))


def test_binned_features_are_split_at_thresholds(toy):
    with forest_trainer(toy, TOY_FEATURES, "y") as trainer:
        rules = trainer.fit(SMALL_FOREST_PARAMS).trees.toDebugString
    assert "feature 0 <=" in rules and "feature 0 in" not in rules


def test_cross_validation_handles_single_example_folds(spark):
    examples = create_local_df(
        spark,
        [(0.1, "a", 0, 0), (0.9, "b", 1, 1)],
        "x double, kind string, y int, fold int",
    )
    with forest_trainer(examples, TOY_FEATURES, "y", "fold") as trainer:
        folds = trainer.cross_validate([SMALL_FOREST_PARAMS], n_folds=3).drop(
            "candidate"
        )
        assert_rows(
            folds, [(0, 1, 0, None, None), (1, 1, 1, None, None), (2, 0, 0, None, None)]
        )


def test_aggregated_examples_preserve_total_weight(toy):
    with forest_trainer(toy, TOY_FEATURES, "y") as trainer:
        zero_depth_forest = trainer.fit({"maxDepth": 0})
    predicted, actual = (
        zero_depth_forest.score(toy).agg(avg(col("probability")[1]), avg("y")).first()
    )
    assert predicted == pytest.approx(actual, abs=0.01)


def test_scoring_works_in_session_with_observed_metrics(toy):
    toy.observe(Observation(), count("*")).collect()
    with forest_trainer(toy, TOY_FEATURES, "y") as trainer:
        assert (
            len(trainer.fit(SMALL_FOREST_PARAMS).score(toy.repartition(2)).collect())
            == toy.count()
        )


def test_bins_are_equal_frequency_unless_cardinality_is_low(spark):
    df = spark.range(3200).select(
        col("id").alias("many"), (col("id") < 10).cast("int").alias("rare")
    )
    bins = learn_bins(df, ["many", "rare"], 32)
    assert bins["many"] == pytest.approx(range(100, 3200, 100), abs=2)
    assert bins["rare"] == [1]


def test_frequent_value_gets_one_bin_without_reducing_bin_count(spark):
    df = spark.range(9000).select(
        when(col("id") % 3 == 0, 4500).otherwise(col("id")).alias("x")
    )
    bin_edges = learn_bins(df, ["x"], 32)["x"]
    assert len(bin_edges) == 31
    assert bin_edges[bin_edges.index(4500) + 1] < 4520


def test_parameter_grid_accepts_only_forest_params(spark):
    assert parameter_grid({"maxDepth": [3, 5], "numTrees": [7]}) == [
        {"maxDepth": 3, "numTrees": 7},
        {"maxDepth": 5, "numTrees": 7},
    ]
    with pytest.raises(ValueError, match="regParam"):
        parameter_grid({"maxDepth": [3], "regParam": [0.0, 0.1]})


@pytest.mark.parametrize("rating", [2, 5])
def test_handles_single_class_and_constant_features(spark, tmp_path, rating):
    rows = [
        (
            ride_id,
            1,
            None,
            False,
            rating,
            None,
            date(1980, 1, 1),
            100,
            2015,
            "red",
            "Alba",
        )
        for ride_id in range(60)
    ]
    data_dir = write_tables(tmp_path, {"joined_all": rows})
    (summary,) = training.high_rating_classification(spark, data_dir).collect()
    assert (summary.auc, summary.accuracy) == (None, 1.0)
    assert {
        row.importance
        for row in predictions.forest_feature_importance(spark, data_dir).collect()
    } == {0.0}


def test_counts_are_exact_on_edge_case_tables(spark, odd_dir, no_broadcasts):
    examples = brute_force.examples(odd_dir)
    (summary,) = training.high_rating_classification(spark, odd_dir).collect()
    assert (summary.n_train, summary.n_test) == (
        examples.training.sum(),
        (~examples.training).sum(),
    )
    assert summary.tp + summary.tn + summary.fp + summary.fn == summary.n_test


def test_empty_input_returns_null_metrics(spark, empty_dir):
    assert_rows(
        training.high_rating_classification(spark, empty_dir),
        [(0, 0, 0, None, 0, 0, 0, 0, *[None] * 5)],
    )
    assert_rows(
        training.forest_kfold_validation(spark, empty_dir),
        [(fold, 0, 0, None, None) for fold in range(3)],
    )
    assert predictions.predict_high_rating(spark, empty_dir).count() == 0
    assert predictions.saved_forest_scoring(spark, empty_dir).count() == 0
    assert_rows(
        predictions.forest_roc_curve(spark, empty_dir), [(None, 0, 0, None, None)]
    )
