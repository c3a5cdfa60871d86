"""Tests for feature layouts, linear models and the moment-based and MLlib lasso trainers."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id, upper

from ridelens.models import lasso
from ridelens.models.lasso import MomentTrainer, RowTrainer, every_part, lasso_trainer
from ridelens.models.layout import FeatureLayout, Features, category_codes
from ridelens.models.linear import LinearModel
from ridelens.operators.small_tables import create_local_df
from tests.support import assert_rows, settings

FEATURES = Features(numeric=("x", "year"), categorical=("kind",))


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(600):
        x = rng.gauss(0, 1)
        year = rng.randrange(2000, 2024)
        kind = rng.choice("aaabbcd")
        rows.append(
            (
                rng.choice([0, 1, None]),
                x,
                year,
                kind,
                x + year / 20 + (kind == "b") + rng.gauss(0, 1),
            )
        )
    return create_local_df(
        spark, rows, "part int, x double, year int, kind string, y double"
    ).repartition(5)


@pytest.mark.parametrize("trainer_class", [MomentTrainer, RowTrainer])
def test_single_feature_fit_matches_closed_form(spark, trainer_class):
    train_df = create_local_df(spark, [(0, 5), (0, 4), (1, 3), (1, 2)], "x int, y int")
    trainer = trainer_class(train_df, Features(("x",)), "y")
    models = trainer.fit_path(trainer.layout(), [0.0, 0.1, 1.5])
    assert [
        value for model in models for value in (*model.coefficients, model.intercept)
    ] == pytest.approx([-2, 4.5, -1.8, 4.4, 0, 3.5], abs=1e-6)


def test_moment_trainer_matches_mllib(examples):
    def fit_and_evaluate(trainer):
        models = trainer.fit_path(
            trainer.layout(), [0.0, 0.05, 0.3], lambda split: split.part != 1
        )
        metrics = trainer.measure(models, lambda split: split.part == 1)
        return [value for model in models for _, value in model.terms()] + [
            v for m in metrics for v in m
        ]

    moment_trainer, row_trainer = (
        cls(examples, FEATURES, "y", ["part"]) for cls in (MomentTrainer, RowTrainer)
    )
    assert moment_trainer.sizes == row_trainer.sizes
    assert moment_trainer.layout() == row_trainer.layout()
    assert fit_and_evaluate(moment_trainer) == pytest.approx(
        fit_and_evaluate(row_trainer), rel=1e-4, abs=1e-4
    )


@pytest.mark.parametrize("limit", ["MAX_CELLS", "MAX_SUMMARISED_CATEGORIES"])
def test_falls_back_to_mllib_when_summary_exceeds_limit(examples, monkeypatch, limit):
    assert isinstance(lasso_trainer(examples, FEATURES, "y"), MomentTrainer)
    monkeypatch.setattr(lasso, limit, 3)
    assert isinstance(lasso_trainer(examples, FEATURES, "y"), RowTrainer)


def test_collinear_features_converge_to_least_squares_fit(examples):
    def compute_rmse(df, features):
        trainer = MomentTrainer(df, features, "y")
        return trainer.measure([trainer.fit(trainer.layout(), 0.0)], every_part)[0].rmse

    collinear_df = examples.withColumns({"x2": col("x") * 3, "kind2": upper("kind")})
    assert compute_rmse(
        collinear_df, Features(("x", "x2", "year"), ("kind", "kind2"))
    ) == pytest.approx(compute_rmse(examples, FEATURES))


def test_categories_are_indexed_by_frequency_then_byte_order(spark):
    df = create_local_df(
        spark,
        [(value,) for value in ["z", "z", "c", "b", "𝒵", "ﬁ", None]],
        "kind string",
    )
    order = ["z", "b", "c", "ﬁ", "𝒵"]
    assert FeatureLayout.learn(df, Features((), ("kind",))).categories == {
        "kind": order
    }
    codes_df = category_codes(df, ["kind"]).select(
        "category", "category_index", "has_slot"
    )
    assert_rows(
        codes_df, [(value, code, value != "𝒵") for code, value in enumerate(order)]
    )


def test_tied_categories_are_indexed_across_partitions(spark):
    values = [f"{number:04d}" for number in [*range(2000), *range(1990, 2000)]]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = create_local_df(
            spark, [(value, "only") for value in values], "kind string, single string"
        )
        codes_df = category_codes(df, ["kind", "single"]).select(
            "category", "category_index", "has_slot"
        )
        order = values[2000:] + values[:1990]
        assert_rows(
            codes_df,
            [
                ("only", 0, False),
                *((value, code, code < 1999) for code, value in enumerate(order)),
            ],
        )
        assert (
            codes_df.withColumn("task", spark_partition_id())
            .toPandas()
            .task.value_counts()
            .max()
            < 1000
        )


def test_last_and_unseen_categories_encode_as_zeros(spark):
    layout = FeatureLayout(["x"], {"kind": ["a", "", "c"], "single": ["only"]})
    rows = [(7, kind, "only") for kind in ("a", "", "c", "new")]
    encoded_df = layout.encode(
        create_local_df(spark, rows, "x int, kind string, single string")
    )
    assert [slot.name for slot in layout.slots] == ["x", "kind=a", "kind="]
    assert encoded_df.columns == ["x", "kind", "single", "features"]
    assert [list(row.features.toArray()) for row in encoded_df.collect()] == [
        [7, 1, 0],
        [7, 0, 1],
        [7, 0, 0],
        [7, 0, 0],
    ]


def test_save_and_load_preserves_predictions(spark, tmp_path):
    model = LinearModel(
        FeatureLayout(["x", "unused"], {"kind": ["é", "b", "c"]}),
        0.1,
        1.0,
        [2.0, 0.0, 10.0, 0.0],
    )
    model.save(spark, str(tmp_path))
    loaded_model = LinearModel.load(spark, str(tmp_path))
    assert loaded_model == model
    rows = [(1, 0, "é"), (1, 0, "c"), (1, 0, "new"), (1, 0, None), (1, None, "é")]
    predictions_df = create_local_df(
        spark, rows, "x int, unused int, kind string"
    ).select(loaded_model.prediction())
    assert [value for (value,) in predictions_df.collect()] == [
        13.0,
        3.0,
        3.0,
        None,
        None,
    ]
