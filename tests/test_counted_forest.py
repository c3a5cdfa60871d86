"""Tests for forests trained on aggregated cell counts.

They must match MLlib's trees when training is deterministic, and perform comparably when it is randomized.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, spark_partition_id

from ridelens.models import counted_forest, forest_training
from ridelens.models.examples import RIDE_FEATURES
from ridelens.models.forest import Forest
from ridelens.models.forest_training import ForestTrainer, forest_trainer
from ridelens.models.layout import Features
from ridelens.operators.splits import DEFAULT_SPLITTER
from ridelens.plans.features.preparation import read_examples
from ridelens.settings import STUDY_DATE
from tests import brute_force
from tests.brute_force import ReferenceLasso, auc, get_one_hot_categories

FEATURES = Features(("x", "z"), ("kind",))


def make_toy_dataset(spark, n_examples):
    df = spark.range(0, n_examples, 1, 4).selectExpr(
        "id",
        "id % 19 AS x",
        "id % 5 AS z",
        "string(id % 7 % 4) AS kind",
        "int(id % 3) AS fold",
    )
    return df.withColumn(
        "y", expr("int(rand(1) < x / 40 + z / 15 + if(kind = '1', 0.3, 0))")
    )


def predict_probabilities(forest, df):
    return [row[0] for row in forest.score(df).select(col("probability")[1]).collect()]


@pytest.mark.parametrize(
    "params",
    [
        {},
        {"impurity": "entropy", "minInstancesPerNode": 150},
        {"minInfoGain": 0.01, "minWeightFractionPerNode": 0.05},
    ],
)
def test_deterministic_trees_match_mllib(spark, params):
    examples = make_toy_dataset(spark, 4000)
    forests = []
    for max_unfolded in (0, 4000):
        with forest_trainer(
            examples, FEATURES, "y", max_unfolded=max_unfolded
        ) as trainer:
            forests.append(
                trainer.fit(
                    {
                        "numTrees": 2,
                        "bootstrap": False,
                        "featureSubsetStrategy": "all",
                        **params,
                    }
                )
            )
    counted_model, mllib_model = forests
    assert counted_model.trees.totalNumNodes == mllib_model.trees.totalNumNodes > 10
    assert predict_probabilities(counted_model, examples) == pytest.approx(
        predict_probabilities(mllib_model, examples), abs=1e-12
    )
    assert counted_model.importances() == pytest.approx(
        mllib_model.importances(), abs=1e-12
    )


def test_tuning_large_dataset_trains_on_cell_counts_once_per_fold(spark, monkeypatch):
    depths = []
    original_grow_trees = forest_training.grow_trees

    def spy_grow_trees(cells, layout, estimator):
        depths.append(estimator.getMaxDepth())
        return original_grow_trees(cells, layout, estimator)

    monkeypatch.setattr(forest_training, "grow_trees", spy_grow_trees)
    monkeypatch.delattr(ForestTrainer, "_unfolded")
    candidates = [{"numTrees": 4, "maxDepth": depth} for depth in (1, 3)]
    with forest_trainer(
        make_toy_dataset(spark, 300_000), FEATURES, "y", "fold"
    ) as trainer:
        cv_results = sorted(trainer.cross_validate(candidates, 3).collect())
        assert depths == [3, 3, 3]
        assert cv_results[:3] == sorted(
            trainer.cross_validate(candidates[:1], 3).collect()
        )
    assert all(
        deep.score_auc > shallow.score_auc
        for shallow, deep in zip(cv_results[:3], cv_results[3:])
    )


def test_bootstrap_draws_per_task_stay_bounded_as_cells_increase(spark, monkeypatch):
    max_partition_sizes = []
    original_drawn_blocks = counted_forest._drawn_blocks

    def spy_drawn_blocks(*args):
        blocks = original_drawn_blocks(*args)
        partition_sizes = blocks.groupBy(spark_partition_id()).agg(
            F.sum(length("draws"))
        )
        max_partition_sizes.append(max(size for _, size in partition_sizes.collect()))
        return blocks

    monkeypatch.setattr(counted_forest, "_drawn_blocks", spy_drawn_blocks)
    monkeypatch.setattr(counted_forest, "_DRAWS_PER_BLOCK", 5000)
    monkeypatch.setattr(counted_forest, "_BLOCKS_PER_TASK", 1)
    for n_values in (4, 19):
        with forest_trainer(
            make_toy_dataset(spark, 20_000).where(col("x") < n_values),
            FEATURES,
            "y",
            max_unfolded=0,
        ) as trainer:
            trainer.fit({"numTrees": 2, "maxDepth": 1})
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]


def test_counted_forest_is_comparable_to_mllib_and_survives_save_and_load(
    spark, sample_dir, tmp_path
):
    examples_pdf = brute_force.examples(sample_dir)
    examples = read_examples(spark, sample_dir, STUDY_DATE)
    forests = []
    train_df = DEFAULT_SPLITTER.training_rows(examples)
    test_df = DEFAULT_SPLITTER.test_rows(examples)
    for max_unfolded in (0, len(examples_pdf)):
        with forest_trainer(
            train_df, RIDE_FEATURES, "high_rating", max_unfolded=max_unfolded
        ) as trainer:
            forests.append(trainer.fit())
    counted_model, mllib_model = forests
    assert counted_model.importances() == pytest.approx(
        mllib_model.importances(), abs=0.1
    )

    train_pdf = examples_pdf[examples_pdf.training]
    test_pdf = examples_pdf[~examples_pdf.training]
    baseline_auc = auc(
        ReferenceLasso(
            train_pdf, get_one_hot_categories(train_pdf), 0.0, "high_rating"
        ).predict(test_pdf),
        test_pdf.high_rating,
    )
    scored = (
        counted_model.score(test_df)
        .select(col("probability")[1].alias("p_high"), "high_rating")
        .toPandas()
    )
    assert auc(scored.p_high, scored.high_rating) > baseline_auc - 0.03
    assert abs(np.mean(scored.p_high) - train_pdf.high_rating.mean()) < 0.05

    counted_model.save(spark, str(tmp_path / "model"))
    assert predict_probabilities(
        Forest.load(spark, str(tmp_path / "model")), test_df
    ) == predict_probabilities(counted_model, test_df)
