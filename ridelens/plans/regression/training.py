"""Training, tuning and evaluation of the lasso rating model."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelens.models.examples import (
    RIDE_FEATURES,
    labelled_examples,
    ride_funnel,
    excluded_rides,
)
from ridelens.models.linear import LinearModel
from ridelens.models.tuning import (
    LassoStudy,
    LassoTuner,
    TuningResult,
    is_holdout,
    is_training,
)
from ridelens.operators.small_tables import create_local_df
from ridelens.operators.splits import DEFAULT_SPLITTER, HashSplitter
from ridelens.plans.features.preparation import read_examples
from ridelens.settings import REG_PARAM_GRID, DEFAULT_REG_PARAM, STUDY_DATE
from ridelens.sources.results import publishing
from ridelens.sources.tables import read_table


def _create_study(examples: DataFrame, split: HashSplitter) -> LassoStudy:
    return LassoStudy(examples, RIDE_FEATURES, "star_rating", split)


def _create_tuner(examples: DataFrame, split: HashSplitter) -> LassoTuner:
    return LassoTuner(examples, RIDE_FEATURES, "star_rating", split)


def _tune_holdout_and_kfold(
    tuner: LassoTuner, grid: Sequence[float]
) -> dict[str, TuningResult]:
    return {"holdout": tuner.tune_by_holdout(grid), "kfold": tuner.tune_by_folds(grid)}


def _predict_test_set(
    examples: DataFrame, model: LinearModel, split: HashSplitter
) -> DataFrame:
    return split.test_rows(examples).select(
        "ride_id", "star_rating", model.prediction().alias("prediction")
    )


def _build_tuning_curves(
    spark: SparkSession, tuning_results: Mapping[str, TuningResult]
) -> DataFrame:
    rows = [
        (method, reg_param, rmse, reg_param == tuning.winner.reg_param)
        for method, tuning in tuning_results.items()
        for reg_param, rmse in tuning.curve.items()
    ]
    return create_local_df(
        spark,
        rows,
        "tuner string, reg_param double, validation_rmse double, is_best boolean",
    )


def _summarize_best_models(
    spark: SparkSession, tuning_results: Mapping[str, TuningResult]
) -> DataFrame:
    rows = [
        (
            method,
            tuning.winner.reg_param,
            tuning.training_fit.rmse,
            tuning.training_fit.r2,
        )
        for method, tuning in tuning_results.items()
    ]
    return create_local_df(
        spark,
        rows,
        "tuner string, reg_param double, train_rmse double, train_r2 double",
    )


def _build_coefficient_table(
    spark: SparkSession, tuning_results: Mapping[str, TuningResult]
) -> DataFrame:
    rows = [
        (method, *term)
        for method, tuning in tuning_results.items()
        for term in tuning.winner.terms()
    ]
    return create_local_df(spark, rows, "tuner string, term string, coefficient double")


def lasso_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    reg_param: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Fit a lasso model on the training set and return its intercept and coefficients by feature name."""
    model = _create_study(read_examples(spark, data_dir, as_of), split).fit(reg_param)
    return create_local_df(spark, model.terms(), "term string, coefficient double")


def lasso_penalty_path(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    grid: Sequence[float] = REG_PARAM_GRID,
) -> DataFrame:
    """Compute the lasso regularization path to show the trade-off between training error and sparsity."""
    path = _create_study(read_examples(spark, data_dir, as_of), split).penalty_path(
        grid
    )
    rows = [
        (model.reg_param, metrics.rmse, metrics.r2, model.n_nonzero)
        for model, metrics in path
    ]
    return create_local_df(
        spark,
        rows,
        "reg_param double, train_rmse double, train_r2 double, n_nonzero int",
    )


def lasso_holdout_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    grid: Sequence[float] = REG_PARAM_GRID,
) -> DataFrame:
    """Tune ``reg_param`` by holdout validation on the training set and return the validation curve.

    Publishes the best ``model``, refitted on the full training set.
    """
    tuner = _create_tuner(read_examples(spark, data_dir, as_of), split)
    tuning = tuner.tune_by_holdout(grid)
    with publishing(spark, output_dir) as results:
        tuning.winner.save(spark, results.path("model"))
    n_validation = tuner.trainer.count(is_holdout)
    n_fit = tuner.trainer.count(is_training) - n_validation
    rows = [
        (p, n_fit, n_validation, rmse, p == tuning.winner.reg_param)
        for p, rmse in tuning.curve.items()
    ]
    schema = "reg_param double, n_fit bigint, n_validation bigint, validation_rmse double, is_best boolean"
    return create_local_df(spark, rows, schema)


def lasso_kfold_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    grid: Sequence[float] = REG_PARAM_GRID,
) -> DataFrame:
    """Tune ``reg_param`` by k-fold cross-validation on the training set and return the validation curve.

    Publishes the best ``model``, refitted on the full training set.
    """
    tuning = _create_tuner(read_examples(spark, data_dir, as_of), split).tune_by_folds(
        grid
    )
    with publishing(spark, output_dir) as results:
        tuning.winner.save(spark, results.path("model"))
    return _build_tuning_curves(spark, {"kfold": tuning}).drop("tuner")


def tuned_model_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    grid: Sequence[float] = REG_PARAM_GRID,
) -> DataFrame:
    """Compare the best models from holdout and k-fold tuning by ``reg_param`` and training metrics.

    Publishes the ``coefficients`` of both models.
    """
    tuning_results = _tune_holdout_and_kfold(
        _create_tuner(read_examples(spark, data_dir, as_of), split), grid
    )
    with publishing(spark, output_dir) as results:
        results.write("coefficients", _build_coefficient_table(spark, tuning_results))
    return _summarize_best_models(spark, tuning_results)


def predict_rating(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    reg_param: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Fit a lasso model on the training set and predict the rating of each test ride."""
    examples = read_examples(spark, data_dir, as_of)
    return _predict_test_set(
        examples, _create_study(examples, split).fit(reg_param), split
    ).distinct()


def rating_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date | None = STUDY_DATE,
    split: HashSplitter = DEFAULT_SPLITTER,
    grid: Sequence[float] = REG_PARAM_GRID,
) -> DataFrame:
    """Tune the lasso rating model, refit the best k-fold model and evaluate it on the test set.

    Publishes that ``model`` and its test ``predictions``; the ``tuning_curves``, best models (``winners``) and
    ``coefficients`` of both tuning methods; the excluded rides (``set_aside``); and counts by status (``funnel``).
    """
    records = read_table(spark, data_dir, "joined_all")
    examples = labelled_examples(records, as_of)
    tuner = _create_tuner(examples, split)
    tuning_results = _tune_holdout_and_kfold(tuner, grid)
    model = tuning_results["kfold"].winner
    train_eval = tuning_results["kfold"].training_fit
    test_eval = tuner.test_fit(model)
    summary = create_local_df(
        spark,
        [
            (
                model.reg_param,
                train_eval.n,
                test_eval.n,
                train_eval.rmse,
                train_eval.r2,
                test_eval.rmse,
                test_eval.r2,
            )
        ],
        "reg_param double, n_train bigint, n_test bigint, "
        "train_rmse double, train_r2 double, test_rmse double, test_r2 double",
    )
    with publishing(spark, output_dir) as results:
        model.save(spark, results.path("model"))
        results.write_all(
            predictions=_predict_test_set(examples, model, split),
            set_aside=excluded_rides(records),
            funnel=ride_funnel(records),
            tuning_curves=_build_tuning_curves(spark, tuning_results),
            winners=_summarize_best_models(spark, tuning_results),
            coefficients=_build_coefficient_table(spark, tuning_results),
            summary=summary,
        )
    return summary
