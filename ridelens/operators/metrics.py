"""Regression and classification metrics for any scored DataFrame, each computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from ridelens.functions.numeric import count_where, is_finite, has_multiple_values


def regression_figures(
    df: DataFrame, label_col: str, prediction_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_scored``, ``rmse`` and ``r2`` over rows with a non-null label and a finite prediction.

    ``r2`` is null when all labels are equal.
    """
    error = col(prediction_col) - col(label_col)
    mse = avg(error * error)
    valid_df = df.filter(col(label_col).isNotNull() & is_finite(prediction_col))
    return valid_df.groupBy(*group_cols).agg(
        count("*").alias("n_scored"),
        sqrt(mse).alias("rmse"),
        when(
            has_multiple_values(label_col), 1 - try_divide(mse, var_pop(label_col))
        ).alias("r2"),
    )


def confusion_counts(
    actual: Column, predicted: Column, weight_col: str | None = None
) -> list[Column]:
    """Return the confusion matrix aggregates ``tp``, ``tn``, ``fp`` and ``fn``, ignoring rows with a null input."""
    return [
        count_where(actual & predicted, weight_col).alias("tp"),
        count_where(~actual & ~predicted, weight_col).alias("tn"),
        count_where(~actual & predicted, weight_col).alias("fp"),
        count_where(actual & ~predicted, weight_col).alias("fn"),
    ]


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, F1 and ``hard_auc`` to confusion matrix counts. Undefined metrics are null.

    ``hard_auc`` is the ROC AUC of binary predictions, which equals balanced accuracy (mean per-class recall).
    """
    tp, tn, fp, fn = map(col, ("tp", "tn", "fp", "fn"))
    precision = try_divide(tp, tp + fp)
    recall = try_divide(tp, tp + fn)
    return counts.withColumns(
        {
            "accuracy": try_divide(tp + tn, tp + tn + fp + fn),
            "precision": precision,
            "recall": recall,
            "f1": try_divide(2 * precision * recall, precision + recall),
            "hard_auc": (recall + try_divide(tn, tn + fp)) / 2,
        }
    )
