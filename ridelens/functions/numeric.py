"""Numeric column expressions and aggregates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders above infinity). Nulls propagate."""
    return F.abs(value) < math.inf


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def count_where(condition: Column, weight_col: str | None = None) -> Column:
    """Count the rows that match a condition, optionally weighted by ``weight_col``."""
    return (
        count_if(condition)
        if weight_col is None
        else total(when(condition, col(weight_col)))
    )


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values, avoiding the rounding error of a variance > 0 test."""
    return F.min(value) < F.max(value)
