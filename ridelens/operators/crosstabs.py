"""Reshape long-format counts into pivot tables and dense crosstabs."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import ArrayType

from ridelens.operators.joins import join_null_safe
from ridelens.operators.small_tables import collect_at_most


def unique_names(base_names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Add numeric suffixes to duplicate, empty or ``reserved`` column names, comparing case-insensitively like Spark."""
    used_names = {name.lower() for name in reserved} | {""}
    names = []
    for base_name in base_names:
        name, suffix = base_name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


def get_pivot_column_names(
    df: DataFrame, row_col: str, pivot_col: str
) -> dict[Any, str]:
    """Map each distinct value of ``pivot_col`` to a unique column name, in ascending order with nulls first."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = collect_at_most(
        df.select(pivot_col).distinct().orderBy(pivot_col),
        limit,
        f"values of {pivot_col}",
    )
    values = [value for (value,) in rows]
    return dict(
        zip(
            values,
            unique_names(("null" if v is None else str(v) for v in values), [row_col]),
        )
    )


def pivot_counts(
    df: DataFrame,
    row_col: str,
    pivot_col: str,
    count_col: str,
    column_names: Mapping[Any, str] | None = None,
) -> DataFrame:
    """Group by ``row_col``, pivot on ``pivot_col`` and sum ``count_col``.

    Empty cells are null. ``column_names`` maps the pivot values to output columns and is inferred if omitted.
    """
    if column_names is None:
        column_names = get_pivot_column_names(df, row_col, pivot_col)
    if not column_names:
        return df.select(row_col).distinct()
    return (
        df.groupBy(row_col)
        .pivot(pivot_col, list(column_names))
        .sum(count_col)
        .toDF(row_col, *column_names.values())
    )


def fill_missing_combinations(df: DataFrame, pivot_col: str, row_col: str) -> DataFrame:
    """Add a row with null counts for each missing combination of ``pivot_col`` and ``row_col``.

    ``pivot_col`` must have low cardinality because its distinct values are collected to the driver.
    ``row_col`` can have any cardinality.
    """
    values = array(*map(lit, get_pivot_column_names(df, row_col, pivot_col))).cast(
        ArrayType(df.schema[pivot_col].dataType)
    )
    combinations = (
        df.select(row_col).distinct().select(explode(values).alias(pivot_col), row_col)
    )
    return join_null_safe(combinations, df, [pivot_col, row_col], "left")
