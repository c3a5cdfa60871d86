"""Global and per-group top-k selection, and distributed row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ridelens.runtime import materialize

Ordering = Sequence[Column | str]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Ordering,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark limits each group to ``k`` rows per task before the shuffle, so large groups do not cause skew.
    """
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.filter(col(rank_col) <= k)


def top_k(
    df: DataFrame, order_by: Ordering, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1, without a full global sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``. Group keys must be non-null.

    Rows are range-partitioned and numbered in parallel, so no single task has to sort an entire large group.
    """
    # Range boundaries are sampled. Materialize the result so the counts and row numbers use the same partitioning.
    ranges = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    range_keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        ranges.groupBy(*range_keys)
        .count()
        .select(
            *range_keys,
            (F.sum("count").over(group_window.orderBy("_range")) - col("count")).alias(
                "_before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    row_number = col("_before") + F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(*order_by)
    )
    return ranges.join(offsets, range_keys).select(
        *df.columns, row_number.alias("place"), "group_size"
    )
