"""Generic data quality checks for null counts and referential integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ridelens.functions.numeric import count_where, total


def null_counts(df: DataFrame, subset: Column | None = None) -> DataFrame:
    """Count nulls per column in one pass, both overall and in rows matching the optional ``subset`` condition."""

    def build_null_stats(name: str) -> Column:
        is_null = col("`" + name.replace("`", "``") + "`").isNull()
        n_null_in_subset = (
            lit(None).cast("bigint") if subset is None else count_if(is_null & subset)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(is_null).alias("n_null"),
            n_null_in_subset.alias("n_null_in_subset"),
        )

    return df.agg(array(*map(build_null_stats, df.columns)).alias("columns")).select(
        inline("columns")
    )


def check_referential_integrity(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str = "id"
) -> DataFrame:
    """Summarize a foreign key in one row: nulls, orphans, unreferenced parent IDs and maximum rows per key.

    Both sides are reduced to one row per key before the join, so hot keys do not cause skew.
    """
    key_counts = child_df.groupBy(col(foreign_key).alias("key")).agg(
        count("*").alias("n")
    )
    parent_ids = parent_df.select(col(parent_key).alias("known_id")).distinct()
    has_key = col("key").isNotNull()
    is_orphan = has_key & col("known_id").isNull()
    return key_counts.join(parent_ids, col("key") == col("known_id"), "full").agg(
        total("n").alias("n_rows"),
        count_where(~has_key, "n").alias("n_null"),
        count_where(is_orphan, "n").alias("n_orphan_rows"),
        count_if(is_orphan).alias("n_orphan_keys"),
        count_if(col("n").isNull()).alias("n_unused_ids"),
        coalesce(F.max(when(has_key, col("n"))), lit(0)).alias("max_rows_per_key"),
    )
