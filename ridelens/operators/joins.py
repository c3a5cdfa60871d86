"""Join utilities that handle data skew."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    grouping,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from ridelens.operators.small_tables import is_broadcastable
from ridelens.runtime import get_shuffle_partitions

# A key is hot if it accounts for at least 1 / MAX_HOT_KEYS of the rows, which also bounds the number of hot keys.
MAX_HOT_KEYS = 1000

# Hot keys are detected from a sample. Sampling only affects the join strategy; every row is still joined.
_SKEW_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 2

_COPIES_PER_CHUNK = 100_000

JoinType = Literal["inner", "left"]


@dataclass(frozen=True)
class HotKeys:
    """Join key values, possibly including null, that are too frequent to process in a single task each."""

    column: str
    values: tuple[Any, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "HotKeys":
        """Detect the hot keys in a column. A DataFrame small enough to broadcast has none."""
        if is_broadcastable(df):
            return cls(column, ())
        sample_df = df.select(column).sample(fraction=_SKEW_SAMPLE_FRACTION, seed=0)
        counts = sample_df.rollup(column).agg(
            grouping(column).alias("is_total"), count("*").alias("hits")
        )
        top_counts = (
            counts.orderBy(desc("is_total"), desc("hits"))
            .limit(MAX_HOT_KEYS + 1)
            .collect()
        )
        if not top_counts:
            return cls(column, ())
        threshold = max(top_counts[0].hits / MAX_HOT_KEYS, _MIN_SAMPLE_HITS)
        return cls(
            column,
            tuple(row[column] for row in top_counts[1:] if row.hits >= threshold),
        )

    def matches(self) -> Column:
        """Return a condition that is true for rows with a hot key and is never null."""
        key = col(self.column)
        is_hot = key.isNotNull() & key.isin(
            [value for value in self.values if value is not None]
        )
        return is_hot | key.isNull() if None in self.values else is_hot

    def join(
        self,
        hot_df: DataFrame,
        non_hot_df: DataFrame,
        dimension: DataFrame,
        how: JoinType,
    ) -> DataFrame:
        """Join fact rows already split by ``matches`` to a dimension with unique keys.

        The few dimension rows for hot keys are broadcast to avoid shuffling ``hot_df``.
        """
        joined_df = non_hot_df.join(dimension, self.column, how)
        if not self.values:
            return joined_df
        hot_dimension = dimension.filter(self.matches() & col(self.column).isNotNull())
        return joined_df.unionByName(
            hot_df.join(broadcast(hot_dimension), self.column, how)
        )

    def salted_join(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        how: JoinType,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join in one pass over each side, salting hot keys by input partition ID and ``spread_by``.

        Only the dimension rows for hot keys are replicated. The salt is independent of row order,
        so it is deterministic across task retries.
        """
        if not self.values:
            return facts.join(dimension, self.column, how)
        n_salts = get_shuffle_partitions(facts.sparkSession)
        offset = F.hash(*spread_by).cast("long") if spread_by else 0
        salt = when(
            self.matches(), pmod(spark_partition_id() + offset, n_salts).cast("int")
        ).otherwise(0)
        all_salts = explode(
            sequence(lit(0), when(self.matches(), n_salts - 1).otherwise(0))
        )
        # Salted keys still have many rows, so use extra partitions to reduce collisions between them.
        salted_df = facts.withColumn("_salt", salt).repartition(
            2 * n_salts, self.column, "_salt"
        )
        return salted_df.join(
            dimension.withColumn("_salt", all_salts), [self.column, "_salt"], how
        ).drop("_salt")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: JoinType = "inner",
    skewed_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    is_bucketed: bool = False,
) -> DataFrame:
    """Join a fact table to a dimension table with one or a few rows per key.

    Spark broadcasts a small dimension automatically. Otherwise, hot keys are salted. If ``facts`` is expensive to
    compute, pass a cheaper DataFrame as ``skewed_like`` for hot key detection. If rows with the same key are
    co-located, use ``spread_by`` to include columns that vary within a key in the salt.

    Set ``is_bucketed`` if the dimension is bucketed by the join key. Only its hot key rows are then shuffled,
    but both sides are scanned twice.
    """
    if is_broadcastable(dimension):
        return facts.join(dimension, key, how)
    hot_keys = HotKeys.of(facts if skewed_like is None else skewed_like, key)
    if is_bucketed and hot_keys.values:
        hot_joined_df = hot_keys.salted_join(
            facts.filter(hot_keys.matches()),
            dimension.filter(hot_keys.matches()),
            how,
            spread_by,
        )
        return (
            facts.filter(~hot_keys.matches())
            .join(dimension, key, how)
            .unionByName(hot_joined_df)
        )
    return hot_keys.salted_join(facts, dimension, how, spread_by)


def prefilter_by_keys(
    large_df: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``large_df`` to the keys of ``filter_df`` if they are small enough to broadcast.

    Spark cannot broadcast the left side of a left outer or anti join and would otherwise shuffle all of ``large_df``.
    """
    keys_df = filter_df.select(*keys)
    return (
        large_df.join(broadcast(keys_df), list(keys), "left_semi")
        if is_broadcastable(keys_df)
        else large_df
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The output key columns come from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def split_counts(
    df: DataFrame, count_col: str, chunk_size: int, index_col: str = "chunk"
) -> DataFrame:
    """Split each row into chunks whose counts are at most ``chunk_size`` and sum to the original count."""
    last_index = floor((col(count_col) - 1) / chunk_size)
    chunks = df.filter(col(count_col) > 0).withColumn(
        index_col, explode(sequence(lit(0), last_index))
    )
    return chunks.withColumn(
        count_col, least(col(count_col) - col(index_col) * chunk_size, lit(chunk_size))
    )


def repeat_rows(
    df: DataFrame,
    count_col: str,
    index_col: str | None = None,
    may_be_huge: bool = True,
) -> DataFrame:
    """Repeat each row ``count_col`` times, optionally adding a zero-based copy index as ``index_col``.

    Rows are exploded within their partition. Only rows with very large counts are shuffled, to distribute the work.
    Finding them requires a second scan; pass ``may_be_huge=False`` to skip it if there are none.
    """
    is_large = col(count_col) > _COPIES_PER_CHUNK
    chunks = split_counts(
        df.filter(~is_large) if may_be_huge else df,
        count_col,
        _COPIES_PER_CHUNK,
        "_chunk",
    )
    if may_be_huge:
        large_chunks = split_counts(
            df.filter(is_large), count_col, _COPIES_PER_CHUNK, "_chunk"
        )
        chunks = chunks.union(
            large_chunks.repartition(get_shuffle_partitions(df.sparkSession))
        )
    offset = col("_chunk") * _COPIES_PER_CHUNK
    copies = chunks.withColumn(
        index_col or "_copy", explode(sequence(offset, offset + col(count_col) - 1))
    )
    return copies.drop(count_col, "_chunk", "_copy")
