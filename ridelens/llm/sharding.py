"""Split documents into sorted shards of nearly equal byte size using histogram sort.

Shard boundaries (splitters) are computed before any text is shuffled. Each iteration counts the exact bytes between
candidate boundaries (probes), and the next adds finer probes wherever a boundary is still outside the tolerance.
These iterations read only keys and sizes. The documents are then shuffled once.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    octet_length,
    row_number,
    xxhash64,
)

from ridelens.llm.expressions import text_or_empty, unwrap_rows, wrap_rows
from ridelens.llm.workers import make_arrow_udf
from ridelens.operators.small_tables import create_local_df
from ridelens.runtime import ScratchSpace, get_shuffle_partitions

_PROBES_PER_SPLITTER = 32

# The range partitions sorted by individual tasks only need to be roughly balanced.
_RANGE_TOLERANCE = 0.25


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    order_by: Sequence[Column] | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Sort the documents and split them into ``n_shards`` contiguous shards of nearly equal size.

    ``order_by`` lists integer columns, sorted nulls first. The default is a hash of the text followed by the id, which
    gives every shard a similar distribution and keeps identical texts together unless balancing requires a split. Each
    boundary is within ``tolerance`` times the shard size of its ideal position, or as close as the keys allow.

    Adds ``size`` (the text's UTF-8 byte length, 0 for null, plus 1), ``shard``, and ``slot`` (the consecutive 0-based
    position within the shard). Rows with equal keys, such as duplicates, get adjacent slots in the same shard. Shards
    can be empty if there are very few or very long documents. A shard can span many tasks, so a low shard count does
    not limit parallelism.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    key = _sort_key(order_by or [xxhash64(text_or_empty()), col("doc_id")])
    keyed = wrap_rows(
        docs, key=key, size=octet_length(text_or_empty()).cast("long") + 1
    )

    with ScratchSpace(spark) as scratch:
        histogram = _Histogram(scratch.write(keyed.select("key", "size")))
        splitters = histogram.splitters(n_shards, tolerance)
        starts = sorted(
            {
                "",
                *splitters,
                *histogram.splitters(get_shuffle_partitions(spark), _RANGE_TOLERANCE),
            }
        )

    shard_offsets = [0, *map(histogram.rows_below, splitters)]
    ranges = []
    for range_id, start in enumerate(starts):
        shard = bisect_right(splitters, start)
        ranges.append(
            (range_id, shard, histogram.rows_below(start) - shard_offsets[shard])
        )

    partitioned = keyed.withColumn(
        "range", _range_index(spark, starts)
    ).repartitionById(len(starts), "range")
    ranked = partitioned.withColumn(
        "rank", row_number().over(Window.partitionBy("range").orderBy("key"))
    )
    sharded = ranked.join(
        broadcast(
            create_local_df(spark, ranges, "range int, shard int, first_slot long")
        ),
        "range",
    )
    return unwrap_rows(
        sharded.withColumn("slot", col("first_slot") + col("rank") - 1),
        "size",
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``shard_documents`` output to a new directory. Reading a shard's files by name preserves row order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class _Histogram:
    """Exact row and byte counts between probes. Its size scales with the number of splitters, not the row count."""

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys
        self._probes = {""}
        self._count()

    def splitters(self, n_partitions: int, tolerance: float) -> list[str]:
        """Return the start key of each partition after the first, refining the probes to meet the tolerance."""
        partition_size = self._bytes_below[-1] / n_partitions
        targets = (
            [partition_size * i for i in range(1, n_partitions)] if self._cells else []
        )
        while probes := self._finer_probes(targets, tolerance * partition_size):
            self._probes |= probes
            self._count()
        return [self._edges[self._nearest_edge(target)] for target in targets]

    def rows_below(self, edge: str) -> int:
        """Return the number of rows that sort before a splitter."""
        return self._rows_below[max(bisect_right(self._edges, edge) - 1, 0)]

    def _count(self) -> None:
        cells = self._keys.groupBy(
            _range_index(self._keys.sparkSession, sorted(self._probes)).alias("cell")
        ).agg(
            F.min("key").alias("lowest"),
            F.max("key").alias("highest"),
            count("*").alias("n_rows"),
            F.sum("size").alias("n_bytes"),
        )
        self._cells = sorted(cells.collect())
        # "~" sorts after every key.
        self._edges = [*(cell.lowest for cell in self._cells), "~"]
        self._rows_below = [0, *accumulate(cell.n_rows for cell in self._cells)]
        self._bytes_below = [0, *accumulate(cell.n_bytes for cell in self._cells)]

    def _cell_holding(self, target: float) -> int:
        return bisect_right(self._bytes_below, target) - 1

    def _nearest_edge(self, target: float) -> int:
        cell = self._cell_holding(target)
        return min(
            cell, cell + 1, key=lambda edge: abs(self._bytes_below[edge] - target)
        )

    def _finer_probes(self, targets: Sequence[float], max_error: float) -> set[str]:
        """Return evenly spaced probes for each cell that has an unmet target and more than one distinct key."""
        unmet = [
            t
            for t in targets
            if abs(self._bytes_below[self._nearest_edge(t)] - t) > max_error
        ]
        probes = set()
        for index, n_targets in zip(
            *np.unique([self._cell_holding(t) for t in unmet], return_counts=True)
        ):
            cell, n_probes = self._cells[index], int(n_targets) * _PROBES_PER_SPLITTER
            min_key, max_key = int(cell.lowest, 16), int(cell.highest, 16)
            if min_key < max_key:
                cell_probes = (
                    max_key - (max_key - min_key) * step // n_probes
                    for step in range(n_probes)
                )
                probes.update(f"{probe:0{len(cell.lowest)}X}" for probe in cell_probes)
        return probes


def _sort_key(columns: Sequence[Column]) -> Column:
    """Encode integer columns as one fixed-width hexadecimal key that preserves their sort order."""
    unsigned = (
        coalesce(column.cast("long").bitwiseXOR(-(1 << 63)), lit(0))
        for column in columns
    )
    return concat(*(lpad(F.hex(value), 16, "0") for value in unsigned))


def _range_index(spark: SparkSession, starts: Sequence[str]) -> Column:
    """Return the index of the last value in the sorted ``starts`` that is less than or equal to the row's key."""
    bounds = np.array(starts, dtype="S")

    def find_ranges(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, np.array(keys.to_pylist(), dtype="S"), side="right")
            - 1,
            pa.int32(),
        )

    # A non-nullable result keeps downstream joins from evaluating the UDF again for a null check.
    return coalesce(make_arrow_udf(spark, find_ranges, "int")("key"), lit(0))
