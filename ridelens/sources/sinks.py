"""Parquet sinks for incremental writes that are safe to retry after a failure."""

import math
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from ridelens.operators.joins import join_null_safe, prefilter_by_keys
from ridelens.operators.ranking import top_per_group
from ridelens.operators.small_tables import create_local_df
from ridelens.runtime import cached
from ridelens.sources import files
from ridelens.sources.results import get_latest_results, publishing

# Directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Approximate limits per write task. Partition directories are capped as well because opening files is slow.
_ROWS_PER_TASK = 1_000_000
_PARTITION_DIRS_PER_TASK = 24

_KEYED_NULL_PARTITION = "none"

# Row counts keyed by partition value, cast to string.
PartitionSizes = dict[str | None, int]


class PartitionDelta(NamedTuple):
    """Relative path and row count of the data that one write added to one partition."""

    folder: str
    n_rows: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, whose upsert cost scales with batch size rather than table size.

    Each write commits a version containing only its own rows, with metadata listing the active deltas.
    ``part`` is a SQL partition expression, such as a date, and must be the same for all rows with a given key.
    Key lookups prune by partition and then by the min/max range of the integer key column ``id_column``.

    When a partition reaches ``max_layers`` deltas, the newest are compacted. An older delta is included only if it
    is not much larger than the newer ones combined, so a few late-arriving rows never rewrite a historical partition.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    part: str | None = None
    id_column: str | None = None
    max_layers: int = 8

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return get_latest_results(self.spark, self.path) is not None

    def last_batch_id(self) -> int | None:
        """Return the micro-batch ID of the last commit, used to detect replayed batches."""
        latest = get_latest_results(self.spark, self.path)
        return latest.notes()["batch_id"] if latest else None

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        partitions = self._parts().values()
        base_df = self._scan(deltas[0] for deltas in partitions).drop("_file")
        if all(len(deltas) == 1 for deltas in partitions):
            return base_df
        updates_df = self._newest(
            self._scan(delta for deltas in partitions for delta in deltas[1:])
        )
        return join_null_safe(base_df, updates_df, self.key, "left_anti").unionByName(
            updates_df
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions and ID ranges that may contain the keys in ``keys_df``, including superseded rows."""
        return self._scan_near(keys_df).drop("_file")

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, filtering to those keys before deduplicating."""
        return self._newest(
            join_null_safe(self._scan_near(keys_df), keys_df, self.key, "left_semi")
        )

    def unseen(self, rows: DataFrame, drawn_from: DataFrame | None = None) -> DataFrame:
        """Return the distinct ``rows`` whose keys are not yet in the table. Keys must not contain nulls.

        If ``rows`` is expensive to compute, pass a cheaper DataFrame containing all its keys as ``drawn_from``.
        """
        if not self.exists():
            return rows.distinct()
        return _exclude_existing_keys(
            rows, self.read_near(rows if drawn_from is None else drawn_from), self.key
        )

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Replace the table contents with ``rows`` and return the written rows."""
        return self._write(rows, {}, batch_id)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        sizes: PartitionSizes | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return the written rows.

        If ``arranged_once`` already partitioned the rows by ``part``, pass its ``sizes`` to skip the count and shuffle.
        """
        written_df = self._write(rows, self._parts(), batch_id, sizes)
        partitions = self._parts()
        retained = {
            name: deltas[: self._n_to_keep(deltas)]
            for name, deltas in partitions.items()
        }
        if to_compact := [
            delta
            for name, deltas in partitions.items()
            for delta in deltas[len(retained[name]) :]
        ]:
            self._write(self._newest(self._scan(to_compact)), retained, batch_id)
        return written_df

    def _n_to_keep(self, deltas: Sequence[PartitionDelta]) -> int:
        if len(deltas) < self.max_layers:
            return len(deltas)
        n_retained = len(deltas) - 2
        while n_retained and deltas[n_retained - 1].n_rows <= 2 * sum(
            delta.n_rows for delta in deltas[n_retained:]
        ):
            n_retained -= 1
        return n_retained

    def _write(
        self,
        rows: DataFrame,
        partitions: dict[str, list[PartitionDelta]],
        batch_id: int | None,
        sizes: PartitionSizes | None = None,
    ) -> DataFrame:
        """Commit the rows as new deltas appended to ``partitions``."""
        df = rows.withColumn("part_name", self._part_name())
        with publishing(
            self.spark,
            self.path,
            snapshot=not partitions,
            batch_id=batch_id,
            parts=partitions,
        ) as version:
            with (
                self._arranged(df, sizes) if self.part else nullcontext((df, None))
            ) as (output_df, sizes):
                output_df.write.partitionBy("part_name").parquet(version.path("rows"))
            written_df = self.spark.read.schema(df.schema).parquet(version.path("rows"))
            if sizes is None:
                sizes = _count_rows_by_partition(written_df, "part_name")
            # Commit metadata is written when the block exits, so it includes the deltas appended here.
            for value, n_rows in sizes.items():
                name = _KEYED_NULL_PARTITION if value is None else value
                folder = version.path(f"rows/part_name={name}").removeprefix(
                    f"{self.path}/"
                )
                partitions.setdefault(name, []).append(PartitionDelta(folder, n_rows))
        return written_df.drop("part_name")

    def _arranged(
        self, df: DataFrame, sizes: PartitionSizes | None
    ) -> AbstractContextManager[tuple[DataFrame, PartitionSizes]]:
        sort_columns = sorted(self.key, key=lambda column: column != self.id_column)
        if sizes is None:
            return _range_partition_for_write(df, "part_name", sort_columns)
        return nullcontext((df.sortWithinPartitions("part_name", *sort_columns), sizes))

    def _part_name(self) -> Column:
        return coalesce(
            expr(self.part or "NULL").cast("string"), lit(_KEYED_NULL_PARTITION)
        )

    def _parts(self) -> dict[str, list[PartitionDelta]]:
        """Return the active deltas for each partition, oldest first."""
        latest = get_latest_results(self.spark, self.path)
        manifest = latest.notes()["parts"] if latest else {}
        return {
            name: [PartitionDelta(*delta) for delta in deltas]
            for name, deltas in manifest.items()
        }

    def _scan(self, deltas: Iterable[PartitionDelta]) -> DataFrame:
        """Read the deltas, adding each row's source path as ``_file``. Paths sort in version order."""
        if not (paths := [f"{self.path}/{delta.folder}" for delta in deltas]):
            return create_local_df(self.spark, [], f"{self.schema}, _file string")
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .withColumn("_file", col("_metadata.file_path"))
        )

    def _scan_near(self, keys_df: DataFrame) -> DataFrame:
        partitions = self._parts()
        if not (partitions and self.part):
            return self._scan(
                delta for deltas in partitions.values() for delta in deltas
            )
        id_col = col(self.id_column) if self.id_column else lit(0)
        id_ranges = (
            keys_df.groupBy(self._part_name())
            .agg(F.min(id_col), F.max(id_col))
            .collect()
        )
        scan_ranges = [id_range for id_range in id_ranges if id_range[0] in partitions]
        rows = self._scan(
            delta for name, _, _ in scan_ranges for delta in partitions[name]
        )
        predicate = " OR ".join(
            f"`{self.id_column}` BETWEEN {min_id} AND {max_id}"
            for _, min_id, max_id in scan_ranges
        )
        return rows.filter(predicate) if predicate and self.id_column else rows

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_per_group(df, self.key, [desc("_file")], 1, "_place").drop(
            "_file", "_place"
        )


@dataclass(frozen=True)
class InsertOnlyTable:
    """An append-only table partitioned by the date column ``period`` and readable by any Parquet reader.

    Rows with the same key must have the same period. Checking for existing keys then scans only the
    partitions present in the incoming rows, regardless of how much history the table holds.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    period: str

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        if not files.exists(self.spark, self.path):
            return create_local_df(self.spark, [], self.schema)
        return self._scan([self.path])

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the distinct ``rows`` whose keys are not yet in the table."""
        paths = self._folders_for(rows)
        return (
            _exclude_existing_keys(rows, self._scan(paths), self.key)
            if paths
            else rows.distinct()
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as is, one file per task and partition. Use ``arranged_once`` first to limit file count."""
        writer = rows.write.partitionBy(self.period)
        # Use a unique staging directory to avoid committing files left behind by a killed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().randrange(2**31),
        )
        writer.mode("append").parquet(self.path)

    def insert_unseen(self, rows: DataFrame) -> None:
        """Insert distinct rows with new keys. Retrying an interrupted insert adds only the missing rows."""
        with _range_partition_for_write(self.unseen(rows), self.period, self.key) as (
            sorted_df,
            _,
        ):
            self.append(sorted_df)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _folders_for(self, rows: DataFrame) -> list[str]:
        """Return the existing partition directories that may contain duplicates of ``rows``."""
        existing_dirs = set(files.list_directory(self.spark, self.path))
        if not existing_dirs:
            return []
        periods = rows.select(col(self.period).cast("string")).distinct().collect()
        target_dirs = {
            f"{self.period}={period or _NULL_PARTITION}" for (period,) in periods
        }
        return [f"{self.path}/{name}" for name in sorted(existing_dirs & target_dirs)]


@contextmanager
def arranged_once(
    rows: DataFrame, folder: str, key: Sequence[str]
) -> Iterator[tuple[DataFrame, PartitionSizes]]:
    """Count, sort and cache rows once for writing to multiple tables partitioned by the column ``folder``."""
    with _range_partition_for_write(rows, folder, key) as (sorted_df, sizes), cached(
        sorted_df
    ):
        # Populate the cache eagerly so that concurrent writes do not each recompute the DataFrame.
        sorted_df.count()
        yield sorted_df, sizes


@contextmanager
def _range_partition_for_write(
    rows: DataFrame, folder: str, key: Sequence[str]
) -> Iterator[tuple[DataFrame, PartitionSizes]]:
    """Count, range-partition and sort rows for a write partitioned by the column ``folder``.

    Range partitioning produces few files per directory, each with a narrow key range, while still spreading
    skewed partitions across multiple tasks.
    """
    with cached(rows):
        sizes = _count_rows_by_partition(rows, folder)
        n_tasks = math.ceil(
            max(
                sum(sizes.values()) / _ROWS_PER_TASK,
                len(sizes) / _PARTITION_DIRS_PER_TASK,
                1,
            )
        )
        yield rows.repartitionByRange(n_tasks, folder, *key).sortWithinPartitions(
            folder, *key
        ), sizes


def _count_rows_by_partition(rows: DataFrame, folder: str) -> PartitionSizes:
    return dict(
        rows.groupBy(folder)
        .count()
        .withColumn(folder, col(folder).cast("string"))
        .collect()
    )


def _exclude_existing_keys(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    return rows.distinct().join(
        prefilter_by_keys(existing_df, rows, key), list(key), "left_anti"
    )
