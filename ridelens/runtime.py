"""Utilities for persisting intermediate data and running Spark actions concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.files import locate

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 5

# Shuffle files are not needed once a query's result is written. Without this they remain until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. A cluster must name one,
    because anything kept on one machine is lost with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelens-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/ridelens/{prefix}-{uuid.uuid4().hex}"


def write_and_read(table: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_and_read_bucketed(table: DataFrame, path: str, key: str) -> DataFrame:
    """Like ``write_and_read``, with one bucket per shuffle partition so joins on ``key`` do not shuffle this table.

    The input should already be partitioned by ``key``, because each task writes one file per bucket it has rows for.
    """
    spark = table.sparkSession
    table_name = f"ridelens_{uuid.uuid4().hex}"
    table.write.bucketBy(get_shuffle_partitions(spark), key).saveAsTable(
        table_name, format="parquet", path=path
    )
    # Spark reads bucketing metadata only from the catalog. Dropping the table is safe: the DataFrame
    # retains the bucket spec, and an external table's files are not deleted.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize(table: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back to avoid recomputation.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return write_and_read(table, make_unique_path(table.sparkSession, prefix))


class ScratchSpace:
    """Context manager that writes temporary tables to the shared directory and deletes them on exit.

    Only directories created by this instance are deleted. If a returned DataFrame depends on a table after
    the block exits, create that table with ``materialize`` or exclude it from cleanup with ``retain``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def write(self, table: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Write a temporary table, optionally bucketed by the ``bucket_by`` column, and read it back."""
        path = make_unique_path(self._spark, "scratch")
        # Shuffle cleanup is a session-wide setting, so concurrent jobs on worker threads must not change it.
        is_main_thread = threading.current_thread() is threading.main_thread()
        with default_settings(
            self._spark, _SHUFFLE_CLEANUP_CONF if is_main_thread else {}
        ):
            temp_df = (
                write_and_read_bucketed(table, path, bucket_by)
                if bucket_by
                else write_and_read(table, path)
            )
        self._folders[temp_df] = path
        return temp_df

    def retain(self, temp_df: DataFrame) -> DataFrame:
        """Exclude a temporary table from cleanup on exit."""
        del self._folders[temp_df]
        return temp_df

    def release(self, *temp_dfs: DataFrame) -> None:
        """Delete temporary tables that are no longer needed."""
        for table in temp_dfs:
            fs, hadoop_path = locate(self._spark, self._folders.pop(table))
            fs.delete(hadoop_path, True)


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves its partitioning and row order."""
    spark = table.sparkSession
    checkpoint_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed from its lineage."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, skipping any that are already set on the session."""
    current_conf = spark.conf.getAll
    unset_keys = [key for key in settings if key not in current_conf]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
