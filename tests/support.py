"""Helpers for building small test datasets and comparing results."""

import hashlib
import math
import re
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ridelens.catalog import Job, get_reference_sql
from ridelens.sources.tables import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

# Disable automatic broadcast joins so Spark plans small tables as it would large ones.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the input table's declared schema."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[tuple]) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_draft"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet")


def write_tables(data_dir: Path, tables: Tables, n_files: int = 1) -> str:
    """Write every input table, distributing rows round-robin across ``n_files`` files. Omitted tables are empty."""
    for table_name in SCHEMAS:
        for offset in range(n_files):
            add_file(data_dir, table_name, tables.get(table_name, [])[offset::n_files])
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "**" / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        ):
            pytest.fail(
                f"Got the row {actual_row!r:.600} where {expected_row!r:.600} was expected."
            )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that a result's schema and rows match the job's reference SQL."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_reference_sql(job))
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(result, expected.fetchall())


def split_hash_fraction(seed: int, ride_id: int) -> float:
    """Return the hash value in [0, 1) that determines a ride's split."""
    return int(hashlib.md5(f"{seed}:{ride_id}".encode()).hexdigest()[:8], 16) / 2**32


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partitionings(plan: str, column: str) -> list[str]:
    """Return the partitioning of each shuffle whose input includes ``column``, given a plan from ``executed_plans``."""
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    return [
        partitioning
        for columns, partitioning in shuffles
        if re.search(rf"\b{column}#", columns)
    ]


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute a DataFrame and return its total uncompressed shuffle size. It must not have been planned yet."""

    def sum_shuffle_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


@contextmanager
def losing_executors(
    spark: SparkSession, times: int = 8, seconds_apart: float = 0.7
) -> Iterator[None]:
    """Simulate the loss of all executors by repeatedly dropping all cached blocks and shuffle outputs."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def simulate_executor_loss():
        for _ in range(times):
            if stop_event.wait(seconds_apart):
                return
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions(count: int) -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - count, 0), count
        )
        return [executions.apply(i) for i in range(executions.size())]

    last_id = max(
        (query.executionId() for query in get_recent_executions(1)), default=-1
    )
    yield plans
    plans += [
        query.physicalPlanDescription()
        for query in get_recent_executions(200)
        if query.executionId() > last_id
    ]
