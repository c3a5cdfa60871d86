"""Helpers for running this package's Python code on executors over size-bounded chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ridelens.llm.arrays import run_starts
from ridelens.runtime import make_unique_path
from ridelens.sources.files import write_bytes

# Small enough that arrays built from one chunk fit in a CPU core's cache.
CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 64

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{make_unique_path(spark, 'source')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of a DataFrame and flatten the resulting batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (result for batch in batches for result in func(batch)), schema
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of the same length."""
    ship_library(spark)

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(apply, return_type)


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` plus one text. Texts are never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def chunk_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    content_col: str,
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rechunk rows sorted by integer keys without splitting any group.

    Each chunk holds about ``max_bytes`` of ``content_col`` plus one group.
    """
    pending = []
    for batch in batches:
        for rows in text_chunks(batch[content_col], max_bytes):
            chunk = pa.concat_batches([*pending, batch[rows]])
            if last_group_start := np.flatnonzero(
                run_starts(*(chunk[key].to_numpy() for key in keys))
            )[-1]:
                yield chunk[:last_group_start]
            pending = [chunk[last_group_start:]]
    yield from pending


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
