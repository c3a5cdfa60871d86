"""Atomic, versioned publishing of job results.

Each run writes to a new version directory under the job's output directory, then writes a commit marker::

    <output_dir>/v00000001/<result name>/part-*.parquet
    <output_dir>/v00000001/_FINISHED

Readers use the latest committed version, so the previous results remain current if a run fails. Runs never
modify each other's files. Concurrent writers to the same output directory are not supported.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ridelens.runtime import make_unique_path, run_concurrently, write_and_read
from ridelens.sources import files

logger = logging.getLogger(__name__)

_COMMIT_MARKER = "_FINISHED"
_VERSION_PATTERN = re.compile(r"v\d{8}")


@dataclass(frozen=True)
class Results:
    """The named results of one run."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named result."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result table and read it back, so downstream steps do not recompute it."""
        return write_and_read(df, self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the persisted DataFrames by name."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def read(self, name: str) -> DataFrame:
        """Read the named result table."""
        return self.spark.read.parquet(self.path(name))

    def notes(self) -> dict[str, Any]:
        """Read the run metadata stored in the commit marker."""
        return files.read_json(self.spark, self.path(_COMMIT_MARKER))


def _list_versions(spark: SparkSession, output_dir: str) -> list[str]:
    return [
        name
        for name in files.list_directory(spark, output_dir)
        if _VERSION_PATTERN.fullmatch(name)
    ]


@contextmanager
def publishing(
    spark: SparkSession, output_dir: str | None, **notes: Any
) -> Iterator[Results]:
    """Start a new version and commit it if the block exits without an exception.

    If ``output_dir`` is not set, results are written to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or make_unique_path(spark, "results")
    last_version = max(
        (int(name[1:]) for name in _list_versions(spark, output_dir)), default=0
    )
    results = Results(spark, f"{output_dir}/v{last_version + 1:08d}")
    yield results
    files.write_json(spark, results.path(_COMMIT_MARKER), notes)
    logger.info("Published %s", results.folder)


def iter_committed_results(spark: SparkSession, output_dir: str) -> Iterator[Results]:
    """Yield the committed versions in an output directory, newest first."""
    for name in reversed(_list_versions(spark, output_dir)):
        results = Results(spark, f"{output_dir}/{name}")
        if files.exists(spark, results.path(_COMMIT_MARKER)):
            yield results


def get_latest_results(spark: SparkSession, output_dir: str) -> Results | None:
    """Return the latest committed results in an output directory, or None if there are none."""
    return next(iter_committed_results(spark, output_dir), None)
