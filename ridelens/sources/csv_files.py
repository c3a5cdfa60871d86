"""Read CSV data with headers and no declared schema, from a directory or a table of raw lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, monotonically_increasing_id, when

from ridelens.functions.csv import split_fields
from ridelens.operators.csv_records import (
    apply_inferred_types,
    infer_types,
    split_records,
)
from ridelens.runtime import materialize


class UntypedCsv(NamedTuple):
    """Column names from the header, and records containing a ``line_id`` and positional string fields."""

    header: list[str]
    records: DataFrame


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Filter out the header line of each uploaded file."""
    return lines.filter(col("line_no") != 1)


def parse_csv_lines(lines: DataFrame) -> UntypedCsv:
    """Parse a table of uploaded lines, taking column names from the header with the smallest ``line_id``."""
    return _parse(
        lines.filter(col("line_no") == 1).orderBy("line_id"), drop_header_lines(lines)
    )


def read_untyped_csv(spark: SparkSession, csv_dir: str) -> UntypedCsv:
    """Parse a directory of CSV files like ``parse_csv_lines``, taking column names from the first file by path.

    Large files are read in splits. IDs increase within a split, so each file's header is the line with the
    smallest ID in its first split.
    """
    raw_lines = spark.read.text(csv_dir).select(
        monotonically_increasing_id().alias("line_id"),
        when(col("_metadata.file_block_start") == 0, col("_metadata.file_path")).alias(
            "opened_file"
        ),
        col("value").alias("line_text"),
    )
    lines = materialize(raw_lines, "csv-lines")
    header_ids = (
        lines.dropna(subset="opened_file")
        .groupBy("opened_file")
        .agg(F.min("line_id").alias("line_id"))
    )
    first_header = lines.filter(
        col("line_id") == header_ids.agg(min_by("line_id", "opened_file")).scalar()
    )
    return _parse(first_header, lines.join(header_ids, "line_id", "left_anti"))


def _parse(headers: DataFrame, lines: DataFrame) -> UntypedCsv:
    (header,) = headers.limit(1).select(split_fields("line_text")).first() or ([],)
    return UntypedCsv(
        header, split_records(lines, "line_text", len(header), keep=["line_id"])
    )


def read_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read a directory of CSV files, inferring column types from all records."""
    header, records = read_untyped_csv(spark, csv_dir)
    return apply_inferred_types(records, infer_types(records, header))
