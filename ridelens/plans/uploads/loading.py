"""Parse the raw lines of uploaded CSV files into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.csv_records import (
    apply_inferred_types,
    infer_types,
    split_records,
    cast_records,
    unpivot_typed_values,
)
from ridelens.sources.csv_files import (
    UntypedCsv,
    read_untyped_csv,
    parse_csv_lines,
    drop_header_lines,
)
from ridelens.sources.results import publishing
from ridelens.sources.tables import read_table

# Schema of an uploaded rider response, in CSV column order.
ANSWER_FIELDS = {
    "ride_id": "bigint",
    "rated_at": "timestamp",
    "star_rating": "int",
    "tip": "double",
    "verified": "boolean",
    "area_code": "string",
    "remark": "string",
}


def csv_upload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded lines into typed rows, flagging invalid lines as ``malformed`` instead of failing the load."""
    lines = drop_header_lines(read_table(spark, data_dir, "upload_lines"))
    records = split_records(lines, "line_text", len(ANSWER_FIELDS), keep=["line_id"])
    return cast_records(records, ANSWER_FIELDS, keep=["line_id"])


def csv_type_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None
) -> DataFrame:
    """Infer column types from all records of CSV files that have headers but no declared schema.

    Reads from ``csv_dir`` if provided, otherwise from the ``upload_lines`` table. Publishes the inferred
    schema as ``columns`` and the typed rows as ``records``. Returns ``columns``.
    """
    return _write_typed_table(_read_csv(spark, data_dir, csv_dir), output_dir)


def csv_typed_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None
) -> DataFrame:
    """Cast CSV values to their inferred column types and unpivot them to one row per record and column.

    Reads the same inputs and publishes the same results as ``csv_type_inference``.
    """
    csv = _read_csv(spark, data_dir, csv_dir)
    return unpivot_typed_values(
        csv.records, _write_typed_table(csv, output_dir), keep=["line_id"]
    )


def _read_csv(spark: SparkSession, data_dir: str, csv_dir: str | None) -> UntypedCsv:
    if csv_dir is None:
        return parse_csv_lines(read_table(spark, data_dir, "upload_lines"))
    return read_untyped_csv(spark, csv_dir)


def _write_typed_table(csv: UntypedCsv, output_dir: str | None) -> DataFrame:
    with publishing(csv.records.sparkSession, output_dir) as results:
        column_types = results.write("columns", infer_types(csv.records, csv.header))
        if csv.header:
            results.write("records", apply_inferred_types(csv.records, column_types))
    return column_types
