"""Parse CSV records and cast them to a declared or inferred schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    posexplode_outer,
    size,
    trim,
    when,
)

from ridelens.functions.csv import parse_as, split_fields
from ridelens.operators.crosstabs import unique_names
from ridelens.operators.small_tables import create_local_df

# Candidate types for schema inference, in order of preference, each mapped to the value types it accepts.
_COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "timestamp": ("timestamp",),
    "boolean": ("boolean",),
}
_TYPE_BITS = {
    name: 1 << index for index, name in enumerate([*_COMPATIBLE_TYPES, "string"])
}

# Value columns of the long-format output: column name -> (column type, inferred types stored in it).
_VALUE_COLUMNS = {
    "whole_value": ("bigint", ("int", "bigint")),
    "double_value": ("double", ("double",)),
    "timestamp_value": ("timestamp_ntz", ("timestamp",)),
    "boolean_value": ("boolean", ("boolean",)),
    "string_value": ("string", ("string",)),
}


def field_names(n_fields: int) -> list[str]:
    """Return the positional column names used for raw records."""
    return [f"field_{index}" for index in range(n_fields)]


def split_records(
    lines: DataFrame, line_col: str, n_fields: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Split each line into its first ``n_fields`` string fields, plus an ``n_fields`` column with the actual count.

    Empty and missing fields are null. Lines that are empty or contain only spaces are skipped.
    """
    split_df = lines.filter(trim(line_col) != "").select(
        *keep, split_fields(line_col).alias("_fields")
    )
    fields = [
        nullif(get("_fields", i), lit("")).alias(name)
        for i, name in enumerate(field_names(n_fields))
    ]
    return split_df.select(*keep, *fields, size("_fields").alias("n_fields"))


def cast_records(
    records: DataFrame, schema: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``schema`` to raw records by position. Fields that fail to parse become null.

    ``malformed`` flags records with a parse failure or the wrong number of fields.
    """
    raw_cols = field_names(len(schema))
    typed_cols = {
        f"typed_{raw_col}": parse_as(col(raw_col), dtype)
        for raw_col, dtype in zip(raw_cols, schema.values())
    }
    is_malformed = col("n_fields") != len(schema)
    for raw_col, typed_col in zip(raw_cols, typed_cols):
        is_malformed |= col(raw_col).isNotNull() & col(typed_col).isNull()
    output_cols = [
        col(typed_col).alias(name) for typed_col, name in zip(typed_cols, schema)
    ]
    return records.withColumns(typed_cols).select(
        *keep, *output_cols, is_malformed.alias("malformed")
    )


def _narrowest_type_bit(text: Column) -> Column:
    type_bits = [
        when(parse_as(text, dtype).isNotNull(), _TYPE_BITS[dtype])
        for dtype in _COMPATIBLE_TYPES
    ]
    return coalesce(*type_bits, lit(_TYPE_BITS["string"]))


def infer_types(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Infer the narrowest compatible type of each raw column and count its non-null values.

    All records are scanned, so a single incompatible value widens the type. All-null columns default to string.
    """
    header_df = create_local_df(
        records.sparkSession, enumerate(header), "column_index int, column_name string"
    )
    raw_fields = array(*field_names(len(header))).cast("array<string>")
    values = records.select(
        posexplode_outer(raw_fields).alias("column_index", "text")
    ).dropna()
    column_stats = values.groupBy("column_index").agg(
        bit_or(_narrowest_type_bit(col("text"))).alias("type_bits"),
        count("*").alias("n_filled"),
    )
    candidates = [
        when(
            col("type_bits").bitwiseAND(
                ~sum(_TYPE_BITS[name] for name in accepted_types)
            )
            == 0,
            dtype,
        )
        for dtype, accepted_types in _COMPATIBLE_TYPES.items()
    ]
    return header_df.join(column_stats, "column_index", "left").select(
        "column_index",
        "column_name",
        coalesce(*candidates, lit("string")).alias("inferred_type"),
        coalesce("n_filled", lit(0)).alias("n_filled"),
    )


def apply_inferred_types(records: DataFrame, schema_df: DataFrame) -> DataFrame:
    """Rename and cast raw fields using the result of ``infer_types``. Duplicate names get a suffix."""
    columns = sorted(
        schema_df.select("column_index", "column_name", "inferred_type").collect()
    )
    names = unique_names(column.column_name for column in columns)
    raw_cols = field_names(len(columns))
    return records.select(
        *[parse_as(col(raw), c.inferred_type) for raw, c in zip(raw_cols, columns)]
    ).toDF(*names)


def unpivot_typed_values(
    records: DataFrame, schema_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per record and column, with a fixed output schema regardless of the inferred types.

    Each field populates only the value column for its inferred type. Empty or missing fields leave them all null.
    """
    raw_fields = array(*field_names(schema_df.count())).cast("array<string>")
    long_df = records.select(
        *keep, posexplode_outer(raw_fields).alias("column_index", "text")
    )
    value_cols = [
        coalesce(
            *(
                when(col("inferred_type") == dtype, parse_as(col("text"), dtype))
                for dtype in source_types
            )
        )
        .cast(target_type)
        .alias(name)
        for name, (target_type, source_types) in _VALUE_COLUMNS.items()
    ]
    # The inferred schema has only one row per header field, so it is safe to broadcast.
    joined_df = long_df.join(broadcast(schema_df), "column_index")
    return joined_df.select(
        *keep, "column_index", "column_name", "inferred_type", *value_cols
    )
