"""Column expressions for CSV field splitting and strict type parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from ridelens.functions.numeric import is_finite

# Double-quoted fields may contain commas and backslash-escaped characters. The quantifiers
# are possessive so that a field of any length matches without backtracking.
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_AND_COMMA = rf"(?s)({_QUOTED}|[^,]*+),"

# Accepted format for each type. Spark's casts are more lenient and would also accept " 7 ", "yes" or "NaN".
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "boolean": r"(?i:true|false)",
}


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(
        field.substr(lit(2), length(field) - 2), r'\\(["\\])', "$1"
    )
    return when(field.rlike(rf"(?s)\A{_QUOTED}\z"), unquoted).otherwise(field)


def split_fields(line_col: str) -> Column:
    """Split a CSV line into an array of unquoted, unescaped fields.

    Unlike ``from_csv``, this exposes the field count and accepts any number of fields.
    """
    raw_fields = regexp_extract_all(
        concat(line_col, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(col(line_col).contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line_col, ",")
    )


def parse_as(text: Column, type_name: str) -> Column:
    """Parse a string column as the given type, returning null for invalid values. Timestamps have no time zone."""
    if type_name == "string":
        return text
    if type_name == "int":
        # Check the range first: failed casts are slow, and an ID column would overflow int on every row.
        bigint_value = parse_as(text, "bigint")
        return when(
            bigint_value.between(-(2**31), 2**31 - 1), bigint_value.try_cast("int")
        )
    value = text.try_cast("timestamp_ntz" if type_name == "timestamp" else type_name)
    matches_format = text.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z")
    return when(
        matches_format & is_finite(value) if type_name == "double" else matches_format,
        value,
    )
