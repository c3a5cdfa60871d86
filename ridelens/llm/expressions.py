"""Column expressions and struct helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str = "text") -> Column:
    """Split a text into words on ASCII whitespace. Null yields an empty array."""
    return array_remove(
        split(regexp_replace(text_or_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in a text as a bigint, or 0 for null."""
    return F.size(split_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every reference, and for every element inside a higher-order function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    size = F.size(sorted_array)

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return aggregate(
        sequence(log2(size + 1).cast("int"), lit(0), lit(-1)), lit(0), search_step
    )


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside an operator's working columns to avoid name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items())
    )


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``wrap_rows`` and keep ``result_cols``, which replace input columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct expression as a column."""
    expanded = wrap_rows(df, record=struct_col).select("row", "record.*")
    return unwrap_rows(expanded, *expanded.columns[1:])
