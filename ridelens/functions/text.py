"""Column expressions for word tokenisation."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all

# A word is a sequence of ASCII letters, digits and underscores.
WORD_PATTERN = r"\w+"


def tokenize_words(text_col: str, pattern: str = WORD_PATTERN) -> Column:
    """Split text into lowercase words, preserving order. A null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text_col, lit(""))), lit(pattern), 0)


def remove_words(words: Column | str, stop_words: Collection[str]) -> Column:
    """Remove ``stop_words`` from an array of words, preserving order and duplicates."""
    return F.filter(words, lambda word: ~word.isin(sorted(stop_words)))
