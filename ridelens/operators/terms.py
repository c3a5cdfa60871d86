"""Term frequencies, vocabularies and per-term rating aggregates for tokenised text."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    asc,
    col,
    concat,
    count_if,
    desc,
    explode_outer,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    try_divide,
)

from ridelens.functions.numeric import count_where
from ridelens.operators.small_tables import collect_at_most

MAX_STOP_WORDS = 100_000


def collect_stop_words(stop_words: DataFrame) -> frozenset[str]:
    """Collect the stop words into a set for use in column expressions."""
    return frozenset(
        word
        for (word,) in collect_at_most(
            stop_words.select("word"), MAX_STOP_WORDS, "stop words"
        )
    )


def remove_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``term`` is a stop word."""
    return terms.join(stop_words, terms["term"] == stop_words["word"], "left_anti")


def vocabulary_sort_order() -> list[Column]:
    """Return the vocabulary sort order: descending frequency, with the term as a deterministic tiebreaker."""
    return [desc("n_occurrences"), asc("term")]


def compute_term_frequencies(
    df: DataFrame, tokens_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the total count (``n_occurrences``) and document frequency (``n_reviews``) of each ``term``."""
    # Append each document's distinct tokens to its tokens, so a single aggregation yields both counts.
    concatenated = df.select(
        *group_cols,
        size(tokens_col).alias("n_words"),
        concat(tokens_col, array_distinct(tokens_col)).alias("both"),
    )
    terms = concatenated.select(
        *group_cols, "n_words", posexplode_outer("both").alias("place", "term")
    ).dropna(subset="term")
    is_occurrence = col("place") < col("n_words")
    return terms.groupBy(*group_cols, "term").agg(
        count_if(is_occurrence).alias("n_occurrences"),
        count_if(~is_occurrence).alias("n_reviews"),
    )


def learn_vocabulary(
    df: DataFrame, tokens_col: str, vocab_size: int, weight_col: str | None = None
) -> list[str]:
    """Return the top ``vocab_size`` terms by descending frequency, weighting documents by ``weight_col`` if given."""
    terms = df.withColumn("term", explode_outer(tokens_col)).dropna(subset="term")
    counts = terms.groupBy("term").agg(
        F.sum(weight_col or lit(1)).alias("n_occurrences")
    )
    return [
        row.term
        for row in counts.orderBy(*vocabulary_sort_order()).limit(vocab_size).collect()
    ]


def term_counts(tokens_col: str, vocabulary: Sequence[str]) -> Column:
    """Return an array of ``(term_index, term, n_occurrences)`` structs for the vocabulary terms in ``tokens_col``."""
    entries = [
        struct(
            lit(index),
            lit(term),
            size(tokens_col) - size(array_remove(tokens_col, term)),
        )
        for index, term in enumerate(vocabulary)
    ]
    entry_array = array(*entries).cast(
        "array<struct<term_index: int, term: string, n_occurrences: int>>"
    )
    return F.filter(entry_array, lambda entry: entry["n_occurrences"] > 0)


def with_term_vectors(
    df: DataFrame, tokens_col: str, vocabulary: Sequence[str], output_col: str
) -> DataFrame:
    """Add each document's term counts as a sparse MLlib vector with one element per vocabulary term."""
    if not vocabulary:
        return df.withColumn(output_col, array_to_vector(array().cast("array<double>")))
    return CountVectorizerModel.from_vocabulary(
        list(vocabulary), tokens_col, output_col
    ).transform(df)


def aggregate_ratings_by_term_presence(
    df: DataFrame,
    tokens_col: str,
    vocabulary: Sequence[str],
    rating_col: str,
    weight_col: str,
) -> DataFrame:
    """Compute the rating count and mean for documents with and without each vocabulary term.

    Documents are pre-aggregated once by term presence pattern, and per-term results are derived from those groups.
    """
    presence = array(*[array_contains(tokens_col, term) for term in vocabulary]).cast(
        "array<boolean>"
    )
    pattern_totals = df.groupBy(presence.alias("presence")).agg(
        count_where(col(rating_col).isNotNull(), weight_col).alias("n_rated"),
        F.sum(col(rating_col) * col(weight_col)).alias("rating_total"),
    )
    exploded = pattern_totals.select(
        "*", posexplode("presence").alias("term_index", "contains_word")
    )
    term = get(lit(list(vocabulary)).cast("array<string>"), col("term_index"))
    return exploded.groupBy("term_index", term.alias("term"), "contains_word").agg(
        F.sum("n_rated").alias("n_rated"),
        try_divide(F.sum("rating_total"), F.sum("n_rated")).alias("mean_rating"),
    )
