"""Review tokenization and term frequencies. Reviews are neither deduplicated nor truncated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, inline_outer, lit, when

from ridelens.functions.text import remove_words, tokenize_words
from ridelens.operators.ranking import top_k, top_per_group
from ridelens.operators.sketches import find_frequent_items
from ridelens.operators.terms import (
    learn_vocabulary,
    vocabulary_sort_order,
    collect_stop_words,
    term_counts,
    compute_term_frequencies,
)
from ridelens.settings import VOCABULARY_SIZE
from ridelens.sources.tables import read_table


def read_stop_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Read the stop words used by the text jobs."""
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))


def with_words(reviews: DataFrame) -> DataFrame:
    """Add a ``words`` column containing the tokenized review."""
    return reviews.withColumn("words", tokenize_words("review"))


def explode_content_terms(reviews: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    """Explode reviews into one ``term`` row per token, excluding stop words."""
    terms = reviews.select(explode(tokenize_words("review")).alias("term"))
    return terms.filter(~col("term").isin(sorted(stop_words)))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review into lowercase words, with and without stop words."""
    reviews = with_words(read_table(spark, data_dir, "ride_reviews"))
    filtered_df = reviews.withColumn(
        "content", remove_words("words", read_stop_words(spark, data_dir))
    )
    return filtered_df.select(
        "ride_id",
        array_join("words", " ").alias("words"),
        array_join("content", " ").alias("content_words"),
        F.size("words").alias("n_words"),
        F.size("content").alias("n_content_words"),
    )


def review_preview(spark: SparkSession, data_dir: str, *, n_rows: int = 5) -> DataFrame:
    """Return a deterministic preview of the first ``n_rows`` reviews and their tokens."""
    preview_df = top_k(
        read_table(spark, data_dir, "ride_reviews"),
        ["ride_id", "review"],
        n_rows,
        "row_no",
    )
    return preview_df.select(
        "row_no",
        "ride_id",
        "review",
        array_join(tokenize_words("review"), " ").alias("words"),
    )


def review_vocabulary(
    spark: SparkSession, data_dir: str, *, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build vocabularies of the most frequent terms, with stop words (``all``) and without (``content``)."""
    terms = compute_term_frequencies(
        with_words(read_table(spark, data_dir, "ride_reviews")), "words"
    )
    is_stop_word = col("term").isin(sorted(read_stop_words(spark, data_dir)))
    vocabulary_names = when(is_stop_word, lit(["all"])).otherwise(
        lit(["all", "content"])
    )
    candidates = terms.withColumn("vocabulary", explode(vocabulary_names))
    top_terms = top_per_group(candidates, ["vocabulary"], vocabulary_sort_order(), size)
    return top_terms.select(
        "vocabulary",
        (col("place") - 1).alias("term_index"),
        "term",
        "n_occurrences",
        "n_reviews",
    )


def review_term_counts(
    spark: SparkSession, data_dir: str, *, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Count the vocabulary terms in each review, returning one row per review and matching term.

    A review with no vocabulary terms yields a single row with a null term and a count of 0.
    """
    reviews = with_words(read_table(spark, data_dir, "ride_reviews"))
    counts = term_counts("words", learn_vocabulary(reviews, "words", size))
    return reviews.select("ride_id", inline_outer(counts)).fillna({"n_occurrences": 0})


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find frequent content words using a sketch, for vocabularies too large to count exactly."""
    terms = explode_content_terms(
        read_table(spark, data_dir, "ride_reviews"), read_stop_words(spark, data_dir)
    )
    return find_frequent_items(terms, "term", min_share).toDF(
        "term", "approx_occurrences", "n_tokens"
    )
