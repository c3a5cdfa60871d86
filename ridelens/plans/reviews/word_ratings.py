"""Analyze how review terms relate to star ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    lit,
    try_divide,
)

from ridelens.functions.rides import is_completed, rating_class
from ridelens.functions.text import remove_words, tokenize_words
from ridelens.models.word_classifier import WordClassifier
from ridelens.operators.ranking import top_per_group
from ridelens.operators.small_tables import create_local_df
from ridelens.operators.splits import DEFAULT_SPLITTER, HashSplitter
from ridelens.operators.terms import (
    remove_stop_words,
    learn_vocabulary,
    vocabulary_sort_order,
    aggregate_ratings_by_term_presence,
    compute_term_frequencies,
    with_term_vectors,
)
from ridelens.plans.reviews.matching import get_rated_reviews, join_reviews_to_ratings
from ridelens.plans.reviews.words import read_stop_words, with_words
from ridelens.runtime import cached, materialize
from ridelens.settings import VOCABULARY_SIZE
from ridelens.sources.results import publishing
from ridelens.sources.tables import read_table, read_tables


def review_word_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = VOCABULARY_SIZE,
    content_only: bool = False,
) -> DataFrame:
    """Build a vocabulary of the most frequent terms and compare ratings of reviews with and without each term.

    Terms are matched after stop word removal, so a stop word in the vocabulary never matches. Set
    ``content_only`` to exclude stop words from the vocabulary. Each review is weighted by its number of
    matching ride rows, including duplicates.

    Publishes ``vocabulary``, per-review ``term_vectors`` and ``word_ratings``. Returns ``word_ratings``.
    """
    rated_reviews = join_reviews_to_ratings(
        *read_tables(spark, data_dir, "ride_reviews", "rides")
    )
    content_words = remove_words("words", read_stop_words(spark, data_dir))
    with publishing(spark, output_dir) as results, cached(
        with_words(rated_reviews)
    ) as tokenized_df:
        reviews = tokenized_df.withColumn("content", content_words)
        vocabulary = learn_vocabulary(
            reviews, "content" if content_only else "words", size, "n_pairs"
        )
        outputs = results.write_all(
            vocabulary=create_local_df(
                spark, enumerate(vocabulary), "term_index int, term string"
            ),
            term_vectors=with_term_vectors(
                tokenized_df, "words", vocabulary, "term_counts"
            ).drop("words"),
            word_ratings=aggregate_ratings_by_term_presence(
                reviews, "content", vocabulary, "star_rating", "n_pairs"
            ),
        )
    return outputs["word_ratings"]


def content_word_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``review_word_study`` with stop words excluded from the vocabulary."""
    return review_word_study(spark, data_dir, output_dir, content_only=True)


def content_word_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings of reviews with and without each content word, regardless of its frequency.

    Statistics for reviews without a word are derived by subtracting from the totals, which avoids a cross join.
    """
    reviews, rides, stop_words = read_tables(
        spark, data_dir, "ride_reviews", "rides", "stop_words"
    )
    # Append a null sentinel term to every review to compute the overall totals in the same pass.
    term = explode(
        array_append(array_distinct(tokenize_words("review")), lit(None))
    ).alias("term")
    terms = get_rated_reviews(reviews, rides).select(term, "star_rating")
    stats = materialize(
        terms.groupBy("term").agg(
            count("*").alias("n"), F.sum("star_rating").alias("stars")
        ),
        "terms",
    )
    n_reviews, total_stars = stats.filter(col("term").isNull()).select(
        "n", "stars"
    ).first() or (0, 0)
    n, stars = col("n"), col("stars")
    return remove_stop_words(stats.dropna(subset="term"), stop_words).select(
        "term",
        n.alias("n_with"),
        (stars / n).alias("mean_with"),
        (n_reviews - n).alias("n_without"),
        try_divide(total_stars - stars, n_reviews - n).alias("mean_without"),
    )


def top_terms_by_rating(
    spark: SparkSession, data_dir: str, *, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the most frequent content words for each star rating."""
    reviews, rides, stop_words = read_tables(
        spark, data_dir, "ride_reviews", "rides", "stop_words"
    )
    terms = compute_term_frequencies(
        with_words(get_rated_reviews(reviews, rides)), "words", ["star_rating"]
    )
    top_terms = top_per_group(
        remove_stop_words(terms, stop_words),
        ["star_rating"],
        vocabulary_sort_order(),
        size,
    )
    return top_terms.select(
        "star_rating", "place", "term", "n_occurrences", "n_reviews"
    )


def review_text_classifier(
    spark: SparkSession, data_dir: str, *, split: HashSplitter = DEFAULT_SPLITTER
) -> DataFrame:
    """Train a high-rating classifier on the content words of reviews and score the test set."""
    completed_rides = read_table(spark, data_dir, "joined_all").filter(is_completed())
    reviews = (
        completed_rides.select("ride_id", "star_rating", "review").dropna().distinct()
    )
    content_words = remove_words(
        tokenize_words("review"), read_stop_words(spark, data_dir)
    )
    labeled_df = reviews.select(
        "ride_id", rating_class().alias("high_rating"), content_words.alias("words")
    )
    classifier = WordClassifier.fit(
        split.training_rows(labeled_df), "words", "high_rating"
    )
    return classifier.score(split.test_rows(labeled_df), "words", "p_high")
