"""Topic modelling of ride reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, count, desc, explode

from ridelens.functions.text import remove_words, tokenize_words
from ridelens.models.topics import with_topics
from ridelens.operators.ranking import top_per_group
from ridelens.plans.reviews.words import read_stop_words
from ridelens.runtime import ScratchSpace
from ridelens.settings import N_TOPICS, VOCABULARY_SIZE
from ridelens.sources.results import publishing
from ridelens.sources.tables import read_table


def review_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_topics: int = N_TOPICS
) -> DataFrame:
    """Fit a topic model on the reviews after stop word removal and assign a topic to each distinct review.

    Reviews with no remaining terms get a null topic. Publishes the ``reviews``, the review count per topic
    (``topics``) and each topic's top terms by document frequency (``leading_terms``).
    """
    terms = remove_words(
        array_distinct(tokenize_words("review")), read_stop_words(spark, data_dir)
    )
    reviews = (
        read_table(spark, data_dir, "ride_reviews")
        .select("ride_id", "review")
        .distinct()
    )
    with publishing(spark, output_dir) as results, ScratchSpace(spark) as scratch:
        tokenized = scratch.write(reviews.withColumn("terms", terms))
        assigned = results.write("reviews", with_topics(tokenized, "terms", n_topics))
        n_reviews = count("*").alias("n_reviews")
        doc_freqs = (
            assigned.select("topic", explode("terms").alias("term"))
            .groupBy("topic", "term")
            .agg(n_reviews)
        )
        results.write_all(
            topics=assigned.dropna(subset="topic").groupBy("topic").agg(n_reviews),
            leading_terms=top_per_group(
                doc_freqs, ["topic"], [desc("n_reviews"), "term"], VOCABULARY_SIZE
            ),
        )
    return assigned.drop("terms")
