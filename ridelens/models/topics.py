"""Cluster documents into topics based on their terms.

Each topic is a distribution over terms. Training uses hard expectation-maximisation (EM), with MLlib's naive Bayes for
both steps: assign each document to its most likely topic, then re-estimate the topics from those assignments. Each
iteration makes a document's topic more informative about its terms. Topics are initialised from the documents that
contain each of the most frequent terms, so the result does not depend on a random seed.
"""

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    explode,
    lit,
    size,
    when,
)

from ridelens.runtime import cached

# Hash all terms into this many buckets so that model size does not grow with the vocabulary.
_N_SLOTS = 1 << 15
_SMOOTHING = 0.01


def with_topics(
    df: DataFrame, terms_col: str, n_topics: int, max_iter: int = 8
) -> DataFrame:
    """Add a zero-based ``topic`` for each array of distinct terms in ``terms_col``; null for empty arrays.

    The input is scanned several times, so it should be materialised first.
    """
    has_terms = size(terms_col) > 0
    term_counts_df = df.select(explode(terms_col).alias("term")).groupBy("term").count()
    top_terms = [
        row.term
        for row in term_counts_df.orderBy(desc("count"), "term")
        .limit(n_topics)
        .collect()
    ]
    if not top_terms:
        return df.withColumn("topic", lit(None).cast("int"))

    matches = [
        when(array_contains(terms_col, term), topic)
        for topic, term in enumerate(top_terms[: n_topics - 1])
    ]
    initial_topic = coalesce(*matches, lit(n_topics - 1)).cast("double").alias("label")
    hashed_df = HashingTF(
        inputCol=terms_col, outputCol="_slots", numFeatures=_N_SLOTS
    ).transform(df)
    estimator = NaiveBayes(
        featuresCol="_slots",
        smoothing=_SMOOTHING,
        probabilityCol="",
        rawPredictionCol="",
    )
    with cached(
        hashed_df.filter(has_terms).select("_slots", initial_topic)
    ) as train_df:
        model = estimator.fit(train_df)
        for _ in range(max_iter):
            previous, model = model, estimator.fit(
                model.transform(train_df).selectExpr("_slots", "prediction AS label")
            )
            if np.array_equal(model.theta.toArray(), previous.theta.toArray()):
                break
    topic = when(has_terms, col("prediction").cast("int")).alias("topic")
    return model.transform(hashed_df).select(*df.columns, topic)
