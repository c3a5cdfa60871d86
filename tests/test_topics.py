"""Tests that the topic model recovers synthetic topics and beats a frequent-term baseline on real reviews."""

import random
import re

import numpy as np
import pandas as pd

from ridelens.plans.reviews.topics import review_topics
from ridelens.sources.results import get_latest_results
from tests.support import assert_rows, connect_duckdb, write_tables


def mutual_information(groups, terms):
    occurrences = pd.DataFrame({"group": groups, "term": terms}).explode(
        "term", ignore_index=True
    )
    joint = pd.crosstab(occurrences.group, occurrences.term, normalize=True).to_numpy()
    marginal_product = joint.sum(axis=1, keepdims=True) * joint.sum(axis=0)
    return (
        joint[joint > 0] * np.log(joint[joint > 0] / marginal_product[joint > 0])
    ).sum()


def test_recovers_synthetic_topics(spark, tmp_path):
    # Generate synthetic reviews from three small vocabularies.
    vocabs = [
        words.split()
        for words in (
            "late slow wait lost",
            "dirty smell crumbs stain",
            "rude loud angry curt",
        )
    ]
    rng = random.Random(1)
    reviews = [
        (i, " ".join(["the", *rng.sample(vocabs[i % 3], 3)])) for i in range(300)
    ]
    tables = {
        "ride_reviews": reviews * 2 + [(0, None), (0, "The ...")],
        "stop_words": [("the",)],
    }
    topics = review_topics(
        spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out")
    ).toPandas()
    assert len(topics) == 302 and set(topics.review[topics.topic.isna()]) == {
        None,
        "The ...",
    }
    topics_by_vocab = topics.dropna().groupby(topics.ride_id % 3).topic.unique()
    assert sorted(map(list, topics_by_vocab)) == [[0], [1], [2]]

    results = get_latest_results(spark, str(tmp_path / "out"))
    assert_rows(results.read("topics"), [(topic, 100) for topic in range(3)])
    expected_top_terms = [
        (int(topics_by_vocab[i][0]), term)
        for i, terms in enumerate(vocabs)
        for term in terms
    ]
    assert_rows(
        results.read("leading_terms").select("topic", "term"), expected_top_terms
    )


def test_topics_have_higher_mutual_information_than_frequent_term_baseline(
    spark, sample_dir
):
    with connect_duckdb(sample_dir) as connection:
        stop_words = {word for (word,) in connection.sql("FROM stop_words").fetchall()}
    reviews = review_topics(spark, sample_dir).toPandas()
    tokenized = reviews.review.map(
        lambda text: re.findall(r"(?a)\w+", (text or "").lower())
    )
    terms = tokenized.map(lambda tokens: tuple(sorted(set(tokens) - stop_words)))
    assert (reviews.topic.isna() == (terms.map(len) == 0)).all() and reviews.groupby(
        terms
    ).topic.nunique().max() == 1

    terms = terms[reviews.topic.notna()]
    topics = reviews.topic.dropna()
    top_term, second_term = terms.explode().value_counts().index[:2]
    baseline = terms.map(
        lambda review_terms: (
            0 if top_term in review_terms else 1 if second_term in review_terms else 2
        )
    )
    assert mutual_information(topics, terms) > mutual_information(baseline, terms)


def test_handles_fewer_reviews_than_topics(spark, empty_dir, tmp_path):
    assert review_topics(spark, empty_dir).isEmpty()
    assert_rows(
        review_topics(spark, write_tables(tmp_path, {"ride_reviews": [(1, "fine")]})),
        [(1, "fine", 0)],
    )
