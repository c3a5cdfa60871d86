"""Tests for the review classifier against a word-average baseline and hand-computed values, on synthetic reviews."""

import re
from collections import defaultdict
from statistics import fmean

import pytest

from ridelens.models.word_classifier import WordClassifier
from ridelens.operators.small_tables import create_local_df
from ridelens.plans.reviews.word_ratings import review_text_classifier
from tests.brute_force import auc
from tests.support import assert_rows, connect_duckdb, split_hash_fraction


def read_reviews(data_dir):
    with connect_duckdb(data_dir) as connection:
        stop_words = {word for (word,) in connection.sql("FROM stop_words").fetchall()}
        rows = connection.sql(
            """SELECT DISTINCT ride_id, (star_rating > 4)::INT, review FROM joined_all
               WHERE NOT cancelled AND star_rating IS NOT NULL AND review IS NOT NULL ORDER BY ride_id"""
        ).fetchall()
    return [
        (ride_id, label, frozenset(re.findall("[a-z0-9_]+", text.lower())) - stop_words)
        for ride_id, label, text in rows
    ]


def test_holdout_auc_is_comparable_to_word_average_baseline(spark, sample_dir):
    reviews = read_reviews(sample_dir)
    train = [
        review for review in reviews if split_hash_fraction(12345, review[0]) < 0.8
    ]
    test = [
        review for review in reviews if split_hash_fraction(12345, review[0]) >= 0.8
    ]
    labels_by_word = defaultdict(list)
    for _, label, words in train:
        for word in words:
            labels_by_word[word].append(label)
    prior = fmean(label for _, label, _ in train)
    word_means = {word: fmean(labels) for word, labels in labels_by_word.items()}
    baseline = [
        fmean([word_means[word] for word in words if word in word_means] or [prior])
        for *_, words in test
    ]

    predictions = sorted(review_text_classifier(spark, sample_dir).collect())
    labels = [label for _, label, _ in test]
    assert [row[:2] for row in predictions] == [review[:2] for review in test]
    assert (
        auc([row.p_high for row in predictions], labels) > auc(baseline, labels) - 0.02
    )


def test_identical_word_sets_get_identical_probabilities(spark, odd_dir, no_broadcasts):
    words_by_ride = {
        ride_id: words
        for ride_id, _, words in read_reviews(odd_dir)
        if split_hash_fraction(12345, ride_id) >= 0.8
    }
    predictions = review_text_classifier(spark, odd_dir).collect()
    assert sorted(row.ride_id for row in predictions) == list(words_by_ride)
    assert len(
        {(words_by_ride[row.ride_id], row.p_high) for row in predictions}
    ) == len(set(words_by_ride.values()))


def test_probabilities_follow_bayes_rule(spark):
    schema = "label int, words array<string>"
    train_df = create_local_df(
        spark, [(1, ["good", "good"]), (1, []), (0, ["bad"])], schema
    )
    test_df = create_local_df(
        spark, [(0, []), (1, ["new"]), (2, ["good"]), (3, ["bad", "good"])], schema
    )
    scored_df = WordClassifier.fit(train_df, "words", "label").score(
        test_df, "words", "p"
    )
    assert_rows(scored_df, [(0, 3 / 5), (1, 3 / 5), (2, 3 / 4), (3, 3 / 5)])


def test_probabilities_are_numerically_stable_at_extreme_log_odds(spark):
    rows = [(label, [f"{label}_{i}" for i in range(5000)]) for label in (0, 1)]
    train_df = create_local_df(spark, rows, "label int, words array<string>")
    scored_df = WordClassifier.fit(train_df, "words", "label").score(
        train_df, "words", "p"
    )
    assert dict(scored_df.collect()) == pytest.approx({0: 0.0, 1: 1.0})


def test_empty_input_returns_no_predictions(spark, empty_dir):
    assert review_text_classifier(spark, empty_dir).count() == 0
