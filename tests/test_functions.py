"""Boundary tests for column expressions and dataset splits."""

from datetime import date, datetime

import pytest
from pyspark.ml.feature import Binarizer, RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import current_date, year

from ridelens.functions.dates import age_in_years, day_part, is_before, week_start
from ridelens.functions.rides import is_completed, rating_class
from ridelens.functions.text import remove_words, tokenize_words
from ridelens.operators.small_tables import create_local_df
from ridelens.operators.splits import HashSplitter
from tests.odd_tables import REVIEWS, STOP_WORDS
from tests.support import assert_rows, split_hash_fraction


def evaluate(spark, expression, dtype, values):
    df = create_local_df(spark, [(value,) for value in values], f"x {dtype}")
    return [result for (result,) in df.select(expression).collect()]


def test_day_part_boundaries(spark):
    parts = {
        0: "midnight",
        5: "midnight",
        6: "morning",
        12: "morning",
        13: "afternoon",
        18: "afternoon",
        19: "evening",
    }
    timestamps = [datetime(2024, 3, 10, hour, 59) for hour in parts]
    assert evaluate(spark, day_part("x"), "timestamp_ntz", [*timestamps, None]) == [
        *parts.values(),
        "midnight",
    ]


def test_days_and_weeks_start_at_local_midnight(spark):
    timestamps = [datetime(2024, 2, 3, 23, 59, 59), datetime(2024, 2, 4), None]
    assert evaluate(spark, week_start("x"), "timestamp_ntz", timestamps) == [
        date(2024, 1, 28),
        date(2024, 2, 4),
        None,
    ]
    assert evaluate(
        spark, is_before("x", date(2024, 2, 4)), "timestamp_ntz", timestamps
    ) == [True, False, None]


@pytest.mark.parametrize(
    ("born", "as_of", "age"),
    [
        (date(1990, 4, 30), date(2024, 5, 1), 34),
        (date(1990, 5, 1), date(2024, 5, 1), 34),
        (date(1990, 5, 2), date(2024, 5, 1), 33),
        (date(2000, 2, 29), date(2023, 2, 28), 23),
        (date(2000, 2, 29), date(2024, 2, 28), 23),
        (date(2024, 5, 2), date(2024, 5, 1), -1),
        (None, date(2024, 5, 1), None),
    ],
)
def test_age_in_years(spark, born, as_of, age):
    assert evaluate(spark, age_in_years("x", as_of), "date", [born]) == [age]


def test_age_uses_current_date_by_default(spark):
    (current_year,) = spark.range(1).select(year(current_date())).first()
    assert evaluate(spark, age_in_years("x"), "date", [date(2000, 1, 1)]) == [
        current_year - 2000
    ]


def test_is_completed_accepts_numeric_cancelled_flag(spark):
    assert evaluate(spark, is_completed("x"), "int", [0, 1, None]) == [
        True,
        False,
        None,
    ]


def test_rating_class_matches_binarizer_with_threshold_four(spark):
    ratings_df = create_local_df(spark, [(0.0,), (4.0,), (5.0,), (None,)], "x double")
    labels_df = Binarizer(threshold=4.0, inputCol="x", outputCol="y").transform(
        ratings_df
    )
    assert [
        tuple(row) for row in labels_df.select(rating_class("x"), "y").collect()
    ] == [(0, 0), (0, 0), (1, 1), (0, 0)]


def test_tokenize_words(spark):
    texts = ["Don't STOP, café a_b 42!", "", None, "\N{KELVIN SIGN}m"]
    assert evaluate(spark, tokenize_words("x"), "string", texts) == [
        ["don", "t", "stop", "caf", "a_b", "42"],
        [],
        [],
        ["km"],
    ]


def test_tokenization_and_stop_word_removal_match_mllib(spark):
    reviews_df = create_local_df(
        spark, [(review,) for review in REVIEWS if review is not None], "x string"
    )
    tokens_df = RegexTokenizer(inputCol="x", outputCol="all", pattern=r"\W").transform(
        reviews_df
    )
    mllib_df = StopWordsRemover(
        inputCol="all", outputCol="content", stopWords=STOP_WORDS
    ).transform(tokens_df)
    actual_df = mllib_df.select(
        tokenize_words("x"), remove_words(tokenize_words("x"), STOP_WORDS)
    )
    assert actual_df.collect() == mllib_df.select("all", "content").collect()


def test_splitter_supports_custom_fractions_seeds_and_folds(spark):
    splitter = HashSplitter(
        key="id", train_share=0.6, split_seed=1, fit_share=0.5, n_folds=7, tuning_seed=2
    )
    expected_rows = [
        (
            (
                key,
                "train",
                "fit" if split_hash_fraction(2, key) < 0.5 else "validation",
                int(7 * split_hash_fraction(2, key)),
            )
            if split_hash_fraction(1, key) < 0.6
            else (key, "test", None, None)
        )
        for key in range(-500, 500)
    ]
    keys_df = spark.range(-500, 500).repartition(5)
    assert_rows(splitter.assign(keys_df), expected_rows)
    assert_rows(
        splitter.training_rows(keys_df),
        [row[:1] for row in expected_rows if row[1] == "train"],
    )
    assert_rows(
        splitter.training_folds(keys_df),
        [(row[0], row[3]) for row in expected_rows if row[1] == "train"],
    )
    assert_rows(
        splitter.test_rows(keys_df),
        [row[:1] for row in expected_rows if row[1] == "test"],
    )
    assert HashSplitter(key="id", train_share=1).test_rows(keys_df).isEmpty()


@pytest.mark.parametrize(
    "options", [{"train_share": 0}, {"fit_share": 1.5}, {"n_folds": 1}]
)
def test_splitter_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        HashSplitter(**options)
