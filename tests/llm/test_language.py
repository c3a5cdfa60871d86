"""Tests for Kneser-Ney models against the textbook formula, and for language identification on held-out texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from ridelens.llm.language import train_language_identifier
from ridelens.llm.queries import language_guesses, read_corpus
from ridelens.operators.small_tables import create_local_df
from tests.llm import corpus
from tests.llm.corpus import create_documents, generate_words, text

# Syllables for three synthetic languages, plus one that is excluded from training.
KNOWN_LANGUAGE_SYLLABLES = {
    "aa": corpus.SYLLABLES,
    "bb": "sch ung ei ko ren ö ber tz".split(),
    "cc": "да но ли вер ст ый ко".split(),
}
UNKNOWN_LANGUAGE_SYLLABLES = "qw ix yy oth pa ge".split()


def ngrams(body):
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", body.lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_cross_entropy(training, body):
    counts = {
        4: Counter(gram for training_text in training for gram in ngrams(training_text))
    }
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def probability(gram):
        if not gram:
            return 1 / 65536
        gram_counts = counts[len(gram)]
        n1, n2 = (
            sum(n == frequency for n in gram_counts.values()) for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        context_counts = [
            n for other, n in gram_counts.items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return probability(gram[1:])
        return (
            max(gram_counts[gram] - discount, 0)
            + discount * len(context_counts) * probability(gram[1:])
        ) / sum(context_counts)

    return -np.mean([math.log2(probability(gram)) for gram in ngrams(body)])


@pytest.fixture(scope="module")
def training():
    return [
        (text(generate_words(i, 10 + i % 50, syllables)), lang)
        for lang, syllables in KNOWN_LANGUAGE_SYLLABLES.items()
        for i in range(800)
    ]


@pytest.fixture(scope="module")
def identifier(spark, training):
    return train_language_identifier(
        create_local_df(spark, training, "text string, lang string").repartition(3)
    )


def test_cross_entropies_match_reference_formula(identifier, training):
    samples = ["Bako, 42 MITU!", "schung да qwix", "b"]
    entropies, _ = identifier.cross_entropies(pa.array(samples))
    texts = {
        lang: [body for body, label in training if label == lang]
        for lang in KNOWN_LANGUAGE_SYLLABLES
    }
    expected = [
        [
            reference_cross_entropy(texts[lang], sample)
            for lang in KNOWN_LANGUAGE_SYLLABLES
        ]
        for sample in samples
    ]
    assert entropies == pytest.approx(np.array(expected))


def test_pruned_model_respects_max_ngrams_and_sums_to_one(spark, training):
    pruned = train_language_identifier(
        create_local_df(spark, training, "text string, lang string"), max_ngrams=1200
    )
    assert (
        sum(
            len(level.shares.values)
            for model in pruned.models.values()
            for level in model.levels
        )
        <= 1200
    )
    for context in ("bak", "  b", "zzz"):
        continuations = int.from_bytes(
            f"{context}\0".replace(" ", "\0").encode("utf-16-be")
        ) + np.arange(65536)
        assert pruned.models["aa"].probabilities(
            continuations.astype(np.uint64)
        ).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    languages = {**KNOWN_LANGUAGE_SYLLABLES, None: UNKNOWN_LANGUAGE_SYLLABLES}.items()
    samples = [
        (text(generate_words(5000 + i, 5 + i % 40, syllables)), lang)
        for lang, syllables in languages
        for i in range(200)
    ]
    predictions = identifier.identify(
        create_local_df(spark, samples, "text string, lang string"), 0.05
    ).toPandas()
    known = predictions[predictions.lang.notna()]
    unknown = predictions[predictions.lang.isna()]
    assert (known.lang_pred == known.lang).all() and known.score.between(0.9, 1).all()
    assert 0.01 < known.rejected.mean() < 0.12 and unknown.rejected.all()


def test_prediction_uses_full_text(spark, identifier):
    mixed = text(
        generate_words(1, 3000, KNOWN_LANGUAGE_SYLLABLES["aa"]),
        generate_words(2, 9000, KNOWN_LANGUAGE_SYLLABLES["cc"]),
    )
    assert (
        identifier.identify(create_documents(spark, [mixed])).first().lang_pred == "cc"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = corpus.create_edge_case_documents(spark)
    predictions = train_language_identifier(docs).identify(docs)
    rows = predictions.collect()
    assert len(rows) == len(corpus.make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("xx", "yy") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    corpus.assert_columns_preserved(predictions, rows, {"score", "lang_pred"})


def test_handles_ties_and_empty_input(spark):
    tied_docs = create_local_df(
        spark, [("same words", "zz"), ("same words", "yy")], "text string, lang string"
    )
    identifier = train_language_identifier(tied_docs)
    assert {
        (row.lang_pred, row.score) for row in identifier.identify(tied_docs).collect()
    } == {("yy", 0.5)}
    assert identifier.identify(tied_docs.limit(0)).collect() == []
    assert {
        row.lang_pred
        for row in train_language_identifier(tied_docs.limit(0))
        .identify(tied_docs)
        .collect()
    } == {"und"}


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    held_out = (
        language_guesses(spark, sample_dir)
        .where("held_out")
        .join(read_corpus(spark, sample_dir), "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
