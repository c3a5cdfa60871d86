"""Tests that compare Order MinHash estimates with the exact match probability."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from ridelens.llm.expressions import count_below
from ridelens.llm.fingerprints import OrderMinHash, fingerprint_documents
from ridelens.operators.small_tables import create_local_df
from tests.llm import corpus
from tests.llm.corpus import create_documents, generate_words, text
from tests.support import get_physical_plan


def compute_similarities(spark, pairs, minhash=OrderMinHash()):
    df = create_local_df(spark, pairs, "a string, b string")
    fingerprints = df.select(
        minhash.fingerprint("a").alias("a"), minhash.fingerprint("b").alias("b")
    )
    return [
        similarity
        for (similarity,) in fingerprints.select(minhash.likeness("a", "b")).collect()
    ]


def expected_match_probability(left, right):
    """Return the fraction of all pairs of occurrence-indexed 2-mers that appear in both texts in the same order."""

    def get_kmer_positions(tokens):
        occurrences, positions = Counter(), {}
        for pos, kmer in enumerate(zip(tokens, tokens[1:])):
            positions[kmer, occurrences[kmer]] = pos
            occurrences[kmer] += 1
        return positions

    a = get_kmer_positions(left)
    b = get_kmer_positions(right)
    n_concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return n_concordant / math.comb(len(a.keys() | b.keys()), 2)


def test_similarity_approximates_exact_match_probability(spark):
    base = generate_words(1, 1200)
    variants = [
        base,
        base[:900] + generate_words(2, 300),
        [word if pos % 10 else "edit" for pos, word in enumerate(base)],
        base[600:] + base[:600],
        base[:400],
        generate_words(3, 1200),
    ]
    pairs = [(base, variant) for variant in variants] + [
        (["a", "b"] * 600, ["a", "b"] * 300)
    ]
    estimates = compute_similarities(
        spark, [(text(a), text(b)) for a, b in pairs], OrderMinHash(n_components=512)
    )
    assert estimates == pytest.approx(
        [expected_match_probability(*pair) for pair in pairs], abs=0.09
    )


def test_similarity_decreases_with_more_edits(spark):
    base = generate_words(4, 600)
    variants = [
        [word if pos % step else "edit" for pos, word in enumerate(base, 1)]
        for step in (1000, 40, 8, 3)
    ]
    estimates = compute_similarities(
        spark, [(text(base), text(variant)) for variant in variants]
    )
    assert estimates[0] == 1 and estimates == sorted(set(estimates), reverse=True)


def test_handles_short_blank_and_unspaced_texts(spark):
    unspaced = "".join(chr(0x4E00 + i) for i in range(300))
    pairs = [
        (None, ""),
        ("", " \n"),
        ("one", "one"),
        ("one", "two"),
        ("one", ""),
        (unspaced, unspaced[:-3]),
    ]
    *exact_scores, unspaced_score = compute_similarities(spark, pairs)
    assert exact_scores == [1, 1, 1, 0, 0] and unspaced_score > 0.8


def test_long_text_is_not_truncated(spark):
    (similarity,) = compute_similarities(
        spark,
        [(corpus.LONG_TEXT, corpus.LONG_TEXT + " " + text(generate_words(5, 60_000)))],
    )
    assert 0.25 < similarity < 0.65


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    fingerprinted = fingerprint_documents(corpus.create_edge_case_documents(spark))
    rows = fingerprinted.collect()
    assert len(rows) == len(corpus.make_edge_case_rows()) and {
        len(row.fingerprint) for row in rows
    } == {256}
    assert len({row.fingerprint for row in rows}) == len(
        {tuple(corpus.split_words(row.text)) for row in rows}
    )
    corpus.assert_columns_preserved(fingerprinted, rows, {"fingerprint"})
    corpus.assert_no_python_udfs(get_physical_plan(fingerprinted))
    assert fingerprint_documents(create_documents(spark, [])).collect() == []


def test_binary_search_matches_linear_scan_on_small_arrays(spark):
    cases = [
        ([i // 2 for i in range(size)], value)
        for size in range(18)
        for value in range(-1, 10)
    ]
    df = create_local_df(spark, cases, "numbers array<int>, value int")
    actual = [
        count
        for (count,) in df.select(count_below(col("numbers"), col("value"))).collect()
    ]
    assert actual == [
        sum(number < value for number in numbers) for numbers, value in cases
    ]
