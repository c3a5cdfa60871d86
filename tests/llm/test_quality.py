"""Quality rule tests, checked against Python and SQL reference implementations and the sample's labels."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from ridelens.llm.quality import COUNTS, Threshold, check_quality
from ridelens.llm.queries import quality_verdicts, read_corpus
from tests.llm import corpus
from tests.llm.corpus import create_documents, generate_words, text, split_words
from tests.support import assert_matches_sql, assert_rows, get_physical_plan


def reference_quality_counts(body):
    words = split_words(body)
    lines = [line for line in (body or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((body or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    texts = corpus.EDGE_CASE_TEXTS + [
        "".join(rng.choices("ab# \n\té", k=rng.randrange(60))) for _ in range(300)
    ]
    counts = check_quality(create_documents(spark, texts)).select("doc_id", *COUNTS)
    assert_rows(
        counts,
        [
            (doc_id, *reference_quality_counts(body))
            for doc_id, body in enumerate(texts)
        ],
    )


def test_overlapping_repeats_count_each_word_once(spark):
    checked = check_quality(
        create_documents(spark, ["a a a a", "a a a", "a b c x a b c", "a b c A b c"])
    )
    assert_rows(
        checked.select("doc_id", "n_repeat_words"), [(0, 4), (1, 0), (2, 6), (3, 0)]
    )


def test_failed_rules_are_reported_by_name(spark):
    valid_words = [
        word for generated in generate_words(1, 40) for word in (generated, "the")
    ]
    cases = {
        text(valid_words): [],
        text(valid_words[:49]): ["n_words"],
        text(valid_words, ["x" * 900]): ["mean_word_length"],
        text(valid_words, ["#" * 9]): ["symbols_per_word"],
        text(valid_words, ["!" * 17]): ["exclamations_per_word"],
        text(generate_words(1, 80)): ["stop_word_share"],
        text(valid_words, valid_words): ["repeat_word_share"],
        text(valid_words) + "\nHome" * 4: ["dup_line_share"],
        "\n".join(text(valid_words[i : i + 2]) for i in range(0, 80, 2)): [
            "words_per_line"
        ],
    }
    checked = check_quality(create_documents(spark, cases)).collect()
    assert {row.text: row.failed_rules for row in checked} == cases
    assert [row.text for row in checked if row.kept] == [text(valid_words)]


def test_thresholds_are_inclusive(spark):
    docs = create_documents(spark, ["a b", "a b c", "a b c d"])
    assert_rows(
        check_quality(docs, [Threshold("n_words", 3, 3)])
        .filter("kept")
        .select("doc_id"),
        [(1,)],
    )
    assert check_quality(docs, [], stop_words=[]).filter("kept").count() == 3
    with pytest.raises(ValueError, match="beauty"):
        Threshold("beauty")


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    checked = check_quality(corpus.create_edge_case_documents(spark))
    rows = checked.collect()
    assert len(rows) == len(corpus.make_edge_case_rows())
    assert all(
        row.failed_rules == ["n_words"] for row in rows if not split_words(row.text)
    )
    corpus.assert_columns_preserved(checked, rows, {"kept"})
    assert check_quality(create_documents(spark, [])).collect() == []


def test_plan_is_single_pass_and_splits_text_once(spark, sample_dir):
    plan = get_physical_plan(quality_verdicts(spark, sample_dir))
    corpus.assert_no_python_udfs(plan)
    assert "Exchange" not in plan and plan.count("array_remove") == 1


def test_sample_matches_sql_and_labels(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts, quality_verdicts, sample_dir)
    labelled = verdicts.filter("n_words >= 50").join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        labelled.agg(avg((col("kept") == (col("quality") == 1)).cast("int"))).first()[0]
        > 0.99
    )
