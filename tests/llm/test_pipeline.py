"""Corpus pipeline tests, running each stage on the previous stage's output. The insult is synthetic test data."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from ridelens.operators.small_tables import create_local_df
from ridelens.runtime import write_and_read
from tests.llm import corpus
from tests.llm.corpus import generate_words, text
from tests.support import losing_executors, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SHARED_PASSAGE = generate_words(1, 70)

TOXIC_DOCS = {
    200 + i: text(generate_words(200 + i, 60), ["grumbler"]) for i in range(20)
}
CLEAN_DOCS = {300 + i: text(generate_words(300 + i, 40 + i)) for i in range(150)}
DUPLICATE_DOCS = {500: CLEAN_DOCS[449], 501: CLEAN_DOCS[449] + " again"}
SHARED_PASSAGE_DOCS = {
    600 + i: text(generate_words(600 + i, 80), SHARED_PASSAGE) for i in range(3)
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (i, body, "xx", "books" if i % 5 else "web")
        for i, body in (
            TOXIC_DOCS | CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
        ).items()
    ]
    edge_cases = [
        row for row in corpus.make_edge_case_rows() if row[1] != corpus.LONG_TEXT
    ]
    docs = create_local_df(spark, rows + edge_cases, DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    corpus.with_conflicting_columns(docs).repartition(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(i, int(i in TOXIC_DOCS)) for i in [*TOXIC_DOCS, *CLEAN_DOCS] if i % 4]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


def get_stage_results(spark, docs, data_dir, output_dir):
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            write_and_read(stage(spark, results[-1], data_dir), f"{output_dir}/{name}")
        )
    return results


@pytest.fixture(scope="module")
def stages(spark, corpus_dir, tmp_path_factory):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return get_stage_results(spark, docs, corpus_dir, tmp_path_factory.mktemp("stages"))


def test_each_stage_applies_its_transformation(stages):
    assert all(stage.dtypes == stages[0].dtypes for stage in stages[:-1])
    raw, non_toxic, deduplicated, passages_removed, mixed, pieces = (
        stage.collect() for stage in stages
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    def count_words(rows):
        return sum(len(corpus.split_words(row.text)) for row in rows)

    assert count_ids(raw) - count_ids(non_toxic) == Counter(list(TOXIC_DOCS))
    assert count_ids(non_toxic) - count_ids(deduplicated) == Counter(
        [*DUPLICATE_DOCS, 11, 100, 100]
    )
    changed = set(passages_removed) - set(deduplicated)
    assert count_ids(passages_removed) == count_ids(deduplicated)
    assert {row.doc_id: row.text for row in changed} == {
        i: text(generate_words(i, 80)) for i in (601, 602)
    }
    assert all(row.n_chars == len(row.text) for row in changed)
    assert (
        set(mixed) <= set(passages_removed)
        and max(count_ids(row for row in mixed if row.doc_id).values()) == 3
    )
    assert count_words(mixed) == pytest.approx(count_words(passages_removed), rel=0.1)
    web, books = (
        count_words(row for row in mixed if row.source == source)
        for source in ("web", "books")
    )
    assert web == pytest.approx(2 * books, abs=2)
    assert count_ids(row for row in pieces if row.piece == 0) == count_ids(mixed)


def test_executor_loss_does_not_change_output(spark, corpus_dir, stages, no_broadcasts):
    with losing_executors(spark, times=12, seconds_apart=1.5):
        assert collect_sorted_rows(
            corpus_pipeline.run_pipeline(spark, corpus_dir)
        ) == collect_sorted_rows(stages[-1])


def test_empty_input_produces_empty_output(spark, corpus_dir, stages, tmp_path):
    assert [
        stage.count()
        for stage in get_stage_results(spark, stages[0].limit(0), corpus_dir, tmp_path)
    ] == [0] * 6
