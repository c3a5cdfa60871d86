"""Source mixing tests: hand-computed targets, the knapsack against brute force, and the mix against its targets."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ridelens.llm.mixing import (
    bounded_knapsack,
    fit_budget,
    mix_sources,
    repeat_documents,
    allocate_budget,
)
from ridelens.llm.queries import source_mix, source_weights
from ridelens.operators.small_tables import create_local_df
from tests.llm import corpus
from tests.support import assert_rows, collect_sorted_rows

DOC_SIZE_SCHEMA = "doc_id long, source string, n long"


def test_excess_budget_is_redistributed_within_source_limits():
    sizes = {"a": 10, "b": 110, "c": 880, "d": 0, "e": 5}
    weights = {"a": 2, "b": 1, "c": 1, "d": 9}
    assert allocate_budget(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 330,
        "c": 640,
        "d": 0,
        "e": 0,
    }
    assert allocate_budget({"a": 10}, {"a": 1}, 1000, 3) == {"a": 30}
    with pytest.raises(ValueError, match="negative"):
        allocate_budget(sizes, {"a": -1}, 1000, 3)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(0, 6)), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_bounded_knapsack_matches_brute_force(length_counts, budget):
    lengths, counts = map(np.array, zip(*length_counts))
    selected_counts = bounded_knapsack(lengths, counts, budget)
    sums = [
        int(lengths @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    ]
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert selected_counts @ lengths == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(50, 5000, 7)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) * 3 // 10 + 1
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert selected_counts @ lengths == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=1e-4)


@pytest.fixture(scope="module")
def sized(spark):
    """Return skewed document sizes where a third of the rows share the same source and length."""
    rng = random.Random(2)
    rows = [("hot", 77)] * 1000 + [
        (rng.choice(["web", None]), rng.randrange(400)) for _ in range(1990)
    ]
    return create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(rows + [("rare", 9)] * 10)],
        DOC_SIZE_SCHEMA,
    )


def test_each_source_meets_its_target(sized, no_broadcasts):
    mixed = mix_sources(
        sized, {"hot": 1, "web": 6, None: 2, "rare": 3}, col("n")
    ).toPandas()
    by_source = mixed.groupby(mixed.source.fillna("none"))
    targets = by_source.target.first()
    totals = by_source.taken.sum()
    assert targets.sum() == pytest.approx(
        mixed.n.sum()
    ) and targets.web == pytest.approx(3 * targets.none)
    assert (totals.rare, totals.web, totals.none) == (
        270,
        round(targets.web),
        round(targets.none),
    )
    assert abs(totals.hot - targets.hot) <= 77 / 2
    assert (by_source.source_size.first() == by_source.n.sum()).all()
    assert (by_source.copies.max() - by_source.copies.min() <= 1).all()


def test_sampling_depends_on_seed_not_partitioning(sized):
    def collect_mix(df, seed):
        return collect_sorted_rows(
            mix_sources(df, {"hot": 1, "web": 1}, col("n"), budget=50_000, seed=seed)
        )

    assert (
        collect_mix(sized.coalesce(1), 1)
        == collect_mix(sized.repartition(5), 1)
        != collect_mix(sized, 2)
    )


def test_documents_are_repeated_by_copy_count(spark):
    docs = create_local_df(
        spark, [(1, "a", 10), (2, "b", 10), (3, "c", 30)], DOC_SIZE_SCHEMA
    )
    mix = repeat_documents(mix_sources(docs, {"a": 3, "b": 2}, col("n")))
    assert_rows(mix.select("doc_id", "copy"), [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1)])


def test_duplicate_rows_count_as_separate_documents(spark):
    docs = create_local_df(
        spark,
        [(1, "a", 10)] * 5 + [(None, "a", 10)] * 5 + [(2, "a", None)],
        DOC_SIZE_SCHEMA,
    )
    assert (
        mix_sources(docs, {"a": 1}, col("n"), budget=70).agg(F.sum("taken")).first()[0]
        == 70
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = corpus.create_edge_case_documents(spark)
    assert source_weights(docs) == {"web": 1, None: 2}
    mixed = mix_sources(docs, source_weights(docs))
    rows = mixed.collect()
    assert len(rows) == len(corpus.make_edge_case_rows())
    assert all(
        row.size == len(corpus.split_words(row.text)) and 0 <= row.copies <= 3
        for row in rows
    )
    corpus.assert_columns_preserved(mixed, rows, {"size", "copies"})
    assert mix_sources(docs.limit(0), {}).collect() == []


def test_sample_mix_preserves_total_size(spark, sample_dir):
    mixed = source_mix(spark, sample_dir).toPandas()
    by_source = mixed.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(mixed["size"].sum())
    assert (by_source.taken.sum() - by_source.target.first()).abs().max() <= 0.5
