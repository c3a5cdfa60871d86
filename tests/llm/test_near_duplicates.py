"""Near-duplicate detection tests, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from ridelens.llm import near_duplicates as forest_module
from ridelens.llm.arrays import shingle_hashes
from ridelens.llm.components import connected_components
from ridelens.llm.near_duplicates import (
    LshForest,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ridelens.llm.queries import near_duplicates
from ridelens.operators.small_tables import create_local_df
from ridelens.runtime import ScratchSpace
from tests.llm import corpus
from tests.llm.corpus import create_documents, generate_words, shingles, text
from tests.support import assert_matches_sql, assert_rows, settings


def brute_force_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def brute_force_groups(texts):
    sets = [set(shingles(body)) for body in texts]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and 4 * len(x & y) >= 3 * len(x | y)
    ]
    return [
        (i, len(sets[i]), root, i == root)
        for i, root in brute_force_components(range(len(sets)), edges).items()
    ]


def apply_random_edits(words, rng, n_edits):
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.randrange(10**6)}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def test_shingle_hashes_are_equal_iff_shingles_are_equal():
    rng = random.Random(1)
    vocabulary = [
        "a",
        "A",
        "a\0",
        "É",
        "é",
        "abcdefgh",
        "abcdefghi",
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    texts = corpus.EDGE_CASE_TEXTS + [
        text(rng.choices(vocabulary, k=rng.randrange(9))) for _ in range(3000)
    ]
    hashes = shingle_hashes(pa.array(["skipped", *texts])[1:], 5)
    pairs = {
        pair
        for row, body in enumerate(texts)
        for pair in zip(shingles(body), hashes.row(row), strict=True)
    }
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hashed for _, hashed in pairs})
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    base = generate_words(1, 104)
    chain = generate_words(2, 400)
    texts = [
        text(base),
        text(base[:79]),
        text(generate_words(3, 104)),
        text(generate_words(3, 104)[:78]),
        "Two Words",
        "two  words\n",
    ]
    texts += ["two", "É", "é", None, "", " "] + [
        text(chain[start : start + 104]) for start in range(280, -1, -14)
    ]
    groups = near_duplicate_groups(create_documents(spark, texts))
    assert_rows(groups, brute_force_groups(texts))
    assert [row.component_id for row in sorted(groups.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        *range(6, 12),
        *[12] * 21,
    ]


def test_dense_cluster_matches_brute_force(spark, no_broadcasts):
    rng = random.Random(4)
    base = generate_words(4, 120)
    texts = [
        text(apply_random_edits(base, rng, rng.randint(1, 6))) for _ in range(400)
    ] + [text(base)] * 300
    texts += [text(base[:70], generate_words(i, 30)) for i in range(100, 250)]
    rng.shuffle(texts)
    # Use one neighbour, small blocks and small batches so tiled comparison does most of the work and all regions split.
    forest = LshForest(n_neighbours=1, block_documents=40)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        groups = near_duplicate_groups(create_documents(spark, texts), forest)
    assert_rows(groups, brute_force_groups(texts))


@pytest.mark.parametrize("has_bare_template", [False, True])
def test_shared_template_does_not_trigger_pairwise_comparison(
    spark, monkeypatch, has_bare_template
):
    template = generate_words(1, 84)
    texts = [
        text(template, generate_words(i, 20 + i % 20)) for i in range(100, 700)
    ] + [text(template)] * has_bare_template
    n_compared = spark.sparkContext.accumulator(0)
    tile_links = forest_module._tile_links

    def spy_tile_links(members, forest):
        n_compared.add(len(members))
        return tile_links(members, forest)

    monkeypatch.setattr(forest_module, "_tile_links", spy_tile_links)
    groups = near_duplicate_groups(
        create_documents(spark, texts), LshForest(block_documents=10)
    )
    assert_rows(groups, brute_force_groups(texts))
    assert (
        0 < n_compared.value < len(texts)
        if has_bare_template
        else n_compared.value == 0
    )


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_paths_stars_and_self_loops(spark, links_per_task):
    edges = (
        [(i, i + 1) for i in range(100)]
        + [(500, i) for i in range(200, 400)]
        + [(600, 600), (701, 700)] * 2
    )
    with ScratchSpace(spark) as scratch:
        actual = connected_components(
            create_local_df(spark, edges, "a long, b long"), scratch, links_per_task
        )
        assert_rows(
            actual,
            brute_force_components(
                {node for edge in edges for node in edge}, edges
            ).items(),
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = corpus.create_edge_case_documents(spark)
    groups = near_duplicate_groups(docs).collect()
    assert len(groups) == len(corpus.make_edge_case_rows())
    assert [(row.doc_id, row.component_id) for row in groups if not row.kept] == [
        (11, 10)
    ]
    deduplicated = drop_near_duplicates(docs)
    rows = deduplicated.collect()
    assert deduplicated.columns == docs.columns and len(rows) == len(groups) - 3
    corpus.assert_columns_preserved(deduplicated, rows, ())
    assert near_duplicate_groups(create_documents(spark, [])).collect() == []
    assert_rows(
        near_duplicate_groups(create_documents(spark, [None])), [(0, 0, 0, True)]
    )


def test_rows_with_duplicate_or_null_ids_are_grouped_by_text(spark):
    first = generate_words(1, 100)
    second = generate_words(2, 100)
    third = generate_words(3, 100)
    chain = generate_words(4, 132)
    cases = [
        (1, text(first), 1),
        (2, text(first[:95]), 1),
        (2, text(second), 2),
        (3, text(second[:95]), 2),
        (None, text(first), 1),
        (None, text(third), None),
        (4, text(chain[:104]), 4),
        (None, text(chain[14:118]), 4),
        (5, text(chain[28:]), 4),
    ]
    docs = create_local_df(
        spark, [case[:2] for case in cases], "doc_id long, text string"
    )
    expected = [
        (doc_id, len(shingles(body)), group, doc_id == group)
        for doc_id, body, group in cases
    ]
    assert_rows(near_duplicate_groups(docs), expected)
    assert_rows(
        drop_near_duplicates(docs),
        [(doc_id, body) for doc_id, body, group in cases if doc_id == group],
    )


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(near_duplicates(spark, sample_dir), near_duplicates, sample_dir)
