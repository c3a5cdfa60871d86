"""Tests that batched excerpt matching finds the same positions as brute force, with far fewer comparisons."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm import excerpt_matching
from ridelens.llm.arrays import RaggedArray
from ridelens.llm.excerpt_matching import match_sources
from ridelens.llm.workers import chunk_by_group


def make_ragged(rows):
    return RaggedArray.of_lengths(
        np.concatenate(rows).astype(np.uint32), np.array(list(map(len, rows)))
    )


def brute_force_matches(target, sources, width, similarity):
    is_matched = np.zeros(len(target), bool)
    for source in sources:
        for i, j in product(
            range(len(target) - width + 1), range(len(source) - width + 1)
        ):
            target_window, source_window = set(target[i : i + width]), set(
                source[j : j + width]
            )
            if (
                len(target_window & source_window) / len(target_window | source_window)
                >= similarity
            ):
                shared_positions = [
                    pos for pos in range(i, i + width) if target[pos] in source_window
                ]
                is_matched[shared_positions[0] : shared_positions[-1] + 1] = True
    return is_matched


@pytest.mark.parametrize("n_shingles", [3, 12, 40, 1 << 32])
@pytest.mark.parametrize("similarity", [0.4, 0.75, 1.0])
def test_match_sources_agrees_with_brute_force(n_shingles, similarity):
    rng, width = np.random.default_rng(n_shingles), 8

    def make_edited_excerpt(passage):
        excerpt = passage[rng.integers(8) : rng.integers(14, 26)]
        for _ in range(rng.integers(4)):
            pos = rng.integers(len(excerpt))
            copied_shingle = passage[rng.integers(25)]
            excerpt[pos : pos + rng.integers(2)] = [
                copied_shingle,
                int(rng.integers(n_shingles)),
            ][rng.integers(3) :]
        return excerpt

    for _ in range(40):
        passage = rng.integers(n_shingles, size=25).tolist()
        targets, sources = (
            [make_edited_excerpt(passage) for _ in range(n)] for n in (5, 8)
        )
        bounds, mask = (
            np.sort(rng.integers(9, size=(2, 5)), axis=0),
            rng.random(sum(map(len, targets))) < rng.random(),
        )
        actual = match_sources(
            make_ragged(targets), mask, make_ragged(sources), bounds, width, similarity
        )
        expected = [
            brute_force_matches(row, sources[low:high], width, similarity)
            for row, low, high in zip(targets, *bounds)
        ]
        assert actual.tolist() == (np.concatenate(expected) & mask).tolist()


def test_common_passage_is_compared_only_with_sources_sharing_its_context(monkeypatch):
    n_excerpts = 1000
    pair_counts = []
    original_match_pairs = excerpt_matching.match_pairs

    def match_pairs_spy(targets, mask, sources, pairs, *args):
        pair_counts.append(pairs.shape[1])
        return original_match_pairs(targets, mask, sources, pairs, *args)

    monkeypatch.setattr(excerpt_matching, "match_pairs", match_pairs_spy)
    excerpts = make_ragged([[100 + i, *range(60)] for i in range(n_excerpts)])
    mask = excerpts.values >= 100
    bounds = np.tile([[0], [n_excerpts]], n_excerpts)
    assert (match_sources(excerpts, mask, excerpts, bounds, 46, 0.75) == mask).all()
    assert sum(pair_counts) <= 2 * n_excerpts


def test_chunking_does_not_split_groups_that_span_batches():
    keys = [1] * 7 + [2] + [3] * 12 + [4, 5]
    table = pa.table({"key": keys, "content": [b"x" * 36] * len(keys)})
    chunks = [
        chunk["key"].to_pylist()
        for chunk in chunk_by_group(table.to_batches(5), ["key"], "content", 200)
    ]
    assert sum(chunks, []) == keys
    assert len(chunks) > 2 and sum(len(set(chunk)) for chunk in chunks) == 5
