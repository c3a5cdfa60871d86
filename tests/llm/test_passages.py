"""Passage deduplication tests against brute force: all repeated passages are removed and other text is preserved."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm.arrays import RaggedArray
from ridelens.llm.compact_windows import (
    compact_windows,
    find_matching_ranges,
    find_overlaps,
)
from ridelens.llm.passages import PassageSearchConfig, remove_repeated_passages
from ridelens.llm.queries import read_corpus, repeated_passages
from ridelens.operators.small_tables import create_local_df
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents,
    generate_words,
    shingles,
    text,
    split_words,
)
from tests.support import executed_plans, get_shuffle_partitionings

HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


def spans_to_positions(starts, ends):
    return {pos for start, end in zip(starts, ends) for pos in range(start, end + 1)}


def run_passage_removal(spark, texts, config=PassageSearchConfig()):
    return sorted(
        remove_repeated_passages(create_documents(spark, texts), config).collect()
    )


def generate_variants(n_texts, n_words, seed):
    """Generate texts with variants of one passage, each made by editing a few words of a random earlier variant."""
    rng = random.Random(seed)
    variants = [generate_words(seed, n_words)]
    for i in range(1, n_texts):
        edits = rng.sample(range(n_words), rng.randint(1, 4))
        variants.append(
            [
                f"edit{i}" if pos in edits else word
                for pos, word in enumerate(rng.choice(variants))
            ]
        )
    return [
        text(generate_words(rng.getrandbits(32), rng.randrange(20)), variant)
        for variant in variants
    ]


def find_repeated_positions(texts):
    """Return the word positions to remove from each text by comparing every shingle window with all earlier texts."""
    inverted_index, positions = defaultdict(set), []
    for doc_shingles in map(shingles, texts):
        windows, matched = [
            frozenset(doc_shingles[i : i + 46]) for i in range(len(doc_shingles) - 45)
        ], set()
        for i, window in enumerate(windows):
            for candidate in set().union(
                *(inverted_index[shingle] for shingle in window)
            ):
                if 7 * len(window & candidate) >= 3 * (len(window) + len(candidate)):
                    shared = [
                        pos
                        for pos in range(i, i + 46)
                        if doc_shingles[pos] in candidate
                    ]
                    matched.update(range(shared[0], shared[-1] + 1))
        starts = [i for i in matched if matched.issuperset(range(i, i + 46))]
        positions.append({pos for i in starts for pos in range(i, i + 50)})
        for window in windows:
            for shingle in window:
                inverted_index[shingle].add(window)
    return positions


def removed_words(rows):
    return [
        {pos for start, end in row.spans for pos in range(start, end)} for row in rows
    ]


def assert_removal_complete_and_sound(texts, rows, n_words=50):
    """Assert no run of n_words remains in two documents and most shingles of each removed span occur in prior ones."""
    doc_id_by_ngram, seen_shingles = {}, set()
    for body, row in zip(texts, rows, strict=True):
        removed = {pos for start, end in row.spans for pos in range(start, end)}
        assert split_words(row.text) == [
            word for pos, word in enumerate(split_words(body)) if pos not in removed
        ]
        assert row.removed_words == len(removed)
        for start, ngram in enumerate(shingles(body, n_words)):
            if len(ngram) == n_words and not removed.issuperset(
                range(start, start + n_words)
            ):
                assert doc_id_by_ngram.setdefault(hash(ngram), row.doc_id) == row.doc_id
        doc_shingles = shingles(body)
        for start, end in row.spans:
            assert (
                end - start >= n_words
                and np.mean(
                    [
                        shingle in seen_shingles
                        for shingle in doc_shingles[start : end - 4]
                    ]
                )
                > 0.75
            )
        seen_shingles.update(doc_shingles)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(rows, width):
    hashes = np.array([value for row in rows for value in row], np.uint64) << np.uint64(
        32
    )
    windows = compact_windows(
        RaggedArray.of_lengths(hashes, np.array(list(map(len, rows)))), width
    )
    subsequences = [
        (row, i, j, rows[row][centre])
        for row, left, centre, right in zip(*windows)
        for i in range(left, centre + 1)
        for j in range(max(centre, i + width - 1), right + 1)
    ]
    assert sorted(subsequences) == [
        (row, i, j, min(values[i : j + 1]))
        for row, values in enumerate(rows)
        for i in range(len(values))
        for j in range(i + width - 1, len(values))
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 10)), max_size=12),
    st.integers(1, 4),
)
def test_find_overlaps_matches_per_position_counts(intervals, min_depth):
    offsets, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    depths = Counter(
        pos
        for offset, length in intervals
        for pos in range(offset, offset + length + 1)
    )
    starts, ends = find_overlaps(offsets, offsets + lengths, min_depth)
    assert spans_to_positions(starts, ends) == {
        pos for pos, count in depths.items() if count >= min_depth
    }
    assert (starts[1:] > ends[:-1] + 1).all()


@HYPOTHESIS_SETTINGS
@given(*[st.lists(st.integers(0, 15), unique=True, max_size=16)] * 2)
def test_find_matching_ranges_matches_brute_force(query, candidate):
    expected = set()
    for i, j in product(range(len(query) - 4), range(len(candidate) - 4)):
        shared = [pos for pos in range(i, i + 5) if query[pos] in candidate[j : j + 5]]
        if len(shared) >= 3:
            expected.update(range(shared[0], shared[-1] + 1))
    assert (
        spans_to_positions(
            *find_matching_ranges(
                np.array(query, np.uint32), np.array(candidate, np.uint32), 5, 3
            )
        )
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(*[st.lists(st.integers(0, 7), min_size=5, max_size=24)] * 2)
def test_find_matching_ranges_with_repeated_shingles_matches_brute_force_jaccard(
    query, candidate
):
    expected = set()
    for i, j in product(range(len(query) - 4), range(len(candidate) - 4)):
        query_set, candidate_set = set(query[i : i + 5]), set(candidate[j : j + 5])
        if 7 * len(query_set & candidate_set) >= 3 * len(query_set | candidate_set):
            shared = [pos for pos in range(i, i + 5) if query[pos] in candidate_set]
            expected.update(range(shared[0], shared[-1] + 1))
    assert (
        spans_to_positions(
            *find_matching_ranges(
                np.array(query, np.uint32), np.array(candidate, np.uint32), 5, 3
            )
        )
        == expected
    )


def test_removes_near_duplicate_when_phrase_repeats_before_or_within_source(spark):
    passage = generate_words(1, 50)
    phrase = generate_words(2, 9)
    repetitive = [*phrase, *generate_words(3, 32), *phrase]
    sources = [text(passage[5:13], generate_words(4, 40), passage), text(repetitive)]
    copies = [
        text(original[:25], ["changed"], original[26:])
        for original in (passage, repetitive)
    ]
    assert [row.text for row in run_passage_removal(spark, sources + copies)] == [
        *sources,
        "",
        "",
    ]


def test_removes_exact_and_near_duplicates_and_keeps_first_occurrence(spark):
    passage = generate_words(1, 90)
    prefix = generate_words(2, 30)
    suffix = generate_words(3, 30)
    texts = [
        text(generate_words(4, 200), passage, generate_words(5, 200)),
        text(prefix) + "\n" + text(passage).upper() + "\n\n" + text(suffix),
        text(suffix, passage[:45], ["changed"], passage[46:]),
        text(prefix, passage[10:60], suffix),
        text(generate_words(6, 30), passage[10:59], generate_words(7, 30)),
        text(passage),
        text(generate_words(8, 60) * 3),
        text([word if pos % 8 else "edit" for pos, word in enumerate(passage)]),
    ]
    rows = run_passage_removal(spark, texts)
    expected = [
        texts[0],
        f"{text(prefix)}\n{text(suffix)}",
        text(suffix),
        text(prefix, suffix),
        texts[4],
        "",
        *texts[6:],
    ]
    assert [row.text for row in rows] == expected
    assert_removal_complete_and_sound(texts, rows)


def test_finds_passage_when_earlier_texts_contain_all_its_fragments(spark):
    passage = generate_words(1, 60)
    fragments = [
        text(
            generate_words(100 + i, 60),
            passage[i : i + 30],
            generate_words(200 + i, 60),
        )
        for i in range(31)
        for _ in range(2)
    ]
    texts = [
        *fragments[::2],
        text(generate_words(2, 9), passage),
        text(passage, generate_words(3, 9)),
    ]
    rows = run_passage_removal(spark, texts)
    assert [row.text for row in rows] == [*texts[:-1], text(generate_words(3, 9))]


def test_removal_of_chained_variants_matches_brute_force(spark):
    texts = [
        body
        for seed in range(4)
        for body in generate_variants(25, 50 + 10 * seed, seed)
    ]
    for seed in range(10, 20):
        passage = generate_words(seed, 50)
        for edits in ((), (12, 36), (12, 24, 36)):
            texts.append(
                text(
                    "changed" if pos in edits else word
                    for pos, word in enumerate(passage)
                )
            )
    rows = run_passage_removal(spark, texts)
    assert [row.removed_words for row in rows[-30:]] == [0, 0, 50] * 10
    assert removed_words(rows) == find_repeated_positions(texts)


def test_variants_match_their_sources_across_tiles(spark, no_broadcasts):
    texts = generate_variants(40, 70, 5)
    assert removed_words(
        run_passage_removal(spark, texts, PassageSearchConfig(tile_windows=4))
    ) == find_repeated_positions(texts)


def test_handles_hot_passage_and_recombined_fragments(spark, no_broadcasts):
    rng = random.Random(2)
    fragments = [generate_words(i, rng.randint(3, 14)) for i in range(12)] + [
        ["la"] * 25,
        ["do", "re"] * 9,
    ]
    hot_texts = [
        text(generate_words(1000 + i, 12), generate_words(50, 30)) for i in range(300)
    ]
    texts = hot_texts + [
        text(*rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)
    ]
    rng.shuffle(texts)
    assert_removal_complete_and_sound(
        texts, run_passage_removal(spark, texts, PassageSearchConfig(min_words=20)), 20
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result = remove_repeated_passages(corpus.create_edge_case_documents(spark))
    rows = result.collect()
    expected = [
        (doc_id, "" if doc_id == 11 else body)
        for doc_id, body, *_ in corpus.make_edge_case_rows()
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    corpus.assert_columns_preserved(result, rows, {"spans"})
    assert run_passage_removal(spark, []) == []


def test_handles_long_repeated_passages_and_duplicate_ids(spark):
    unique_text = text(generate_words(1, 70))
    rows = [
        (1, corpus.LONG_TEXT),
        *[(2, f"first {corpus.LONG_TEXT} last")] * 2,
        (2, unique_text),
        (None, corpus.LONG_TEXT),
    ]
    result = remove_repeated_passages(
        create_local_df(spark, rows, "doc_id long, text string")
    ).collect()
    assert Counter(row.text for row in result) == {
        corpus.LONG_TEXT: 2,
        "first last": 2,
        unique_text: 1,
    }


def test_search_shuffles_text_once_and_never_shuffles_shingles(spark, no_broadcasts):
    texts = generate_variants(12, 70, 5)
    with executed_plans(spark) as plans:
        result = remove_repeated_passages(
            create_local_df(spark, enumerate(texts), "doc_id long, text string")
        )
    assert sum(bool(get_shuffle_partitionings(plan, "text")) for plan in plans) == 1
    assert not any(get_shuffle_partitionings(plan, "shingles") for plan in plans)
    assert removed_words(sorted(result.collect())) == find_repeated_positions(texts)


def test_texts_with_same_id_are_matched_to_variants_independently(spark, no_broadcasts):
    first, second, third = (
        text(
            "changed" if pos in edits else word
            for pos, word in enumerate(generate_words(10, 50))
        )
        for edits in ((), (12, 36), (12, 24, 36))
    )
    unchanged = [
        (1, first),
        (1, None),
        (2, second),
        (2, second),
        (3, text(generate_words(2, 60))),
        (3, "short"),
        (4, ""),
    ]
    unchanged += [(None, third), (None, None)]
    docs = create_local_df(
        spark,
        [*unchanged, (3, first), (3, third), (3, third)],
        "doc_id long, text string",
    )
    actual = Counter(
        (row.doc_id, row.text, row.removed_words)
        for row in remove_repeated_passages(docs).collect()
    )
    assert actual == Counter([(*row, 0) for row in unchanged] + [(3, "", 50)] * 3)


def test_removal_on_sample_is_complete_and_sound(spark, sample_dir):
    texts = [row.text for row in sorted(read_corpus(spark, sample_dir).collect())]
    assert_removal_complete_and_sound(
        texts, sorted(repeated_passages(spark, sample_dir).collect())
    )
