"""Sequence packing tests: token ids must round-trip exactly, using a near-minimal number of sequences."""

import os
import random
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from ridelens.llm.bins import (
    best_fit,
    bin_count_lower_bound,
    improve_by_swaps,
    pack_bins,
)
from ridelens.llm.packing import TOKENIZER_FILE, assemble_sequences, pack_documents
from ridelens.llm.queries import packed_pieces, read_corpus
from ridelens.llm.tokens import load_encoder
from ridelens.operators.small_tables import create_local_df
from tests.llm import corpus
from tests.llm.corpus import create_documents, generate_words, text
from tests.support import get_physical_plan, collect_sorted_rows, measure_shuffle_bytes

HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)
FRAGMENTS = [*" \n\t\u00a0\u2003\x1ca'7é中🚕", "  ", "The", "'s", "<|endoftext|>"]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda body: [*tokenizer.encode(body or "", add_special_tokens=False).ids, 0]


def assert_valid_packing(pieces, capacity):
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert (
            list(group.offset) == list(group.length.cumsum() - group.length)
            and group.length.sum() <= capacity
        )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    texts = corpus.EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    encoded = load_encoder(path).encode(pa.array(texts))
    for row, body in enumerate(texts):
        assert (
            encoded.row(row).tolist()
            == tokenizer.encode(body or "", add_special_tokens=False).ids
        )


def test_swaps_use_one_fewer_bin_than_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    assert len(set(best_fit(lengths, 10))) == 3
    assert np.bincount(pack_bins(lengths, 10), lengths).tolist() == [10, 10]


def test_swaps_eliminate_most_excess_bins_on_triplet_instances():
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, 200)
    second = rng.integers(250, 260, 200)
    lengths = np.concatenate([first, second, 1000 - first - second])
    excess_before, excess_after = (
        pack(lengths, 1000).max() + 1 - 200 for pack in (best_fit, pack_bins)
    )
    assert excess_after < excess_before / 4


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 11), min_size=1, max_size=6), st.integers(11, 12))
def test_lower_bound_holds_against_brute_force(items, capacity):
    lengths = np.array(items)
    n_bins = bin_count_lower_bound(np.array(items), capacity) - 1
    assert n_bins + 1 >= lengths.sum() / capacity
    assert all(
        np.bincount(bins, lengths).max() > capacity
        for bins in product(range(n_bins), repeat=len(items))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(5, 20), min_size=1, max_size=25))
def test_swap_search_stops_only_at_lower_bound_or_local_optimum(items):
    lengths = np.array(items)
    bins = improve_by_swaps(lengths, np.arange(len(lengths)), 31)
    bin_contents = [lengths[bins == bin_id].tolist() for bin_id in set(bins)]
    assert max(map(sum, bin_contents)) <= 31
    if len(bin_contents) > bin_count_lower_bound(lengths, 31):
        for source, target in product(
            [items for items in bin_contents if sum(items) < 31], repeat=2
        ):
            for outgoing, incoming in product(
                [*source, *map(sum, combinations(source, 2))], [0, *target]
            ):
                new_max_load = max(
                    sum(source) - outgoing + incoming, sum(target) + outgoing - incoming
                )
                assert (
                    source is target
                    or not max(sum(source), sum(target)) < new_max_load <= 31
                )


def test_sequences_round_trip_across_groups_and_reruns(spark, ids_of):
    texts = [text(generate_words(i, 1 + i * 7 % 60)) for i in range(900)]
    packed = pack_documents(
        create_documents(spark, texts), capacity=128, pieces_per_group=400
    )
    pieces = packed.toPandas()
    assert_valid_packing(pieces, 128)
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 128

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    for doc_id, group in pieces.sort_values("piece").groupby("doc_id"):
        slices = [
            sequences[row.sequence_id][row.offset : row.offset + row.length]
            for row in group.itertuples()
        ]
        assert np.concatenate(slices).tolist() == ids_of(texts[doc_id])
        assert list(group.start) == list(group.length.cumsum() - group.length) and set(
            group.length[1:]
        ) <= {128}
    assert collect_sorted_rows(
        pack_documents(
            create_documents(spark, texts, 5), capacity=128, pieces_per_group=400
        )
    ) == collect_sorted_rows(packed)


def test_only_documents_over_capacity_are_split(spark):
    packed = pack_documents(
        create_documents(spark, [" a" * n for n in (3, 4, 7)]), capacity=4
    )
    expected = [(0, 0, 0, 4), (1, 0, 0, 1), (1, 1, 1, 4), (2, 0, 0, 4), (2, 1, 4, 4)]
    assert (
        collect_sorted_rows(packed.select("doc_id", "piece", "start", "length"))
        == expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, ids_of):
    packed = pack_documents(corpus.create_edge_case_documents(spark))
    expected, actual = Counter(), Counter()
    for doc_id, body, *_ in corpus.make_edge_case_rows():
        expected[doc_id] += len(ids_of(body))
    for row in packed.collect():
        actual[row.doc_id] += row.length
    assert actual == expected
    assert_valid_packing(packed.toPandas(), 2048)
    assert pack_documents(create_documents(spark, [])).collect() == []
    assert pack_documents(create_documents(spark, [None])).first().ids == bytes(4)


def test_shuffle_uses_about_two_bytes_per_token(spark, ids_of):
    texts = [text(generate_words(i, 500)) for i in range(20)]
    packed = pack_documents(
        create_local_df(spark, enumerate(texts), "doc_id long, text string")
    )
    assert (
        2
        <= measure_shuffle_bytes(packed) / sum(len(ids_of(body)) for body in texts)
        < 2.5
    )


@pytest.mark.parametrize("end_id", [2**15, 2**16 - 1, 2**16, 2**32 - 1])
def test_boundary_token_ids_round_trip_for_null_empty_and_duplicate_rows(
    spark, ids_of, end_id
):
    rows = [
        (1, "one two"),
        (1, "one two"),
        (1, "three"),
        (2, ""),
        (3, None),
        (None, "four"),
        (None, None),
    ]
    packed = pack_documents(
        create_local_df(spark, rows, "doc_id long, text string").coalesce(1),
        end_id=end_id,
    )
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist())
        for row in packed.collect()
    )
    assert actual == Counter(
        (doc_id, *ids_of(body)[:-1], end_id) for doc_id, body in rows
    )


def test_16_and_32_bit_token_ids_round_trip_in_same_group(spark, tmp_path):
    path = str(tmp_path / "tokenizer.json")
    Tokenizer(WordLevel({f"w{i}": i for i in range(70_000)}, unk_token="w0")).save(path)
    docs = create_local_df(
        spark,
        [(i, f"w{i}") for i in (7, 69_999, 40_000, 65_536)],
        "doc_id long, text string",
    )
    packed = pack_documents(docs.repartitionByRange(4, "doc_id"), path).collect()
    assert len(packed) == 4 and all(
        np.frombuffer(row.ids, "<u4").tolist() == [row.doc_id, 0] for row in packed
    )


def test_checksums_are_computed_after_packing(spark, sample_dir):
    (packing,) = [
        line
        for line in get_physical_plan(packed_pieces(spark, sample_dir)).splitlines()
        if "GroupsInArrow" in line
    ]
    assert "ids#" in packing and "ids_crc32" not in packing


def test_sample_packs_into_minimum_number_of_sequences(spark, sample_dir, ids_of):
    pieces = packed_pieces(spark, sample_dir).toPandas()
    ids = {
        row.doc_id: np.array(ids_of(row.text), "<u4")
        for row in read_corpus(spark, sample_dir).collect()
    }
    assert pieces.sequence_id.nunique() == -(-sum(map(len, ids.values())) // 2048)
    for row in pieces.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
