"""Exact, vectorized comparison of all excerpts in a chunk against their sources.

A position is *matched* if it lies between two shared shingles of stretches (sliding windows) that reach the Jaccard
similarity threshold. Callers flag the positions that still need a match in ``is_wanted``; stretches that cannot match
any of them are skipped.
"""

import numpy as np

from ridelens.llm.arrays import RaggedArray, concat_ranges, run_starts
from ridelens.llm.compact_windows import (
    Stretches,
    any_in_intervals,
    find_matching_ranges,
    covered_positions,
)

_SHINGLE_BATCH_SIZE = 1 << 16
_POSTING_BATCH_SIZE = 1 << 19


def match_sources(
    own: RaggedArray,
    is_wanted: np.ndarray,
    others: RaggedArray,
    bounds: np.ndarray,
    width: int,
    similarity: float,
) -> np.ndarray:
    """Return a mask of the wanted positions where excerpt i matches any of ``others[bounds[0, i] : bounds[1, i]]``.

    Each pass compares the next few sources in every shingle's posting list. Once a list is exhausted, no remaining
    source can share that shingle. A stretch is therefore pruned when the lists of its rare shingles are exhausted,
    regardless of how many sources contain its frequent ones.
    """
    if not len(own.values) or not len(others.values):
        return np.zeros_like(is_wanted)
    query_index = Stretches(own.values, width, own.lengths)
    source_index = Stretches(others.values, width, others.lengths)
    row_ids, (lows, highs) = own.owners(), bounds
    postings, offsets, n_postings = source_index.holders_of(
        query_index, others.owners(), lows[row_ids], highs[row_ids]
    )
    source_min_sizes = np.append(others.reduce(np.minimum, source_index.sizes), width)
    min_size = np.minimum.reduceat(source_min_sizes, bounds.T.ravel())[::2][row_ids]

    pair_ends = np.cumsum(highs - lows)
    is_compared = np.zeros(pair_ends[-1], bool)
    is_pending = is_wanted.copy()
    n_scanned = 0
    while len(
        starts := query_index.could_add(
            n_postings > n_scanned, is_pending, similarity, min_size
        )
    ):
        positions = covered_positions(starts, starts + width - 1)
        positions = positions[n_postings[positions] > n_scanned]
        step = max(min(2 * n_scanned, _POSTING_BATCH_SIZE // len(positions)), 1)
        counts = np.minimum(n_postings[positions] - n_scanned, step)
        source_rows = postings[concat_ranges(offsets[positions] + n_scanned, counts)]
        pair_ids = (pair_ends - highs)[row_ids[positions]].repeat(counts) + source_rows
        pair_ids = np.sort(pair_ids[~is_compared[pair_ids]])
        pair_ids = pair_ids[run_starts(pair_ids)]
        query_rows = pair_ends.searchsorted(pair_ids, "right")
        pairs = np.stack([query_rows, pair_ids - (pair_ends - highs)[query_rows]])
        is_pending &= ~match_pairs(own, is_pending, others, pairs, width, similarity)
        is_compared[pair_ids], n_scanned = True, n_scanned + step
    return is_wanted & ~is_pending


def match_pairs(
    own: RaggedArray,
    is_wanted: np.ndarray,
    others: RaggedArray,
    pairs: np.ndarray,
    width: int,
    similarity: float,
) -> np.ndarray:
    """Return a mask of the wanted positions that match. ``pairs`` has sorted (excerpt row, source row) columns."""
    is_pending = is_wanted.copy()
    pairs = pairs[
        :, np.minimum(own.lengths[pairs[0]], others.lengths[pairs[1]]) >= width
    ]
    batch_ids = (
        np.cumsum(own.lengths[pairs[0]] + others.lengths[pairs[1]])
        // _SHINGLE_BATCH_SIZE
    )
    for batch in np.split(pairs, np.flatnonzero(run_starts(batch_ids)), axis=1)[1:]:
        _mark_matched_positions(own, is_pending, others, batch, width, similarity)
    return is_wanted & ~is_pending


def _mark_matched_positions(
    own: RaggedArray,
    is_pending: np.ndarray,
    others: RaggedArray,
    pairs: np.ndarray,
    width: int,
    similarity: float,
) -> None:
    """Clear ``is_pending`` in place at the matched positions.

    Shared shingles usually occur once and in the same order on both sides, so counting them is enough. Only stretches
    with duplicate or out-of-order shingles fall back to a full set comparison.
    """
    query_rows, source_rows = pairs
    left = own.take(query_rows)
    right = others.take(source_rows)
    pair_ids = left.owners()
    positions = concat_ranges(own.offsets[query_rows], left.lengths)
    query_index = Stretches(left.values, width, left.lengths)
    source_index = Stretches(right.values, width, right.lengths)
    aligned, n_occurrences = source_index.partners_of(
        query_index, right.offsets[pair_ids], right.offsets[pair_ids + 1]
    )
    shared = np.flatnonzero(n_occurrences)
    aligned = aligned[shared]
    is_reordered = np.diff(aligned, prepend=-1) <= 0
    chain_ids = np.cumsum(is_reordered | run_starts(pair_ids[shared]))

    def find_aligned_ranges(n_shared: int) -> np.ndarray:
        first = slice(max(len(shared) - n_shared + 1, 0))
        last = slice(n_shared - 1, None)
        fits_width = (
            np.maximum(shared[last] - shared[first], aligned[last] - aligned[first])
            < width
        )
        return np.stack([shared[first], shared[last]]).compress(
            fits_width & (chain_ids[first] == chain_ids[last]), axis=1
        )

    min_shared = next(
        n for n in range(1, width + 1) if n / (2 * width - n) >= similarity
    )
    exact_matches = find_aligned_ranges(width)
    near_matches = find_aligned_ranges(min_shared)
    confirmed = np.concatenate(
        [
            exact_matches,
            near_matches.compress(query_index.are_distinct(*near_matches), axis=1),
        ],
        axis=1,
    )
    is_pending[positions[covered_positions(*confirmed)]] = False

    is_ambiguous = n_occurrences > 1
    is_ambiguous[shared] |= is_reordered | any_in_intervals(
        source_index.sizes < width, np.maximum(aligned - width + 1, 0), aligned
    )
    starts = query_index.could_add(
        n_occurrences > 0,
        is_pending[positions],
        similarity,
        right.reduce(np.minimum, source_index.sizes)[pair_ids],
    )
    starts = starts[
        (query_index.sizes[starts] < width)
        | any_in_intervals(is_ambiguous, starts, starts + width - 1)
    ]
    for query_starts in np.split(
        starts, np.flatnonzero(run_starts(query_rows[pair_ids[starts]]))
    )[1:]:
        candidates = np.unique(positions[query_starts])
        sources = right.take(np.unique(pair_ids[query_starts]))
        offset = candidates[0]
        excerpt = own.values[candidates[0] : candidates[-1] + width]
        ranges = find_matching_ranges(
            excerpt,
            sources.values,
            width,
            min_shared,
            similarity,
            sources.lengths,
            candidates - offset,
        )
        for start, end in zip(*ranges):
            is_pending[offset + start : offset + end + 1] = False
