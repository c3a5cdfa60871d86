"""NumPy routines for passage deduplication: compact windows, interval scans and excerpt comparison.

Positions are 0-based shingle indices within a text. A *stretch* is a fixed-width sliding window of consecutive
shingles, identified by its start position.
"""

from collections.abc import Iterator

import numpy as np

from ridelens.llm.arrays import RaggedArray, ragged_arange, run_starts, window_hashes

_HALF_BITS = np.uint64(32)

# Invertible multiplicative hash of 32-bit positions. It breaks ties between equal shingle hashes, which keeps the
# Cartesian tree shallow for a text that repeats one word.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))

# Maximum number of query and source stretches compared in one block.
_QUERY_BLOCK_SIZE = 96
_SOURCE_BLOCK_SIZE = 512


def compact_windows(
    hashes: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, left, centre, right) for each row's Cartesian tree nodes that span at least ``width`` positions.

    The centre has the minimum hash in [left, right], so it is the MinHash of every subsequence that starts in
    [left, centre] and ends in [centre, right]. Each subsequence of length ``width`` or more belongs to exactly one
    node. A row of n hashes has about 2n / width such nodes. The trees of all rows are built together, level by level.
    """
    tie_breaks = ragged_arange(hashes.lengths).astype(np.uint32) * _HASH_MULTIPLIER
    keys = np.append(
        hashes.values >> _HALF_BITS << _HALF_BITS | tie_breaks, np.uint64(0)
    )
    rows = np.arange(len(hashes.lengths))
    left = np.zeros_like(hashes.lengths)
    right = hashes.lengths - 1
    levels = [np.empty((4, 0), np.int64)]
    while (is_wide := right - left + 1 >= width).any():
        rows = rows[is_wide]
        left = left[is_wide]
        right = right[is_wide]
        bounds = (
            hashes.offsets[rows, None] + np.column_stack([left, right + 1])
        ).ravel()
        min_keys = np.minimum.reduceat(keys[: bounds[-1] + 1], bounds)[::2]
        centre = (min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(
            np.int64
        )
        levels.append(np.stack([rows, left, centre, right]))
        rows = rows.repeat(2)
        left = np.column_stack([left, centre + 1]).ravel()
        right = np.column_stack([centre - 1, right]).ravel()
    return tuple(np.concatenate(levels, axis=1))


def find_overlaps(
    firsts: np.ndarray, lasts: np.ndarray, min_depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal inclusive ranges in which every position is covered by at least ``min_depth`` intervals."""
    starts = np.sort(firsts)[min_depth - 1 :]
    ends = np.sort(lasts)[: len(starts)]
    starts, ends = starts[starts <= ends], ends[starts <= ends]
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1] + 1
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def find_overlaps_by_group(
    groups: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``find_overlaps`` to each group of intervals and return the group, start and end of every range."""
    starts, ends = find_overlaps(
        (groups << 32) + firsts, (groups << 32) + lasts, min_depth
    )
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def covered_positions(firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct positions covered by any of the inclusive intervals."""
    starts, ends = find_overlaps(firsts, lasts)
    return np.repeat(starts, ends - starts + 1) + ragged_arange(ends - starts + 1)


def any_in_intervals(
    mask: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> np.ndarray:
    """Return whether ``mask`` is true anywhere in each inclusive interval."""
    prefix_counts = np.append(0, np.cumsum(mask))
    return prefix_counts[lasts + 1] > prefix_counts[firsts]


class Stretches:
    """Index of the sliding windows of excerpts, as sets of 32-bit shingles. Positions are global across excerpts."""

    def __init__(
        self, shingles: np.ndarray, width: int, lengths: np.ndarray | None = None
    ) -> None:
        self.shingles, self.width = shingles, width
        positions = np.arange(len(shingles))
        entries = np.sort(
            shingles.astype(np.uint64) << _HALF_BITS | positions.astype(np.uint64)
        )
        self._ascending = (entries >> _HALF_BITS).astype(np.uint32)
        self._places = entries.astype(np.uint32).astype(np.int64)
        self.is_start = (
            width
            <= (
                len(shingles) if lengths is None else np.cumsum(lengths).repeat(lengths)
            )
            - positions
        )

        # To count distinct shingles, a position only contributes to stretches with no earlier occurrence of its shingle.
        duplicates = np.flatnonzero(self._ascending[1:] == self._ascending[:-1])
        self._past_copy = np.zeros_like(positions)
        self._past_copy[self._places[duplicates + 1]] = self._places[duplicates] + 1
        self._counts_from = np.maximum(positions - width + 1, self._past_copy)
        self.sizes = np.where(
            self.is_start, self._count(np.ones(len(shingles), bool)), width
        )

    def hold(self, shingles: np.ndarray) -> np.ndarray:
        """Return whether each of the given shingles is in the index."""
        return _at_or_after(self._ascending, shingles) == shingles

    def holders_of(
        self,
        queries: "Stretches",
        excerpt_ids: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each position of ``queries``, find the excerpts with an id in [low, high) that contain its shingle.

        ``excerpt_ids`` maps each indexed position to its excerpt. Returns the concatenated posting lists, along with
        the offset and length of the posting list for each position of ``queries``.
        """
        entries = self._keys(excerpt_ids)
        entries = entries[run_starts(entries)]
        starts, ends = (
            entries.searchsorted(queries._keys(bounds)) for bounds in (lows, highs)
        )
        return (
            entries.astype(np.uint32),
            queries._by_place(starts),
            queries._by_place(ends - starts),
        )

    def partners_of(
        self, queries: "Stretches", lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each shingle of ``queries``, return a matching indexed position in [low, high) and the match count.

        The nth occurrence of a query shingle maps to its nth indexed occurrence, so that identical excerpts align.
        """
        entries = self._keys(np.arange(len(self.shingles)))
        keys = queries._keys(lows)
        starts = entries.searchsorted(keys)
        ends = entries.searchsorted(queries._keys(highs))
        ranks = ragged_arange(
            np.diff(np.flatnonzero(run_starts(keys)), append=len(keys))
        )
        return queries._by_place(
            self._places[np.minimum(starts + ranks, ends - 1)]
        ), queries._by_place(ends - starts)

    def are_distinct(self, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        """Return whether each inclusive interval is free of duplicate shingles."""
        return np.maximum.accumulate(self._past_copy)[lasts] <= firsts

    def could_reach(
        self, is_shared: np.ndarray, similarity: float, min_size: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the starts of stretches that could reach ``similarity`` if only the ``is_shared`` positions match.

        ``min_size`` is a lower bound on the number of distinct shingles in the other stretch.
        """
        n_shared = self._count(is_shared)
        union_size = self.sizes + np.maximum(min_size - n_shared, 0)
        return np.flatnonzero(self.is_start & (n_shared / union_size >= similarity))

    def could_add(
        self,
        is_shared: np.ndarray,
        is_wanted: np.ndarray,
        similarity: float,
        min_size: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates from ``could_reach`` whose match could cover a position in ``is_wanted``."""
        starts = self.could_reach(is_shared, similarity, min_size)
        return starts[any_in_intervals(is_wanted, *self.widest(starts, is_shared))]

    def widest(
        self, starts: np.ndarray, is_shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shared position of each given stretch. Each must contain at least one."""
        shared_positions = np.flatnonzero(is_shared)
        prefix_counts = np.append(0, np.cumsum(is_shared))
        return (
            shared_positions[prefix_counts[starts]],
            shared_positions[prefix_counts[starts + self.width] - 1],
        )

    def matches(
        self,
        starts: np.ndarray,
        sources: "Stretches",
        similarity: float,
        before: int | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield ranges where the given stretches reach Jaccard ``similarity`` with a source stretch ending ``before``.

        Each comparison block yields one column per matched stretch, containing its first and last shared position.
        """
        width = self.width
        for block in np.split(
            starts,
            np.flatnonzero(np.diff((starts - starts[:1]) // _QUERY_BLOCK_SIZE)) + 1,
        ):
            if not len(block):
                return
            shingles, codes = np.unique(
                self.shingles[block[0] : block[-1] + width], return_inverse=True
            )
            rows = np.arange(len(block))[:, None]
            codes = codes[(block - block[0])[:, None] + np.arange(width)]
            query_matrix = np.zeros((len(block), len(shingles)), np.float32)
            query_matrix[rows, codes] = 1
            for source_matrix, sizes in sources._made_of(shingles, similarity, before):
                n_shared = (query_matrix @ source_matrix.T).astype(np.int64)
                is_match = (
                    n_shared / (self.sizes[block, None] + sizes - n_shared)
                    >= similarity
                )
                is_shared = (is_match.astype(np.float32) @ source_matrix)[
                    rows, codes
                ] > 0
                ranges = block + np.stack(
                    [
                        is_shared.argmax(axis=1),
                        width - 1 - is_shared[:, ::-1].argmax(axis=1),
                    ]
                )
                yield ranges[:, is_match.any(axis=1)]

    def _keys(self, values: np.ndarray) -> np.ndarray:
        """Pack each shingle and the value at its position into a 64-bit key, in ascending shingle order."""
        return self._ascending.astype(np.uint64) << _HALF_BITS | values[
            self._places
        ].astype(np.uint64)

    def _by_place(self, by_shingle: np.ndarray) -> np.ndarray:
        values = np.empty_like(by_shingle)
        values[self._places] = by_shingle
        return values

    def _count(self, mask: np.ndarray) -> np.ndarray:
        """Count the distinct shingles selected by ``mask`` in the stretch starting at each position."""
        increments = np.bincount(self._counts_from[mask], minlength=len(mask))
        return np.cumsum(increments - mask) + mask

    def _made_of(
        self, shingles: np.ndarray, min_overlap: float, before: int | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (indicator matrix, set sizes) blocks for stretches that could reach the ``min_overlap`` ratio."""
        lows = self._ascending.searchsorted(shingles)
        counts = self._ascending.searchsorted(shingles, "right") - lows
        positions = self._places[lows.repeat(counts) + ragged_arange(counts)]
        hits = positions << 32 | np.arange(len(shingles)).repeat(counts)
        hits = np.sort(hits if before is None else hits[positions < before])
        positions, codes = hits >> 32, hits & 0xFFFFFFFF
        starts = covered_positions(np.maximum(positions - self.width + 1, 0), positions)
        lows = positions.searchsorted(starts)
        counts = positions.searchsorted(starts + self.width) - lows
        candidates = np.flatnonzero(
            self.is_start[starts] & (counts / self.sizes[starts] >= min_overlap)
        )
        for offset in range(0, len(candidates), _SOURCE_BLOCK_SIZE):
            block = candidates[offset : offset + _SOURCE_BLOCK_SIZE]
            matrix = np.zeros((len(block), len(shingles)), np.float32)
            n_hits = counts[block]
            matrix[
                np.arange(len(block)).repeat(n_hits),
                codes[lows[block].repeat(n_hits) + ragged_arange(n_hits)],
            ] = 1
            yield matrix, self.sizes[starts[block]]


def find_matching_ranges(
    query: np.ndarray,
    source: np.ndarray,
    width: int,
    min_shared: int,
    similarity: float | None = None,
    lengths: np.ndarray | None = None,
    starts: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges where stretches of ``query`` match a stretch of ``source``, as sets of 32-bit shingles.

    Stretches without duplicates must share ``min_shared`` shingles. Stretches with duplicates are smaller sets and must
    reach the Jaccard ``similarity`` that ``min_shared`` was rounded up from, by default the exact value it implies.
    Ranges are inclusive, and each starts and ends on a shared shingle.

    ``lengths`` splits ``source`` into excerpts, and ``starts`` restricts which stretches of ``query`` are compared.
    """
    if min(len(query), len(source)) < width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    similarity = similarity or min_shared / (2 * width - min_shared)
    query_index = Stretches(query, width)
    source_index = Stretches(source, width, lengths)
    if starts is None:
        starts = query_index.could_reach(source_index.hold(query), similarity)
    if not len(starts):
        return starts, starts

    hashes = window_hashes(np.concatenate([query, source]), width)
    source_hashes = np.sort(hashes[len(query) + np.flatnonzero(source_index.is_start)])
    is_exact = _at_or_after(source_hashes, hashes[starts]) == hashes[starts]
    exact = np.stack([starts[is_exact], starts[is_exact] + width - 1])
    return find_overlaps(
        *np.concatenate(
            [exact, *query_index.matches(starts[~is_exact], source_index, similarity)],
            axis=1,
        )
    )


def _at_or_after(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(targets), mode="clip")
