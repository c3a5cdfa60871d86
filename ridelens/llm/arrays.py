"""Vectorised building blocks for the work inside a task: ragged arrays, words, hashes and shingles."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Rows of different lengths in one array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Cut values into consecutive rows of these lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: type = np.uint8) -> Self:
        """Read each string or binary value as a row of numbers; null is an empty row."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(filled.buffers()[1], np.int64)[
            filled.offset : filled.offset + len(filled) + 1
        ]
        content = np.frombuffer(filled.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        return cls(
            content.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """The values of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, rows: np.ndarray) -> Self:
        """These rows, in this order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def locate(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For places in ``values``, the row of each and the place within that row."""
        rows = self.offsets.searchsorted(places, "right") - 1
        return rows, places - self.offsets[rows]

    def runs(self, is_marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row, first and last place of every run of marks in an array that is laid out like ``values``."""
        goes_on = np.zeros(len(is_marked) + 1, bool)
        goes_on[1:-1] = is_marked[1:] & is_marked[:-1]
        goes_on[self.offsets] = False
        rows, firsts = self.locate(np.flatnonzero(is_marked & ~goes_on[:-1]))
        return (
            rows,
            firsts,
            np.flatnonzero(is_marked & ~goes_on[1:]) - self.offsets[rows],
        )

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce, row by row, an array that is laid out like ``values``. Empty rows give 0."""
        filled = self.lengths > 0
        reduced = np.zeros(len(filled), values.dtype)
        reduced[filled] = operation.reduceat(values, self.offsets[:-1][filled])
        return reduced

    def to_binary(self) -> pa.Array:
        """The bytes of each row as an Arrow array."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each length n, in one array."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def concat_ranges(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """So many consecutive numbers from each first one, in one array."""
    return np.arange(lengths.sum()) + np.repeat(
        firsts + lengths - np.cumsum(lengths), lengths
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the SplitMix64 finaliser."""
    mixed = numbers.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Seeded odd 64-bit numbers. Multiplying by one permutes well-mixed hashes, and so makes a MinHash function."""
    return splitmix64(
        splitmix64(np.array([seed])) + np.arange(count, dtype=np.uint64)
    ) | np.uint64(1)


def word_bounds(content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of some UTF-8 bytes starts, and where it ends."""
    in_word = np.zeros(len(content) + 2, bool)
    in_word[1:-1] = (content != 0x20) & (content - np.uint8(0x09) > 4)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    return edges[::2], edges[1::2]


def word_hashes(texts: pa.Array) -> RaggedArray:
    """A 64-bit hash of each word of each text, with A to Z read as lower case. A null text has no words."""
    spaced = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.binary()).fill_null(b""), b"", b" "
    )
    content = RaggedArray.of_binary(spaced)
    starts, ends = word_bounds(content.values)
    return RaggedArray(
        _hash_spans(content.values, starts, ends),
        np.searchsorted(starts, content.offsets),
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values, built from two overlapping windows of half the width."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes, covered = values.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = splitmix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
        covered = covered + step
    return hashes


def shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """A hash of every ``width`` consecutive words of each text, in order. Fewer words, but some, make one shingle."""
    words = word_hashes(texts)
    # Zeros after each text keep its last windows from reaching into the next.
    padded = np.zeros(len(words.values) + width * len(texts), np.uint64)
    padded[np.arange(len(words.values)) + width * words.owners()] = words.values
    counts = np.minimum(words.lengths, np.maximum(words.lengths - width + 1, 1))
    firsts = words.offsets[:-1] + width * np.arange(len(texts))
    return RaggedArray.of_lengths(
        window_hashes(padded, width)[np.repeat(firsts, counts) + ragged_arange(counts)],
        counts,
    )


def _hash_spans(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash spans of bytes eight at a time. Most words need only their first eight."""
    eight_from = np.ndarray(
        len(content) + 1,
        "<u8",
        np.concatenate([content, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def block(at: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - at
        return splitmix64(
            splitmix64(eight_from[at] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64)
        )

    hashes = block(starts, ends)
    longer = np.flatnonzero(ends - starts > 8)
    n_more = (ends[longer] - starts[longer] - 1) // 8
    more = block(
        np.repeat(starts[longer] + 8, n_more) + 8 * ragged_arange(n_more),
        np.repeat(ends[longer], n_more),
    )
    hashes[longer] += RaggedArray.of_lengths(more, n_more).reduce(np.add, more)
    return hashes
