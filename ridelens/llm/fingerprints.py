"""Order MinHash fingerprints, whose likeness falls with the edit distance between two texts.

A text is read as its k-mers, the runs of k tokens. Repeats of a k-mer are numbered, so how often it occurs matters.
Each component of a fingerprint picks the few numbered k-mers with the smallest hashes, puts them back in the order of
the text, and hashes that tuple. Two texts agree in a component only if they pick the same k-mers in the same order,
so unlike plain MinHash the fingerprint also notices rearranged text (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Component j hashes a k-mer to its distance, along a ring of hash values, from the j-th of evenly spaced points. One
sort then serves all components: the smallest hashes are those that follow the point. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from ridelens.llm.expressions import count_below, let, text_or_empty, split_words

# Chinese and Japanese characters, which are written without spaces and count as one token each.
_CJK_PATTERN = r"[\x{2E80}-\x{9FFF}]"

_DIGITS = 4
_LOW_32_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """A fingerprinting scheme. Only fingerprints of the same scheme can be compared."""

    kmer_tokens: int = 2
    tuple_size: int = 2
    n_components: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.kmer_tokens, self.tuple_size, self.n_components) < 1:
            raise ValueError(
                "kmer_tokens, tuple_size and n_components must be positive."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """The fingerprint of a whole text: four hexadecimal digits per component.

        A text with fewer tokens than a k-mer is one k-mer. Null, empty and blank texts share one fingerprint.
        """
        tokens = split_words(regexp_replace(text_or_empty(text), _CJK_PATTERN, " $0 "))
        return let(
            let(let(tokens, self._sorted_kmers), _hash_kmer_occurrences),
            self._components,
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """The share of components in which two fingerprints agree, from 0 to 1; null if either is null."""
        starts = sequence(lit(1), lit(self.n_components * _DIGITS), lit(_DIGITS))

        def add(agreeing: Column, start: Column) -> Column:
            return agreeing + (
                substring(left, start, _DIGITS) == substring(right, start, _DIGITS)
            ).cast("int")

        return aggregate(starts, lit(0), add) / self.n_components

    def _sorted_kmers(self, tokens: Column) -> Column:
        def kmer(start: Column) -> Column:
            parts = (get(tokens, start + step) for step in range(self.kmer_tokens))
            return _pack_entry(xxhash64(lit(self.seed), *parts), start)

        last = greatest(size(tokens) - self.kmer_tokens, lit(0))
        return sort_array(transform(sequence(lit(0), last), kmer))

    def _components(self, ring: Column) -> Column:
        def tuple_from(first: Column) -> Column:
            picks = [
                ring[(first + step) % size(ring)] for step in range(self.tuple_size)
            ]
            by_place = sort_array(array(*(_swap_halves(pick) for pick in picks)))
            return transform(by_place, lambda pick: pick.bitwiseAND(_LOW_32_MASK))

        def component(point: Column) -> Column:
            digest = xxhash64(point, let(count_below(ring, point), tuple_from))
            return lpad(
                F.hex(shiftrightunsigned(digest, 64 - 4 * _DIGITS)), _DIGITS, "0"
            )

        points = [
            (number << 64) // self.n_components - (1 << 63)
            for number in range(self.n_components)
        ]
        whole_hashes = array(
            *(lit(point & ~_LOW_32_MASK).cast("long") for point in points)
        )
        return lower(array_join(transform(whole_hashes, component), ""))


def fingerprint_documents(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add the ``fingerprint`` of every whole text, without a shuffle.

    Equal texts, and so repeated rows, get equal fingerprints; a null text gets that of the empty text. K-mers with
    equal hashes are taken in the order of the text. The work on a text of n tokens is proportional to n log n.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint("text"))


def _pack_entry(hashed: Column, place: Column) -> Column:
    """A hash in the high half of a bigint and a place in the text in the low half, which sorts faster than a struct."""
    return hashed.bitwiseAND(~_LOW_32_MASK).bitwiseOR(place)


def _swap_halves(entry: Column) -> Column:
    return shiftleft(entry, 32).bitwiseOR(shiftrightunsigned(entry, 32))


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Hash each of the sorted k-mers together with the number of its earlier occurrences, and sort them again."""

    def number(entry: Column, i: Column) -> Column:
        kmer = entry.bitwiseAND(~_LOW_32_MASK)
        earlier = when(
            get(kmers, i - 1) >= kmer, i - count_below(kmers, kmer)
        ).otherwise(0)
        return _pack_entry(xxhash64(kmer + earlier), entry.bitwiseAND(_LOW_32_MASK))

    return sort_array(transform(kmers, number))
