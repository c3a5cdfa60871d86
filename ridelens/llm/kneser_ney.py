"""Interpolated Kneser-Ney character 4-gram models, estimated with Spark and stored in sorted hash arrays.

Text is normalized to lower-case letters, with each run of non-letters collapsed into one boundary symbol. A symbol
takes 16 bits, so an n-gram packs into one integer with its last symbol in the lowest bits: masking gives the
lower-order n-grams, and shifting gives the context.
"""

import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
)

from ridelens.llm.arrays import RaggedArray, splitmix64
from ridelens.llm.workers import as_strings
from ridelens.operators.small_tables import collect_at_most, create_local_df
from ridelens.runtime import ScratchSpace

ORDER = 4
MAX_LANGUAGES = 1000

_SYMBOL_BITS = 16
_N_SYMBOLS = 1 << _SYMBOL_BITS
_DEFAULT_DISCOUNT = 0.75

# Letters that do not fit in 16 bits are mapped onto the surrogate code points, which are never letters themselves.
_SURROGATES = range(0xD800, 0xE000)


@cache
def _build_symbol_table() -> np.ndarray:
    """Build a lookup table from code point to symbol: the lower-case form for letters, otherwise 0."""
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
    )
    lowered = np.array([ord(chr(letter).lower()[0]) for letter in letters.tolist()])
    table = np.zeros(sys.maxunicode + 1, np.uint16)
    table[letters] = np.where(
        lowered < _N_SYMBOLS, lowered, _SURROGATES.start + lowered % len(_SURROGATES)
    )
    return table


def extract_ngrams(texts: pa.Array) -> RaggedArray:
    """Return the n-gram ending at each symbol of each text. A text without letters yields an empty row."""
    strings = as_strings(texts)
    symbols = _build_symbol_table().take(
        np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32)
    )
    is_letter = symbols != 0
    keep_mask = is_letter[1:] | is_letter[:-1]
    text_masks = RaggedArray.of_lengths(
        keep_mask, np.array([len(text) + 1 for text in strings], np.int64)
    )
    lengths = np.array(
        [np.count_nonzero(text_masks.row(row)) for row in range(len(strings))], np.int64
    )

    # In big-endian order, the eight bytes that end at a symbol are its n-gram.
    stream = np.concatenate(
        [np.zeros(ORDER, np.uint16), symbols[1:][keep_mask]]
    ).astype(">u2")
    windows = np.ndarray(len(stream) - ORDER + 1, ">u8", stream, strides=(2,))
    ngrams = RaggedArray.of_lengths(windows[1:].astype(np.uint64), lengths)
    for position in range(ORDER - 1):
        ngrams.values[ngrams.offsets[:-1][lengths > position] + position] &= np.uint64(
            _mask(position + 1)
        )
    return ngrams


@dataclass(frozen=True)
class HashArray:
    """A lookup table sorted by key hash and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        """Build a lookup table. ``keys`` must be non-empty and contain no duplicates."""
        hashes = splitmix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if it is missing."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class NgramLevel:
    """One order of a model: the discounted probability of each n-gram and the backoff weight of each context."""

    order: int
    shares: HashArray
    backoffs: HashArray

    @classmethod
    def of(cls, order: int, ngrams: np.ndarray, probs: np.ndarray) -> Self:
        """Build a level. Each context's backoff weight is the probability mass removed by discounting or pruning."""
        contexts, context_ids = np.unique(
            ngrams >> np.uint64(_SYMBOL_BITS), return_inverse=True
        )
        return cls(
            order,
            HashArray.of(ngrams, probs),
            HashArray.of(contexts, 1 - np.bincount(context_ids, probs)),
        )


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model for one language, with its levels in ascending order."""

    levels: Sequence[NgramLevel]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context. The result is never 0."""
        probabilities = np.full(len(ngrams), 1 / _N_SYMBOLS)
        for level in self.levels:
            suffixes = ngrams & np.uint64(_mask(level.order))
            backoffs = level.backoffs.get(
                splitmix64(suffixes >> np.uint64(_SYMBOL_BITS)), 1.0
            )
            probabilities = (
                level.shares.get(splitmix64(suffixes), 0.0) + backoffs * probabilities
            )
        return probabilities


def estimate_models(counts: DataFrame, max_ngrams: int) -> dict[str, CharacterModel]:
    """Estimate one model per language from the count ``n`` of each distinct (``lang``, ``ngram``) pair.

    Totals and discounts are computed before pruning. The rarest n-grams are then pruned if the models would exceed
    ``max_ngrams``, a budget that is split evenly across languages and orders.
    """
    group_cols = ["lang", "order"]
    context_window = Window.partitionBy(
        *group_cols, shiftrightunsigned("ngram", _SYMBOL_BITS)
    )
    with ScratchSpace(counts.sparkSession) as scratch:
        all_counts = scratch.write(
            _with_lower_orders(counts).withColumn(
                "total", F.sum("n").over(context_window)
            )
        )
        retained = all_counts.join(
            broadcast(_estimate_discounts(all_counts, max_ngrams)), group_cols
        ).where(col("n") > col("pruned_up_to"))
        discounted_prob = (col("n") - col("discount")) / col("total")
        entries = (
            retained.select(*group_cols, "ngram", discounted_prob.alias("share"))
            .toArrow()
            .to_pandas(strings_to_categorical=True)
        )

    levels = defaultdict(list)
    for (language, order), level in entries.sort_values("ngram").groupby(
        group_cols, observed=True
    ):
        levels[language].append(
            NgramLevel.of(
                int(order),
                level.ngram.to_numpy().view(np.uint64),
                level.share.to_numpy(),
            )
        )
    return {language: CharacterModel(levels[language]) for language in sorted(levels)}


def _mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * order) - 1


def _with_lower_orders(counts: DataFrame) -> DataFrame:
    """Add the lower-order n-grams with their continuation counts (the number of distinct preceding symbols)."""

    def ngram_suffix(n_symbols: Column) -> Column:
        masks = array(
            *(lit(_mask(order)).cast("long") for order in range(ORDER)), lit(-1)
        )
        return col("ngram").bitwiseAND(masks[n_symbols]).alias("ngram")

    orders = counts.select(
        "lang", explode(sequence(lit(1), lit(ORDER - 1))).alias("order"), "ngram"
    )
    extended = orders.select("lang", "order", ngram_suffix(col("order") + 1)).distinct()
    continuations = extended.groupBy("lang", "order", ngram_suffix(col("order"))).agg(
        count("*").alias("n")
    )
    return continuations.unionByName(counts.withColumn("order", lit(ORDER)))


def _estimate_discounts(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Estimate the discount and pruning threshold per language and order from a count histogram (1, 2, 3-4, 5-8...)."""
    histogram = counts.groupBy("lang", "order", ceil(log2("n")).alias("band")).count()
    buckets_by_group = defaultdict(dict)
    for language, order, bucket, size in collect_at_most(
        histogram, MAX_LANGUAGES * ORDER * 64, "bands of counts"
    ):
        buckets_by_group[language, order][bucket] = size

    rows = []
    for group, buckets in buckets_by_group.items():
        discount = (
            buckets[0] / (buckets[0] + 2 * buckets[1])
            if {0, 1} <= buckets.keys()
            else _DEFAULT_DISCOUNT
        )
        buckets_desc = sorted(buckets, reverse=True)
        exceeds_budget = np.cumsum(
            [buckets[bucket] for bucket in buckets_desc]
        ) > max_ngrams / len(buckets_by_group)
        rows.append(
            (
                *group,
                discount,
                (
                    1 << buckets_desc[exceeds_budget.argmax()]
                    if exceeds_budget.any()
                    else 0
                ),
            )
        )
    return create_local_df(
        counts.sparkSession,
        rows,
        "lang string, order int, discount double, pruned_up_to long",
    )
