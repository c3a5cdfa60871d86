"""Remove passages that are exact or near duplicates of a passage in an earlier document.

A *span* is a minimum-length passage, and longer passages are chains of overlapping spans.

1. For each of several hash functions, the Cartesian tree of a text's shingle hashes groups all its subsequences into a
   few *compact windows* that each share one MinHash (Peng, Wang and Deng, 2023). Only these windows are shuffled.
2. A window is *repeated* if its MinHash occurs earlier in the corpus. It is initially compared only with the first
   occurrence, so a passage shared by a million documents produces a million matches rather than all pairs.
3. An interval join finds the spans covered by windows of enough hash functions, all pointing to the same region of one
   source. These candidates are verified against the shingles of both texts.
4. A span's windows can point to different texts that each contain only part of it, masking its true source. These
   *ambiguous* spans are then grouped by their exact content.
5. Anything still unmatched in a repeated window is compared with all distinct earlier occurrences of its MinHash
   (``passage_variants``).

A span's match extends from its first shared shingle to its last, and runs of matched shingles are removed if they are
at least one span long. Afterwards, no span remains verbatim in two documents. A near duplicate is missed only if it
shares no MinHash with any source: in theory, one span in 4,096 at the default similarity threshold.

Tables with one large row per document are bucketed by id, so only the other side of a join is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ridelens.llm.arrays import (
    RaggedArray,
    concat_ranges,
    odd_multipliers,
    run_starts,
    shingle_hashes,
    window_hashes,
    word_bounds,
)
from ridelens.llm.compact_windows import (
    compact_windows,
    find_overlaps_by_group,
    find_overlaps,
    covered_positions,
)
from ridelens.llm.excerpt_matching import match_pairs
from ridelens.llm.expressions import unwrap_rows, wrap_rows
from ridelens.llm.passage_variants import (
    SHINGLE_BYTES,
    collect_window_shingles,
    find_unresolved_minhashes,
    find_variant_ranges,
)
from ridelens.llm.workers import make_arrow_udf, map_batches, text_chunks
from ridelens.operators.joins import join_dimension
from ridelens.runtime import ScratchSpace, materialize, get_shuffle_partitions

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_TYPE = pa.struct(
    {"text": pa.binary(), "removed_words": pa.int64(), "spans": pa.list_(_SPAN)}
)
_REMOVAL_SCHEMA = (
    "text binary, removed_words long, spans array<struct<start: long, end: long>>"
)

# A window's ``place`` bit-packs its centre and the offsets back to the starts of its first and last spans.
_EXTENT_BITS = 15


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and candidate generation settings for passage deduplication."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.75
    n_hashes: int = 6
    min_hashes: int = 2
    seed: int = 0
    tile_windows: int = 2000

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_hashes <= self.n_hashes
            and 2 <= self.min_shared <= self.width < 1 << _EXTENT_BITS
        ):
            raise ValueError(
                "A passage must match in two shingles or more, and min_hashes must be 1 to n_hashes."
            )

    @property
    def width(self) -> int:
        """Number of shingles in a span."""
        return self.min_words - self.shingle_words + 1

    @cached_property
    def min_shared(self) -> int:
        """Number of shingles two spans must share to reach the Jaccard similarity threshold."""
        threshold = Fraction(str(self.similarity))
        return math.ceil(2 * self.width * threshold / (1 + threshold))


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages that have an exact or near duplicate in a document with a smaller id.

    Words are compared after ASCII lowercasing. Replaces ``text`` with the remaining text, which may be empty, and adds
    ``removed_words`` and ``spans``: the removed word ranges of the original text, from ``start`` to ``end`` (exclusive).

    The first document keeps its passage, and repeats within a document are preserved. Null, empty and short texts are
    returned unchanged, as are rows with a null id. Duplicate rows count as one document and get the same result.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text").dropna()
    with ScratchSpace(docs.sparkSession) as scratch:
        colliding = scratch.write(_find_colliding_windows(texts, config))
        repeated = scratch.write(_collect_repeated_windows(colliding), bucket_by="id")
        shingles = scratch.write(
            _compute_shingles(texts, repeated, config), bucket_by="id"
        )
        matched = _match_first_occurrences(shingles, repeated, config, scratch)
        occurrences = _find_unresolved_occurrences(
            colliding, repeated, matched, config, scratch
        )
        scratch.release(colliding, repeated)
        window_shingles = scratch.write(
            collect_window_shingles(shingles, occurrences, config.width), bucket_by="id"
        )
        scratch.release(shingles)
        variant_ranges = find_variant_ranges(
            window_shingles,
            occurrences,
            matched,
            config.width,
            config.similarity,
            config.tile_windows,
            scratch,
        )
        ranges = materialize(
            _collect_ranges(
                matched.select("id", "version", inline("ranges")).union(variant_ranges)
            ),
            "passages",
        )

    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_matched_spans(*row, config)
                for row in zip(texts.to_pylist(), ranges.to_pylist())
            ],
            _REMOVAL_TYPE,
        )

    rows = wrap_rows(docs, id=col("doc_id"), version=xxhash64("text")).join(
        ranges, ["id", "version"], "left"
    )
    text_to_clean = when(col("ranges").isNotNull(), col("row.text").cast("binary"))
    # Unpack the result with a generator so that a downstream filter does not evaluate the UDF a second time.
    cleaned = rows.select(
        "row",
        inline(
            array(
                make_arrow_udf(docs.sparkSession, remove_spans, _REMOVAL_SCHEMA)(
                    text_to_clean, "ranges"
                )
            )
        ),
    )
    text = coalesce(col("text").cast("string"), "row.text")
    return unwrap_rows(
        cleaned.withColumn("text", text), "text", "removed_words", "spans"
    )


def _match_first_occurrences(
    shingles: DataFrame,
    repeated: DataFrame,
    config: PassageSearchConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``ranges`` that match a first occurrence, or match any earlier text exactly.

    The result has a row for every text version of an id, even those without matches.
    """
    candidates = scratch.write(_generate_candidates(repeated, config))
    checked_ranges = scratch.write(_verify_candidates(candidates, shingles, config))
    join_keys = ["id", "version"]
    matched = scratch.write(
        shingles.select(join_keys).join(
            _collect_ranges(_select_repeated_ranges(checked_ranges)), join_keys, "left"
        )
    )
    scratch.release(candidates, checked_ranges)
    return matched


def _find_unresolved_occurrences(
    colliding: DataFrame,
    repeated: DataFrame,
    matched: DataFrame,
    config: PassageSearchConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return unresolved windows repeated from another document, plus all earlier windows with the same MinHash."""

    def unpack_window(minhash: Column, packed_position: Column) -> list[Column]:
        centre = shiftright(packed_position, 2 * _EXTENT_BITS)
        extent_mask = (1 << _EXTENT_BITS) - 1
        first = centre - shiftright(packed_position, _EXTENT_BITS).bitwiseAND(
            extent_mask
        )
        last = centre - packed_position.bitwiseAND(extent_mask)
        return [minhash.alias("minhash"), first.alias("first"), last.alias("last")]

    cross_doc_windows = F.filter(
        "windows", lambda window: window["source"] != col("id")
    )
    windows = transform(
        cross_doc_windows,
        lambda window: struct(*unpack_window(window["minhash"], window["place"])),
    )
    unresolved = scratch.write(
        find_unresolved_minhashes(
            repeated.withColumn("windows", windows), matched, config.width
        )
    )
    occurrences = join_dimension(
        colliding, unresolved, "minhash", spread_by=["id"]
    ).filter(col("id") <= col("latest"))
    return scratch.write(
        occurrences.select("id", *unpack_window(col("minhash"), col("place")))
    )


def _find_colliding_windows(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return the compact windows whose MinHash occurs more than once in the corpus.

    Windows that already collide within their batch are salted, and only one representative is compared across batches.
    """

    def emit_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chunk_windows = [
            _compute_windows(batch[rows], config) for rows in text_chunks(batch["text"])
        ]
        for parts in zip(*chunk_windows):
            minhash, ids, packed_position = np.concatenate(parts, axis=1)
            _, first_rows, inverse, counts = np.unique(
                minhash, return_index=True, return_inverse=True, return_counts=True
            )
            colliding_rows = np.flatnonzero(counts[inverse] > 1)
            for rows, salt in (
                (first_rows, pa.nulls(len(first_rows), pa.int64())),
                (colliding_rows, ids[colliding_rows]),
            ):
                yield pa.record_batch(
                    {
                        "minhash": minhash[rows],
                        "id": ids[rows],
                        "place": packed_position[rows],
                        "salt": salt,
                    }
                )

    salted = map_batches(
        texts, emit_windows, "minhash long, id long, place long, salt long"
    )
    with_counts = salted.withColumn(
        "n_met", count("*").over(Window.partitionBy("minhash", "salt"))
    )
    return with_counts.filter(col("salt").isNotNull() | (col("n_met") > 1)).select(
        "minhash", "id", "place"
    )


def _compute_windows(
    batch: pa.RecordBatch, config: PassageSearchConfig
) -> list[np.ndarray]:
    """Compute the MinHash, document id and packed position of every compact window, for each hash function."""
    ids = batch["id"].to_numpy()
    shingles = shingle_hashes(batch["text"], config.shingle_words)
    windows = []
    for multiplier in odd_multipliers(config.n_hashes, config.seed):
        hashes = RaggedArray(shingles.values * multiplier, shingles.offsets)
        rows, left, centre, right = compact_windows(hashes, config.width)
        first_offset = np.minimum(centre - left, config.width - 1)
        last_offset = np.maximum(centre - (right - config.width + 1), 0)
        packed_position = (
            centre << _EXTENT_BITS | first_offset
        ) << _EXTENT_BITS | last_offset
        windows.append(
            np.stack(
                [
                    hashes.values[hashes.offsets[rows] + centre].view(np.int64),
                    ids[rows],
                    packed_position,
                ]
            )
        )
    return windows


def _collect_repeated_windows(colliding: DataFrame) -> DataFrame:
    """Collect each document's repeated ``windows``: at most about 2 * n_hashes per span length of text."""
    occurrence = struct("id", "place")
    first_occurrences = colliding.groupBy("minhash").agg(
        F.min(occurrence).alias("first")
    )
    matched = join_dimension(colliding, first_occurrences, "minhash", spread_by=["id"])
    # Include the MinHash so that duplicate rows collapse but equal windows of different hash functions stay distinct.
    window = struct(
        "place",
        col("first.id").alias("source"),
        col("first.place").alias("source_place"),
        "minhash",
    )
    return (
        matched.filter(occurrence != col("first"))
        .groupBy("id")
        .agg(collect_set(window).alias("windows"))
    )


def _generate_candidates(repeated: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Generate candidates with an interval join. Each row has a range of span starts and a source range to compare.

    A null source marks an ambiguous range, where so many windows are repeated that too few remain to match on.
    """
    schema = "id long, first long, last long, source long, source_start long, source_end long"
    names = [field.split()[0] for field in schema.split(", ")]
    extent_mask = (1 << _EXTENT_BITS) - 1
    margin = 2 * config.width

    def join_intervals(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = batch["windows"].value_parent_indices().to_numpy().astype(np.int64)
        packed_position, source, packed_source_position, _ = (
            field.to_numpy() for field in batch["windows"].flatten().flatten()
        )
        ids = batch["id"].to_numpy()
        centre = packed_position >> 2 * _EXTENT_BITS
        first = centre - (packed_position >> _EXTENT_BITS & extent_mask)
        last = centre - (packed_position & extent_mask)
        shift = (packed_source_position >> 2 * _EXTENT_BITS) - centre

        row, start, end = find_overlaps_by_group(
            rows, first, last, config.n_hashes - config.min_hashes + 1
        )
        yield pa.record_batch(
            [ids[row], start, end, *[pa.nulls(len(row), pa.int64())] * 3], names
        )

        # Windows from the same region of a source are all shifted by about the same offset.
        cross_doc = np.flatnonzero(source != ids[rows])
        order = cross_doc[
            np.lexsort((shift[cross_doc], source[cross_doc], rows[cross_doc]))
        ]
        is_group_start = run_starts(rows[order], source[order])
        is_group_start[1:] |= np.diff(shift[order]) > margin
        group, start, end = find_overlaps_by_group(
            np.cumsum(is_group_start) - 1, first[order], last[order], config.min_hashes
        )
        min_index = order[is_group_start][group]
        max_index = order[np.roll(is_group_start, -1)][group]
        source_range = (
            np.maximum(start + shift[min_index] - margin, 0),
            end + shift[max_index] + config.width + margin,
        )
        yield pa.record_batch(
            [ids[rows[min_index]], start, end, source[min_index], *source_range], names
        )

    return map_batches(repeated, join_intervals, schema)


def _compute_shingles(
    texts: DataFrame, repeated: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Compute the ordered 32-bit shingle hashes of every text that has a repeated window or is the source of one."""

    def hash_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batch["text"]):
            hashes, offsets = shingle_hashes(batch["text"][rows], config.shingle_words)
            shingles = RaggedArray(hashes.astype(np.uint32), offsets).to_binary()
            yield batch[rows].select(["id", "version"]).append_column(
                "shingles", shingles
            )

    involved_ids = repeated.select(
        explode(array_union(array("id"), "windows.source")).alias("id")
    ).distinct()
    # Deduplication and the join share one shuffle and one sort.
    by_id = texts.repartition(get_shuffle_partitions(texts.sparkSession), "id")
    deduplicated = by_id.withColumn("version", xxhash64("text")).dropDuplicates(
        ["id", "version"]
    )
    return map_batches(
        deduplicated.join(involved_ids, "id"),
        hash_shingles,
        "id long, version long, shingles binary",
    )


def _verify_candidates(
    candidates: DataFrame, shingles: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the shingle ranges of verified matches and of ambiguous spans. Only the latter have a ``content`` hash."""
    sources = shingles.select(col("id").alias("source"), "shingles")
    start, end = (col(name) * SHINGLE_BYTES for name in ("source_start", "source_end"))
    excerpt = substring(
        "shingles", (start + 1).cast("int"), (end - start).cast("int")
    ).alias("excerpt")
    grouped = join_dimension(
        candidates, sources, "source", "left", spread_by=["id"], is_bucketed=True
    ).groupBy("id")
    candidates_by_id = grouped.agg(
        collect_list(struct("first", "last", excerpt)).alias("candidates")
    )

    def verify_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batch["shingles"]):
            chunk = batch[rows]
            texts = RaggedArray.of_binary(chunk["shingles"], np.uint32)
            for firsts, lasts, content_hashes in _verify_texts(
                texts, chunk["candidates"], config
            ):
                parent_rows, start = texts.locate(firsts)
                columns = [
                    *chunk.select(["id", "version"]).take(parent_rows).columns,
                    start,
                    start + lasts - firsts,
                ]
                yield pa.record_batch(
                    [*columns, content_hashes],
                    ["id", "version", "start", "end", "content"],
                )

    schema = "id long, version long, start long, end long, content long"
    return map_batches(shingles.join(candidates_by_id, "id"), verify_batch, schema)


def _verify_texts(
    texts: RaggedArray, candidates: pa.Array, config: PassageSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield verified matches, then ambiguous spans, as first and last positions in ``texts.values`` and content hashes."""
    width = config.width
    parent_rows = np.repeat(
        np.arange(len(candidates)), candidates.value_lengths().to_numpy()
    )
    *span_starts, excerpts = candidates.flatten().flatten()
    text_start = texts.offsets[parent_rows]
    text_end = texts.offsets[parent_rows + 1]
    first, last = (text_start + positions.to_numpy() for positions in span_starts)
    has_source = excerpts.is_valid().to_numpy(zero_copy_only=False)

    start, end = np.clip([first - width, last + 2 * width], text_start, text_end)[
        :, has_source
    ]
    query_excerpts = RaggedArray.of_lengths(
        texts.values[concat_ranges(start, end - start)], end - start
    )
    source_excerpts = RaggedArray.of_binary(excerpts.drop_null(), np.uint32)
    pairs = np.tile(np.arange(len(start)), (2, 1))
    is_matched = match_pairs(
        query_excerpts,
        np.ones(len(query_excerpts.values), bool),
        source_excerpts,
        pairs,
        width,
        config.similarity,
    )
    rows, *bounds = query_excerpts.runs(is_matched)
    firsts, lasts = start[rows] + bounds
    yield firsts, lasts, pa.nulls(len(rows), pa.int64())

    last = np.minimum(last, text_end - width)
    is_long_enough = lasts - firsts + 1 >= width
    is_ambiguous = np.zeros(len(texts.values), bool)
    is_ambiguous[
        covered_positions(*np.stack([first, last])[:, ~has_source & (first <= last)])
    ] = True
    is_ambiguous[
        covered_positions(firsts[is_long_enough], lasts[is_long_enough] - width + 1)
    ] = False
    starts = np.flatnonzero(is_ambiguous)
    covered = covered_positions(starts, starts + width - 1)
    content_hashes = window_hashes(texts.values[covered], width)[
        covered.searchsorted(starts)
    ]
    yield starts, starts + width - 1, pa.array(content_hashes.view(np.int64))


def _select_repeated_ranges(checked_ranges: DataFrame) -> DataFrame:
    """Return the verified matches, plus the ambiguous spans that occur verbatim in an earlier document."""
    ambiguous = checked_ranges.filter(col("content").isNotNull())
    first_occurrences = ambiguous.groupBy("content").agg(F.min("id").alias("earliest"))
    with_earliest = join_dimension(
        ambiguous, first_occurrences, "content", spread_by=["id"]
    )
    duplicates = with_earliest.filter(col("id") > col("earliest")).select(
        *checked_ranges.columns
    )
    return checked_ranges.filter(col("content").isNull()).union(duplicates)


def _collect_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("id", "version").agg(
        collect_set(struct("start", "end")).alias("ranges")
    )


def _remove_matched_spans(
    text: bytes | None, ranges: list[dict] | None, config: PassageSearchConfig
) -> tuple[bytes | None, int, list[tuple[int, int]]]:
    """Remove each run of matched shingles that is at least one span long.

    Also removes the whitespace after the run, or before it if the run ends the text.
    """
    if ranges is None:
        return None, 0, []
    starts, ends = find_overlaps(
        *np.array([(interval["start"], interval["end"]) for interval in ranges]).T
    )
    is_long_enough = ends - starts + 1 >= config.width
    if not is_long_enough.any():
        return None, 0, []
    firsts, lasts = find_overlaps(
        starts[is_long_enough], ends[is_long_enough] + config.shingle_words - 1
    )
    word_starts = np.append(word_bounds(np.frombuffer(text, np.uint8))[0], len(text))
    bounds = [
        0,
        *word_starts[np.column_stack([firsts, lasts + 1]).ravel()].tolist(),
        len(text),
    ]
    cleaned = b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
    removed_ranges = list(zip(firsts.tolist(), (lasts + 1).tolist()))
    return (
        cleaned.rstrip() if bounds[-2] == len(text) else cleaned,
        int((lasts + 1 - firsts).sum()),
        removed_ranges,
    )
