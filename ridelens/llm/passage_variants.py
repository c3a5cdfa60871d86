"""Find near-duplicate passages whose source is not the first occurrence of their MinHashes, such as passage variants.

1. A repeated window is *unresolved* unless all its shingles are already matched. Its MinHash identifies the windows, in
   any document, that could contain its source.
2. A shingle is *seen* if it occurs in such a window of an earlier document. A span (a minimum-length passage) remains a
   candidate only if most of its shingles are seen and a match would remove more text. This filter has no false
   negatives and runs in linear time, so a line shared by a million documents generates no pairs.
3. Sources are deduplicated by content, keeping the earliest. Candidate spans are paired with the remaining sources in
   tiles of bounded size, and compared with those that could extend their matches (``excerpt_matching``).

A window is defined by its ``first`` and ``last`` span, and ``ranges`` of matched shingles are inclusive at both ends.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from ridelens.llm.arrays import RaggedArray, concat_ranges, splitmix64, run_starts
from ridelens.llm.compact_windows import (
    Stretches,
    any_in_intervals,
    find_overlaps_by_group,
    find_overlaps,
    covered_positions,
)
from ridelens.llm.excerpt_matching import match_sources
from ridelens.llm.workers import map_batches, text_chunks, chunk_by_group
from ridelens.operators.joins import join_dimension
from ridelens.runtime import ScratchSpace, default_settings, get_shuffle_partitions

SHINGLE_BYTES = 4

_TILE_KEYS = ("minhash", "row", "column")

# A frequent shingle sends one row per chunk to the same task, so large chunks limit the skew.
_POSTINGS_CHUNK_BYTES = 8 << 20

# Without this, Spark reshuffles a table bucketed by id to join it on id and version.
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def find_variant_ranges(
    window_shingles: DataFrame,
    occurrences: DataFrame,
    matched: DataFrame,
    width: int,
    similarity: float,
    tile_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ranges, beyond those in ``matched``, where a window matches an earlier one with the same MinHash.

    Each side of a tile has at most about ``tile_size`` windows, regardless of how many share the MinHash.
    """
    with_seen = window_shingles.join(matched, ["id", "version"], "left").join(
        _find_seen_shingles(window_shingles, width), "id"
    )
    with default_settings(window_shingles.sparkSession, _BUCKETED_JOIN_CONF):
        queries = scratch.write(
            _extract_unmatched_windows(with_seen, width, similarity)
        )
    query_minhashes = scratch.write(
        queries.groupBy("minhash").agg(
            F.max("id").alias("latest"), _block_count(tile_size).alias("n_rows")
        )
    )
    sources = scratch.write(
        _distinct_sources(occurrences, query_minhashes, window_shingles, width)
    )
    grid_sizes = sources.groupBy("minhash", "n_rows").agg(
        _block_count(tile_size).alias("n_columns")
    )
    grids = scratch.write(grid_sizes.filter(greatest("n_rows", "n_columns") > 1))
    return _match_in_tiles(queries, sources.drop("n_rows"), grids, width, similarity)


def find_unresolved_minhashes(
    repeated: DataFrame, matched: DataFrame, width: int
) -> DataFrame:
    """Return the MinHashes of repeated ``windows`` not fully matched, each with the ``latest`` such document id."""

    def filter_unresolved(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, minhash, first, last = _flatten_struct_lists(batch["windows"])
        range_rows, start, end = _flatten_struct_lists(batch["ranges"])
        starts, ends = find_overlaps(
            (range_rows << 32) + start, (range_rows << 32) + end
        )
        matched_end = np.append(-1, ends)[
            starts.searchsorted((rows << 32) + first, "right")
        ]
        is_unresolved = matched_end < (rows << 32) + last + width - 1
        yield pa.record_batch(
            {
                "minhash": minhash[is_unresolved],
                "id": batch["id"].take(rows[is_unresolved]),
            }
        )

    windows = map_batches(
        repeated.join(matched, "id", "left"), filter_unresolved, "minhash long, id long"
    )
    return windows.groupBy("minhash").agg(F.max("id").alias("latest"))


def collect_window_shingles(
    shingles: DataFrame, occurrences: DataFrame, width: int
) -> DataFrame:
    """Collect each document's ``windows`` and ``shingles``, zeroing unused shingles outside the windows to save space."""

    def mask_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batch["shingles"]):
            hashes = RaggedArray.of_binary(batch["shingles"][rows], np.uint32)
            positions = _window_positions(batch["windows"][rows], hashes, width)
            masked = np.zeros(len(hashes.values), np.uint32)
            masked[positions] = hashes.values[positions]
            encoded = RaggedArray(masked, hashes.offsets).to_binary()
            yield batch[rows].drop_columns("shingles").append_column(
                "shingles", encoded
            )

    windows = occurrences.groupBy("id").agg(
        collect_set(struct("minhash", "first", "last")).alias("windows")
    )
    schema = "id long, version long, windows array<struct<minhash: long, first: long, last: long>>, shingles binary"
    return map_batches(shingles.join(windows, "id"), mask_shingles, schema)


def _find_seen_shingles(window_shingles: DataFrame, width: int) -> DataFrame:
    """For each document, collect as ``known`` the window shingles that also occur in an earlier document's windows.

    Only a shingle's first occurrence in a chunk needs comparing across chunks. Later occurrences are duplicates by
    definition, so each document emits them as one ``already`` array, in a row partitioned by a hash of its id.
    """
    names = ["key", "id", "already"]

    def build_postings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batch["shingles"], _POSTINGS_CHUNK_BYTES):
            shingles = RaggedArray.of_binary(batch["shingles"][rows], np.int32)
            positions = _window_positions(batch["windows"][rows], shingles, width)
            ids, ranks = np.unique(batch["id"][rows].to_numpy(), return_inverse=True)
            pairs = np.sort(
                shingles.values[positions].astype(np.int64) << 32
                | ranks[shingles.owners()[positions]]
            )
            pairs = pairs[run_starts(pairs)]
            is_first = run_starts(pairs >> 32)
            first_pairs = pairs[is_first]
            later_pairs = pairs[~is_first]
            nulls = pa.nulls(len(first_pairs), pa.list_(pa.int32()))
            yield pa.record_batch(
                [
                    (first_pairs >> 32).astype(np.int32),
                    ids[first_pairs & 0xFFFFFFFF],
                    nulls,
                ],
                names,
            )

            later_pairs = np.sort(later_pairs << 32 | later_pairs >> 32 & 0xFFFFFFFF)
            starts = np.flatnonzero(run_starts(later_pairs >> 32))
            already_seen = pa.ListArray.from_arrays(
                np.append(starts, len(later_pairs)).astype(np.int32),
                later_pairs.astype(np.int32),
            )
            later_ids = ids[later_pairs[starts] >> 32]
            yield pa.record_batch(
                [splitmix64(later_ids).astype(np.int32), later_ids, already_seen], names
            )

    postings = map_batches(
        window_shingles, build_postings, "key int, id long, already array<int>"
    )
    is_first = col("already").isNull()
    with_earliest = postings.withColumn(
        "earliest", F.min(when(is_first, col("id"))).over(Window.partitionBy("key"))
    )
    seen_by_id = with_earliest.filter(
        ~is_first | (col("id") > col("earliest"))
    ).groupBy("id")
    parts = collect_list(when(is_first, col("key"))), flatten(collect_list("already"))
    return seen_by_id.agg(concat(*parts).alias("known"))


def _extract_unmatched_windows(
    with_seen: DataFrame, width: int, similarity: float
) -> DataFrame:
    """Extract the ``excerpt`` covering each window's candidate spans, with a ``wanted`` mask of positions to match."""

    def extract_excerpts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batch["shingles"]):
            chunk = batch[rows]
            texts = RaggedArray.of_binary(chunk["shingles"], np.uint32)
            starts, needs_match = _find_unmatched_spans(
                texts, chunk["known"], chunk["ranges"], width, similarity
            )
            parent_rows, minhashes, firsts, lasts = _flatten_struct_lists(
                chunk["windows"]
            )
            lows = starts.searchsorted(texts.offsets[parent_rows] + firsts)
            highs = starts.searchsorted(
                texts.offsets[parent_rows]
                + np.minimum(lasts + 1, texts.lengths[parent_rows])
            )
            has_candidates = lows < highs
            firsts, ends = (
                starts[lows[has_candidates]],
                starts[highs[has_candidates] - 1] + width,
            )
            positions, (parent_rows, start) = concat_ranges(
                firsts, ends - firsts
            ), texts.locate(firsts)
            parts = (
                RaggedArray.of_lengths(values[positions], ends - firsts)
                for values in (texts.values, needs_match)
            )
            keys = chunk.select(["id", "version"]).take(parent_rows).columns
            columns = [
                *keys,
                minhashes[has_candidates],
                start,
                *map(RaggedArray.to_binary, parts),
            ]
            yield pa.record_batch(
                columns, ["id", "version", "minhash", "start", "excerpt", "wanted"]
            )

    return map_batches(
        with_seen,
        extract_excerpts,
        "id long, version long, minhash long, start long, excerpt binary, wanted binary",
    )


def _find_unmatched_spans(
    texts: RaggedArray, seen: pa.Array, ranges: pa.Array, width: int, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of spans whose match could add to a passage, and a mask of the positions they could add."""
    parent_rows = texts.owners()
    spans = Stretches(texts.values, width, texts.lengths)
    seen_hashes = RaggedArray.of_lengths(
        seen.flatten().to_numpy().view(np.uint32), seen.value_lengths().to_numpy()
    )
    seen_keys = np.sort(seen_hashes.owners() << 32 | seen_hashes.values)
    keys = parent_rows << 32 | texts.values
    is_seen = seen_keys.take(seen_keys.searchsorted(keys), mode="clip") == keys
    starts = spans.could_reach(is_seen, similarity)
    needs_match = np.zeros(len(is_seen), bool)

    rows, *bounds = _flatten_struct_lists(ranges)
    max_extents = spans.widest(starts, is_seen)
    matched = texts.offsets[rows] + bounds
    firsts, lasts = np.concatenate([max_extents, matched], axis=1)
    _, firsts, lasts = find_overlaps_by_group(parent_rows[firsts], firsts, lasts, 1)
    is_long_enough = lasts - firsts + 1 >= width
    needs_match[covered_positions(firsts[is_long_enough], lasts[is_long_enough])] = True
    needs_match[covered_positions(*matched)] = False
    return starts[any_in_intervals(needs_match, *max_extents)], needs_match


def _distinct_sources(
    occurrences: DataFrame,
    query_minhashes: DataFrame,
    window_shingles: DataFrame,
    width: int,
) -> DataFrame:
    """Return the distinct source excerpts for each queried MinHash, with the earliest ``id`` that contains each."""
    earlier = join_dimension(
        occurrences, query_minhashes, "minhash", spread_by=["id"]
    ).filter(col("id") < col("latest"))
    windows = earlier.groupBy("id").agg(
        collect_set(struct("minhash", "n_rows", "first", "last")).alias("windows")
    )
    start = col("first") * SHINGLE_BYTES + 1
    length = (col("last") - col("first") + width) * SHINGLE_BYTES
    excerpt = substring("shingles", start.cast("int"), length.cast("int")).alias(
        "excerpt"
    )
    exploded = (
        window_shingles.select("id", "shingles")
        .join(windows, "id")
        .select("id", "shingles", inline("windows"))
    )
    return exploded.groupBy("minhash", "n_rows", excerpt).agg(F.min("id").alias("id"))


def _match_in_tiles(
    queries: DataFrame,
    sources: DataFrame,
    grids: DataFrame,
    width: int,
    similarity: float,
) -> DataFrame:
    """Match all pairs for each MinHash by hashing query windows to the rows of a grid and sources to its columns.

    ``grids`` lists only the few MinHashes that need more than one tile.
    """

    def assign_tiles(
        windows: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        assigned = join_dimension(
            windows, grids, "minhash", "left", spread_by=["id"]
        ).fillna(1, ["n_rows", "n_columns"])
        assigned = assigned.withColumn(
            hash_axis, pmod(xxhash64("id", "excerpt"), col(f"n_{hash_axis}s"))
        )
        return assigned.withColumn(
            replicate_axis, explode(sequence(lit(0), col(f"n_{replicate_axis}s") - 1))
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _match_tiles(tiles, width, similarity)
            for tiles in chunk_by_group(batches, _TILE_KEYS, "excerpt")
        )

    combined = assign_tiles(queries, "row", "column").unionByName(
        assign_tiles(sources, "column", "row"), allowMissingColumns=True
    )
    tiled = combined.drop("n_rows", "n_columns").repartition(
        get_shuffle_partitions(combined.sparkSession), *_TILE_KEYS
    )
    return tiled.sortWithinPartitions(*_TILE_KEYS, "id").mapInArrow(
        match_partition, "id long, version long, start long, end long"
    )


def _match_tiles(
    tiles: pa.RecordBatch, width: int, similarity: float
) -> pa.RecordBatch:
    """Match each query window against the earlier sources in its tile. Rows must be sorted by id within each tile."""
    is_source = tiles["wanted"].is_null().to_numpy(zero_copy_only=False)
    n_prior_sources = np.cumsum(is_source) - is_source
    is_tile_start = run_starts(*(tiles[key].to_numpy() for key in _TILE_KEYS))
    bounds = np.maximum.accumulate(
        n_prior_sources
        * np.stack([is_tile_start, is_tile_start | run_starts(tiles["id"].to_numpy())]),
        axis=1,
    )
    queries = tiles.filter(~is_source)
    sources = tiles.filter(is_source)
    query_excerpts, source_excerpts = (
        RaggedArray.of_binary(side["excerpt"], np.uint32) for side in (queries, sources)
    )
    needs_match = RaggedArray.of_binary(queries["wanted"], np.bool_).values
    rows, firsts, lasts = query_excerpts.runs(
        match_sources(
            query_excerpts,
            needs_match,
            source_excerpts,
            bounds[:, ~is_source],
            width,
            similarity,
        )
    )
    keys = queries.select(["id", "version"]).take(rows).columns
    start = queries["start"].to_numpy()[rows]
    return pa.record_batch(
        [*keys, start + firsts, start + lasts], ["id", "version", "start", "end"]
    )


def _block_count(block_size: int) -> Column:
    return ceil(count("*") / block_size)


def _flatten_struct_lists(lists: pa.Array) -> np.ndarray:
    """Flatten lists of integer structs to a 2D array with one column per struct: its row index, then its fields."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return np.stack([rows, *(field.to_numpy() for field in lists.flatten().flatten())])


def _split_by_row(lists: pa.Array) -> list[np.ndarray]:
    flattened = _flatten_struct_lists(lists)
    return np.split(
        flattened[1:], flattened[0].searchsorted(np.arange(1, len(lists))), axis=1
    )


def _window_positions(
    windows: pa.Array, shingles: RaggedArray, width: int
) -> np.ndarray:
    """Return the positions in ``shingles.values`` that the windows cover.

    Windows are clipped because those from another text with the same id may extend past the end.
    """
    rows, _, first, last = _flatten_struct_lists(windows)
    end = np.minimum(last + width, shingles.lengths[rows]) - 1
    return covered_positions(
        *(shingles.offsets[rows] + np.stack([first, end]))[:, first <= end]
    )
