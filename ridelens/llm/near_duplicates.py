"""Near-duplicate detection using an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Documents with identical shingle sets are deduplicated first. Each tree then sorts the signatures starting from a
different offset. Similar documents share a long prefix in some trees and therefore sort next to each other.
A *region* is an LSH bucket: a contiguous range of one tree whose entries share at least the first few hashes.

1. Each document is compared with the few neighbours that share its longest common prefix across all trees. The
   candidate depth therefore adapts to the data: deep in dense regions and shallow in sparse ones. This connects a
   cluster of any size with a linear number of comparisons.
2. Regions that still contain multiple connected components are searched exhaustively, in tiles of bounded size. The
   search skips pairs within the largest component, as well as documents with too much unique text to reach the
   similarity threshold, such as pages that only share a template.

Every edge is verified on the full shingle sets. A false negative occurs only if two documents share no region: with
the default forest, about 2 per million pairs at similarity 0.75, and far fewer at higher similarities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from ridelens.functions.numeric import has_multiple_values
from ridelens.llm.arrays import (
    RaggedArray,
    splitmix64,
    odd_multipliers,
    run_starts,
    shingle_hashes,
)
from ridelens.llm.components import connected_components, local_components
from ridelens.llm.expressions import unwrap_rows, wrap_rows
from ridelens.llm.workers import map_batches, text_chunks
from ridelens.operators.joins import join_dimension
from ridelens.runtime import ScratchSpace, materialize

_MINHASH_BYTES = 2
_CHUNK_BYTES = 1 << 19
_TILE_COLUMNS = 4096

_ROW_KEY = ["id_hash", "text_hash"]

# Role bit flags. An undiscovered edge needs each flag on at least one endpoint. _STRAY: the node is outside the
# region's largest component. _LEADER: the node shares enough shingles to match a set of its own size.
_STRAY, _LEADER = 1, 2
_BOTH_ROLES = _STRAY | _LEADER


@dataclass(frozen=True)
class LshForest:
    """Similarity criteria and LSH forest parameters for near-duplicate detection."""

    shingle_words: int = 5
    similarity: float = 0.75
    n_trees: int = 48
    # Number of prefix hashes that define a region, and number of additional hashes used as the sort key within it.
    region_depth: int = 5
    sorted_depth: int = 8
    # These three only control how work is distributed between the two steps and across tasks.
    n_neighbours: int = 4
    block_documents: int = 500
    block_shingles: int = 500_000
    seed: int = 0

    def links(self, n_shared, n_left, n_right):
        """Check whether the given intersection and set sizes meet the Jaccard threshold. Accepts arrays or columns."""
        threshold = Fraction(str(self.similarity))
        return (
            n_shared * (threshold.numerator + threshold.denominator)
            >= (n_left + n_right) * threshold.numerator
        )


def near_duplicate_groups(
    docs: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Cluster documents into connected components, linking pairs whose shingle sets meet the Jaccard threshold.

    ASCII letters are lower-cased before comparison, and a text shorter than a shingle counts as one shingle. Returns
    one row per input row, with only ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether ``doc_id`` equals ``component_id``).

    Texts that are null or contain no words never match. Each row is matched on its own text, even if its id is
    duplicated or null. If all ids in a component are null, its ``component_id`` is null and all its rows are kept.
    """
    return _assign_duplicate_groups(docs, forest).drop(*_ROW_KEY)


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups`` with all input columns, deduplicated by id and text."""
    duplicate_keys = (
        _assign_duplicate_groups(docs, forest)
        .filter(~col("kept"))
        .select(*_ROW_KEY)
        .distinct()
    )
    return unwrap_rows(
        wrap_rows(docs, **_row_key())
        .dropDuplicates(_ROW_KEY)
        .join(duplicate_keys, _ROW_KEY, "left_anti")
    )


def _row_key() -> dict[str, Column]:
    """Return non-null key columns that are equal for rows with the same id and text."""
    return dict(zip(_ROW_KEY, (xxhash64(col("doc_id").cast("long")), xxhash64("text"))))


def _assign_duplicate_groups(docs: DataFrame, forest: LshForest) -> DataFrame:
    """Compute the result of ``near_duplicate_groups``, including the row key columns."""
    texts = docs.select(col("doc_id").cast("long"), "text").withColumns(_row_key())
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.write(_compute_sketches(texts, forest))
        nodes_with_signatures = scratch.write(_build_nodes(sketches))
        leaves = scratch.write(_build_leaves(nodes_with_signatures, forest))
        nodes = scratch.write(nodes_with_signatures.drop("signature"))
        scratch.release(nodes_with_signatures)
        candidate_nodes = scratch.write(
            nodes.select("id", *_ROW_KEY).join(leaves.select("id").distinct(), "id")
        )
        shingle_sets = scratch.write(_shingle_sets(texts, candidate_nodes, forest))

        components = connected_components(
            _verify_neighbour_edges(leaves, shingle_sets, forest), scratch
        )
        unresolved = scratch.write(
            _find_unresolved_members(leaves, components, scratch)
        )
        if not unresolved.isEmpty():
            new_edges = _find_remaining_edges(
                _with_roles(unresolved, shingle_sets, forest, scratch),
                shingle_sets,
                forest,
                scratch,
            )
            components = connected_components(
                components.toDF("a", "b").union(new_edges), scratch
            )

        members = scratch.write(
            _with_component(nodes.select("id", "digest", "doc_id"), components)
        )
        min_doc_ids = members.groupBy("component").agg(F.min("doc_id").alias("first"))
        canonical_ids = join_dimension(
            members, min_doc_ids, "component", spread_by=["id"]
        ).select("digest", "first")
        component_id = coalesce("first", "doc_id")
        result_cols = component_id.alias("component_id"), component_id.eqNullSafe(
            col("doc_id")
        ).alias("kept")
        clustered = join_dimension(
            sketches.drop("signature"), canonical_ids, "digest", "left"
        )
        return materialize(
            clustered.select("doc_id", "n_shingles", *result_cols, *_ROW_KEY),
            "near-duplicates",
        )


def _distinct_shingles(texts: pa.Array, forest: LshForest) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    shingles = shingle_hashes(texts, forest.shingle_words)
    for row in range(len(texts)):
        shingles.row(row).sort()
    is_new = run_starts(shingles.values)
    is_new[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return RaggedArray.of_lengths(
        shingles.values[is_new], shingles.reduce(np.add, is_new.astype(np.int64))
    )


def _compute_sketches(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash signature of each document's shingle set."""
    multipliers = odd_multipliers(
        forest.n_trees * forest.region_depth, forest.seed
    ).astype(np.uint32)

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batch["text"], _CHUNK_BYTES):
            shingle_sets = _distinct_shingles(batch["text"][rows], forest)
            hashes, is_nonempty = (
                shingle_sets.values.astype(np.uint32),
                shingle_sets.lengths > 0,
            )
            minhashes = np.zeros((len(is_nonempty), len(multipliers)), np.uint32)
            starts = shingle_sets.offsets[:-1][is_nonempty]
            minhashes[is_nonempty] = np.transpose(
                [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers]
            )
            yield pa.record_batch(
                {
                    **{name: batch[name][rows] for name in ("doc_id", *_ROW_KEY)},
                    "n_shingles": shingle_sets.lengths,
                    "digest": [
                        xxhash.xxh3_128_hexdigest(shingle_sets.row(row))
                        for row in range(len(is_nonempty))
                    ],
                    "signature": [
                        signature.tobytes()
                        for signature in splitmix64(minhashes).astype(np.uint16)
                    ],
                }
            )

    schema = "doc_id long, id_hash long, text_hash long, n_shingles long, digest string, signature binary"
    return map_batches(texts, sketch_batch, schema)


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, with its smallest ``doc_id`` and a representative row key.

    The generated ``id`` is only stable once the result has been written.
    """
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest", "signature")
    deduplicated = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.min(struct(*_ROW_KEY)).alias("holder")
    )
    return deduplicated.select(
        monotonically_increasing_id().alias("id"),
        "digest",
        "signature",
        "doc_id",
        "holder.*",
    )


def _build_leaves(nodes: DataFrame, forest: LshForest) -> DataFrame:
    """Sort the entries of each tree and drop those in a singleton ``region``.

    Each entry records its preceding ``neighbour`` and their common prefix length (``depth``). Range partitioning splits
    dense regions across tasks, so the first and last entries of a batch are always kept to avoid losing region members.
    """
    prefix_bytes = forest.region_depth * _MINHASH_BYTES
    path_bytes = forest.sorted_depth * _MINHASH_BYTES
    trees = explode(sequence(lit(0), lit(forest.n_trees - 1))).alias("tree")
    n_repeats = 1 + -(-forest.sorted_depth // (forest.n_trees * forest.region_depth))
    cyclic_signatures = nodes.select(
        "id", concat(*["signature"] * n_repeats).alias("ring")
    ).select("id", "ring", trees)
    start = col("tree") * prefix_bytes + 1
    entries = cyclic_signatures.select(
        xxhash64("tree", substring("ring", start, prefix_bytes)).alias("region"),
        substring("ring", start + prefix_bytes, path_bytes).alias("path"),
        "id",
    )

    def find_neighbours(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch["id"].to_numpy()
        paths = RaggedArray.of_binary(batch["path"], np.uint16).values.reshape(
            len(ids), forest.sorted_depth
        )
        is_region_start = run_starts(batch["region"].to_numpy())
        is_singleton = is_region_start & np.roll(is_region_start, -1)
        is_singleton[[0, -1]] = False
        indices = np.flatnonzero(~is_singleton)
        yield pa.record_batch(
            {
                "region": batch["region"].take(indices),
                "id": ids[indices],
                "neighbour": pa.array(ids[indices - 1], mask=is_region_start[indices]),
                "depth": forest.region_depth
                + np.cumprod(paths[indices] == paths[indices - 1], axis=1).sum(axis=1),
            }
        )

    sorted_entries = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    return map_batches(
        sorted_entries,
        find_neighbours,
        "region long, id long, neighbour long, depth long",
    )


def _shingle_sets(texts: DataFrame, nodes: DataFrame, forest: LshForest) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batch["text"]):
            shingle_sets = _distinct_shingles(batch["text"][rows], forest)
            shingles = pa.ListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.values.view(np.int64)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"][rows],
                    "n_shingles": shingle_sets.lengths,
                    "shingles": shingles,
                }
            )

    # Deduplicate before the join so that a heavily duplicated row does not become a hot key.
    node_texts = texts.drop("doc_id").dropDuplicates(_ROW_KEY).join(nodes, _ROW_KEY)
    return map_batches(
        node_texts.select("id", "text"),
        shingle_batch,
        "id long, n_shingles long, shingles array<long>",
    )


def _verify_neighbour_edges(
    leaves: DataFrame, shingle_sets: DataFrame, forest: LshForest
) -> DataFrame:
    """Pair each document with its longest-prefix neighbours and keep the pairs that meet the Jaccard threshold."""
    by_pair = leaves.dropna(subset="neighbour").groupBy("id", "neighbour")
    depths = by_pair.agg(F.max("depth").alias("longest"), F.sum("depth").alias("total"))
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("longest"), desc("total"), "neighbour")
    )
    nearest = depths.withColumn("rank", rank).filter(col("rank") <= forest.n_neighbours)
    pairs = nearest.select(
        least("id", "neighbour").alias("a"), greatest("id", "neighbour").alias("b")
    ).distinct()
    # A document is the neighbour of at most one other in each tree, so neither join has a hot key.
    joined = pairs.join(shingle_sets.toDF("a", "n_a", "set_a"), "a").join(
        shingle_sets.toDF("b", "n_b", "set_b"), "b"
    )
    n_shared = F.size(array_intersect("set_a", "set_b")).cast("long")
    return joined.filter(forest.links(n_shared, col("n_a"), col("n_b"))).select(
        "a", "b"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _find_unresolved_members(
    leaves: DataFrame, components: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of multi-component regions, with each region's lowest component id and largest component."""
    members = _with_component(leaves.select("region", "id"), components)
    region_stats = (
        members.groupBy("region", "component")
        .count()
        .groupBy("region")
        .agg(
            count("*").alias("n_components"),
            F.min("component").alias("home"),
            max_by("component", struct("count", "component")).alias("largest"),
        )
    )
    unresolved_regions = scratch.write(
        region_stats.filter(col("n_components") > 1).drop("n_components")
    )
    return join_dimension(
        members, unresolved_regions, "region", skewed_like=leaves, spread_by=["id"]
    )


def _with_roles(
    unresolved: DataFrame,
    shingle_sets: DataFrame,
    forest: LshForest,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a ``role`` bitmask to each member and prune members that cannot form a new edge.

    A document's overlap with any other unresolved component is bounded by its overlap with their union. This upper
    bound is computed in time linear in the text size.
    """
    member_sets = (
        unresolved.select("id", "component").distinct().join(shingle_sets, "id")
    )
    occurrences = scratch.write(
        member_sets.select(
            "id", "component", "n_shingles", explode("shingles").alias("shingle")
        )
    )
    shared = (
        occurrences.groupBy("shingle")
        .agg(has_multiple_values("component").alias("is_shared"))
        .filter("is_shared")
    )
    overlaps = (
        join_dimension(occurrences, shared, "shingle", spread_by=["id"])
        .groupBy("id", "n_shingles")
        .count()
    )
    max_overlap = col("count")
    size = col("n_shingles")
    candidates = overlaps.filter(forest.links(max_overlap, size, max_overlap)).select(
        "id", forest.links(max_overlap, size, size).alias("leads")
    )

    role = (col("component") != col("largest")).cast("int") * _STRAY + col(
        "leads"
    ).cast("int") * _LEADER
    return scratch.write(
        unresolved.join(candidates, "id").select(
            "region", "id", "home", role.alias("role")
        )
    )


def _find_remaining_edges(
    unresolved: DataFrame,
    shingle_sets: DataFrame,
    forest: LshForest,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare members with complementary roles within each region, without materialising the candidate pairs.

    Each document is assigned to one block, with others from the same part of the forest. A tile is a pair of blocks. A
    shingle set is shuffled once to each tile where it has a candidate match, however many trees produce that candidate.
    """
    blocking_keys = unresolved.groupBy("id").agg(
        xxhash64(F.min("home"), bit_or("role")).alias("kind")
    )
    node_sizes = scratch.write(blocking_keys.join(shingle_sets.drop("shingles"), "id"))
    n_blocks = ceil(
        greatest(
            count("*") / forest.block_documents,
            F.sum("n_shingles") / forest.block_shingles,
        )
    )
    with_block_counts = join_dimension(
        node_sizes,
        node_sizes.groupBy("kind").agg(n_blocks.alias("n_blocks")),
        "kind",
        spread_by=["id"],
    )
    blocks = with_block_counts.select(
        "id", xxhash64("kind", pmod(xxhash64("id"), "n_blocks")).alias("block")
    )
    role_groups = (
        unresolved.join(blocks, "id")
        .groupBy("region", "role", "block")
        .agg(collect_list("id").alias("ids"))
    )
    keyed_groups = scratch.write(
        role_groups.withColumn("side", xxhash64("region", "role"))
    )

    all_roles = sequence(lit(0), lit(_BOTH_ROLES))
    partner_role = explode(
        F.filter(all_roles, lambda role: role.bitwiseOR(col("role")) == _BOTH_ROLES)
    ).alias("met_by")
    partner_keys = keyed_groups.select("region", "block", partner_role).select(
        xxhash64("region", "met_by"), "block"
    )
    block_pairs = join_dimension(
        keyed_groups,
        partner_keys.toDF("side", "other").distinct(),
        "side",
        spread_by=["block"],
    )
    ids_by_pair = block_pairs.groupBy("block", "other").agg(
        array_distinct(flatten(collect_list("ids"))).alias("ids")
    )
    tile_key = xxhash64(least("block", "other"), greatest("block", "other")).alias(
        "tile"
    )
    tiles = (
        ids_by_pair.select(explode("ids").alias("id"), tile_key)
        .join(shingle_sets, "id")
        .groupBy("tile")
    )
    return tiles.applyInArrow(
        lambda members: _tile_links(members, forest), "a long, b long"
    )


def _tile_links(members: pa.Table, forest: LshForest) -> pa.Table:
    """Compute pairwise shingle overlaps by matrix multiplication and return at most one edge per member."""
    ids = members["id"].to_numpy()
    sizes = members["n_shingles"].to_numpy()
    shingles = members["shingles"].combine_chunks().flatten().to_numpy()
    order = np.argsort(shingles)
    is_run_start = run_starts(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(len(ids)), sizes)[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    n_shared = np.zeros((len(ids), len(ids)), np.int64)
    splits = np.flatnonzero(run_starts(columns // _TILE_COLUMNS))[1:]
    for chunk_rows, chunk_columns in zip(
        np.split(rows, splits), np.split(columns % _TILE_COLUMNS, splits)
    ):
        incidence_matrix = np.zeros(
            (len(ids), chunk_columns.max(initial=0) + 1), np.float32
        )
        incidence_matrix[chunk_rows, chunk_columns] = 1
        n_shared += (incidence_matrix @ incidence_matrix.T).astype(np.int64)

    left, right = np.nonzero(np.triu(forest.links(n_shared, sizes[:, None], sizes), 1))
    node_ids, component_ids = local_components(ids[left], ids[right])
    return pa.table({"a": node_ids, "b": component_ids}).filter(
        node_ids != component_ids
    )
