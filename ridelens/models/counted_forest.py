"""Train a random forest on pre-aggregated cells, so that cost scales with the number of cells instead of examples.

As in MLlib, bootstrap sampling gives each example a Poisson weight. A sum of Poisson variables is also Poisson, so a
cell of n examples needs only one draw per tree, with n times the mean. Trees are grown level by level: tasks build
label histograms for their blocks of cells, and Spark aggregates them and selects the best split for each node.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    least,
    lit,
    log2,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from ridelens.models.binning import bin_columns
from ridelens.models.layout import FeatureLayout
from ridelens.models.trees import Node
from ridelens.runtime import cached

# Approximate limits on bootstrap draws per block and blocks per task.
_DRAWS_PER_BLOCK = 2_500_000
_BLOCKS_PER_TASK = 8

# Maximum number of feature slots evaluated in one pass, summed over all its nodes.
_MAX_SLOTS_PER_PASS = 500_000

_COUNTS = ("node", "slot", "bin", "low", "high")


def grow_trees(
    cells: DataFrame, layout: FeatureLayout, estimator: RandomForestClassifier
) -> list[Node]:
    """Train trees using the estimator's parameters. Each cell has bin indices, categories, ``label`` and count ``n``.

    A node's sampled feature slots depend only on the seed and its position, so deeper trees extend shallower ones.
    """
    roots = [Node() for _ in range(estimator.getNumTrees())]
    n_slots = len(layout.slots)
    n_sampled = _slots_per_node(estimator, n_slots)
    seed = estimator.getSeed() % 2**64
    level = [(tree, 1, root) for tree, root in enumerate(roots)]
    columns = [*bin_columns(layout.numeric), *layout.categories, "label"]
    with (
        cached(cells.groupBy(*columns).agg(F.sum("n").alias("n"))) as aggregated,
        cached(_drawn_blocks(aggregated, layout, estimator)) as blocks,
    ):
        for depth in range(max(estimator.getMaxDepth(), 1)):
            for node_batch in batched(level, max(_MAX_SLOTS_PER_PASS // n_sampled, 1)):
                node_slots = {
                    node: np.random.default_rng([seed, tree + 1, position]).choice(
                        n_slots, n_sampled, replace=False
                    )
                    for tree, position, node in node_batch
                }
                for split in _find_best_splits(
                    _label_counts(blocks, layout, roots, node_slots), estimator
                ).collect():
                    _apply_split(
                        node_batch[split.node][2],
                        split,
                        may_split=depth < estimator.getMaxDepth(),
                    )
            level = [
                (tree, 2 * position + side, child)
                for tree, position, node in level
                for side, child in enumerate(node.children)
                if all(child.counts)
            ]
    return roots


def _slots_per_node(estimator: RandomForestClassifier, n_slots: int) -> int:
    strategy = estimator.getFeatureSubsetStrategy().lower()
    sizes = {
        "all": n_slots,
        "sqrt": math.sqrt(n_slots),
        "log2": math.log2(n_slots),
        "onethird": n_slots / 3,
    }
    sizes["auto"] = sizes["all" if estimator.getNumTrees() == 1 else "sqrt"]
    subset_size = (
        sizes[strategy]
        if strategy in sizes
        else float(strategy) * (1 if strategy.isdigit() else n_slots)
    )
    return min(max(math.ceil(subset_size), 1), n_slots)


def _drawn_blocks(
    cells: DataFrame, layout: FeatureLayout, estimator: RandomForestClassifier
) -> DataFrame:
    """Return one row per block of cells, with feature and label ``codes`` and each tree's bootstrap ``draws``."""
    n_trees = estimator.getNumTrees()
    seed = estimator.getSeed() % 2**64
    rate = estimator.getSubsamplingRate()
    with_replacement = estimator.getBootstrap()
    columns = cells.columns[:-1]
    categories = dict(layout.categories)

    def sample_block(block: pa.Table) -> pa.Table:
        # Draws are assigned by row position. Sorting keeps them deterministic across retries and repartitioning.
        block = block.sort_by([(name, "ascending") for name in columns])
        codes = {name: block[name] for name in columns}
        for name, values in categories.items():
            codes[name] = pc.index_in(block[name], pa.array(values, block[name].type))
        rng = np.random.default_rng([seed, 0, block["block"][0].as_py()])
        n = block["n"].to_numpy()
        shape = n_trees, len(n)
        draws = (
            rng.poisson(rate * n, shape)
            if with_replacement
            else rng.binomial(n, rate, shape)
        )
        packed = np.array(
            [column.to_numpy() for column in codes.values()], np.int32
        ).tobytes()
        return pa.table(
            {
                "codes": [packed],
                "draws": [draws.astype(np.min_scalar_type(draws.max())).tobytes()],
            }
        )

    n_blocks = math.ceil(cells.count() * max(n_trees, 100) / _DRAWS_PER_BLOCK)
    n_tasks = max(
        min(n_blocks, cells.sparkSession.sparkContext.defaultParallelism),
        n_blocks / _BLOCKS_PER_TASK,
    )
    bucketed = cells.withColumn("block", pmod(xxhash64(*columns), n_blocks))
    partitioned = bucketed.repartitionByRange(math.ceil(n_tasks), "block")
    return partitioned.groupBy("block").applyInArrow(
        sample_block, "codes binary, draws binary"
    )


def _label_counts(
    blocks: DataFrame,
    layout: FeatureLayout,
    roots: Sequence[Node],
    node_slots: dict[Node, np.ndarray],
) -> DataFrame:
    """Compute each task's weighted ``low`` and ``high`` label counts by ``node`` id, sampled ``slot`` and ``bin``."""
    # Map each slot to its feature index and one-hot category code. The code is -1 for numeric features.
    slots = [(feature, -1) for feature in range(len(layout.numeric))]
    for feature, values in enumerate(layout.categories.values(), len(layout.numeric)):
        slots += [(feature, code) for code in range(len(values) - 1)]
    n_features = len(layout.numeric) + len(layout.categories)
    node_ids = {node: i for i, node in enumerate(node_slots)}
    routes = [
        _build_routing_tables(root, slots, node_slots, node_ids) for root in roots
    ]
    n_leaves = max(n_leaves for _, n_leaves, _ in routes)

    def count_tree(
        codes: np.ndarray,
        offsets: np.ndarray,
        draws: np.ndarray,
        steps: list,
        specs: list,
    ) -> Iterator:
        pos = np.zeros(len(draws), np.int64)
        cells = np.arange(len(draws))
        for feature, lower, span, left in steps:
            delta = codes.take(
                (feature * len(cells)).take(pos, mode="wrap") + cells, mode="wrap"
            )
            delta -= lower.astype(np.uint32).take(pos, mode="wrap")
            pos = left.take(pos, mode="wrap") + (
                delta <= span.astype(np.uint32).take(pos, mode="wrap")
            )
        weights = draws.astype(np.float64)
        for leaf, node, slot, feature, code in specs:
            hist = np.bincount(
                offsets[feature[0]] + pos, weights, 2 * n_leaves * (code.max() + 1)
            )
            counts = (
                np.append(hist, np.zeros(-len(hist) % (2 * n_leaves)))
                .reshape(-1, 2, n_leaves)
                .transpose(1, 2, 0)
            )
            if code[0] < 0:
                counts = counts[:, leaf]
            else:
                counts = np.stack(
                    [
                        counts.sum(axis=2)[:, leaf] - counts[:, leaf, code],
                        counts[:, leaf, code],
                    ],
                    axis=2,
                )
            rows, bins = np.nonzero(counts.any(axis=0))
            yield np.stack(
                [node[rows], slot[rows], bins, *counts[:, rows, bins].astype(np.int64)]
            )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = []
        for block in (block for batch in batches for block in batch.to_pylist()):
            codes = np.frombuffer(block["codes"], np.uint32).reshape(n_features + 1, -1)
            draws = np.frombuffer(block["draws"], np.uint8).reshape(len(routes), -1)
            # Each cell's offset into each feature's flattened histogram, which is indexed by (code, label, leaf).
            offsets = (2 * codes[:-1] + codes[-1]).astype(np.int64) * n_leaves
            decoded.append(
                (codes, offsets, draws.view(f"u{draws.shape[1] // codes.shape[1]}"))
            )
        for tree, (steps, _, specs) in enumerate(routes):
            if parts := [
                part
                for *cells, draws in decoded
                for part in count_tree(*cells, draws[tree], steps, specs)
            ]:
                yield pa.record_batch(list(np.concatenate(parts, axis=1)), _COUNTS)

    return blocks.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in _COUNTS)
    )


def _build_routing_tables(
    root: Node,
    slots: list[tuple[int, int]],
    node_slots: dict[Node, np.ndarray],
    node_ids: dict[Node, int],
) -> tuple[list[np.ndarray], int, list[np.ndarray]]:
    """Return the steps that route cells to a tree's leaves, the leaf count, and a histogram spec per feature.

    Each step has one column per node in a level. A cell moves to the node at ``left``, or to ``left + 1`` if its
    ``feature`` code is in ``[lower, lower + span]``. Each spec column holds (leaf, node, slot, feature, code).
    """
    steps, level, sentinel = [], [root], 1 << 30
    while any(node.children for node in level):
        step, next_level = [], []
        for node in level:
            feature, code = slots[node.slot]
            lower, span = (
                (code, 0) if code >= 0 else (math.floor(node.threshold) + 1, sentinel)
            )
            step.append(
                (feature, lower if node.children else sentinel, span, len(next_level))
            )
            next_level += node.children or [node]
        steps.append(np.array(step, np.int64).T.copy())
        level = next_level
    specs = [
        (i, node_ids[node], s, *slots[s])
        for i, node in enumerate(level)
        for s in node_slots.get(node, ())
    ]
    columns = np.array(specs, np.int32).reshape(-1, 5).T
    return (
        steps,
        len(level),
        [columns[:, columns[3] == feature] for feature in np.unique(columns[3])],
    )


def _find_best_splits(
    counts: DataFrame, estimator: RandomForestClassifier
) -> DataFrame:
    """Return each node's highest-gain split, breaking ties by slot and bin. ``gain`` is null if no split is valid."""
    window = Window.partitionBy("node", "slot")
    totals = counts.groupBy("node", "slot", "bin").agg(
        F.sum("low").alias("low"), F.sum("high").alias("high")
    )
    splits = totals.repartition("node").select(
        "node",
        "slot",
        "bin",
        *(
            F.sum(label)
            .over(window.orderBy("bin"))
            .cast("double")
            .alias(f"left_{label}")
            for label in ("low", "high")
        ),
        *(
            F.sum(label).over(window).cast("double").alias(f"all_{label}")
            for label in ("low", "high")
        ),
    )
    parent, left = (
        [col(f"{prefix}_low"), col(f"{prefix}_high")] for prefix in ("all", "left")
    )
    right = [total - left_count for total, left_count in zip(parent, left)]

    def impurity(label_counts: list[Column]) -> Column:
        probs = [try_divide(count, sum(label_counts)) for count in label_counts]
        if estimator.getImpurity().lower() == "gini":
            return 1 - probs[0] * probs[0] - probs[1] * probs[1]
        return -sum(coalesce(prob * log2(prob), lit(0.0)) for prob in probs)

    gain = (
        impurity(parent)
        - sum(left) / sum(parent) * impurity(left)
        - sum(right) / sum(parent) * impurity(right)
    )
    is_valid = (least(sum(left), sum(right)) >= estimator.getMinInstancesPerNode()) & (
        col("gain") > 0
    )
    valid_gain = when(
        is_valid & (col("gain") >= estimator.getMinInfoGain()), col("gain")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("gain"), "slot", "bin")
    )
    return (
        splits.withColumn("gain", gain)
        .withColumn("gain", valid_gain)
        .withColumn("rank", rank)
        .filter("rank = 1")
    )


def _apply_split(node: Node, split: Row, may_split: bool) -> None:
    node.counts = split.all_low, split.all_high
    if may_split and split.gain is not None:
        right_counts = split.all_low - split.left_low, split.all_high - split.left_high
        node.slot, node.threshold, node.gain = split.slot, split.bin + 0.5, split.gain
        node.children = Node((split.left_low, split.left_high)), Node(right_counts)
