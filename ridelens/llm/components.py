"""Connected components of an edge list, computed by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from ridelens.llm.workers import ship_library
from ridelens.operators.joins import join_dimension
from ridelens.runtime import ScratchSpace

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every vertex ``id`` in the (``a``, ``b``) edge list with its ``component``, the smallest reachable id.

    Each round merges every vertex into whichever of itself and its neighbours has the smallest hash, which shrinks any
    graph by a constant factor (Łącki, Mirrokni and Włodarczyk, 2018). Once at most ``edges_per_task`` edges remain,
    a single task computes their components. The result is materialized in ``scratch``.
    """
    ship_library(edges.sparkSession)
    current, round_labels = scratch.write(edges), []
    while current.count() > edges_per_task:
        endpoints = current.select(
            explode(array("a", "b")).alias("id"), array("a", "b").alias("pair")
        )
        neighbours = endpoints.select("id", explode("pair").alias("other"))
        leader = min_by("other", xxhash64(lit(len(round_labels)), "other"))
        round_labels.append(
            scratch.write(neighbours.groupBy("id").agg(leader.alias("component")))
        )
        contracted = _relabel(
            _relabel(current, "a", round_labels[-1]), "b", round_labels[-1], current
        )
        cross_edges = contracted.filter(col("a") != col("b")).select(
            least("a", "b"), greatest("a", "b")
        )
        current, previous = (
            scratch.write(cross_edges.toDF("a", "b").distinct()),
            current,
        )
        scratch.release(previous)

    labels = scratch.write(
        current.coalesce(1).mapInArrow(
            _find_partition_components, "id long, component long"
        )
    )
    if not round_labels:
        return labels
    for leaders in reversed(round_labels):
        labels = scratch.write(_relabel(leaders, "component", labels))
    min_ids = labels.groupBy("component").agg(F.min("id")).toDF("id", "component")
    return scratch.write(_relabel(labels, "component", min_ids))


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertex ids of an in-memory edge list and the smallest id reachable from each."""
    ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    parents = np.arange(len(ids))
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    while (needs_merge := left != right).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return ids, ids[parents]


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        ids, components = local_components(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch({"id": ids, "component": components})


def _relabel(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    skew_reference: DataFrame | None = None,
) -> DataFrame:
    """Replace the ids in ``column`` with their labels, leaving unlabelled ids unchanged."""
    labelled = join_dimension(
        df, labels.toDF(column, "label"), column, "left", skew_reference
    )
    return labelled.withColumn(column, coalesce("label", column)).select(*df.columns)
