"""Decision tree nodes and their export to MLlib's model format for native scoring, inspection and persistence."""

import json
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import SparkSession

from ridelens.operators.small_tables import create_local_df
from ridelens.sources import files

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: long, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass(eq=False)
class Node:
    """A decision tree node.

    ``counts`` holds the bootstrap sample count per class. Rows whose feature at index ``slot`` exceeds
    ``threshold`` go to the right (second) child.
    """

    counts: tuple[float, float] = (0.0, 0.0)
    slot: int = -1
    threshold: float = 0.0
    gain: float = -1.0
    children: tuple["Node", ...] = ()

    @property
    def prediction(self) -> float:
        """The majority class, or 0 on a tie."""
        return float(self.counts[1] > self.counts[0])

    def impurity(self, criterion: str) -> float:
        """Compute the node's impurity using the ``gini`` or ``entropy`` criterion."""
        proportions = [count / sum(self.counts) for count in self.counts if count]
        return math.fsum(
            p * (1 - p if criterion == "gini" else -math.log2(p)) for p in proportions
        )

    def pruned(self, depth: int) -> "Node":
        """Return the tree pruned to ``depth``. As in MLlib, sibling leaves with the same prediction are merged."""
        children = (
            tuple(child.pruned(depth - 1) for child in self.children) if depth else ()
        )
        if (
            any(child.children for child in children)
            or len({child.prediction for child in children}) > 1
        ):
            return replace(self, children=children)
        return Node(self.counts)


def write_trees(
    spark: SparkSession,
    path: str,
    roots: Sequence[Node],
    n_features: int,
    estimator: RandomForestClassifier,
) -> None:
    """Prune the trees to the estimator's ``maxDepth`` and write them to a new directory in MLlib's forest format."""
    metadata = {
        "class": "org.apache.spark.ml.classification.RandomForestClassificationModel",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": estimator.uid,
        "paramMap": {
            param.name: value for param, value in estimator.extractParamMap().items()
        },
        "defaultParamMap": {},
    }
    dimensions = {"numFeatures": n_features, "numClasses": 2, "numTrees": len(roots)}
    files.write_bytes(
        spark, f"{path}/metadata/part-00000", json.dumps(metadata | dimensions).encode()
    )

    criterion = estimator.getImpurity().lower()
    depth = estimator.getMaxDepth()
    metadata["class"] = (
        "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
    )
    metadata["paramMap"] = {"impurity": criterion, "maxDepth": depth}
    tree_rows = [
        (i, json.dumps(metadata | {"uid": f"{estimator.uid}_{i}"}), 1.0)
        for i in range(len(roots))
    ]
    create_local_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    ).write.parquet(f"{path}/treesMetadata")
    node_rows = [
        (i, row)
        for i, root in enumerate(roots)
        for row in _flatten_preorder(root.pruned(depth), criterion)
    ]
    create_local_df(spark, node_rows, _NODE_SCHEMA).write.parquet(f"{path}/data")


def _flatten_preorder(node: Node, criterion: str, node_id: int = 0) -> list[tuple]:
    """Flatten a subtree into MLlib node rows in preorder, assigning IDs from ``node_id``."""
    fields = (
        node_id,
        node.prediction,
        node.impurity(criterion),
        list(node.counts),
        int(sum(node.counts)),
        node.gain,
    )
    if not node.children:
        return [(*fields, -1, -1, (-1, [], -1))]
    left = _flatten_preorder(node.children[0], criterion, node_id + 1)
    right = _flatten_preorder(node.children[1], criterion, node_id + 1 + len(left))
    return [
        (*fields, left[0][0], right[0][0], (node.slot, [node.threshold], -1)),
        *left,
        *right,
    ]
