"""Convert trained trees to MLlib models, which run inference in the JVM and support standard model persistence.

PySpark has no API for building a model from nodes, so the nodes are written to Parquet and loaded as a saved model.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.runtime import new_shared_path
from cohortvalue.sources.folders import write_text

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>,"
    " rawCount bigint, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
_TREE_TYPES = {
    GBTClassificationModel: "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
    RandomForestClassificationModel: "org.apache.spark.ml.classification.DecisionTreeClassificationModel",
}
_LEAF_DEFAULTS = {
    "gain": -1.0,
    "leftChild": -1,
    "rightChild": -1,
    "split": (-1, [], -1),
}


@dataclass
class Tree:
    """A decision tree stored as per-level arrays of each node's split candidate index, gain and totals.

    ``totals`` has one extra level for the children of the deepest splits.
    """

    levels: list[np.ndarray] = field(default_factory=list)
    gains: list[np.ndarray] = field(default_factory=list)
    totals: list[np.ndarray] = field(default_factory=list)
    weight: float = 1.0

    def extend(
        self, level: np.ndarray, gains: np.ndarray, child_totals: np.ndarray
    ) -> None:
        """Append a level of splits with their gains and child node totals."""
        if not self.levels:
            self.totals.append(child_totals.sum(axis=0, keepdims=True))
        self.levels.append(level)
        self.gains.append(gains)
        self.totals.append(child_totals)

    def means(self, depth: int) -> np.ndarray:
        """Return the mean residual of each node at ``depth`` in a boosted tree."""
        counts, sums = self.totals[depth].T
        return sums / np.maximum(counts, 1)


def as_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier | RandomForestClassifier,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
    class_weights: np.ndarray | None = None,
) -> GBTClassificationModel | RandomForestClassificationModel:
    """Build the estimator's MLlib model from ``trees``. Random forests need the ``class_weights`` used in training."""
    model_cls = (
        GBTClassificationModel
        if isinstance(estimator, GBTClassifier)
        else RandomForestClassificationModel
    )
    candidate_splits = [
        (feature_idx, [threshold], -1)
        for feature_idx, values in enumerate(thresholds)
        for threshold in values.tolist()
    ]
    base_metadata = {
        "class": _TREE_TYPES[model_cls],
        "uid": estimator.uid,
        "timestamp": 0,
        "sparkVersion": spark.version,
    }
    base_metadata |= {"paramMap": {}, "defaultParamMap": {}}
    model_metadata = {
        "class": f"org.apache.spark.ml.classification.{model_cls.__name__}",
        "paramMap": {
            parameter.name: value
            for parameter, value in estimator.extractParamMap().items()
        },
        "numFeatures": len(thresholds),
        "numClasses": 2 if class_weights is None else len(class_weights),
        "numTrees": len(trees),
    }
    tree_rows = (
        (tree_id, json.dumps(base_metadata), tree.weight)
        for tree_id, tree in enumerate(trees)
    )
    node_rows = (
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _build_nodes(tree, candidate_splits, class_weights)
    )
    model_path = new_shared_path(spark, "trees")
    create_literal_table(spark, tree_rows, _TREE_SCHEMA).coalesce(1).write.parquet(
        f"{model_path}/treesMetadata"
    )
    create_literal_table(spark, node_rows, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{model_path}/data"
    )
    write_text(
        spark,
        f"{model_path}/metadata/model.json",
        json.dumps(base_metadata | model_metadata),
    )
    return model_cls.read().session(spark).load(model_path)


def _build_nodes(
    tree: Tree, candidate_splits: Sequence[tuple], class_weights: np.ndarray | None
) -> list[dict]:
    """Return a tree's nodes in preorder. As in MLlib, sibling leaves with the same weighted prediction are pruned."""

    def build_subtree(
        depth: int, position: int, node_id: int
    ) -> tuple[list[dict], float | None]:
        node, prediction = _build_leaf(tree.totals[depth][position], class_weights)
        node["id"] = node_id
        if depth == len(tree.levels) or (
            split_idx := tree.levels[depth][position]
        ) == len(candidate_splits):
            return [node], prediction
        left, left_prediction = build_subtree(depth + 1, 2 * position, node_id + 1)
        right, right_prediction = build_subtree(
            depth + 1, 2 * position + 1, node_id + 1 + len(left)
        )
        if left_prediction is not None and left_prediction == right_prediction:
            return [node], left_prediction
        child_ids = {"leftChild": left[0]["id"], "rightChild": right[0]["id"]}
        return [
            node
            | child_ids
            | {
                "gain": tree.gains[depth][position],
                "split": candidate_splits[split_idx],
            },
            *left,
            *right,
        ], None

    return build_subtree(0, 0, 0)[0]


def _build_leaf(
    totals: np.ndarray, class_weights: np.ndarray | None
) -> tuple[dict, float]:
    """Return a leaf node and the prediction used for pruning.

    Residual variance is stored as 0 because neither scoring nor gains depend on it.
    """
    if class_weights is None:
        n_rows, residual_sum = totals.tolist()
        prediction = residual_sum / max(n_rows, 1)
        node_stats = {
            "prediction": prediction,
            "impurity": 0.0,
            "impurityStats": [n_rows, residual_sum, residual_sum * prediction],
        }
    else:
        n_rows = totals.sum()
        prediction = (totals * class_weights).argmax()
        gini = 1 - totals @ totals / max(n_rows, 1) ** 2
        node_stats = {
            "prediction": float(totals.argmax()),
            "impurity": gini,
            "impurityStats": totals.tolist(),
        }
    return _LEAF_DEFAULTS | node_stats | {"rawCount": int(n_rows)}, prediction
