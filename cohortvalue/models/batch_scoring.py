"""Batch scoring for MLlib tree ensembles, which is much faster than row-by-row scoring for large ensembles."""

from collections.abc import Callable, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from cohortvalue.models import histograms, leaves
from cohortvalue.runtime import map_concurrently, new_shared_path

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(leaves)

# Batch scoring evaluates every node, so it is slow for deep trees. For small ensembles, the cost of transferring rows
# to Python cancels out the gain over MLlib.
MAX_DEPTH = 8
MIN_NODES = 4096

Stage = GBTClassificationModel | RandomForestClassificationModel


def make_batch_scorer(
    spark: SparkSession, stages: Sequence[Stage]
) -> Callable[[Column], Column] | None:
    """Build a UDF that applies ``leaves.predict_stage_probabilities`` to unwrapped vectors.

    Return None if the ensemble is too small or its trees too deep to benefit from batch scoring.
    """
    if sum(stage.totalNumNodes for stage in stages) < MIN_NODES:
        return None
    if any(
        tree.depth() > MAX_DEPTH for stage in stages for tree in stage._java_obj.trees()
    ):
        return None
    flat_trees = map_concurrently(
        spark, lambda stage: _extract_flat_trees(spark, stage), stages
    )

    @arrow_udf("array<double>")
    def predict_probabilities(vectors: pa.Array) -> pa.Array:
        return leaves.predict_stage_probabilities(vectors, flat_trees)

    return predict_probabilities


def _extract_flat_trees(spark: SparkSession, stage: Stage) -> list[leaves.FlatTree]:
    """Extract a stage's trees by saving the model and reading back its nodes.

    PySpark does not expose tree nodes, but a saved model stores them in a Parquet table, numbered in preorder.
    """
    folder = new_shared_path(spark, "nodes")
    stage.write().session(spark).save(folder)
    table = (
        spark.read.parquet(f"{folder}/data")
        .select("treeID", "nodeData.*", "nodeData.split.*")
        .toArrow()
    )
    sorted_nodes = sorted(table.to_pylist(), key=itemgetter("treeID", "id"))
    weights, trees = stage.treeWeights, []
    for tree_id, nodes in groupby(sorted_nodes, itemgetter("treeID")):
        splits, values = [], []
        for node in nodes:
            if node["leftChild"] >= 0:
                splits.append(
                    (node["featureIndex"], node["leftCategoriesOrThreshold"][0])
                )
            else:
                splits.append(None)
                values.append(_compute_leaf_value(stage, node, weights[tree_id]))
        trees.append(leaves.FlatTree(splits, np.array(values)))
    return trees


def _compute_leaf_value(stage: Stage, leaf: dict, weight: float) -> float | np.ndarray:
    if isinstance(stage, GBTClassificationModel):
        return weight * leaf["prediction"]
    counts = np.array(leaf["impurityStats"])
    return counts / (counts.sum() or 1)
