"""Train MLlib tree ensembles on millions of rows, which are binned once and cached at a few bytes per row.

MLlib updates a histogram separately for every row, tree, level and one-hot column. Here each level is one Spark job
whose tasks aggregate whole blocks of rows, several features at a time, and only the histograms are shuffled.
Thresholds, impurities, pruning and boosting steps follow MLlib, and the result is an MLlib model. However, the same
seed samples different rows and features than in MLlib.

Histograms are computed only for the smaller of two siblings. Subtracting from the parent gives the other exactly.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from cohortvalue.functions.frames import vector_to_struct
from cohortvalue.models import histograms, splits
from cohortvalue.models.tree_models import Tree, as_mllib_model

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(splits)

# Sample size for computing split thresholds, as in MLlib. Binning and training still use every row.
THRESHOLD_ROWS = 10_000

# Levels are stored densely, including empty nodes, which scales poorly to deep trees or very many split candidates.
MAX_DEPTH = 10
MAX_LEVEL_CELLS = 2**22
MAX_COLLECTED_CELLS = 2**21

# Above this many cells across all trees, a level's histograms are discarded and the next level computes every node.
MAX_KEPT_CELLS = 2**22

# Each pass reapplies the trees added since the margins were cached. That beats re-caching only for shallow trees.
MAX_READDED_DEPTH = 3
SHALLOW_TREES_PER_CACHE = 3
TREES_PER_CHECKPOINT = 24

Estimator = GBTClassifier | RandomForestClassifier


@dataclass(frozen=True)
class BinnedTrainer:
    """Histogram-based tree trainer that uses an estimator's settings and per-feature split ``thresholds``."""

    estimator: Estimator
    thresholds: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, estimator: Estimator, sample: DataFrame, n_classes: int
    ) -> "BinnedTrainer | None":
        """Build a trainer with split thresholds computed from a sample of about ``THRESHOLD_ROWS`` vectors.

        Return None if the depth is unsupported or a level's histograms would not fit in a task.
        """
        if not 0 < estimator.getMaxDepth() <= MAX_DEPTH:
            return None
        vectors = (
            sample.select(unwrap_udt(estimator.getFeaturesCol()))
            .toArrow()[0]
            .combine_chunks()
        )
        columns = (
            np.pad(values, (0, len(vectors) - len(values)))
            for _, values in histograms.iter_feature_columns(vectors)
        )
        thresholds = [
            splits.thresholds(values, estimator.getMaxBins()) for values in columns
        ]
        n_cells = (
            2 ** (estimator.getMaxDepth() - 1)
            * n_classes
            * max(sum(map(len, thresholds)), histograms.MAX_BUNDLE_CODES)
        )
        return cls(estimator, thresholds) if n_cells <= MAX_LEVEL_CELLS else None

    def fit_forest(
        self, vectors: DataFrame, weights: Sequence[float]
    ) -> RandomForestClassificationModel:
        """Fit a random forest with class ``weights``, growing all trees together. Nodes store unweighted counts."""
        blocks = self._blocks(vectors)
        rule = self._rule(np.array(weights))
        count = partial(
            histograms.class_totals,
            share=self.estimator.getSubsamplingRate(),
            n_classes=len(weights),
        )
        try:
            trees = self._grow(blocks, range(self.estimator.getNumTrees()), count, rule)
        finally:
            blocks.unpersist()
        return as_mllib_model(
            vectors.sparkSession,
            self.estimator,
            trees,
            self.thresholds,
            rule.class_weights,
        )

    def fit_boosted(self, vectors: DataFrame) -> GBTClassificationModel:
        """Fit gradient-boosted trees on a 0/1 label. Row margins are re-cached during a tree's first pass.

        Lineage is truncated in the very first pass, or each of the many short tasks would deserialize the input plan.
        """
        blocks = self._blocks(vectors)
        rule = self._rule(None)
        trees = []
        pending_trees = []
        trees_per_cache = (
            SHALLOW_TREES_PER_CACHE
            if self.estimator.getMaxDepth() <= MAX_READDED_DEPTH
            else 1
        )
        previous_blocks = blocks
        try:
            for tree_id in range(self.estimator.getMaxIter()):
                if len(pending_trees) == trees_per_cache:
                    updated = blocks.map(
                        partial(histograms.with_trees, added=pending_trees)
                    )
                    blocks, pending_trees = (
                        updated.persist(StorageLevel.MEMORY_AND_DISK),
                        [],
                    )
                if tree_id % TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                count = partial(
                    histograms.residual_totals,
                    share=self.estimator.getSubsamplingRate(),
                    added=pending_trees,
                )
                (tree,) = self._grow(blocks, [tree_id], count, rule)
                tree.weight = self.estimator.getStepSize() if trees else 1.0
                trees, pending_trees = [*trees, tree], [
                    *pending_trees,
                    (tree.levels, tree.weight * tree.means(-1)),
                ]
                if previous_blocks is not blocks:
                    previous_blocks.unpersist()
                    previous_blocks = blocks
        finally:
            previous_blocks.unpersist()
            blocks.unpersist()
        return as_mllib_model(
            vectors.sparkSession, self.estimator, trees, self.thresholds
        )

    def _blocks(self, vectors: DataFrame) -> RDD:
        rows = vectors.select(
            vector_to_struct(vectors, self.estimator.getFeaturesCol()).alias("vector"),
            "label",
        )
        packed = rows.mapInArrow(
            partial(histograms.pack, thresholds=self.thresholds), "block binary"
        )
        return packed.rdd.mapPartitionsWithIndex(histograms.unpack).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def _rule(self, class_weights: np.ndarray | None) -> splits.SplitRule:
        n_features = len(self.thresholds)
        strategy = self.estimator.getFeatureSubsetStrategy()
        subset_size = math.ceil(
            math.sqrt(n_features)
            if strategy == "sqrt"
            else float(strategy) * n_features
        )
        n_thresholds = list(map(len, self.thresholds))
        seed = self.estimator.getSeed() % 2**64
        return splits.SplitRule(
            n_thresholds,
            subset_size,
            self.estimator.getMinInstancesPerNode(),
            class_weights,
            seed,
        )

    def _grow(
        self,
        blocks: RDD,
        tree_ids: Iterable[int],
        count: Callable,
        rule: splits.SplitRule,
    ) -> list[Tree]:
        trees = {tree_id: Tree() for tree_id in tree_ids}
        kept = {}
        cells_per_node = len(trees) * rule.n_measures * (sum(rule.n_thresholds) + 1)
        for depth in range(self.estimator.getMaxDepth()):
            if (n_cells := cells_per_node * 2 ** max(depth - 1, 0)) <= MAX_KEPT_CELLS:
                _extend_by_subtraction(blocks, trees, kept, count, rule, n_cells)
            else:
                kept.clear()
                tree_levels = {tree_id: tree.levels for tree_id, tree in trees.items()}
                for tree_id, level in _compute_next_levels(
                    blocks, tree_levels, count, rule
                ):
                    trees[tree_id].extend(*level)
        return list(trees.values())


def _extend_by_subtraction(
    blocks: RDD,
    trees: dict[int, Tree],
    kept: dict,
    count: Callable,
    rule: splits.SplitRule,
    n_cells: int,
) -> None:
    """Add a level to each tree by histogram subtraction, replacing the parent histograms in ``kept`` with its own."""
    tree_levels = {tree_id: tree.levels for tree_id, tree in trees.items()}
    sides = {tree_id: rule.smaller_sides(trees[tree_id].totals[-1]) for tree_id in kept}

    def compute_totals(
        local_blocks: list[histograms.Block], tree_id: int
    ) -> np.ndarray:
        return sum(
            count(
                block,
                rule.row_seed(tree_id),
                tree_levels[tree_id],
                sides=sides.get(tree_id),
            )
            for block in local_blocks
        )

    for tree_id, summed in _aggregate_histograms(
        blocks,
        list(tree_levels),
        compute_totals,
        lambda _, totals: histograms.narrowed(totals),
        n_cells,
    ):
        totals, candidate_mask = summed.astype(float), rule.tried(
            tree_id, tree_levels[tree_id]
        )
        if tree_id in sides:
            totals = splits.with_siblings(totals, kept.pop(tree_id), sides[tree_id])
        if totals.size * len(trees) <= MAX_KEPT_CELLS:
            kept[tree_id] = histograms.narrowed(totals)
        trees[tree_id].extend(*rule.choose(candidate_mask, totals[:, candidate_mask]))


def _compute_next_levels(
    blocks: RDD, tree_levels: dict[int, list], count: Callable, rule: splits.SplitRule
) -> list[tuple]:
    """Choose splits for a wide level without histogram subtraction. Tasks emit only the sampled split candidates."""

    def compute_totals(
        local_blocks: list[histograms.Block], tree_id: int
    ) -> np.ndarray:
        totals = sum(
            count(block, rule.row_seed(tree_id), tree_levels[tree_id])
            for block in local_blocks
        )
        return totals[:, rule.tried(tree_id, tree_levels[tree_id])]

    def choose_splits(tree_id: int, totals: np.ndarray) -> tuple:
        return rule.choose(rule.tried(tree_id, tree_levels[tree_id]), totals)

    n_cells = rule.n_measures * sum(
        rule.tried(*tree).sum() for tree in tree_levels.items()
    )
    return _aggregate_histograms(
        blocks, list(tree_levels), compute_totals, choose_splits, n_cells
    )


def _aggregate_histograms(
    blocks: RDD,
    tree_ids: list[int],
    compute_totals: Callable,
    finalize: Callable,
    n_cells: int,
) -> list[tuple]:
    """Sum histograms by tree in one pass, on the executors or, if too small to justify a shuffle, on the driver."""

    def aggregate_partition(
        partition: Iterable[histograms.Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        if local_blocks := list(partition):
            yield from (
                (tree_id, histograms.narrowed(compute_totals(local_blocks, tree_id)))
                for tree_id in tree_ids
            )

    def finalize_tree(tree_totals: tuple[int, np.ndarray]) -> tuple:
        return tree_totals[0], finalize(*tree_totals)

    partial_totals = blocks.mapPartitions(aggregate_partition)
    add = partial(np.add, dtype=float)
    if n_cells * blocks.getNumPartitions() > MAX_COLLECTED_CELLS:
        return (
            partial_totals.reduceByKey(
                add, min(len(tree_ids), blocks.getNumPartitions()), int
            )
            .map(finalize_tree)
            .collect()
        )
    sums = dict.fromkeys(tree_ids, 0)
    for tree_id, totals in partial_totals.collect():
        sums[tree_id] = add(sums[tree_id], totals)
    return list(map(finalize_tree, sums.items()))
