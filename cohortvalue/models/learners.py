"""Hyperparameters for gradient-boosted trees and random forests, and the corresponding MLlib estimators.

Both train on all rows, unless ``max_training_rows`` limits each fit to a seeded sample of about that size.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from cohortvalue.errors import InputError

MLLIB_MAX_DEPTH = 30

# Without node ID caching, MLlib sends all existing nodes to every task on every pass, which is costly for deep trees.
MAX_SERIALIZED_DEPTH = 10


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees. ``subsample`` is the row fraction per tree, ``colsample_bytree`` the feature fraction."""

    n_estimators: int = 50
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    seed: int = 42
    max_training_rows: int | None = None

    def __post_init__(self) -> None:
        _check_depth(self.max_depth)

    def binary_estimator(self) -> GBTClassifier:
        """Build the estimator for a 0/1 label. MLlib resamples the features at every node."""
        return GBTClassifier(
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.colsample_bytree)),
            seed=self.seed,
        )


@dataclass(frozen=True)
class RandomForest:
    """A random forest. Defaults to MLlib's maximum depth and samples sqrt(n) of the n features at each node."""

    n_estimators: int = 100
    max_depth: int | None = None
    min_samples_split: int = 2
    subsample: float = 1.0
    colsample: float | None = None
    seed: int = 42
    max_training_rows: int | None = None

    def __post_init__(self) -> None:
        _check_depth(self.max_depth)

    def estimator(self) -> RandomForestClassifier:
        """Build the estimator for binary or multiclass labels."""
        return RandomForestClassifier(**self._parameters())

    def _parameters(self) -> dict:
        """Return the MLlib params. MLlib limits leaf size, not split size, so ``min_samples_split`` is halved."""
        depth = MLLIB_MAX_DEPTH if self.max_depth is None else self.max_depth
        return {
            "numTrees": self.n_estimators,
            "maxDepth": depth,
            "cacheNodeIds": depth > MAX_SERIALIZED_DEPTH,
            "minInstancesPerNode": math.ceil(self.min_samples_split / 2),
            "subsamplingRate": self.subsample,
            "featureSubsetStrategy": (
                "sqrt" if self.colsample is None else str(float(self.colsample))
            ),
            "seed": self.seed,
        }


Learner = BoostedTrees | RandomForest


def grid(base: Learner, choices: Mapping[str, Sequence]) -> list[Learner]:
    """Return a copy of ``base`` for every combination of the parameter values in ``choices``."""
    return [
        replace(base, **dict(zip(choices, values)))
        for values in itertools.product(*choices.values())
    ]


def variations(base: Learner, choices: Mapping[str, Sequence]) -> list[Learner]:
    """Return ``base`` and its distinct variants that change one parameter at a time to a value in ``choices``."""
    variants = (
        replace(base, **{name: value})
        for name, values in choices.items()
        for value in values
    )
    return list(dict.fromkeys([base, *variants]))


def _check_depth(max_depth: int | None) -> None:
    if max_depth is not None and max_depth > MLLIB_MAX_DEPTH:
        raise InputError(
            f"MLlib cannot grow trees deeper than {MLLIB_MAX_DEPTH} levels."
        )
