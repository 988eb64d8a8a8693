"""Isotonic probability calibration (Zadrozny and Elkan 2002).

Trees rank signups well, but a forest biases probabilities towards the base rate and boosting towards the extremes. A
monotonic mapping from score to observed rate, fitted on held-out rows, corrects both.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
)

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import array_literal, alias_columns, stack
from cohortvalue.functions.numeric import hash_bucket
from cohortvalue.models.ensemble import (
    Ensemble,
    Vectorizer,
    make_column_vectorizer,
    from_feature_array,
)
from cohortvalue.models.learners import Learner
from cohortvalue.models.storage import load_settings, save_settings
from cohortvalue.runtime import checkpoint, map_concurrently

# MLlib finishes an isotonic fit in a single task, so rows are first aggregated into this many score bins.
SCORE_BINS = 128

# Pseudo-count that smooths each bin towards its mean score, so that a few rows cannot push its rate to 0 or 1.
PRIOR_ROWS = 2


@dataclass(frozen=True)
class CrossFitSettings:
    """Settings for k-fold calibration of the probability of any class other than ``base_class``.

    Each fold is scored by a model trained on the others. Rows with the same ``identity`` values share a fold, which
    prevents leakage through duplicate rows.
    """

    base_class: int
    identity: Sequence[str]
    folds: int = 3

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise InputError("Calibration needs at least two folds.")

    @property
    def fold(self) -> Column:
        """The fold assigned to each raw training row."""
        return hash_bucket(self.folds, *self.identity).alias("fold")


@dataclass(frozen=True)
class Calibrator:
    """Calibrates the total probability of all classes except ``base_class``, preserving the ratios between them."""

    base_class: int
    class_sizes: Sequence[int]
    curve: IsotonicRegressionModel

    @classmethod
    def fit(
        cls, held_out: DataFrame, base_class: int, class_sizes: Sequence[int]
    ) -> "Calibrator":
        """Fit on the ``probabilities`` and ``label`` of rows that the scoring model was not trained on."""
        return cls._from_bands(
            _aggregate_score_bins(held_out, base_class), base_class, class_sizes
        )

    @classmethod
    def cross_fit(
        cls,
        training: DataFrame,
        class_sizes: Sequence[int],
        learner: Learner,
        base_class: int,
        vectorize: Vectorizer = from_feature_array,
        unwrapped: Column | None = None,
    ) -> "Calibrator | None":
        """Fit on out-of-fold predictions for all training rows, split by the ``fold`` column.

        This lets the model being calibrated train on every row. Return None if there is only one class or one fold,
        since there is nothing to fit.
        """
        fold_class_sizes: dict[int, list[int]] = {}
        for fold, label, size in training.groupBy("fold", "label").count().collect():
            fold_class_sizes.setdefault(fold, [0] * len(class_sizes))[label] = size
        if len(fold_class_sizes) < 2 or class_sizes[base_class] in (
            0,
            sum(class_sizes),
        ):
            return None

        def score_fold(fold: int) -> DataFrame:
            is_held_out = col("fold") == fold
            train_sizes = [
                total - n_held_out
                for total, n_held_out in zip(class_sizes, fold_class_sizes[fold])
            ]
            train_rows = training.filter(~is_held_out).drop("fold")
            ensemble = Ensemble.fit(
                train_rows, train_sizes, learner, vectorize, unwrapped
            ).in_batches()
            vectorizer = (
                make_column_vectorizer(unwrapped)
                if ensemble.scorer and unwrapped is not None
                else vectorize
            )
            return checkpoint(
                _aggregate_score_bins(
                    ensemble.predict(
                        training.filter(is_held_out), vectorize=vectorizer
                    ),
                    base_class,
                )
            )

        bins = stack(
            map_concurrently(
                training.sparkSession, score_fold, sorted(fold_class_sizes)
            )
        )
        return cls._from_bands(bins, base_class, class_sizes)

    def apply(self, rows: DataFrame, column: str = "probabilities") -> DataFrame:
        """Calibrate an array of class probabilities. The result still sums to 1.

        If all non-base classes have zero probability, the calibrated total is split by their training frequencies.
        """
        n_non_base = sum(self.class_sizes) - self.class_sizes[self.base_class]
        priors = array_literal(
            (size / n_non_base for size in self.class_sizes), "double"
        )
        with_rate = self.curve.transform(
            rows.withColumn("_score", _non_base_probability(column, self.base_class))
        )

        def calibrate(probability: Column, label: Column) -> Column:
            share = coalesce(try_divide(probability, "_score"), priors[label])
            return when(label == self.base_class, 1 - col("_rate")).otherwise(
                share * col("_rate")
            )

        return with_rate.withColumn(column, transform(column, calibrate)).drop(
            "_score", "_rate"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the calibrator to a new folder."""
        self.curve.write().session(spark).save(f"{folder}/curve")
        save_settings(
            spark,
            folder,
            {"base_class": self.base_class, "class_sizes": list(self.class_sizes)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Calibrator":
        """Load a calibrator written by ``save``."""
        curve = IsotonicRegressionModel.read().session(spark).load(f"{folder}/curve")
        return cls(**load_settings(spark, folder), curve=curve)

    @classmethod
    def _from_bands(
        cls, bins: DataFrame, base_class: int, class_sizes: Sequence[int]
    ) -> "Calibrator":
        score = F.sum("scores") / F.sum("n_rows")
        weight = F.sum("n_rows") + PRIOR_ROWS
        rate = least((F.sum("n_others") + PRIOR_ROWS * score) / weight, lit(1.0))
        points = bins.groupBy("band").agg(
            *alias_columns({"_score": score, "label": rate, "weight": weight})
        )
        regression = IsotonicRegression(
            featuresCol="_score", predictionCol="_rate", weightCol="weight"
        )
        return cls(base_class, class_sizes, regression.fit(points))


def _non_base_probability(column: str, base_class: int) -> Column:
    non_base = F.filter(column, lambda _, label: label != base_class)
    return aggregate(non_base, lit(0.0), lambda acc, probability: acc + probability)


def _aggregate_score_bins(scored: DataFrame, base_class: int) -> DataFrame:
    """Aggregate rows into equal-width bins of ``sqrt(score)``, giving finer resolution to the many low scores."""
    totals = {
        "n_rows": count("*"),
        "scores": F.sum("_score"),
        "n_others": count_if(col("label") != base_class),
    }
    score_bin = floor(sqrt("_score") * SCORE_BINS).alias("band")
    return (
        scored.withColumn("_score", _non_base_probability("probabilities", base_class))
        .groupBy(score_bin)
        .agg(*alias_columns(totals))
    )
