"""Distributed training and scoring of tree ensembles that predict class probabilities."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import islice

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from cohortvalue.functions.frames import with_nominal_metadata, vector_to_struct
from cohortvalue.models.batch_scoring import Stage, make_batch_scorer
from cohortvalue.models.binned_trees import THRESHOLD_ROWS, BinnedTrainer, Estimator
from cohortvalue.models.learners import Learner, RandomForest
from cohortvalue.models.storage import load_settings, save_settings
from cohortvalue.models.weighted_forest import class_weights, fit_weighted_forest
from cohortvalue.runtime import cached, map_concurrently, shared_folder

# Each tree level is a pass over the training rows, so partitions should be neither tiny nor huge.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 500_000

# A binned pass is much cheaper per row than MLlib's but has more per-task overhead, so it only helps on large inputs.
MIN_BINNED_ROWS = 100_000
BINNED_PARTITION_ROWS = (100_000, 2_000_000)

# Adds an MLlib feature vector column with the given name.
Vectorizer = Callable[[DataFrame, str], DataFrame]

_STAGE_TYPES = {stage_type.__name__: stage_type for stage_type in Stage.__args__}


def from_feature_array(rows: DataFrame, name: str) -> DataFrame:
    """Convert the ``features`` array column to a vector column called ``name``."""
    return rows.withColumn(name, array_to_vector("features"))


def from_feature_vector(rows: DataFrame, name: str) -> DataFrame:
    """Copy the existing ``features`` vector column to ``name``."""
    return rows.withColumn(name, col("features"))


def make_column_vectorizer(vector: Column) -> Vectorizer:
    """Return a ``Vectorizer`` that evaluates the given column expression."""
    return lambda rows, name: rows.withColumn(name, vector)


@dataclass(frozen=True)
class Ensemble:
    """A fitted tree ensemble that maps feature vectors to class probabilities.

    A forest is one model over all classes and rows. MLlib boosting is binary only, so it runs in stages: the first
    separates the most frequent class from the rest, the second the next most frequent from the remainder, and so on.
    No model is fitted for a single class. Without a ``scorer``, MLlib scores rows in the JVM.
    """

    class_sizes: Sequence[int]
    stages: Sequence[Stage]
    scorer: Callable[[Column], Column] | None = None

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        class_sizes: Sequence[int],
        learner: Learner,
        vectorize: Vectorizer = from_feature_array,
        unwrapped: Column | None = None,
    ) -> "Ensemble":
        """Fit on a zero-based ``label`` column. ``class_sizes`` holds the row count per label.

        Rows are shuffled before they are vectorized, so they should be compact. Large datasets are binned directly
        from ``unwrapped``, if given, which must be the struct form of the same vectors.
        """
        labels = _sort_labels_by_frequency(class_sizes)
        is_forest = isinstance(learner, RandomForest)

        def fit_stage(
            stage_index: int, target: Column, n_classes: int, estimator: Estimator
        ) -> Stage:
            def to_labeled_vectors(
                rows: DataFrame, vectorizer: Vectorizer = vectorize
            ) -> DataFrame:
                return vectorizer(rows, "_vector").select(
                    "_vector", with_nominal_metadata(target, "label", n_classes)
                )

            rows = (
                training.filter(~col("label").isin(labels[:stage_index]))
                if stage_index
                else training
            )
            rows, n_rows = _limit_training_rows(
                rows, sum(class_sizes[label] for label in labels[stage_index:]), learner
            )
            estimator.setFeaturesCol("_vector")
            if n_rows >= MIN_BINNED_ROWS:
                with cached(
                    _spread(rows, n_rows, *BINNED_PARTITION_ROWS)
                ) as repartitioned:
                    sample = repartitioned.sample(
                        min(THRESHOLD_ROWS / n_rows, 1.0), learner.seed
                    )
                    if trainer := BinnedTrainer.of(
                        estimator, to_labeled_vectors(sample), n_classes
                    ):
                        vectors = to_labeled_vectors(
                            repartitioned,
                            (
                                vectorize
                                if unwrapped is None
                                else make_column_vectorizer(unwrapped)
                            ),
                        )
                        if is_forest:
                            return trainer.fit_forest(
                                vectors, class_weights(class_sizes)
                            )
                        return trainer.fit_boosted(vectors)
            with cached(to_labeled_vectors(_spread(rows, n_rows))) as rows:
                return (
                    fit_weighted_forest(estimator, rows, class_sizes)
                    if is_forest
                    else estimator.fit(rows)
                )

        def fit_boosted_stage(stage_index: int) -> Stage:
            return fit_stage(
                stage_index,
                col("label") == labels[stage_index],
                2,
                learner.binary_estimator(),
            )

        # Training needs a checkpoint directory to truncate its growing lineage.
        shared_folder(training.sparkSession)
        if is_forest and len(labels) > 1:
            return cls(
                class_sizes,
                [fit_stage(0, col("label"), len(class_sizes), learner.estimator())],
            )
        return cls(
            class_sizes,
            map_concurrently(
                training.sparkSession, fit_boosted_stage, range(len(labels) - 1)
            ),
        )

    def predict(
        self,
        rows: DataFrame,
        output: str = "probabilities",
        vectorize: Vectorizer = from_feature_array,
    ) -> DataFrame:
        """Add an array of class probabilities that sum to 1. With a ``scorer``, unwrapped vectors are also accepted."""
        scored = vectorize(rows, "_vector")
        is_forest = any(
            isinstance(stage, RandomForestClassificationModel) for stage in self.stages
        )
        if self.scorer:
            scored = scored.withColumn(
                "_stages", self.scorer(vector_to_struct(scored, "_vector"))
            )
            scores = col("_stages")
            stage_columns = {
                f"_stage_{index}": scores if is_forest else scores[index]
                for index in range(len(self.stages))
            }
            scored = scored.withColumns(stage_columns)
        else:
            for index, stage in enumerate(self.stages):
                scored = _apply_stage(stage, scored, f"_stage_{index}")
        if is_forest:
            return scored.select(*rows.columns, col("_stage_0").alias(output))

        probabilities = [lit(0.0)] * len(self.class_sizes)
        remaining = lit(1.0)
        for index, label in enumerate(_sort_labels_by_frequency(self.class_sizes)):
            stage_probability = (
                col(f"_stage_{index}") if index < len(self.stages) else lit(1.0)
            )
            probabilities[label], remaining = (
                remaining * stage_probability,
                remaining * (1 - stage_probability),
            )
        return scored.select(*rows.columns, F.array(*probabilities).alias(output))

    def in_batches(self) -> "Ensemble":
        """Return the model with batch scoring enabled, for scoring whole tables.

        The model is unchanged where batching would not help: few or very deep trees, or a small training set.
        """
        if self.scorer or sum(self.class_sizes) < MIN_BINNED_ROWS:
            return self
        return replace(
            self, scorer=make_batch_scorer(SparkSession.active(), self.stages)
        )

    def first_trees(self, count: int) -> "Ensemble":
        """Return a copy with the first ``count`` trees per stage. For boosting, this equals a fit with fewer rounds."""
        return replace(
            self,
            stages=[_truncate_ensemble(stage, count) for stage in self.stages],
            scorer=None,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the ensemble to a new folder."""
        writers = {
            f"{folder}/stage_{index}": stage.write().session(spark)
            for index, stage in enumerate(self.stages)
        }
        map_concurrently(spark, lambda path: writers[path].save(path), writers)
        stage_types = [type(stage).__name__ for stage in self.stages]
        save_settings(
            spark,
            folder,
            {"class_sizes": list(self.class_sizes), "stages": stage_types},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ensemble":
        """Load an ensemble written by ``save``."""
        settings = load_settings(spark, folder)
        readers = enumerate(
            _STAGE_TYPES[stage_type].read().session(spark)
            for stage_type in settings["stages"]
        )
        return cls(
            settings["class_sizes"],
            [reader.load(f"{folder}/stage_{index}") for index, reader in readers],
        )


def _sort_labels_by_frequency(class_sizes: Sequence[int]) -> list[int]:
    return sorted(
        (label for label, size in enumerate(class_sizes) if size),
        key=lambda label: -class_sizes[label],
    )


def _spread(
    training: DataFrame,
    n_rows: int,
    min_rows: int = MIN_PARTITION_ROWS,
    max_rows: int = MAX_PARTITION_ROWS,
) -> DataFrame:
    """Repartition evenly and sort each partition deterministically.

    Sampling depends on row position, and a recomputed partition must produce the same sample.
    """
    parallelism = min(
        n_rows // min_rows, training.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = training.repartition(max(parallelism, math.ceil(n_rows / max_rows)))
    return repartitioned.sortWithinPartitions(xxhash64(*training.columns))


def _limit_training_rows(
    training: DataFrame, n_rows: int, learner: Learner
) -> tuple[DataFrame, int]:
    """Downsample to the learner's ``max_training_rows`` if needed. Return the rows and their approximate count."""
    if (max_rows := learner.max_training_rows) and n_rows > max_rows:
        return (
            _spread(training, n_rows).sample(max_rows / n_rows, learner.seed),
            max_rows,
        )
    return training, n_rows


def _apply_stage(stage: Stage, rows: DataFrame, output: str) -> DataFrame:
    """Add the positive-class probability for a boosted stage, or the array of class probabilities for a forest."""
    scored = stage.transform(
        rows,
        {
            stage.probabilityCol: output,
            stage.predictionCol: "",
            stage.rawPredictionCol: "",
        },
    )
    probabilities = vector_to_array(output)
    return scored.withColumn(
        output,
        (
            probabilities[1]
            if isinstance(stage, GBTClassificationModel)
            else probabilities
        ),
    )


def _truncate_ensemble(stage: Stage, count: int) -> Stage:
    """Build a model from the first ``count`` trees using the JVM constructor, since PySpark has no API for this."""
    gateway = SparkSession.active().sparkContext._gateway
    model = stage._java_obj

    def get_java_class(value: JavaObject) -> JavaClass:
        return getattr(gateway.jvm, value.getClass().getName())

    def truncate_array(values: JavaArray, element_type: JavaClass) -> JavaArray:
        array = gateway.new_array(element_type, count)
        array[:] = list(islice(values, count))
        return array

    args = [stage.uid, truncate_array(model.trees(), get_java_class(model.trees()[0]))]
    if isinstance(stage, GBTClassificationModel):
        args.append(truncate_array(model.treeWeights(), gateway.jvm.double))
    return type(stage)(
        get_java_class(model)(*args, stage.numFeatures, stage.numClasses)
    ).setFeaturesCol("_vector")
