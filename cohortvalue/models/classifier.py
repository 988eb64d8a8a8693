"""A classifier for raw signups that combines a feature encoder, a tree ensemble and an optional calibrator."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from cohortvalue.models.calibration import Calibrator, CrossFitSettings
from cohortvalue.models.ensemble import Ensemble
from cohortvalue.models.learners import Learner
from cohortvalue.models.storage import has_settings, load_encoder, save_encoder
from cohortvalue.operators.features import FeatureEncoder
from cohortvalue.runtime import checkpoint, run_concurrently


@dataclass(frozen=True)
class Classifier:
    """Scores each row independently in the JVM, so identical features get identical probabilities in any batch."""

    encoder: FeatureEncoder
    ensemble: Ensemble
    calibrator: Calibrator | None = None

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        label: Column,
        class_sizes: Sequence[int],
        encoder: FeatureEncoder,
        learner: Learner,
        calibration: CrossFitSettings | None = None,
    ) -> "Classifier":
        """Fit on ``label``, a zero-based class index. ``class_sizes`` holds the training row count per class."""
        vector_args = (encoder.assemble, encoder.unwrapped())
        if calibration is None:
            encoded = encoder.compact(training, label.alias("label"))
            return cls(
                encoder, Ensemble.fit(encoded, class_sizes, learner, *vector_args)
            )
        encoded = checkpoint(
            encoder.compact(training, label.alias("label"), calibration.fold)
        )
        ensemble, calibrator = run_concurrently(
            training.sparkSession,
            lambda: Ensemble.fit(
                encoded.drop("fold"), class_sizes, learner, *vector_args
            ),
            lambda: Calibrator.cross_fit(
                encoded, class_sizes, learner, calibration.base_class, *vector_args
            ),
        )
        return cls(encoder, ensemble, calibrator)

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the array of class probabilities as ``output``."""
        vectorize = (
            self.encoder.with_unwrapped
            if self.ensemble.scorer
            else self.encoder.with_vector
        )
        scored = self.ensemble.predict(rows, output, vectorize)
        return self.calibrator.apply(scored, output) if self.calibrator else scored

    def in_batches(self) -> "Classifier":
        """Return a copy for batch scoring, which may run outside the JVM; see ``Ensemble.in_batches``."""
        return replace(self, ensemble=self.ensemble.in_batches())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a new folder."""
        self.ensemble.save(spark, f"{folder}/ensemble")
        if self.calibrator:
            self.calibrator.save(spark, f"{folder}/calibrator")
        save_encoder(spark, folder, self.encoder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load a classifier written by ``save``."""
        is_calibrated = has_settings(spark, f"{folder}/calibrator")
        calibrator = (
            Calibrator.load(spark, f"{folder}/calibrator") if is_calibrated else None
        )
        return cls(
            load_encoder(spark, folder),
            Ensemble.load(spark, f"{folder}/ensemble"),
            calibrator,
        )
