"""Trial model: forecasts proceeds as conversion probability times conversion value."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from cohortvalue.errors import EmptyTrainingSetError, NotFittedError
from cohortvalue.functions import labels
from cohortvalue.functions.frames import select_existing_columns
from cohortvalue.functions.numeric import total
from cohortvalue.models.classifier import Classifier
from cohortvalue.models.learners import BoostedTrees, Learner
from cohortvalue.models.storage import load_settings, save_settings
from cohortvalue.operators import trial_values
from cohortvalue.operators.features import (
    FLAT_TRIAL_FEATURES,
    TRIAL_FEATURES,
    FeatureEncoder,
    FeatureSpec,
)
from cohortvalue.operators.joins import Lookup
from cohortvalue.runtime import cached, run_concurrently

logger = logging.getLogger(__name__)

TRIAL_LEARNER = BoostedTrees(
    n_estimators=50, max_depth=3, learning_rate=0.1, subsample=0.6, colsample_bytree=0.6
)
FLAT_LEARNER = BoostedTrees(
    n_estimators=100,
    max_depth=4,
    learning_rate=0.1,
    subsample=0.8,
    colsample_bytree=0.8,
)
FLAT_CONVERSION_VALUE = 70.0


class TrialModel:
    """Forecasts trial proceeds. Conversion value comes from similar converted trials, or ``flat_value`` EUR if set."""

    def __init__(
        self,
        learner: Learner = TRIAL_LEARNER,
        features: FeatureSpec = TRIAL_FEATURES,
        flat_value: float | None = None,
    ):
        self.learner = learner
        self.features = features
        self.flat_value = flat_value
        self._classifier: Classifier | None = None
        self._totals: Lookup | None = None

    @classmethod
    def flat(cls, value: float = FLAT_CONVERSION_VALUE) -> "TrialModel":
        """Create a simpler model with a fixed conversion value. It uses whichever of its eight features are present."""
        return cls(FLAT_LEARNER, FLAT_TRIAL_FEATURES, value)

    def fit(
        self, train_df: DataFrame, encoders: Mapping[int, FeatureEncoder] | None = None
    ) -> "TrialModel":
        """Fit on trials past day 8. If given, ``encoders[8]`` must be an encoder fitted on the same trials."""
        is_flat = self.flat_value is not None
        features = self.features.available_in(train_df) if is_flat else self.features
        with cached(
            select_existing_columns(
                train_df, [*features.columns, *trial_values.INPUT_COLUMNS]
            )
        ) as trials:
            (n_trials, n_converted), encoder, conversion_totals = run_concurrently(
                trials.sparkSession,
                trials.agg(count("*"), total(labels.conversion_label())).first,
                lambda: (
                    encoders[8] if encoders else FeatureEncoder.fit(trials, features)
                ),
                lambda: (
                    None if is_flat else trial_values.compute_conversion_totals(trials)
                ),
            )
            if not n_trials:
                raise EmptyTrainingSetError(
                    "There are no matured trials to train the trial model on."
                )
            class_sizes = [n_trials - n_converted, n_converted]
            logger.info(
                "Training on %d unconverted and %d converted trials", *class_sizes
            )
            self._classifier = Classifier.fit(
                trials, labels.conversion_label(), class_sizes, encoder, self.learner
            )
            self._totals = conversion_totals
        return self

    @property
    def conversion_rate(self) -> float:
        """The fraction of training trials that converted."""
        n_unconverted, n_converted = self._fitted().ensemble.class_sizes
        return n_converted / (n_converted + n_unconverted)

    def predict(self, trials: DataFrame) -> DataFrame:
        """Add ``conversion_probability``, ``conversion_value`` and the day-8 and day-100 forecasts."""
        scored_df = self._fitted().predict(trials, "_chances")
        scored_df = scored_df.withColumn(
            "conversion_probability", col("_chances")[1]
        ).drop("_chances")
        if self._totals is None:
            return trial_values.forecast_trial_proceeds(
                scored_df.withColumn("conversion_value", lit(float(self.flat_value)))
            )
        return trial_values.forecast_trial_proceeds(
            trial_values.with_conversion_value(scored_df, self._totals)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted model to a new directory."""
        self._fitted().save(spark, f"{path}/classifier")
        if self._totals is not None:
            self._totals.table.write.parquet(f"{path}/conversion_totals")
        save_settings(spark, path, {"flat_value": self.flat_value})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrialModel":
        """Load a fitted model written by ``save``."""
        model = cls(**load_settings(spark, path))
        model._classifier = Classifier.load(spark, f"{path}/classifier")
        if model.flat_value is None:
            model._totals = Lookup.of(spark.read.parquet(f"{path}/conversion_totals"))
        return model

    def _fitted(self) -> Classifier:
        if self._classifier is None:
            raise NotFittedError("Fit the trial model before using it.")
        return self._classifier


def summarize_forecasts(predictions: DataFrame) -> DataFrame:
    """Return one row with the row count, the min and max conversion probability, and the mean day-8 forecast."""
    return predictions.agg(
        count("*").alias("n_rows"),
        F.min("conversion_probability").alias("min_probability"),
        F.max("conversion_probability").alias("max_probability"),
        avg("expected_proceeds_d8").alias("mean_forecast"),
    )
