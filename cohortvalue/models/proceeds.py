"""The complete forecast model as of a given date: revenue tiers plus one model per user segment."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortvalue.columns import (
    COUNTRY_GROUP,
    DAY0_PAYER,
    FORECASTS,
    LAG_PAYER,
    SEGMENTS,
    TRIAL,
)
from cohortvalue.functions.dates import DateLike
from cohortvalue.functions.frames import stack
from cohortvalue.models.day0_payer import Day0PayerModel
from cohortvalue.models.lag_payer import LAG_FOREST, LagPayerModel
from cohortvalue.models.learners import Learner
from cohortvalue.models.storage import load_settings, save_settings
from cohortvalue.models.trial import TRIAL_LEARNER, TrialModel
from cohortvalue.operators import cohorts
from cohortvalue.operators.bounds import REPAIR_FLAGS
from cohortvalue.operators.features import FeatureEncoder
from cohortvalue.operators.geo import CountryGroups, TierRules
from cohortvalue.operators.multipliers import RATIO
from cohortvalue.operators.training_history import RunStatistics
from cohortvalue.runtime import map_concurrently

SegmentModel = TrialModel | Day0PayerModel | LagPayerModel

MODEL_TYPES = {TRIAL: TrialModel, DAY0_PAYER: Day0PayerModel, LAG_PAYER: LagPayerModel}

# Diagnostic columns that the trial and late payer models output alongside their forecasts.
DETAIL_COLUMN_TYPES = {
    "conversion_probability": "double",
    **dict.fromkeys(REPAIR_FLAGS, "boolean"),
}


def create_empty_predictions(signups: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the schema produced by scoring ``signups``."""
    column_types = {
        COUNTRY_GROUP: "string",
        "user_type": "string",
        **dict.fromkeys((*FORECASTS, RATIO), "double"),
    }
    return signups.limit(0).withColumns(
        {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
    )


@dataclass(frozen=True)
class ModelSettings:
    """Tunable settings for a scoring run."""

    window_days: int = cohorts.TRAINING_WINDOW_DAYS
    tier_rules: TierRules = TierRules()
    trial_learner: Learner = TRIAL_LEARNER
    lag_learner: Learner = LAG_FOREST
    day0_base: str = "eur_proceeds_d8"
    calibration_folds: int | None = None


def fit_segment(
    signups: DataFrame,
    products: DataFrame | None,
    segment: str,
    as_of: DateLike,
    settings: ModelSettings = ModelSettings(),
    encoders: Mapping[int, FeatureEncoder] | None = None,
) -> SegmentModel:
    """Train one segment's model on signups that had matured by ``as_of``. Country groups must already be assigned."""
    training_sets = cohorts.SegmentRun.cut(
        signups, segment, as_of, settings.window_days
    ).training.values()
    if segment == DAY0_PAYER:
        return Day0PayerModel(base=settings.day0_base).fit(*training_sets)
    if segment == TRIAL:
        return TrialModel(settings.trial_learner).fit(*training_sets, encoders)
    model = LagPayerModel(
        products, settings.lag_learner, calibration_folds=settings.calibration_folds
    )
    return model.fit(*training_sets, encoders)


@dataclass(frozen=True)
class ProceedsModel:
    """Fitted tiers and segment models."""

    groups: CountryGroups
    segments: Mapping[str, SegmentModel]

    @classmethod
    def fit(
        cls,
        signups: DataFrame,
        products: DataFrame | None,
        as_of: DateLike,
        settings: ModelSettings = ModelSettings(),
        segments: Iterable[str] = SEGMENTS,
        statistics: RunStatistics | None = None,
    ) -> "ProceedsModel":
        """Train the ``segments`` models concurrently on signups matured by ``as_of``. Later rows are never read.

        ``statistics`` optionally supplies precomputed tiers and encoders for that date.
        """
        statistics = statistics or RunStatistics(
            CountryGroups.learn(signups, as_of, settings.tier_rules), {}
        )
        tiered_df = statistics.groups.assign(signups)

        def fit(segment: str) -> tuple[str, SegmentModel]:
            return segment, fit_segment(
                tiered_df,
                products,
                segment,
                as_of,
                settings,
                statistics.encoders.get(segment),
            )

        return cls(
            statistics.groups,
            dict(map_concurrently(signups.sparkSession, fit, segments)),
        )

    def predict(self, signups: DataFrame, with_details: bool = False) -> DataFrame:
        """Return signups in the fitted segments with country group, ``user_type``, forecasts and day-0 multiplier.

        ``with_details`` adds the columns in ``DETAIL_COLUMN_TYPES``, each null outside the segment that produces it.
        """
        segmented_df = cohorts.with_segment(self.groups.assign(signups))
        empty_df = create_empty_predictions(signups)
        if with_details:
            empty_df = empty_df.withColumns(
                {
                    name: lit(None).cast(dtype)
                    for name, dtype in DETAIL_COLUMN_TYPES.items()
                }
            )
        scored_dfs = (
            model.predict(cohorts.filter_segment(segmented_df, segment))
            for segment, model in self.segments.items()
        )
        return stack([empty_df, *scored_dfs]).select(*empty_df.columns)

    def in_batches(self) -> "ProceedsModel":
        """Return a copy for batch scoring of whole tables. Only the late payer model has enough trees to benefit."""
        batched = {
            name: model.in_batches() if name == LAG_PAYER else model
            for name, model in self.segments.items()
        }
        return replace(self, segments=batched)

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        spark = self.groups.tiers.table.sparkSession
        self.groups.tiers.table.write.parquet(f"{path}/tiers")
        map_concurrently(
            spark,
            lambda segment: self.segments[segment].save(spark, f"{path}/{segment}"),
            self.segments,
        )
        save_settings(spark, path, {"segments": list(self.segments)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProceedsModel":
        """Load a model written by ``save``."""
        segments = load_settings(spark, path)["segments"]
        models = map_concurrently(
            spark,
            lambda name: MODEL_TYPES[name].load(spark, f"{path}/{name}"),
            segments,
        )
        return cls(
            CountryGroups.of(spark.read.parquet(f"{path}/tiers")),
            dict(zip(segments, models)),
        )
