"""Forecast components as MLlib stages, for use with other stages in a ``Pipeline`` or ``CrossValidator``.

Fitted stages preserve all input rows, and are saved and loaded with their enclosing ``PipelineModel``.
"""

from dataclasses import replace
from datetime import date

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from cohortvalue.columns import FORECASTS
from cohortvalue.functions.dates import DateLike, as_date
from cohortvalue.models.proceeds import (
    MODEL_TYPES,
    ModelSettings,
    ProceedsModel,
    SegmentModel,
    fit_segment,
)
from cohortvalue.models.storage import load_encoder, save_encoder
from cohortvalue.operators import cohorts
from cohortvalue.operators.features import FeatureEncoder, FeatureSpec
from cohortvalue.operators.geo import CountryGroups, TierRules
from cohortvalue.operators.multipliers import RATIO

_OUTPUT_COLUMNS = (*FORECASTS, RATIO)


class _HasAsOf(Params):
    asOf = Param(
        Params._dummy(),
        "asOf",
        "the last day that training may know of",
        TypeConverters.toString,
    )

    @property
    def day(self) -> date:
        """The value of ``asOf`` as a date."""
        return as_date(self.getOrDefault(self.asOf))


class _HasSegment(_HasAsOf):
    segment = Param(
        Params._dummy(),
        "segment",
        "the user_type that is forecast",
        TypeConverters.toString,
    )


class _FittedStage(Model, MLWritable, MLReadable):
    """Base class for stages that save their ``fitted`` state in a directory alongside their params."""

    def __init__(self, fitted: object = None, **params: object) -> None:
        super().__init__()
        self.fitted = fitted
        self._set(**params)

    def write(self) -> MLWriter:
        """Return the writer used by ``save``."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader used by ``load``."""
        return _StageReader(cls)

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state to a new directory."""
        raise NotImplementedError

    def load_fitted(self, spark: SparkSession, path: str) -> object:
        """Load the fitted state written by ``save_fitted``."""
        raise NotImplementedError


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.save_fitted(self.sparkSession, f"{path}/fitted")
        super().saveImpl(path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage.fitted = stage.load_fitted(self.sparkSession, f"{path}/fitted")
        return stage


class RevenueTiersModel(_FittedStage, _HasAsOf):
    """Adds ``signup_country_group``."""

    fitted: CountryGroups

    def _transform(self, signups: DataFrame) -> DataFrame:
        return self.fitted.assign(signups)

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        self.fitted.tiers.table.write.parquet(path)

    def load_fitted(self, spark: SparkSession, path: str) -> CountryGroups:
        return CountryGroups.of(spark.read.parquet(path))


class RevenueTiers(Estimator, _HasAsOf):
    """Fits revenue tiers for countries and US states from signups up to ``as_of``."""

    def __init__(self, as_of: DateLike, rules: TierRules = TierRules()) -> None:
        super().__init__()
        self.rules = rules
        self._set(asOf=str(as_date(as_of)))

    def _fit(self, signups: DataFrame) -> RevenueTiersModel:
        return RevenueTiersModel(
            CountryGroups.learn(signups, self.day, self.rules), asOf=str(self.day)
        )


class FeatureEncodingModel(_FittedStage, HasOutputCol):
    """Adds a sparse vector of imputed, scaled and one-hot encoded features."""

    fitted: FeatureEncoder

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.fitted.with_vector(df, self.getOutputCol())

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        save_encoder(spark, path, self.fitted)

    def load_fitted(self, spark: SparkSession, path: str) -> FeatureEncoder:
        return load_encoder(spark, path)


class FeatureEncoding(Estimator, HasOutputCol):
    """Fits imputation, scaling and one-hot encoding for ``spec`` on all rows, for any downstream MLlib estimator."""

    scaled = Param(
        Params._dummy(),
        "scaled",
        "whether numeric features are standardised",
        TypeConverters.toBoolean,
    )

    def __init__(self, spec: FeatureSpec, output: str = "features") -> None:
        super().__init__()
        self.spec = spec
        self._set(outputCol=output, scaled=spec.scaled)

    def _fit(self, df: DataFrame) -> FeatureEncodingModel:
        encoder = FeatureEncoder.fit(
            df, replace(self.spec, scaled=self.getOrDefault(self.scaled))
        )
        return FeatureEncodingModel(encoder, outputCol=self.getOutputCol())


class SegmentForecastModel(_FittedStage, _HasSegment):
    """Adds ``user_type`` and its segment's forecasts and any multiplier. Other rows keep their values or get null."""

    fitted: SegmentModel

    def _transform(self, signups: DataFrame) -> DataFrame:
        missing_cols = {
            name: lit(None).cast("double")
            for name in _OUTPUT_COLUMNS
            if name not in signups.columns
        }
        segmented_df = cohorts.with_segment(signups).withColumns(missing_cols)
        scored_df = self.fitted.predict(
            segmented_df.withColumn("_earlier", struct(*_OUTPUT_COLUMNS))
        )
        in_segment = col("user_type") == self.getOrDefault(self.segment)
        outputs = {
            name: when(in_segment, col(name)).otherwise(col("_earlier")[name])
            for name in _OUTPUT_COLUMNS
        }
        return scored_df.withColumns(outputs).select(*segmented_df.columns)

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        self.fitted.save(spark, path)

    def load_fitted(self, spark: SparkSession, path: str) -> SegmentModel:
        return MODEL_TYPES[self.getOrDefault(self.segment)].load(spark, path)


class SegmentForecast(Estimator, _HasSegment):
    """Trains one segment's model on signups that had matured by ``as_of``. Country groups must already be assigned.

    If set, ``numTrees`` and ``maxDepth`` override the learner in ``settings``, so a grid search can tune them.
    """

    numTrees = Param(
        Params._dummy(), "numTrees", "trees or boosting steps", TypeConverters.toInt
    )
    maxDepth = Param(
        Params._dummy(), "maxDepth", "the depth of each tree", TypeConverters.toInt
    )

    def __init__(
        self,
        segment: str,
        as_of: DateLike,
        products: DataFrame | None = None,
        settings: ModelSettings = ModelSettings(),
    ) -> None:
        super().__init__()
        self.products, self.settings = products, settings
        self._set(segment=segment, asOf=str(as_date(as_of)))

    def _fit(self, signups: DataFrame) -> SegmentForecastModel:
        tunable_params = {"n_estimators": self.numTrees, "max_depth": self.maxDepth}
        overrides = {
            name: self.getOrDefault(param)
            for name, param in tunable_params.items()
            if self.isSet(param)
        }
        learners = {
            key: replace(getattr(self.settings, key), **overrides)
            for key in ("trial_learner", "lag_learner")
        }
        segment = self.getOrDefault(self.segment)
        fitted = fit_segment(
            signups,
            self.products,
            segment,
            self.day,
            replace(self.settings, **learners),
        )
        return SegmentForecastModel(fitted, segment=segment, asOf=str(self.day))


def as_pipeline(model: ProceedsModel, as_of: DateLike) -> PipelineModel:
    """Convert a fitted model to a ``PipelineModel``: a revenue tiers stage followed by one stage per segment."""
    date_str = str(as_date(as_of))
    stages = (
        SegmentForecastModel(fitted, segment=name, asOf=date_str)
        for name, fitted in model.segments.items()
    )
    return PipelineModel([RevenueTiersModel(model.groups, asOf=date_str), *stages])
