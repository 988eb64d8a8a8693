"""Late payer model: for each horizon, weight each product's expected proceeds by its purchase probability."""

from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    inline,
    least,
    lit,
    struct,
    zip_with,
)

from cohortvalue.columns import HORIZONS, actual, expected
from cohortvalue.errors import EmptyTrainingSetError, NotFittedError
from cohortvalue.functions import labels
from cohortvalue.functions.frames import (
    array_literal,
    select_existing_columns,
    alias_columns,
)
from cohortvalue.models.calibration import CrossFitSettings
from cohortvalue.models.classifier import Classifier
from cohortvalue.models.ensemble import Ensemble
from cohortvalue.models.learners import BoostedTrees, Learner, RandomForest
from cohortvalue.models.storage import load_settings, save_settings
from cohortvalue.operators.bounds import repair_forecasts
from cohortvalue.operators.features import LAG_FEATURES, FeatureEncoder, FeatureSpec
from cohortvalue.operators.purchase_classes import (
    PurchaseClasses,
    fit_classes,
    with_class_index,
)
from cohortvalue.runtime import cached, run_concurrently, map_concurrently

# Random forest is the default: it trains all trees in a few passes, whereas boosting needs one per level of each tree.
LAG_FOREST = RandomForest(n_estimators=100, max_depth=6, subsample=0.8, colsample=0.8)
LAG_BOOSTING = BoostedTrees(
    n_estimators=100,
    max_depth=6,
    learning_rate=0.1,
    subsample=0.8,
    colsample_bytree=0.8,
)
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class _HorizonModel:
    classes: PurchaseClasses
    classifier: Classifier


class LagPayerModel:
    """Forecasts proceeds for signups with no trial or payment on day 0. ``products`` supplies fallback list prices.

    Setting ``calibration_folds`` to two or more calibrates the purchase probability, at one extra fit per fold.
    """

    def __init__(
        self,
        products: DataFrame | None = None,
        learner: Learner = LAG_FOREST,
        features: FeatureSpec = LAG_FEATURES,
        calibration_folds: int | None = None,
    ):
        self.products = products
        self.learner = learner
        self.features = features
        self.calibration_folds = calibration_folds
        self._horizons: Mapping[int, _HorizonModel] = {}

    def fit(
        self,
        training_d8: DataFrame,
        training_d100: DataFrame,
        encoders: Mapping[int, FeatureEncoder] | None = None,
    ) -> "LagPayerModel":
        """Fit one model per horizon on its matured late payers, reusing any ``encoders`` already fitted on them."""
        training_sets = dict(zip(HORIZONS, (training_d8, training_d100)))

        def fit_horizon(horizon: int) -> _HorizonModel:
            return self._fit_horizon(
                horizon, training_sets[horizon], (encoders or {}).get(horizon)
            )

        self._horizons = dict(
            zip(
                HORIZONS,
                map_concurrently(training_d8.sparkSession, fit_horizon, HORIZONS),
            )
        )
        return self

    def ensemble(self, horizon: int) -> Ensemble:
        """Return the fitted tree ensemble for ``horizon``."""
        return self._fitted()[horizon].classifier.ensemble

    def in_batches(self) -> "LagPayerModel":
        """Return a copy of the fitted model for batch scoring of whole tables; see ``Ensemble.in_batches``."""
        batched = copy(self)
        fitted = self._fitted().items()
        batched._horizons = {
            horizon: _HorizonModel(m.classes, m.classifier.in_batches())
            for horizon, m in fitted
        }
        return batched

    def class_probabilities(
        self, signups: DataFrame, horizons: Sequence[int] = HORIZONS
    ) -> DataFrame:
        """Return one row per signup, ``horizon`` and ``class_name``, with its ``probability``."""
        class_arrays = (
            _named_probabilities(self._fitted()[horizon].classes)
            for horizon in horizons
        )
        return self._classify(signups, horizons).select(
            *signups.columns, inline(concat(*class_arrays))
        )

    def purchase_probability(self, signups: DataFrame, horizon: int) -> DataFrame:
        """Add the ``probability`` of any purchase within ``horizon``."""
        prob = _purchase_probability(self._fitted()[horizon].classes)
        return (
            self._classify(signups, [horizon])
            .withColumn("probability", prob)
            .drop(_probabilities_column_name(horizon))
        )

    def predict(self, signups: DataFrame) -> DataFrame:
        """Add each horizon's purchase probability and forecast, plus the flags from ``repair_forecasts``."""
        columns = {}
        for horizon, model in self._fitted().items():
            columns[f"purchase_probability_d{horizon}"] = _purchase_probability(
                model.classes
            )
            columns[expected(horizon)] = _weighted_sum(horizon, model.classes.values)
        return repair_forecasts(
            self._classify(signups)
            .withColumns(columns)
            .drop(*map(_probabilities_column_name, HORIZONS))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted model to a new directory."""
        models = self._fitted()
        map_concurrently(
            spark,
            lambda horizon: models[horizon].classifier.save(
                spark, f"{path}/d{horizon}"
            ),
            models,
        )
        save_settings(
            spark,
            path,
            {f"d{horizon}": asdict(model.classes) for horizon, model in models.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LagPayerModel":
        """Load a fitted model written by ``save``."""
        model = cls()
        settings = load_settings(spark, path)
        model._horizons = {
            classes["horizon"]: _HorizonModel(
                PurchaseClasses(**classes), Classifier.load(spark, f"{path}/{name}")
            )
            for name, classes in settings.items()
        }
        return model

    def _fit_horizon(
        self, horizon: int, training_df: DataFrame, encoder: FeatureEncoder | None
    ) -> _HorizonModel:
        key_cols = [*self.features.columns]
        if self.calibration_folds:
            key_cols += [
                name
                for name in ("user_id", "report_date")
                if name in training_df.columns
            ]
        with cached(
            select_existing_columns(
                training_df, [*key_cols, "product_name", actual(horizon)]
            )
        ) as df:
            class_table, fitted_encoder = run_concurrently(
                df.sparkSession,
                lambda: fit_classes(df, horizon, self.products),
                lambda: encoder or FeatureEncoder.fit(df, self.features),
            )
            classes = PurchaseClasses.of(horizon, class_table)
            if not classes.names:
                raise EmptyTrainingSetError(
                    f"There are no late payers matured to day {horizon} to train on."
                )
            calibration = None
            if self.calibration_folds and labels.NO_PURCHASE in classes.names:
                calibration = CrossFitSettings(
                    classes.names.index(labels.NO_PURCHASE),
                    key_cols,
                    self.calibration_folds,
                )
            labelled_df = with_class_index(df, horizon, class_table)
            label = col("class_index")
            classifier = Classifier.fit(
                labelled_df,
                label,
                classes.sizes,
                fitted_encoder,
                self.learner,
                calibration,
            )
        return _HorizonModel(classes, classifier)

    def _classify(
        self, signups: DataFrame, horizons: Sequence[int] = HORIZONS
    ) -> DataFrame:
        for horizon in horizons:
            signups = self._fitted()[horizon].classifier.predict(
                signups, _probabilities_column_name(horizon)
            )
        return signups

    def _fitted(self) -> Mapping[int, _HorizonModel]:
        if not self._horizons:
            raise NotFittedError("Fit the late payer model before using it.")
        return self._horizons


def _probabilities_column_name(horizon: int) -> str:
    return f"_chances_d{horizon}"


def _named_probabilities(classes: PurchaseClasses) -> Column:
    def to_struct(name: Column, prob: Column) -> Column:
        return struct(
            *alias_columns(
                {"horizon": classes.horizon, "class_name": name, "probability": prob}
            )
        )

    return zip_with(
        array_literal(classes.names, "string"),
        _probabilities_column_name(classes.horizon),
        to_struct,
    )


def _purchase_probability(classes: PurchaseClasses) -> Column:
    is_purchase = [name != labels.NO_PURCHASE for name in classes.names]
    return least(_weighted_sum(classes.horizon, is_purchase), lit(1.0))


def _weighted_sum(horizon: int, weights: Sequence[float]) -> Column:
    weight_array = array_literal(map(float, weights), "double")
    terms = zip_with(
        _probabilities_column_name(horizon),
        weight_array,
        lambda prob, weight: prob * weight,
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
