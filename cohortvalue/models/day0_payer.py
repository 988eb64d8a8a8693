"""The day-0 payer model, which multiplies observed proceeds by the growth ratio of similar payers."""

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.errors import NotFittedError
from cohortvalue.models.storage import load_settings, save_settings
from cohortvalue.operators.joins import Lookup
from cohortvalue.operators.multipliers import (
    MIN_CELL_ROWS,
    apply_multipliers,
    fit_multipliers,
)


class Day0PayerModel:
    """Forecasts proceeds by scaling the ``base`` column with fitted multipliers.

    Day-8 proceeds are incomplete for a recent cohort and introduce look-ahead bias in a backtest; pass
    ``base="eur_proceeds_d0"`` to forecast using only data available on the day of signup.
    """

    def __init__(
        self, min_cell_rows: int = MIN_CELL_ROWS, base: str = "eur_proceeds_d8"
    ):
        self.min_cell_rows = min_cell_rows
        self.base = base
        self._multipliers: Lookup | None = None

    def fit(self, training: DataFrame) -> "Day0PayerModel":
        """Fit multipliers on day-0 payers who are past day 100. If there are none, day-100 forecasts are null."""
        self._multipliers = Lookup.of(fit_multipliers(training, self.min_cell_rows))
        return self

    def predict(self, payers: DataFrame) -> DataFrame:
        """Add ``d100_to_d8_ratio``, its ``ratio_source`` and both forecasts."""
        return apply_multipliers(payers, self._fitted(), base=self.base)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted model to a new folder."""
        self._fitted().table.write.parquet(f"{folder}/multipliers")
        save_settings(
            spark, folder, {"min_cell_rows": self.min_cell_rows, "base": self.base}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Day0PayerModel":
        """Load a fitted model written by ``save``."""
        model = cls(**load_settings(spark, folder))
        model._multipliers = Lookup.of(spark.read.parquet(f"{folder}/multipliers"))
        return model

    def _fitted(self) -> Lookup:
        if self._multipliers is None:
            raise NotFittedError("Fit the day-0 payer model before using it.")
        return self._multipliers
