"""Frequency-weighted aggregates, where one row may represent several identical rows."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from cohortvalue.functions.numeric import total

WEIGHT = "weight"


@dataclass(frozen=True)
class Weights:
    """Frequency weights read from the column ``name``. If no column is given, every row has weight 1."""

    name: str | None = None

    @property
    def column(self) -> Column:
        """The weight of a row."""
        return col(self.name) if self.name else lit(1)

    def count(self, condition: Column | None = None) -> Column:
        """Return the weighted row count, optionally filtered by ``condition``."""
        return total(self.column if condition is None else when(condition, self.column))

    def mean(self, value: Column) -> Column:
        """Return the weighted mean of the non-null values. For booleans, this is the fraction that are true."""
        return try_divide(
            F.sum(self.column * value.cast("double")), self.count(value.isNotNull())
        )


UNWEIGHTED = Weights()
WEIGHTED = Weights(WEIGHT)
