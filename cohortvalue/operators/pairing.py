"""Join a challenger forecast (``_new`` columns) to the incumbent production forecast (``_prod`` columns).

Neither table is unique on the join keys and every match counts, so the join is many-to-many. To limit fan-out, each
report uses the cheapest exact method: per-key aggregates of each side where possible, which avoids the row-level join,
or otherwise ``weighted_pairs``, which deduplicates first. Only results that list individual matches run the full join.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, lit, struct, when

from cohortvalue.columns import AD_DIMENSIONS
from cohortvalue.errors import NothingToCompareError
from cohortvalue.functions.dates import is_in_dates
from cohortvalue.functions.frames import (
    select_existing_columns,
    alias_columns,
    require_columns,
    stack,
)
from cohortvalue.functions.numeric import total, nan_to_null
from cohortvalue.functions.weights import WEIGHT
from cohortvalue.operators.accuracy import with_errors
from cohortvalue.operators.gaps import sum_pairwise_differences, value_counts
from cohortvalue.operators.joins import (
    skew_join,
    bucketed_join,
    count_rows_per_key,
    weighted_join,
)
from cohortvalue.runtime import checkpoint

logger = logging.getLogger(__name__)

ADGROUP_KEYS = ("report_date", "adgroup_id")
FALLBACK_KEYS = ("report_date", "channel_group", "marketing_network_id")
STRICT_KEYS = (
    *FALLBACK_KEYS,
    "account_id",
    "campaign_id",
    "adgroup_id",
    "target_market",
)
KEY_SETS = {"adgroup": ADGROUP_KEYS, "strict": STRICT_KEYS, "fallback": FALLBACK_KEYS}

# Forecasts below this threshold (in EUR) are treated as zero.
MIN_FORECAST = 1.0

# Map the four compared measures to their source columns in each table.
CHALLENGER_MEASURES = {
    "signups_new": "total_users",
    "spend_new": "total_spend",
    "actual_new": "eur_proceeds_d8",
    "forecast_new": "expected_proceeds_d8",
}
INCUMBENT_MEASURES = {
    "signups_prod": "signups",
    "spend_prod": "eur_marketing_spend",
    "actual_prod": "eur_b2c_proceeds_d8",
    "forecast_prod": "eur_exp_proceeds_d8",
}
PAIR_MEASURES = tuple(
    name for pair in zip(CHALLENGER_MEASURES, INCUMBENT_MEASURES) for name in pair
)


@dataclass(frozen=True)
class ForecastSides:
    """The two forecast tables with standardized column names, before joining.

    ``challenger`` and ``incumbent`` may still contain NaN, which allows predicate pushdown on monetary columns. All
    other operations use ``new`` and ``prod``, where NaN is replaced with null.
    """

    challenger: DataFrame
    incumbent: DataFrame

    @classmethod
    def of(cls, challenger: DataFrame, incumbent: DataFrame) -> "ForecastSides":
        """Create an instance from two conformed tables without filtering any rows."""
        return cls(
            _select_join_columns(challenger, CHALLENGER_MEASURES),
            _select_join_columns(incumbent, INCUMBENT_MEASURES),
        )

    @cached_property
    def new(self) -> DataFrame:
        """The challenger table with NaN replaced by null."""
        return _replace_nan_with_null(self.challenger)

    @cached_property
    def prod(self) -> DataFrame:
        """The incumbent table with NaN replaced by null."""
        return _replace_nan_with_null(self.incumbent)

    def on_challenger_dates(self) -> "ForecastSides":
        """Filter the incumbent to the report dates present in the challenger."""
        report_dates = [
            row.report_date
            for row in self.challenger.select("report_date").distinct().collect()
        ]
        return ForecastSides(
            self.challenger,
            self.incumbent.filter(is_in_dates("report_date", report_dates)),
        )

    def comparable(self) -> "ForecastSides":
        """Keep challenger rows with positive spend and incumbent rows with a forecast."""
        challenger_with_spend = self.challenger.filter(
            (col("spend_new") > 0) & _is_not_missing("spend_new")
        )
        return ForecastSides(
            challenger_with_spend,
            self.incumbent.filter(_is_not_missing("forecast_prod")),
        )

    def cleaned(self, min_forecast: float = MIN_FORECAST) -> "ForecastSides":
        """Keep ``comparable`` rows with both an actual and a forecast, and set forecasts below ``min_forecast`` to 0."""

        def clean(df: DataFrame, actual_col: str, forecast_col: str) -> DataFrame:
            thresholded = when(col(forecast_col) < min_forecast, 0.0).otherwise(
                col(forecast_col)
            )
            return df.filter(
                _is_not_missing(actual_col) & _is_not_missing(forecast_col)
            ).withColumn(forecast_col, thresholded)

        sides = self.comparable()
        return ForecastSides(
            clean(sides.challenger, "actual_new", "forecast_new"),
            clean(sides.incumbent, "actual_prod", "forecast_prod"),
        )

    def common_keys(self, keys: Sequence[str]) -> DataFrame:
        """Return the distinct keys present on both sides, using null-safe equality."""
        return (
            self.new.select(*keys)
            .distinct()
            .intersect(self.prod.select(*keys).distinct())
        )

    def choose_keys(self, *key_sets: Sequence[str]) -> list[str]:
        """Return the first set of join keys that produces a match, omitting columns missing from either side."""
        for key_set in key_sets:
            keys = [
                key
                for key in key_set
                if key in self.new.columns and key in self.prod.columns
            ]
            if len(keys) < len(key_set):
                logger.warning(
                    "Leaving out join keys that a side lacks: %s",
                    sorted(set(key_set) - set(keys)),
                )
            if not self.common_keys(keys).isEmpty():
                logger.info("Pairing forecasts on %s", ", ".join(keys))
                return keys
            logger.warning("No rows match on %s", ", ".join(keys))
        for name, side in (("challenger", self.new), ("incumbent", self.prod)):
            if side.isEmpty():
                raise NothingToCompareError(f"The {name} has no rows to compare.")
        raise NothingToCompareError(
            "The two forecasts share no rows, even on the most lenient keys."
        )

    def pairs(self, keys: Sequence[str] = ADGROUP_KEYS) -> DataFrame:
        """Return one row per match, with the challenger's dimensions and both models' errors against its actual."""
        return self._with_errors(
            skew_join(self.new, self.prod.select(*keys, *INCUMBENT_MEASURES), keys)
        )

    def colocated_pairs(
        self, keys: Sequence[str] = ADGROUP_KEYS, database: str | None = None
    ) -> DataFrame:
        """Return ``pairs`` using a bucketed join, so each side is shuffled only once for multiple consumers."""
        incumbent = self.prod.select(*keys, *INCUMBENT_MEASURES)
        return self._with_errors(bucketed_join(self.new, incumbent, keys, database))

    def weighted_pairs(
        self, columns: Sequence[str], keys: Sequence[str] = ADGROUP_KEYS
    ) -> DataFrame:
        """Join the sides, keeping only ``keys`` and ``columns``. Each row represents ``weight`` identical matches."""
        sides = (self.new, self.prod.select(*keys, *INCUMBENT_MEASURES))
        return weighted_join(
            *(select_existing_columns(side, [*keys, *columns]) for side in sides), keys
        )

    def matched_challenger_rows(self, keys: Sequence[str] = ADGROUP_KEYS) -> DataFrame:
        """Return each matched challenger row once, with its match count as ``weight``."""
        return skew_join(
            self.new, self.prod.groupBy(*keys).agg(count("*").alias(WEIGHT)), keys
        )

    def key_overlap(
        self, key_sets: Mapping[str, Sequence[str]] = KEY_SETS
    ) -> DataFrame:
        """Count distinct keys per side, common keys and join output rows for each candidate key set."""
        in_new = col("n_left") > 0
        in_prod = col("n_right") > 0
        counts = {
            "n_keys_new": count_if(in_new),
            "n_keys_prod": count_if(in_prod),
            "n_common_keys": count_if(in_new & in_prod),
            "n_pairs": total(col("n_left") * col("n_right")),
        }
        return stack(
            count_rows_per_key(self.new, self.prod, keys).agg(
                *alias_columns({"key_set": name, **counts})
            )
            for name, keys in key_sets.items()
        )

    def date_coverage(self, keys: Sequence[str] = ADGROUP_KEYS) -> DataFrame:
        """Count each side's ``comparable`` rows, their matches, and matches with missing values per challenger date."""
        has_spend = col("spend_new") > 0
        missing_actual = col("actual_new").isNull()
        missing_forecast = col("forecast_new").isNull()
        has_prod_forecast = col("forecast_prod").isNotNull()
        key_aggs = {
            "listed": count("is_new"),
            "new": count_if(has_spend),
            "new_no_actual": count_if(has_spend & missing_actual),
            "new_no_forecast": count_if(has_spend & missing_forecast),
            "new_complete": count_if(has_spend & ~missing_actual & ~missing_forecast),
            "prod": count_if(has_prod_forecast),
            "prod_no_actual": count_if(has_prod_forecast & col("actual_prod").isNull()),
        }
        daily_exprs = {
            "listed": "listed",
            "n_new": "new",
            "n_prod": "prod",
            "n_pairs": "new * prod",
            "n_null_actual_new": "new_no_actual * prod",
            "n_null_forecast_new": "new_no_forecast * prod",
            "n_null_actual_prod": "new * prod_no_actual",
            "n_complete": "new_complete * (prod - prod_no_actual)",
        }
        return (
            stack([self.new.withColumn("is_new", lit(True)), self.prod])
            .groupBy(*keys)
            .agg(*alias_columns(key_aggs))
            .groupBy("report_date")
            .agg(
                *alias_columns(
                    {name: F.sum(F.expr(expr)) for name, expr in daily_exprs.items()}
                )
            )
            .filter("listed > 0")
            .drop("listed")
        )

    def adgroup_totals(self) -> DataFrame:
        """Compute each ad group's totals over its ``pairs``, with each model's errors against its own actuals.

        Channel and network take their earliest non-null values.
        """
        measures = ("spend", "actual", "forecast")
        dimensions = ("channel_group", "marketing_network_id")

        def aggregate_daily(
            df: DataFrame, model: str, *extra_aggs: Column
        ) -> DataFrame:
            sums = {
                f"{measure}_{model}": total(f"{measure}_{model}")
                for measure in measures
            }
            return df.groupBy(*ADGROUP_KEYS).agg(
                count("*").alias(f"n_{model}"), *alias_columns(sums), *extra_aggs
            )

        def get_earliest_non_null(column: str) -> Column:
            return F.min(when(col(column).isNotNull(), struct("report_date", column)))[
                column
            ]

        daily_new = aggregate_daily(
            self.new, "new", *alias_columns({name: F.min(name) for name in dimensions})
        )
        totals = {name: get_earliest_non_null(name) for name in dimensions} | {
            "n_pairs": F.sum(col("n_new") * col("n_prod"))
        }
        for measure in measures:
            totals[f"{measure}_new"] = F.sum(col(f"{measure}_new") * col("n_prod"))
            totals[f"{measure}_prod"] = F.sum(col(f"{measure}_prod") * col("n_new"))
        joined = daily_new.join(aggregate_daily(self.prod, "prod"), list(ADGROUP_KEYS))
        return with_errors(
            joined.groupBy("adgroup_id").agg(*alias_columns(totals)), own_actuals=True
        )

    def pooled_errors(self, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
        """Compute MAE and RMSE per ``by`` group over all matches on coarse ``keys``. Requires ``cleaned`` sides.

        Joining on coarse keys produces a Cartesian product within each key, so the sums are computed in closed form.
        The challenger's errors are derived from per-key totals. The incumbent's absolute errors require sorted values,
        and its squared errors are computed from the same values. This keeps the number of per-key totals low, since
        every task that reads a key has to shuffle them.
        """
        challenger_error = F.abs(col("forecast_new") - col("actual_new"))
        actuals = {"value": col("actual_new"), "new": 1, "own_error": challenger_error}
        forecasts = {"value": col("forecast_prod"), "prod": 1}
        values = stack(
            [
                self.new.select(*keys, *alias_columns(actuals)),
                self.prod.select(*keys, *alias_columns(forecasts)),
            ]
        )

        sums = {
            "n_pairs": count("new") * count("prod"),
            "abs_new": F.sum("own_error") * count("prod"),
            "square_new": F.sum(col("own_error") ** 2) * count("prod"),
        }
        key_totals = checkpoint(
            values.groupBy(*keys).agg(*alias_columns(sums | value_counts()))
        )
        error_terms = stack(
            [
                key_totals.filter("n_pairs > 0"),
                sum_pairwise_differences(values.drop("own_error"), key_totals, keys),
            ]
        )
        metrics = {
            "n_pairs": "sum(n_pairs)",
            "mae_new": "sum(abs_new) / sum(n_pairs)",
            "mae_prod": "sum(gaps) / sum(n_pairs)",
            "rmse_new": "sqrt(sum(square_new) / sum(n_pairs))",
            "rmse_prod": "sqrt(sum(squares) / sum(n_pairs))",
        }
        return error_terms.groupBy(*by).agg(
            *alias_columns({name: F.expr(metric) for name, metric in metrics.items()})
        )

    def _with_errors(self, joined: DataFrame) -> DataFrame:
        dimensions = [
            name for name in self.new.columns if name not in CHALLENGER_MEASURES
        ]
        return with_errors(joined.select(*dimensions, *PAIR_MEASURES))


def _is_not_missing(column: str) -> Column:
    return col(column).isNotNull() & ~isnan(column)


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def _select_join_columns(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    require_columns(df, ["report_date", *measures.values()], "comparing forecasts")
    return df.select(
        col("report_date").cast("date"),
        *(name for name in AD_DIMENSIONS if name in df.columns),
        *(col(source).alias(name) for name, source in measures.items()),
    )
