"""Revenue tiers: countries and US states grouped by the mean day-8 proceeds of their recent signups.

Models use the tier instead of the location, which pools low-volume locations and avoids retraining for new ones. Tiers
are always computed as of a date, so that later signups never leak into a historical run.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from cohortvalue.columns import COUNTRY_GROUP
from cohortvalue.functions import labels
from cohortvalue.functions.dates import AgeWindow, DateLike, as_date
from cohortvalue.functions.frames import (
    create_literal_table,
    alias_columns,
    explode_variants,
    stack,
)
from cohortvalue.operators.joins import Lookup

# Inclusive upper bound on mean day-8 proceeds, in EUR, for each tier.
US_TIERS = {"us_low": 3.0, "us_med": 5.0, "us_mod": 6.5, "us_high": float("inf")}
WORLD_TIERS = {
    "row_verylow": 1.1,
    "row_low": 2.5,
    "row_mod": 4.0,
    "row_high": 7.0,
    "row_veryhigh": float("inf"),
}

# Core markets have fixed groups regardless of revenue.
FIXED_GROUPS = {
    "IN": "in",
    "DE": "de_at",
    "AT": "de_at",
    "GB": "gb_ca_au",
    "CA": "gb_ca_au",
    "AU": "gb_ca_au",
}

# Placeholder codes that do not identify a real location.
PLACEHOLDER_COUNTRIES = ("A1", "ZZ", "WW")
UNKNOWN_STATE = "US-unknown"

OTHER = "other"
US_OTHER = "us_other"


@dataclass(frozen=True)
class TierRules:
    """Tiering criteria: the lookback window, a proceeds limit to exclude team-sized deals, and a minimum sample size."""

    window_days: int = 180
    max_proceeds: float = 1000.0
    min_rows: int = 10

    @property
    def window(self) -> AgeWindow:
        """The lookback window ending on the as-of date."""
        return AgeWindow(0, self.window_days - 1)


def compute_revenue_tiers(
    signups_df: DataFrame, as_of: DateLike, rules: TierRules = TierRules()
) -> DataFrame:
    """Return one row per ``geo`` with ``n_rows``, ``mean_d8`` and its group. Fixed groups have no statistics."""
    totals_df = _aggregate_proceeds_by_geo(
        signups_df.filter(rules.window.on(as_of)), rules
    )
    fixed_groups_df = signups_df.sparkSession.range(1, numPartitions=1).select(
        _explode_fixed_groups()
    )
    return stack([_assign_tiers(totals_df, rules), fixed_groups_df])


def compute_tier_history(
    signups_df: DataFrame, run_dates: Sequence[date], rules: TierRules = TierRules()
) -> DataFrame:
    """Return the ``compute_revenue_tiers`` output for each ``as_of`` in ``run_dates``, scanning the signups once."""
    return _compute_tiers_for_dates(
        run_dates,
        _aggregate_proceeds_by_geo(signups_df, rules, by=["report_date"]),
        rules,
    )


def tier_proceeds(rules: TierRules = TierRules()) -> Column:
    """Return a signup's day-8 proceeds if it is eligible for tiering, otherwise null."""
    return when(_is_tier_eligible(rules), col("eur_proceeds_d8"))


def tier_sums(rules: TierRules = TierRules()) -> dict[str, Column]:
    """Return the additive aggregates used to compute tiers."""
    return {
        "n_rows": count(tier_proceeds(rules)),
        "sum_d8": F.sum(tier_proceeds(rules)),
    }


def location() -> dict[str, Column]:
    """Return the column expressions that determine a signup's country group."""
    return {"geo": labels.geo(), "has_user": col("user_id").isNotNull()}


@dataclass(frozen=True)
class CountryGroups:
    """A tier lookup for signups, holding either a single set of tiers or one per ``inference_date``."""

    tiers: Lookup

    @classmethod
    def of(cls, tiers: DataFrame) -> "CountryGroups":
        """Wrap precomputed tiers: any table with one row per ``geo`` and its ``signup_country_group``."""
        return cls(Lookup.of(tiers.select("geo", COUNTRY_GROUP)))

    @classmethod
    def learn(
        cls, signups_df: DataFrame, as_of: DateLike, rules: TierRules = TierRules()
    ) -> "CountryGroups":
        """Fit tiers on ``signups_df``, which may differ from the data they will be applied to."""
        return cls.of(compute_revenue_tiers(signups_df, as_of, rules))

    @classmethod
    def learn_daily(
        cls,
        totals_df: DataFrame,
        run_dates: Sequence[date],
        rules: TierRules = TierRules(),
    ) -> "CountryGroups":
        """Fit tiers for each run date from ``tier_sums`` grouped by ``report_date``, ``geo`` and any other columns.

        Rows are then assigned groups using the tiers for their ``inference_date``.
        """
        history_df = _compute_tiers_for_dates(
            run_dates,
            _merge_daily_totals(totals_df.filter("n_rows > 0"), "report_date"),
            rules,
        )
        return cls(
            Lookup.of(
                history_df.select(
                    col("as_of").alias("inference_date"), "geo", COUNTRY_GROUP
                )
            )
        )

    def on(self, run_date: DateLike) -> "CountryGroups":
        """Filter the tiers from ``learn_daily`` to a single run date."""
        tiers_df = self.tiers.table.filter(col("inference_date") == as_date(run_date))
        return CountryGroups(self.tiers.narrowed(tiers_df.drop("inference_date")))

    def assign(self, signups_df: DataFrame) -> DataFrame:
        """Add ``signup_country_group``. Unmatched locations get ``other`` for users and null for spend-only rows."""
        return self.assign_located(signups_df.withColumns(location()))

    def rolling_totals(
        self,
        daily_df: DataFrame,
        run_dates: Sequence[date],
        window: AgeWindow,
        keys: Sequence[str],
        sum_cols: Iterable[str],
    ) -> DataFrame:
        """Sum ``sum_cols`` by ``inference_date``, ``keys`` and country group, using each run date's window and tiers.

        A signup's group can change between run dates, so ``daily_df`` holds totals per day, ``keys`` and ``location``.
        Only these totals are replicated for each run date and re-aggregated.
        """
        # The totals are small until replicated per run date, so repartition first to use all cores.
        daily_df = daily_df.repartition(
            daily_df.sparkSession.sparkContext.defaultParallelism, *keys, "geo"
        )
        tiered_df = self.assign_located(window.assign(daily_df, run_dates))
        return tiered_df.groupBy("inference_date", *keys, COUNTRY_GROUP).agg(
            *alias_columns({name: F.sum(name) for name in sum_cols})
        )

    def assign_located(self, df: DataFrame) -> DataFrame:
        """Replace the ``location`` columns with the country group, like ``assign`` for totals that already have them."""
        join_keys = [name for name in self.tiers.table.columns if name != COUNTRY_GROUP]
        group = coalesce(COUNTRY_GROUP, when(col("has_user"), OTHER))
        return (
            self.tiers.attach(df, join_keys)
            .withColumn(COUNTRY_GROUP, group)
            .drop("geo", "has_user")
        )


def with_country_group(
    signups_df: DataFrame,
    as_of: DateLike | None = None,
    tiers: DataFrame | None = None,
    learn_from: DataFrame | None = None,
    rules: TierRules = TierRules(),
) -> DataFrame:
    """Add ``signup_country_group`` from precomputed ``tiers``, or from tiers fitted as of a date (default: today).

    Tiers are fitted on ``learn_from`` if given, otherwise on ``signups_df``.
    """
    if tiers is None:
        tiers = compute_revenue_tiers(
            signups_df if learn_from is None else learn_from,
            as_of or date.today(),
            rules,
        )
    return CountryGroups.of(tiers).assign(signups_df)


def _is_tier_eligible(rules: TierRules) -> Column:
    is_eligible_geo = (
        ~col("signup_country").isin(*FIXED_GROUPS, *PLACEHOLDER_COUNTRIES)
        & labels.geo().isNotNull()
    )
    return is_eligible_geo & (col("eur_proceeds_d8") < rules.max_proceeds)


def _aggregate_proceeds_by_geo(
    signups_df: DataFrame, rules: TierRules, by: Sequence[str] = ()
) -> DataFrame:
    return (
        signups_df.filter(_is_tier_eligible(rules))
        .groupBy(*by, labels.geo().alias("geo"))
        .agg(*alias_columns(tier_sums(rules)))
    )


def _merge_daily_totals(totals_df: DataFrame, date_column: str) -> DataFrame:
    return totals_df.groupBy(date_column, "geo").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("sum_d8").alias("sum_d8")
    )


def _compute_tiers_for_dates(
    run_dates: Sequence[date], daily_df: DataFrame, rules: TierRules
) -> DataFrame:
    totals_df = _merge_daily_totals(
        rules.window.assign(daily_df, run_dates, "as_of"), "as_of"
    )
    calendar_df = create_literal_table(
        daily_df.sparkSession, [(run_date,) for run_date in run_dates], "as_of date"
    )
    return stack(
        [
            _assign_tiers(totals_df, rules),
            calendar_df.select("as_of", _explode_fixed_groups()),
        ]
    )


def _assign_tiers(totals_df: DataFrame, rules: TierRules) -> DataFrame:
    mean = col("sum_d8") / col("n_rows")
    is_low_volume = col("n_rows") < rules.min_rows

    def select_tier(upper_bounds: Mapping[str, float]) -> Column:
        # The tolerance keeps a mean on a tier boundary in the same tier regardless of floating-point summation order.
        return coalesce(
            *(
                when(mean <= upper_bound + 1e-12, name)
                for name, upper_bound in upper_bounds.items()
            )
        )

    us_group = when(is_low_volume | (col("geo") == UNKNOWN_STATE), US_OTHER).otherwise(
        select_tier(US_TIERS)
    )
    world_group = when(is_low_volume, OTHER).otherwise(select_tier(WORLD_TIERS))
    group = when(col("geo").startswith(labels.US_PREFIX), us_group).otherwise(
        world_group
    )
    return totals_df.withColumns({"mean_d8": mean, COUNTRY_GROUP: group}).drop("sum_d8")


def _explode_fixed_groups() -> Column:
    return explode_variants(
        {"geo": country, COUNTRY_GROUP: group}
        for country, group in FIXED_GROUPS.items()
    )
