"""Baseline forecasts that use no tree models, for benchmarking the trained models.

They depend only on windowed sums per run date, so a year of run dates is computed in one query plan instead of a loop.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, when

from cohortvalue.columns import (
    DAY0_PAYER,
    HORIZONS,
    LAG_PAYER,
    SEGMENTS,
    TRIAL,
    actual,
    expected,
)
from cohortvalue.functions.dates import AgeWindow, DateLike, parse_dates, days_before
from cohortvalue.functions.frames import alias_columns, explode_variants, stack
from cohortvalue.functions.labels import purchase_class
from cohortvalue.functions.numeric import total
from cohortvalue.models.day0_payer import Day0PayerModel
from cohortvalue.models.proceeds import ModelSettings
from cohortvalue.operators import cohorts, multipliers, purchase_classes, trial_values
from cohortvalue.operators.accuracy import compute_error_metrics
from cohortvalue.operators.bounds import REPAIR_FLAGS, repair_forecasts
from cohortvalue.operators.geo import (
    CountryGroups,
    location,
    tier_sums,
    with_country_group,
)
from cohortvalue.operators.joins import Lookup
from cohortvalue.plans.backfill import find_skipped_runs
from cohortvalue.plans.scoring import forecast_day
from cohortvalue.reporting import JobResult, publish_reports
from cohortvalue.runtime import checkpoint, run_concurrently
from cohortvalue.sources.warehouse import Warehouse


@dataclass(frozen=True)
class WalkForward:
    """Scores signups for multiple dates, using point-in-time country tiers and history for each date.

    All statistics come from ``daily``, a single aggregate of the history. Signups are re-read only for scoring.
    """

    signups: DataFrame
    daily: DataFrame
    days: Sequence[date]
    settings: ModelSettings
    groups: CountryGroups
    sizes: Lookup

    @classmethod
    def over(
        cls,
        signups: DataFrame,
        dates: Iterable[DateLike],
        settings: ModelSettings = ModelSettings(),
        segments: Sequence[str] = SEGMENTS,
    ) -> "WalkForward":
        """Compute each date's country tiers and training set sizes per segment. Only ``segments`` can be scored."""
        days = parse_dates(dates)
        daily_totals = checkpoint(
            _aggregate_daily_totals(signups, days, settings, segments)
        )
        country_groups, window_sizes = run_concurrently(
            signups.sparkSession,
            lambda: CountryGroups.learn_daily(
                daily_totals.select("*", "tiers.*"), days, settings.tier_rules
            ),
            lambda: Lookup.of(
                cohorts.compute_window_sizes_from_counts(
                    daily_totals, days, settings.window_days
                )
            ),
        )
        return cls(signups, daily_totals, days, settings, country_groups, window_sizes)

    def day0_payers(self) -> DataFrame:
        """Forecast day-0 payers with each date's multipliers, exactly as the day-0 payer model would."""
        totals = self._cell_totals(DAY0_PAYER, 100, multipliers.growth_sums())
        multiplier_lookup = Lookup.of(
            multipliers.multipliers_from_totals(totals, by=["inference_date"])
        )
        payers = self._to_score(DAY0_PAYER)
        return multipliers.apply_multipliers(
            payers,
            multiplier_lookup,
            by=["inference_date"],
            base=self.settings.day0_base,
        )

    def trials(self) -> DataFrame:
        """Forecast trials using each date's overall conversion rate."""
        totals = Lookup.of(self._cell_totals(TRIAL, 8, trial_values.conversion_sums()))
        trials = trial_values.with_conversion_value(
            self._to_score(TRIAL), totals, by=["inference_date"]
        )
        return trial_values.forecast_trial_proceeds(
            trial_values.with_conversion_rate(trials, totals, by=["inference_date"])
        )

    def late_payers(self, products: DataFrame | None) -> DataFrame:
        """Forecast late payers using each date's overall purchase rate per product."""
        totals = stack(map(self._class_totals, HORIZONS))
        expected_value = col("share") * col("class_value")
        forecasts = {
            expected(horizon): F.sum(when(col("horizon") == horizon, expected_value))
            for horizon in HORIZONS
        }
        class_values = purchase_classes.compute_class_values(
            totals, products, by=["inference_date"]
        )
        daily_forecasts = Lookup.of(
            class_values.groupBy("inference_date").agg(*alias_columns(forecasts))
        )
        return repair_forecasts(
            daily_forecasts.attach(self._to_score(LAG_PAYER), ["inference_date"])
        ).drop(*REPAIR_FLAGS)

    def _window(self, horizon: int) -> AgeWindow:
        return cohorts.training_window(horizon, self.settings.window_days)

    def _cell_totals(
        self, segment: str, horizon: int, sum_columns: Iterable[str]
    ) -> DataFrame:
        history = self.daily.filter(col("user_type") == segment).select(
            "*", f"{segment}.*"
        )
        return self.groups.rolling_totals(
            history, self.days, self._window(horizon), ["product_name"], sum_columns
        )

    def _class_totals(self, horizon: int) -> DataFrame:
        history = self.daily.filter(col("user_type") == LAG_PAYER)
        totals = history.selectExpr(
            "report_date", f"class_d{horizon} AS class_name", f"purchases_d{horizon}.*"
        )
        return purchase_classes.compute_rolling_class_totals(
            totals, horizon, self.days, self._window(horizon)
        )

    def _to_score(self, segment: str) -> DataFrame:
        """Return a segment's signups on dates that have training rows, adding ``inference_date`` and country group."""
        runs = self.sizes.table.filter(
            col("is_runnable") & (col("user_type") == segment)
        )
        segment_signups = cohorts.filter_segment(self.signups, segment).filter(
            cohorts.SAME_DAY.spanning(self.days)
        )
        segment_signups = segment_signups.withColumn(
            "inference_date", col("report_date")
        )
        runnable_dates = self.sizes.narrowed(runs.select("inference_date", "user_type"))
        return self.groups.assign(
            runnable_dates.attach(segment_signups, ["inference_date"], how="inner")
        )


def backfill_day0_payer_forecasts(
    signups: DataFrame,
    dates: Iterable[DateLike],
    settings: ModelSettings = ModelSettings(),
    warehouse: Warehouse | None = None,
) -> JobResult:
    """Backfill day-0 payer forecasts for the given dates."""
    walk_forward = WalkForward.over(signups, dates, settings, [DAY0_PAYER])
    reports = {
        "Skipped dates": find_skipped_runs(
            walk_forward.sizes.table.filter(col("user_type") == DAY0_PAYER)
        )
    }
    return JobResult(
        *run_concurrently(
            signups.sparkSession,
            walk_forward.day0_payers,
            lambda: publish_reports(reports, warehouse),
        )
    )


def score_with_base_rates(
    signups: DataFrame,
    products: DataFrame | None,
    dates: Iterable[DateLike],
    settings: ModelSettings = ModelSettings(),
    warehouse: Warehouse | None = None,
    to_score: DataFrame | None = None,
) -> JobResult:
    """Forecast all three segments on each of ``dates``, with historical rates in place of predicted probabilities.

    Pass ``to_score`` to reuse the signups for those dates if they have already been read.
    """
    walk_forward = WalkForward.over(signups, dates, settings)
    if to_score is not None:
        walk_forward = replace(walk_forward, signups=to_score)
    forecasts = run_concurrently(
        signups.sparkSession,
        walk_forward.trials,
        walk_forward.day0_payers,
        lambda: walk_forward.late_payers(products),
    )
    reports = {
        "Skipped dates and segments": find_skipped_runs(walk_forward.sizes.table)
    }
    return JobResult(stack(forecasts), publish_reports(reports, warehouse))


def backtest_base_rates(
    signups: DataFrame,
    products: DataFrame | None,
    dates: Iterable[DateLike],
    settings: ModelSettings = ModelSettings(),
    warehouse: Warehouse | None = None,
) -> JobResult:
    """Compare base-rate forecasts with actual proceeds per date and segment."""
    scored = score_with_base_rates(signups, products, dates, settings, warehouse)
    sums = {
        name: total(name) for name in (*map(actual, HORIZONS), *map(expected, HORIZONS))
    }
    totals = scored.result.groupBy("inference_date", "user_type").agg(
        count("*").alias("n_rows"), *alias_columns(sums)
    )
    return JobResult(totals, scored.reports)


def compare_with_base_rates(
    signups: DataFrame,
    products: DataFrame | None,
    day: DateLike,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compute trained-model and base-rate error metrics per segment and horizon for a matured ``day``."""
    cohort = checkpoint(cohorts.cohort(signups, day))
    trained_forecasts, base_rate_forecasts = run_concurrently(
        signups.sparkSession,
        lambda: forecast_day(signups, products, day, settings, to_score=cohort).result,
        lambda: score_with_base_rates(
            signups, products, [day], settings, to_score=cohort
        ).result,
    )
    horizons = explode_variants(
        {
            "horizon": horizon,
            "actual": col(actual(horizon)),
            "forecast": col(expected(horizon)),
        }
        for horizon in HORIZONS
    )
    forecasts = stack(
        df.select("user_type", lit(method).alias("method"), horizons)
        for method, df in {
            "trained": trained_forecasts,
            "base_rate": base_rate_forecasts,
        }.items()
    )
    return compute_error_metrics(
        checkpoint(forecasts), ["user_type", "horizon", "method"], "forecast", "actual"
    )


@dataclass(frozen=True)
class RatioBaseline:
    """Multiplier-model and simple product-ratio forecasts for the latest fully matured day-0 payer cohort."""

    day: date | None
    training: DataFrame
    product_ratios: DataFrame
    forecasts: DataFrame

    @classmethod
    def fit(cls, signups: DataFrame, as_of: DateLike) -> "RatioBaseline":
        """Fit the baseline and its country tiers using only day-0 payers from the year before ``as_of``."""
        spark = signups.sparkSession
        payers = cohorts.filter_segment(
            cohorts.filter_recent(signups, as_of), DAY0_PAYER
        )
        payers_with_group, latest_date = run_concurrently(
            spark,
            lambda: with_country_group(payers, as_of),
            lambda: cohorts.get_latest_date(payers),
        )
        day = days_before(latest_date, 100) if latest_date else None
        run = cohorts.SegmentRun.cut(
            payers_with_group, DAY0_PAYER, day or as_of, cohorts.YEAR_DAYS
        )
        training = run.training[100]
        model, product_growth = run_concurrently(
            spark,
            lambda: Day0PayerModel().fit(training),
            lambda: Lookup.of(multipliers.compute_product_growth(training)),
        )
        forecasts = multipliers.apply_product_ratios(
            model.predict(run.cohort), product_growth
        )
        return cls(
            day,
            training,
            product_growth.table,
            forecasts.withColumn("inference_date", col("report_date")),
        )


def backtest_ratio_baseline(
    signups: DataFrame,
    as_of: DateLike | None = None,
    warehouse: Warehouse | None = None,
) -> JobResult:
    """Return one row with the day-100 MSE of both ``RatioBaseline`` forecasts. ``as_of`` defaults to today."""
    baseline = RatioBaseline.fit(signups, as_of or date.today())
    model_error, ratio_error = (
        col(name) - col(actual(100)) for name in (expected(100), "calculated_d100")
    )
    errors = baseline.forecasts.agg(
        count("*").alias("n_cohort"),
        count(model_error).alias("n_scored"),
        avg(model_error**2).alias("mse_model"),
        avg(when(model_error.isNotNull(), ratio_error**2)).alias("mse_ratio"),
    )
    n_train = baseline.training.agg(count("*")).scalar()
    result = errors.select(
        *alias_columns(
            {"inference_date": lit(baseline.day).cast("date"), "n_train": n_train}
        ),
        "*",
    )
    reports = {"Ratio of each product": baseline.product_ratios.orderBy("product_name")}
    return JobResult(result, publish_reports(reports, warehouse))


def _aggregate_daily_totals(
    signups: DataFrame,
    days: Sequence[date],
    settings: ModelSettings,
    segments: Sequence[str],
) -> DataFrame:
    """Aggregate by day, segment, product, location and purchase class to a ``count`` and a struct of sums per learner.

    Signups outside ``segments`` are only used for country tiers, so they are not grouped by product or class.
    """
    segment = col("user_type")
    product_sums = {
        TRIAL: trial_values.conversion_sums(),
        DAY0_PAYER: multipliers.growth_sums(),
    }
    sums = {name: exprs for name, exprs in product_sums.items() if name in segments}
    group_keys = {
        "product_name": when(segment.isin(*sums), col("product_name")),
        **location(),
    }
    sums["tiers"] = tier_sums(settings.tier_rules)
    for horizon in HORIZONS if LAG_PAYER in segments else ():
        group_keys[f"class_d{horizon}"] = when(
            segment == LAG_PAYER, purchase_class(horizon)
        )
        sums[f"purchases_d{horizon}"] = purchase_classes.class_sums(horizon)
    lookback_days = max(
        settings.tier_rules.window.oldest,
        cohorts.training_window(max(HORIZONS), settings.window_days).oldest,
    )
    return (
        cohorts.with_segment(signups.filter(AgeWindow(0, lookback_days).spanning(days)))
        .groupBy("report_date", "user_type", *alias_columns(group_keys))
        .agg(
            count("*").alias("count"),
            *(
                struct(*alias_columns(exprs)).alias(learner)
                for learner, exprs in sums.items()
            ),
        )
    )
