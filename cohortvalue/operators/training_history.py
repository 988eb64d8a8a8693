"""Compute the preprocessing statistics for many run dates from a single scan of the signups.

The scan counts each feature value and location per day and segment. These counts are additive, so window sizes,
revenue tiers, imputation values, scales and one-hot indices can be derived with sliding-window aggregations. Each date
gets the same result as an independent fit, with no leakage from later signups.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cohortvalue.columns import COUNTRY_GROUP, HORIZONS, LAG_PAYER, SEGMENTS, TRIAL
from cohortvalue.functions.dates import AgeWindow, DateLike, as_date, parse_dates
from cohortvalue.functions.frames import (
    alias_columns,
    explode_variants,
    require_columns,
    stack,
)
from cohortvalue.functions.weights import Weights
from cohortvalue.operators import cohorts, features, geo
from cohortvalue.operators.features import (
    LAG_FEATURES,
    TRIAL_FEATURES,
    FeatureEncoder,
    FeatureSpec,
)
from cohortvalue.operators.geo import CountryGroups, TierRules
from cohortvalue.operators.joins import MAX_BROADCAST_BYTES, Lookup
from cohortvalue.operators.profiling import compute_value_shares
from cohortvalue.operators.sliding import (
    RunCalendar,
    sliding_counts,
    sliding_medians,
    sliding_moments,
)
from cohortvalue.runtime import checkpoint, run_concurrently

_SERIES_KEYS = ("model", "feature")
_RUN_KEYS = ("inference_date", "model")


@dataclass(frozen=True)
class ModelInput:
    """The segment, maturity horizon and features that define a classifier's training data."""

    segment: str
    horizon: int
    features: FeatureSpec


CLASSIFIERS = {
    "trial": ModelInput(TRIAL, 8, TRIAL_FEATURES),
    "lag_d8": ModelInput(LAG_PAYER, 8, LAG_FEATURES),
    "lag_d100": ModelInput(LAG_PAYER, 100, LAG_FEATURES),
}


@dataclass(frozen=True)
class RunStatistics:
    """One run date's tiers and its encoders by segment and horizon. Models fit any missing encoders themselves."""

    groups: CountryGroups
    encoders: Mapping[str, Mapping[int, FeatureEncoder]]


@dataclass(frozen=True)
class DailyCounts:
    """Daily value counts in ``table``, with the country ``groups`` and window ``sizes`` for every run date.

    Locations are always counted. Feature values are counted only for the classifiers in ``models``.
    """

    signups: DataFrame
    table: DataFrame
    days: Sequence[date]
    window_days: int
    models: Sequence[str]
    groups: CountryGroups
    sizes: DataFrame

    @classmethod
    def scan(
        cls,
        signups: DataFrame,
        dates: Iterable[DateLike],
        window_days: int = cohorts.TRAINING_WINDOW_DAYS,
        rules: TierRules = TierRules(),
        models: Sequence[str] = tuple(CLASSIFIERS),
    ) -> "DailyCounts":
        """Compute the counts in a single scan of the signups covered by the windows of ``dates``."""
        days = parse_dates(dates)
        max_age = max(
            rules.window.oldest,
            cohorts.training_window(max(HORIZONS), window_days).oldest,
        )
        signups = signups.filter(AgeWindow(0, max_age).spanning(days))
        table = checkpoint(
            _count_values(signups, rules, [CLASSIFIERS[name] for name in models])
        )
        groups, sizes = run_concurrently(
            signups.sparkSession,
            lambda: CountryGroups.learn_daily(_select_geo_counts(table), days, rules),
            lambda: checkpoint(
                cohorts.compute_window_sizes_from_counts(
                    _select_geo_counts(table), days, window_days
                )
            ),
        )
        return cls(signups, table, days, window_days, models, groups, sizes)

    def statistics(
        self, segments: Collection[str] = SEGMENTS
    ) -> Callable[[date], RunStatistics]:
        """Fit statistics for the models of ``segments`` on all dates, and return a per-date lookup function."""
        if models := [
            name for name in self.models if CLASSIFIERS[name].segment in segments
        ]:
            return EncoderHistory.fit(self, models).on
        return lambda day: RunStatistics(self.groups.on(day), {})

    def group_shares(self, day: DateLike) -> DataFrame:
        """Return the row count and share of each country group per ``role`` for one run."""
        role_counts = cohorts.with_role(
            self.groups.on(day).assign_located(_select_geo_counts(self.table)),
            day,
            self.window_days,
        )
        return compute_value_shares(
            role_counts, COUNTRY_GROUP, by=["role"], weights=Weights("count")
        )


@dataclass(frozen=True)
class EncoderHistory:
    """Fitted encoder parameters by date and classifier: ``numbers`` per feature, ``vocabulary`` per category.

    Only ``summaries``, a few values per date and feature, is collected to the driver. Categories stay in a DataFrame.
    """

    groups: CountryGroups
    numbers: DataFrame
    vocabulary: Lookup
    summaries: Mapping[tuple[date, str], Sequence[Row]]

    @classmethod
    def fit(
        cls, counts: DailyCounts, models: Sequence[str] = tuple(CLASSIFIERS)
    ) -> "EncoderHistory":
        """Fit encoders over the sliding training windows of ``models``, which are keys of ``CLASSIFIERS``."""
        for name in models:
            require_columns(
                counts.signups,
                _raw_columns(CLASSIFIERS[name].features),
                "the model's features",
            )
        calendar = RunCalendar(counts.days)
        model_counts = _expand_counts_by_model(counts, models, calendar)
        numeric_stats, vocabulary = run_concurrently(
            model_counts.sparkSession,
            lambda: _compute_numeric_history(
                model_counts.filter("is_numeric"), calendar
            ),
            lambda: _compute_category_history(
                model_counts.filter("NOT is_numeric"), calendar, counts.groups
            ),
        )
        summaries = defaultdict(list)
        for row in stack(
            [numeric_stats, features.summarize_categories(vocabulary.table, _RUN_KEYS)]
        ).collect():
            summaries[row.inference_date, row.model].append(row)
        return cls(counts.groups, numeric_stats, vocabulary, dict(summaries))

    def on(self, day: DateLike) -> RunStatistics:
        """Return the tiers for ``day`` and the encoders of the models with training rows on that date."""
        day, encoders = as_date(day), defaultdict(dict)
        for name, model in CLASSIFIERS.items():
            if summaries := self.summaries.get((day, name)):
                categories = self.vocabulary.table.filter(
                    (col("inference_date") == day) & (col("model") == name)
                )
                vocabulary = Lookup(
                    categories.drop(*_RUN_KEYS),
                    self.vocabulary.is_small or _can_broadcast(summaries),
                )
                encoders[model.segment][model.horizon] = FeatureEncoder.of(
                    model.features, summaries, vocabulary
                )
        return RunStatistics(self.groups.on(day), dict(encoders))

    def table(self) -> DataFrame:
        """Return a row per date, ``model`` and numeric ``feature`` or ``category``. Inapplicable columns are null."""
        is_scaled = _model_setting_expr(lambda model: model.features.scaled)
        numeric_stats = self.numbers.withColumns(
            {name: when(is_scaled, col(name)) for name in ("mean", "scale")}
        )
        is_fill = coalesce(
            col("category")
            == _model_setting_expr(lambda model: model.features.missing_category),
            "is_fill",
        )
        return stack(
            [numeric_stats, self.vocabulary.table.withColumn("is_fill", is_fill)]
        ).select(
            *_RUN_KEYS,
            "feature",
            "category",
            "n_missing",
            "fill_value",
            "mean",
            "scale",
            "position",
            "n_rows",
            "is_fill",
        )


def _raw_columns(spec: FeatureSpec) -> list[str]:
    return [name for name in spec.columns if name != COUNTRY_GROUP]


def _count_values(
    signups: DataFrame, rules: TierRules, models: Sequence[ModelInput]
) -> DataFrame:
    """Count feature values per day and segment.

    Country groups depend on the run date, so the underlying location is counted instead, for every segment.
    """
    location = geo.location()
    defaults = {"feature": None, "is_numeric": False, "value": lit(None).cast("double")}
    defaults |= {"category": None, "has_user": None}
    location_fields = {
        "feature": COUNTRY_GROUP,
        "category": location["geo"],
        "has_user": location["has_user"],
    }
    entries = {COUNTRY_GROUP: defaults | location_fields}
    for model in models:
        for name in set(_raw_columns(model.features)) & set(signups.columns):
            segments = [
                classifier.segment
                for classifier in models
                if name in classifier.features.columns
            ]
            entries[name] = defaults | {
                "feature": when(col("user_type").isin(segments), name)
            }
            if name in model.features.numeric:
                entries[name] |= {
                    "is_numeric": True,
                    "value": features.numeric_value(name),
                }
            else:
                entries[name] |= {"category": col(name).cast("string")}

    df = cohorts.with_segment(signups)
    keys = ("report_date", "user_type")
    proceeds = geo.tier_proceeds(rules).alias("proceeds")
    aggregates = {
        "n": count("*"),
        "n_rows": count("proceeds"),
        "sum_d8": F.sum("proceeds"),
    }
    if not models:
        # Counting only locations needs no explode. Add constants after aggregating to keep them out of the group keys.
        totals = (
            df.select(*keys, proceeds, *alias_columns(location))
            .groupBy(*keys, *location)
            .agg(*alias_columns(aggregates))
        )
        fields = entries[COUNTRY_GROUP] | {
            "category": col("geo"),
            "has_user": col("has_user"),
        }
        return totals.select(*keys, *alias_columns(fields), *aggregates)
    exploded = explode_variants(entries[name] for name in sorted(entries))
    return (
        df.select(*keys, proceeds, exploded)
        .dropna(subset="feature")
        .groupBy(*keys, *defaults)
        .agg(*alias_columns(aggregates))
    )


def _select_geo_counts(table: DataFrame) -> DataFrame:
    return table.filter(col("feature") == COUNTRY_GROUP).withColumnsRenamed(
        {"category": "geo", "n": "count"}
    )


def _expand_counts_by_model(
    counts: DailyCounts, models: Sequence[str], calendar: RunCalendar
) -> DataFrame:
    """Explode each count into one row per ``model`` that trains on it, with the range of runs it applies to."""

    def build_model_fields(name: str, model: ModelInput) -> dict[str, Column]:
        is_used = (col("user_type") == model.segment) & col("feature").isin(
            *model.features.columns
        )
        window = cohorts.training_window(model.horizon, counts.window_days)
        return {"model": when(is_used, name), **calendar.served(window)}

    exploded = explode_variants(
        build_model_fields(name, CLASSIFIERS[name]) for name in models
    )
    return counts.table.select("*", exploded).filter(
        "model IS NOT NULL AND first_run < stop_run"
    )


def _compute_numeric_history(
    model_counts: DataFrame, calendar: RunCalendar
) -> DataFrame:
    stats = sliding_moments(model_counts, _SERIES_KEYS).join(
        sliding_medians(model_counts, _SERIES_KEYS), [*_SERIES_KEYS, "run"], "left"
    )
    return checkpoint(features.compute_imputed_stats(calendar.dated(stats), _RUN_KEYS))


def _compute_category_history(
    model_counts: DataFrame, calendar: RunCalendar, groups: CountryGroups
) -> Lookup:
    run_counts = calendar.dated(
        sliding_counts(model_counts, [*_SERIES_KEYS, "category", "has_user"])
    )
    with_groups = groups.assign_located(run_counts.withColumn("geo", col("category")))
    raw_category = when(col("feature") == COUNTRY_GROUP, col(COUNTRY_GROUP)).otherwise(
        col("category")
    )
    category = coalesce(
        raw_category, _model_setting_expr(lambda model: model.features.missing_category)
    ).alias("category")
    counts = (
        with_groups.groupBy(*_RUN_KEYS, "feature", category)
        .agg(F.sum("n").alias("n_rows"))
        .dropna(subset="category")
    )
    return Lookup.of(features.index_categories(counts, _RUN_KEYS))


def _model_setting_expr(get_setting: Callable[[ModelInput], object]) -> Column:
    return coalesce(
        *(
            when(col("model") == name, get_setting(model))
            for name, model in CLASSIFIERS.items()
        )
    )


def _can_broadcast(summaries: Sequence[Row]) -> bool:
    return sum(row.n_bytes or 0 for row in summaries) <= MAX_BROADCAST_BYTES
