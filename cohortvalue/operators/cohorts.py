"""Split signups by segment and age into inference cohorts, matured training sets and time series folds.

Proceeds accumulate until the horizon has passed, so each model must train only on signups older than its horizon.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    least,
    lit,
    try_divide,
    when,
)

from cohortvalue.columns import (
    DAY0_PAYER,
    HORIZONS,
    LAG_PAYER,
    NO_SEGMENT,
    SEGMENTS,
    TRIAL,
    actual,
)
from cohortvalue.functions import labels
from cohortvalue.functions.dates import (
    AgeWindow,
    DateLike,
    as_date,
    date_range,
    days_before,
    sample_dates,
)
from cohortvalue.functions.frames import (
    create_literal_table,
    alias_columns,
    explode_variants,
    stack,
)
from cohortvalue.functions.numeric import total
from cohortvalue.operators.geo import with_country_group
from cohortvalue.runtime import checkpoint

TRAINING_WINDOW_DAYS = 180
YEAR_DAYS = 365
SAME_DAY = AgeWindow(0, 0)
MIN_SCORED_ROWS = 4_000

# The horizons for which each segment's model requires a training set.
REQUIRED_HORIZONS = {TRIAL: (8,), DAY0_PAYER: (100,), LAG_PAYER: (8, 100)}


def training_window(horizon: int, window_days: int = TRAINING_WINDOW_DAYS) -> AgeWindow:
    """Return the window covering the most recent ``window_days`` of signups older than ``horizon`` days."""
    return AgeWindow(horizon + 1, horizon + window_days)


def role_windows(window_days: int = TRAINING_WINDOW_DAYS) -> dict[str, AgeWindow]:
    """Return a scoring run's inference and training windows, keyed by role. The two training windows may overlap."""
    training_windows = {
        f"train_d{horizon}": training_window(horizon, window_days)
        for horizon in HORIZONS
    }
    return {"inference": SAME_DAY, **training_windows}


def filter_segment(signups: DataFrame, segment: str) -> DataFrame:
    """Return the signups in ``segment``."""
    return signups.filter(_segment_predicates(signups)[segment])


def with_segment(signups: DataFrame) -> DataFrame:
    """Add ``user_type``. Signups that match no segment get null and are excluded from training and scoring."""
    segment_cases = [
        when(predicate, segment)
        for segment, predicate in _segment_predicates(signups).items()
    ]
    return signups.withColumn("user_type", coalesce(*segment_cases))


def cohort(signups: DataFrame, cohort_date: DateLike) -> DataFrame:
    """Return the signups on ``cohort_date``."""
    return signups.filter(SAME_DAY.on(cohort_date))


def spread_cohort(signups: DataFrame, cohort_date: DateLike, n_rows: int) -> DataFrame:
    """Return a ``cohort`` of ``n_rows`` rows for scoring, repartitioned and checkpointed if it is large.

    A date-partitioned table would otherwise put the whole cohort in one task. The checkpoint keeps each segment's
    model from rescanning the full table.
    """
    n_partitions = _count_scoring_partitions(signups, n_rows)
    return (
        checkpoint(cohort(signups, cohort_date).repartition(n_partitions))
        if n_partitions > 1
        else cohort(signups, cohort_date)
    )


def select_training_set(
    signups: DataFrame,
    run_date: DateLike,
    horizon: int,
    window_days: int = TRAINING_WINDOW_DAYS,
) -> DataFrame:
    """Return the training set for ``horizon`` as of ``run_date``."""
    return signups.filter(training_window(horizon, window_days).on(run_date))


def filter_recent(
    signups: DataFrame, as_of: DateLike, days: int = YEAR_DAYS
) -> DataFrame:
    """Return the signups that are between 0 and ``days`` days old on ``as_of``."""
    return signups.filter(AgeWindow(0, days).on(as_of))


def filter_matured(
    signups: DataFrame, as_of: DateLike, horizon: int, days: int = YEAR_DAYS
) -> DataFrame:
    """Return recent signups that are at least ``horizon`` days old and belong to a segment, adding ``user_type``."""
    return with_segment(signups.filter(AgeWindow(horizon, days).on(as_of))).dropna(
        subset=["user_type"]
    )


def get_latest_date(
    signups: DataFrame, date_column: str = "report_date"
) -> date | None:
    """Return the latest signup date, or None for an empty table."""
    return signups.agg(F.max(date_column)).first()[0]


@dataclass(frozen=True)
class SegmentRun:
    """One segment's inputs to a scoring run: the cohort to score and a training set per required horizon."""

    cohort: DataFrame
    training: Mapping[int, DataFrame]

    @classmethod
    def cut(
        cls,
        signups: DataFrame,
        segment: str,
        run_date: DateLike,
        window_days: int = TRAINING_WINDOW_DAYS,
    ) -> "SegmentRun":
        """Split a segment's signups into the cohort and training sets, without adding country groups."""
        segment_df = filter_segment(signups, segment)
        training_sets = {
            horizon: select_training_set(segment_df, run_date, horizon, window_days)
            for horizon in REQUIRED_HORIZONS[segment]
        }
        return cls(cohort(segment_df, run_date), training_sets)

    @classmethod
    def of(
        cls,
        signups: DataFrame,
        segment: str,
        run_date: DateLike,
        window_days: int = TRAINING_WINDOW_DAYS,
    ) -> "SegmentRun":
        """Add country groups as of ``run_date``, then split the signups with ``cut``."""
        return cls.cut(
            with_country_group(signups, run_date), segment, run_date, window_days
        )

    def spread_cohort(self) -> DataFrame:
        """Return the ``cohort``, repartitioned if large, for models with expensive inference. Triggers a count."""
        n_partitions = _count_scoring_partitions(self.cohort, self.cohort.count())
        return (
            self.cohort.repartition(n_partitions) if n_partitions > 1 else self.cohort
        )


def with_role(
    df: DataFrame,
    run_date: DateLike,
    window_days: int = TRAINING_WINDOW_DAYS,
    date_column: str = "report_date",
) -> DataFrame:
    """Explode each row into one row per ``role`` whose window contains its date as of ``run_date``."""
    windows = role_windows(window_days)
    roles = array(
        *(
            when(window.on(run_date, date_column), role)
            for role, window in windows.items()
        )
    )
    in_window_df = df.filter(_enclosing_window(windows).on(run_date, date_column))
    return in_window_df.withColumn("role", explode(roles)).dropna(subset=["role"])


def split_by_role(
    signups: DataFrame,
    run_date: DateLike,
    window_days: int = TRAINING_WINDOW_DAYS,
    date_column: str = "report_date",
) -> DataFrame:
    """Return one row per signup and ``role`` for the run on ``run_date``, adding ``user_type``."""
    return with_role(with_segment(signups), run_date, window_days, date_column)


def select_latest_training_sets(
    signups: DataFrame,
    as_of: DateLike | None = None,
    window_days: int = YEAR_DAYS,
    date_column: str = "report_date",
) -> DataFrame:
    """Union both training sets, adding ``horizon``, ``reference_date`` and ``proceeds``.

    The reference date is ``as_of``, which defaults to the latest signup date.
    """
    as_of = as_date(as_of or get_latest_date(signups, date_column) or date.today())
    return stack(
        signups.filter(
            training_window(horizon, window_days).on(as_of, date_column)
        ).withColumns(
            {
                "horizon": lit(horizon),
                "reference_date": lit(as_of),
                "proceeds": col(actual(horizon)),
            }
        )
        for horizon in HORIZONS
    )


def compute_window_sizes(
    signups: DataFrame, days: Sequence[date], window_days: int = TRAINING_WINDOW_DAYS
) -> DataFrame:
    """Count inference and training rows per run date and segment, and flag whether the segment can be scored."""
    return compute_window_sizes_from_counts(
        with_segment(signups).withColumn("count", lit(1)), days, window_days
    )


def compute_window_sizes_from_counts(
    counts_df: DataFrame, days: Sequence[date], window_days: int = TRAINING_WINDOW_DAYS
) -> DataFrame:
    """Like ``compute_window_sizes``, but for pre-aggregated rows with ``report_date``, ``user_type`` and ``count``."""
    grouped = counts_df.fillna(NO_SEGMENT, ["user_type"]).groupBy(
        "report_date", "user_type"
    )
    daily_counts = grouped.agg(F.sum("count").alias("count"))
    windows = role_windows(window_days)
    count_exprs = {
        f"n_{role}": _sum_in_window("count", window, "inference_date")
        for role, window in windows.items()
    }
    window_sizes = (
        _enclosing_window(windows)
        .assign(daily_counts, days)
        .groupBy("inference_date", "user_type")
        .agg(*alias_columns(count_exprs))
    )
    runs = [
        (run_date, segment) for run_date in days for segment in (*SEGMENTS, NO_SEGMENT)
    ]
    date_spine = create_literal_table(
        counts_df.sparkSession, runs, "inference_date date, user_type string"
    )
    runnable_cases = [
        when(
            col("user_type") == segment,
            least("n_inference", *(f"n_train_d{h}" for h in horizons)) > 0,
        )
        for segment, horizons in REQUIRED_HORIZONS.items()
    ]
    filled_df = date_spine.join(
        window_sizes, ["inference_date", "user_type"], "left"
    ).fillna(0)
    return filled_df.withColumn("is_runnable", coalesce(*runnable_cases, lit(False)))


def find_empty_training_sets(window_sizes: Iterable[Row]) -> list[tuple[str, int]]:
    """Return the required (segment, horizon) pairs that have no training rows.

    ``window_sizes`` holds the ``compute_window_sizes`` rows for a single run date.
    """
    sizes_by_segment = {row.user_type: row for row in window_sizes}
    required_pairs = (
        (segment, horizon)
        for segment, horizons in REQUIRED_HORIZONS.items()
        for horizon in horizons
    )
    return [
        (segment, horizon)
        for segment, horizon in required_pairs
        if not sizes_by_segment[segment][f"n_train_d{horizon}"]
    ]


@dataclass(frozen=True)
class TimeSeriesFolds:
    """Train/test folds over recent signups, with a gap that lets training labels mature before each test period."""

    count: int = 5
    train_days: int = 180
    gap_days: int = 9
    test_days: int = 2
    lookback_days: int = 90
    horizon: int = 8
    seed: int = 42

    @property
    def windows(self) -> dict[str, AgeWindow]:
        """The train and test windows, relative to a fold's test start date."""
        return {
            "train": training_window(self.gap_days, self.train_days),
            "test": AgeWindow(1 - self.test_days, 0),
        }

    def candidates(self, latest_date: date) -> list[date]:
        """Return the test start dates in the lookback period whose test rows have matured by ``latest_date``."""
        maturity_cutoff = days_before(latest_date, self.horizon)
        return date_range(
            days_before(maturity_cutoff, self.lookback_days),
            days_before(maturity_cutoff, self.test_days),
        )

    def chosen(self, latest_date: date) -> list[date]:
        """Sample the folds' test start dates. The result is deterministic for a given seed and ``latest_date``."""
        return sample_dates(self.candidates(latest_date), self.count, self.seed)

    def rows(
        self, signups: DataFrame, test_starts: Sequence[date] | None = None
    ) -> DataFrame:
        """Return one row per signup in each fold, with ``test_start`` and ``role``. Defaults to the sampled folds."""
        test_starts = test_starts or self.chosen(
            get_latest_date(signups) or date.today()
        )
        fold_assignments = explode_variants(
            {"test_start": start, "role": when(window.on(start), role)}
            for start in test_starts
            for role, window in self.windows.items()
        )
        return (
            signups.filter(_enclosing_window(self.windows).spanning(test_starts))
            .select("*", fold_assignments)
            .dropna(subset=["role"])
        )

    def layout(self, signups: DataFrame) -> DataFrame:
        """Return the train and test sizes and conversion rates of every candidate fold, flagging the sampled folds."""
        latest_date = get_latest_date(signups)
        test_starts = self.candidates(latest_date or date.today())
        sampled_starts = self.chosen(latest_date or date.today())
        daily_counts = signups.groupBy("report_date").agg(
            F.count("*").alias("n"), F.sum(labels.conversion_label()).alias("hits")
        )
        count_exprs = {
            name: _sum_in_window(value_column, window, "test_start")
            for role, window in self.windows.items()
            for name, value_column in (
                (f"n_{role}", "n"),
                (f"n_{role}_converted", "hits"),
            )
        }
        fold_sizes = (
            _enclosing_window(self.windows)
            .assign(daily_counts, test_starts, "test_start")
            .groupBy("test_start")
            .agg(*alias_columns(count_exprs))
        )
        folds = [
            (start, start in sampled_starts) for start in test_starts if latest_date
        ]
        date_spine = create_literal_table(
            signups.sparkSession, folds, "test_start date, is_chosen boolean"
        )
        rate_exprs = {
            f"{role}_rate": try_divide(f"n_{role}_converted", f"n_{role}")
            for role in self.windows
        }
        filled_df = date_spine.join(fold_sizes, "test_start", "left").fillna(0)
        return filled_df.select(
            "test_start", *count_exprs, *alias_columns(rate_exprs), "is_chosen"
        )


def _count_scoring_partitions(signups: DataFrame, n_rows: int) -> int:
    return min(
        n_rows // MIN_SCORED_ROWS, signups.sparkSession.sparkContext.defaultParallelism
    )


def _segment_predicates(signups: DataFrame) -> dict[str, Column]:
    return labels.segment_predicates(
        "proceeds_d0" if "proceeds_d0" in signups.columns else "eur_proceeds_d0"
    )


def _enclosing_window(windows: Mapping[str, AgeWindow]) -> AgeWindow:
    return AgeWindow(
        min(window.youngest for window in windows.values()),
        max(window.oldest for window in windows.values()),
    )


def _sum_in_window(
    value_column: str, window: AgeWindow, run_date_column: str
) -> Column:
    age = datediff(run_date_column, "report_date")
    return total(when(age.between(window.youngest, window.oldest), col(value_column)))
