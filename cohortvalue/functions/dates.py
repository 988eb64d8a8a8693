"""Helpers for run dates and signup lookback windows."""

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from cohortvalue.errors import InputError

DateLike = date | str


def as_date(value: DateLike) -> date:
    """Convert a date, datetime or ``yyyy-MM-dd`` string to a date."""
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError) as error:
        raise InputError(
            f"Cannot read {value!r} as a date; write it as yyyy-MM-dd."
        ) from error


def parse_dates(values: Iterable[DateLike]) -> list[date]:
    """Parse and deduplicate run dates, and return them in ascending order."""
    dates = sorted({as_date(value) for value in values})
    if not dates:
        raise InputError("At least one date is needed.")
    return dates


def days_before(day: DateLike, days: int) -> date:
    """Return the date ``days`` days before ``day``."""
    return as_date(day) - timedelta(days)


def date_range(start: DateLike, end: DateLike, step_days: int = 1) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive, in steps of ``step_days``."""
    if step_days < 1:
        raise InputError("The step between dates must be at least one day.")
    start, end = as_date(start), as_date(end)
    return [
        start + timedelta(offset)
        for offset in range(0, (end - start).days + 1, step_days)
    ]


def sample_dates(candidates: Sequence[date], count: int, seed: int) -> list[date]:
    """Return a seeded sample of ``count`` dates, without replacement, in ascending order."""
    if count > len(candidates):
        raise InputError(f"Cannot draw {count} different dates from {len(candidates)}.")
    return sorted(random.Random(seed).sample(sorted(candidates), count))


def is_in_dates(date_column: str, dates: Iterable[date | None]) -> Column:
    """Build an ``IN`` predicate for ``dates``. Unlike a join, it enables file and partition pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day)
    return (
        expr(f"`{date_column}` IN ({date_literals})") if date_literals else lit(False)
    )


@dataclass(frozen=True)
class AgeWindow:
    """Lookback window of signups that are ``youngest`` to ``oldest`` days old (inclusive) on a run date."""

    youngest: int
    oldest: int

    def on(self, run_date: DateLike, date_column: str = "report_date") -> Column:
        """Build the window predicate for one run date. Its literal bounds enable file and partition pruning."""
        return self.spanning([as_date(run_date)], date_column)

    def spanning(
        self, run_dates: Sequence[date], date_column: str = "report_date"
    ) -> Column:
        """Build a predicate for the smallest date range covering the windows of all ``run_dates``."""
        return col(date_column).between(
            min(run_dates) - timedelta(self.oldest),
            max(run_dates) - timedelta(self.youngest),
        )

    def assign(
        self,
        daily_df: DataFrame,
        run_dates: Sequence[date],
        run_column: str = "inference_date",
    ) -> DataFrame:
        """Explode each row into one row per run date whose window contains its ``report_date``.

        Intended for daily aggregates, where it replaces a range join at a cost independent of the number of signups.
        """
        start, end = min(run_dates), max(run_dates)
        earliest = greatest(date_add("report_date", self.youngest), lit(start))
        latest = least(date_add("report_date", self.oldest), lit(end))
        exploded_df = daily_df.filter(self.spanning(run_dates)).withColumn(
            run_column, explode(sequence(earliest, latest))
        )
        has_gaps = len(set(run_dates)) <= (end - start).days
        return (
            exploded_df.filter(is_in_dates(run_column, run_dates))
            if has_gaps
            else exploded_df
        )
