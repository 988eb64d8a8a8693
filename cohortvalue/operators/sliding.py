"""Exact counts, moments and medians over the sliding training windows of many run dates at once.

Run dates are indexed in order, so the runs whose window contains a given day form a contiguous range. Input rows carry
that range as ``[first_run, stop_run)``, along with a count ``n``. Each count is added once and subtracted once as the
window slides, so the cost does not depend on the window length.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sequence,
    shiftright,
    sqrt,
    try_divide,
    when,
)

from cohortvalue.functions.dates import AgeWindow, date_range, days_before
from cohortvalue.functions.frames import array_literal, alias_columns, explode_variants
from cohortvalue.functions.numeric import clip, total, weighted_sum_of_squares
from cohortvalue.operators.joins import Lookup

MAX_SORTED_ENTRIES = 2_000

# Values are quantized on a log scale with 2**40 steps per doubling. Each smaller right shift gives finer cells (bins).
_SCALE_BITS = 40
_CELL_SHIFTS = (36, 28, 20, 12, 4)


@dataclass(frozen=True)
class RunCalendar:
    """Run dates in ascending order, indexed from 0."""

    days: Sequence[date]

    def served(self, window: AgeWindow) -> dict[str, Column]:
        """Map ``report_date`` to ``first_run`` and ``stop_run``. They are equal if no window contains the date."""
        first_day = self.days[0]
        calendar = date_range(self.days[0], days_before(self.days[-1], -1))
        runs_before = array_literal(
            (bisect_left(self.days, day) for day in calendar), "int"
        )
        ages = {"first_run": window.youngest, "stop_run": window.oldest + 1}
        offset = datediff("report_date", lit(first_day))
        return {
            name: runs_before[clip(offset + age, 0, len(calendar) - 1)]
            for name, age in ages.items()
        }

    def dated(self, df: DataFrame) -> DataFrame:
        """Replace the ``run`` index with its ``inference_date``."""
        dates = array_literal(map(str, self.days), "string").cast("array<date>")
        return df.withColumn("inference_date", dates[col("run")]).drop("run")


def sliding_counts(
    df: DataFrame, keys: Sequence[str], count_columns: Sequence[str] = ("n",)
) -> DataFrame:
    """Sum the integer ``count_columns`` per ``keys`` and ``run``, keeping rows where the first sum is positive."""
    events = explode_variants(
        {"run": col(boundary), **{name: sign * col(name) for name in count_columns}}
        for boundary, sign in (("first_run", 1), ("stop_run", -1))
    )
    deltas = (
        df.select(*keys, events)
        .groupBy(*keys, "run")
        .agg(*alias_columns({name: F.sum(name) for name in count_columns}))
    )
    run_window = Window.partitionBy(*keys).orderBy("run")
    running_totals = {name: F.sum(name).over(run_window) for name in count_columns}
    intervals = deltas.withColumns(
        {**running_totals, "_next": lead("run").over(run_window)}
    ).filter(col(count_columns[0]) > 0)
    return intervals.withColumn("run", explode(sequence("run", col("_next") - 1))).drop(
        "_next"
    )


def sliding_moments(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, ``n_missing``, ``mean``, sample ``std``, ``min`` and ``max`` per series and ``run``.

    Daily moments of ``value`` are merged into every window that contains the day. They are never subtracted, so a large
    outlier causes no floating-point error in later windows.
    """
    value = col("value")
    non_null_count = when(col("value").isNotNull(), col("n"))
    daily_moments = df.groupBy(*series_keys, "first_run", "stop_run").agg(
        *alias_columns(_moment_aggregates(value, non_null_count)),
        (F.sum("n") - total(non_null_count)).alias("n_missing"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    aggregates = _moment_aggregates(col("mean"), col("n_values"))
    sum_of_squares = aggregates.pop("squares") + F.sum("squares")
    std = when(F.sum("n_values") > 1, sqrt(sum_of_squares / (F.sum("n_values") - 1)))
    aggregates |= {"std": std, "n_missing": F.sum("n_missing")}
    runs = daily_moments.withColumn(
        "run", explode(sequence("first_run", col("stop_run") - 1))
    )
    return runs.groupBy(*series_keys, "run").agg(
        *alias_columns(aggregates), F.min("min").alias("min"), F.max("max").alias("max")
    )


def sliding_medians(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` of ``value`` for each series and ``run`` with non-null values.

    Values are first counted in coarse histogram cells to locate each run's median. Only the cells that contain a median
    are subdivided, repeatedly, until they are small enough to sort.
    """
    quantized = expr(
        f"coalesce(bigint(signum(value) * (least(log2(abs(value)), 1024) + 1075) * {2**_SCALE_BITS}), 0)"
    )
    values = df.dropna(subset=["value"]).withColumns(
        {"n_entries": lit(1), "within": lit(0)}
    )
    median_cells = None
    for shift in _CELL_SHIFTS:
        values = values.withColumn("cell", shiftright(quantized, shift))
        median_cells = Lookup.of(_find_median_cells(values, series_keys, median_cells))
        distinct_cells = median_cells.narrowed(
            median_cells.table.select(*series_keys, "cell").distinct()
        )
        values = distinct_cells.attach(
            values, [*series_keys, "cell"], "inner"
        ).withColumn("within", col("cell"))
        if median_cells.table.filter(col("n_entries") > MAX_SORTED_ENTRIES).isEmpty():
            break
    middle_values = _find_median_cells(
        values.withColumn("cell", col("value")), series_keys, median_cells
    )
    return middle_values.groupBy(*series_keys, "run").agg(
        (F.min("cell") + (F.max("cell") - F.min("cell")) * 0.5).alias("median")
    )


def _moment_aggregates(value: Column, n: Column) -> dict[str, Column]:
    mean = try_divide(F.sum(n * value), F.sum(n))
    return {
        "n_values": total(n),
        "mean": mean,
        "squares": weighted_sum_of_squares(value, n),
    }


def _find_median_cells(
    values: DataFrame, series_keys: Sequence[str], parent_cells: Lookup | None
) -> DataFrame:
    """Return the one or two cells per run that contain its middle values.

    ``n_before`` counts the values in lower cells, and ``n_total`` counts all values in the run.
    """
    keys = [*series_keys, "run", "within"]
    cells = sliding_counts(values, [*series_keys, "within", "cell"], ["n", "n_entries"])
    parent_window = Window.partitionBy(*keys)
    if parent_cells is None:
        cells = cells.withColumns(
            {"n_before": lit(0), "n_total": F.sum("n").over(parent_window)}
        )
    else:
        offsets = parent_cells.table.select(
            *series_keys, "run", col("cell").alias("within"), "n_before", "n_total"
        )
        cells = parent_cells.narrowed(offsets).attach(cells, keys, "inner")
    n_before = (
        col("n_before") + F.sum("n").over(parent_window.orderBy("cell")) - col("n")
    )
    return cells.withColumn("n_before", n_before).filter(
        "2 * n_before <= n_total AND 2 * (n_before + n) >= n_total"
    )
