"""Monitor daily challenger and incumbent accuracy as rows arrive in both tables.

A matching row can arrive arbitrarily late, so a stream-stream join would have to keep both tables in its state
store indefinitely. Incoming rows are staged in a date-partitioned table instead. Each micro-batch compacts the
affected dates, to avoid accumulating one small file per batch, and recomputes their join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cohortvalue.functions.dates import is_in_dates
from cohortvalue.functions.frames import stack
from cohortvalue.functions.weights import WEIGHTED
from cohortvalue.operators.accuracy import ERROR_INPUTS, compare_by_day, with_errors
from cohortvalue.operators.pairing import (
    ADGROUP_KEYS,
    CHALLENGER_MEASURES,
    INCUMBENT_MEASURES,
    ForecastSides,
)
from cohortvalue.streaming.live_tables import LiveTable, StreamTarget

_DAILY_COMPARISON_SCHEMA = (
    "report_date date, n_rows bigint, mae_new double, mae_prod double,"
    " n_new_better bigint, n_prod_better bigint, n_equal bigint"
)


def monitor_forecasts(
    challenger: DataFrame, incumbent: DataFrame, target: StreamTarget
) -> LiveTable:
    """Incrementally update daily MAE and win counts, handling late and out-of-order rows from either stream."""
    staging = target.private_target("arrivals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected = (
            batch_df.select(
                target.period_of("report_date").alias("period"), "report_date"
            )
            .distinct()
            .collect()
        )
        periods = {row.period for row in affected}
        is_affected = is_in_dates("report_date", (row.report_date for row in affected))
        staging.upsert(
            batch_df, periods, batch_id, lambda existing, new: existing.unionByName(new)
        )
        staged = staging.read(batch_df.schema, periods).filter(is_affected)
        pairs = _select_comparison_columns(
            staged.filter("is_new"), staged.filter("NOT is_new")
        ).weighted_pairs(ERROR_INPUTS)
        daily_df = compare_by_day(with_errors(pairs), WEIGHTED)
        target.upsert(
            daily_df,
            periods,
            batch_id,
            lambda existing, new: existing.filter(~is_affected).unionByName(new),
        )

    cleaned = ForecastSides.of(challenger, incumbent).cleaned()
    sides = _select_comparison_columns(cleaned.new, cleaned.prod)
    unioned = stack(
        [
            sides.new.withColumn("is_new", lit(True)),
            sides.prod.withColumn("is_new", lit(False)),
        ]
    )
    return LiveTable(
        target.start(unioned, process_batch),
        lambda: target.read(StructType.fromDDL(_DAILY_COMPARISON_SCHEMA)),
    )


def _select_comparison_columns(
    challenger: DataFrame, incumbent: DataFrame
) -> ForecastSides:
    return ForecastSides(
        challenger.select(*ADGROUP_KEYS, *CHALLENGER_MEASURES),
        incumbent.select(*ADGROUP_KEYS, *INCUMBENT_MEASURES),
    )
