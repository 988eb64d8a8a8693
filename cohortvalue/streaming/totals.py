"""Incrementally update marketing totals as scoring runs append their predictions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, rank

from cohortvalue.columns import ADGROUP_DAY
from cohortvalue.functions.frames import empty_like
from cohortvalue.operators.rollup import merge_totals, roll_up, with_roi_metrics
from cohortvalue.streaming.live_tables import LiveTable, StreamTarget

_RUN_CHANNEL_KEYS = ("inference_date", "channel_group", "predicted_at")


def maintain_rollup(
    stream_df: DataFrame,
    target: StreamTarget,
    keys: Sequence[str] = ADGROUP_DAY,
    predict: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> LiveTable:
    """Maintain a running ``roll_up`` in a table. The first key must be a date; ``predict`` scores a raw batch."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return with_roi_metrics(merge_totals(existing_df.unionByName(updates_df), keys))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.upsert(
            roll_up(predict(batch_df), keys),
            target.periods_in(batch_df, keys[0]),
            batch_id,
            merge,
        )

    schema = roll_up(predict(empty_like(stream_df)), keys).schema
    return LiveTable(
        target.start(stream_df, process_batch), lambda: target.read(schema)
    )


def maintain_latest_run_totals(
    predictions: DataFrame, target: StreamTarget
) -> LiveTable:
    """Maintain per-channel totals for the latest run of each inference date, even if runs arrive out of order.

    Rows with a null channel are stored but filtered on read, as they may be the only rows received from a newer run.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return roll_up(batch_df, _RUN_CHANNEL_KEYS, keep_null_keys=True)

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        run_totals = merge_totals(
            existing_df.unionByName(updates_df), _RUN_CHANNEL_KEYS
        )
        recency_rank = rank().over(
            Window.partitionBy("inference_date").orderBy(desc("predicted_at"))
        )
        return with_roi_metrics(
            run_totals.withColumn("age", recency_rank).filter("age = 1").drop("age")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.upsert(
            aggregate_batch(batch_df),
            target.periods_in(batch_df, "inference_date"),
            batch_id,
            merge,
        )

    schema = aggregate_batch(empty_like(predictions)).schema
    return LiveTable(
        target.start(predictions, process_batch),
        lambda: target.read(schema).dropna(subset=["channel_group"]),
    )
