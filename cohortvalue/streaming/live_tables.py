"""Streaming sink tables, updated incrementally with exactly-once semantics.

Rows may arrive weeks late and must still be counted, so no watermark could finalize a group, and a state store would
grow without bound. The output table serves as the state instead: each micro-batch is aggregated independently and
merged into only the affected partitions.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_trunc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortvalue.sources.warehouse import Table, Warehouse

Merge = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a reader for its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_finished(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamTarget:
    """A streaming sink. Restarting a stream with the same target resumes from its checkpoint.

    With a trigger ``interval`` such as ``"5 minutes"`` the stream runs until stopped; without one it processes the
    available data and terminates. ``period`` (day, week, month, ...) is the partition granularity of a merged table,
    and so the minimum that a late row rewrites. Longer periods suit small tables whose batches span many days.
    """

    warehouse: Warehouse
    name: str
    interval: str | None = None
    period: str = "day"

    def private_path(self, subdir: str) -> str:
        """Return a path for the stream's internal state."""
        return self.warehouse.path(f"streams/{self.name}/{subdir}")

    def private_target(self, name: str) -> "StreamTarget":
        """Return a target for an internal table of this stream."""
        return replace(
            self,
            warehouse=Warehouse(self.warehouse.spark, self.private_path("tables")),
            name=name,
        )

    def period_of(self, date_column: str) -> Column:
        """Truncate a date to the first day of its partition period."""
        return date_trunc(self.period, date_column).cast("date")

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent, as the last batch may be replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.private_path("progress")
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()

    def periods_in(self, batch_df: DataFrame, date_column: str) -> list[date]:
        """Return the distinct partition periods in a batch."""
        return [
            row[0]
            for row in batch_df.select(self.period_of(date_column)).distinct().collect()
        ]

    def upsert(
        self,
        updates_df: DataFrame,
        periods: Iterable[date],
        batch_id: int,
        merge: Merge,
    ) -> None:
        """Overwrite ``periods`` with ``merge(existing_df, updates_df)``. ``updates_df`` must have its date column first.

        The merged partitions are committed atomically, with the batch ID as the idempotency key. Readers never see a
        partial batch, and a batch replayed after a restart is not merged twice.
        """

        def merge_partitions() -> DataFrame:
            merged_df = merge(self.read(updates_df.schema, periods), updates_df)
            return merged_df.withColumn("period", self.period_of(updates_df.columns[0]))

        self._table().update(merge_partitions, f"batch-{batch_id}")

    def read(
        self, schema: StructType, periods: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the rows committed by ``upsert``, optionally limited to ``periods``."""
        table = self._table()
        schema = _add_period_field(schema)
        return (
            table.read(schema)
            if periods is None
            else table.read_partitions(periods, schema)
        ).drop("period")

    def _table(self) -> Table:
        return self.warehouse.table(self.name, partition_by=["period"])


def _add_period_field(schema: StructType) -> StructType:
    return StructType(list(schema)).add("period", "date")
