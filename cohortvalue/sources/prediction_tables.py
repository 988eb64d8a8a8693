"""Prediction tables that store either the full run history or only the latest run for each date."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cohortvalue.operators.joins import Lookup
from cohortvalue.sources.warehouse import Table, Warehouse, timestamp_literal, utc_now


def add_run_metadata(
    predictions: DataFrame,
    inference_date: date | Column,
    predicted_at: datetime | None = None,
) -> DataFrame:
    """Add the ``inference_date`` and ``predicted_at`` columns, which together identify a run."""
    run_timestamp = timestamp_literal(predicted_at or utc_now())
    return predictions.withColumns(
        {"inference_date": lit(inference_date), "predicted_at": run_timestamp}
    )


@dataclass(frozen=True)
class PredictionHistory:
    """A table that retains every run.

    It is partitioned by inference date and delivery (a named batch). Writes are therefore atomic per date,
    earlier deliveries are never modified, and retrying an interrupted delivery does not create duplicates.
    """

    table: Table

    @classmethod
    def within(cls, warehouse: Warehouse, name: str) -> "PredictionHistory":
        """Return the history table called ``name`` in ``warehouse``."""
        return cls(warehouse.table(name, partition_by=("inference_date", "delivery")))

    def append(self, predictions: DataFrame, delivery: str) -> None:
        """Append predictions that already have run metadata, keeping all columns and creating the table if needed."""
        self.table.replace_partitions(predictions.withColumn("delivery", lit(delivery)))

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all stored predictions."""
        return self.table.read(schema and _add_delivery_field(schema)).drop("delivery")

    def read_delivery(
        self, delivery: str, inference_dates: Iterable[date], schema: StructType
    ) -> DataFrame:
        """Read one delivery's predictions for the given dates, without listing files in other date partitions."""
        stored = self.table.read_partitions(
            inference_dates, _add_delivery_field(schema)
        )
        return stored.filter(col("delivery") == delivery).drop("delivery")

    def dates(self, delivery: str, inference_dates: Iterable[date]) -> set[date]:
        """Return the subset of ``inference_dates`` that ``delivery`` has finished writing."""
        stored = self.read_delivery(
            delivery, inference_dates, StructType.fromDDL("inference_date date")
        )
        return {row.inference_date for row in stored.distinct().collect()}


@dataclass(frozen=True)
class LatestPredictions:
    """A table that holds only the latest run for each date, by ``predicted_at``.

    Each merge is published atomically, so readers see all of its dates or none, and never an empty date partition.
    Concurrent writers are not supported. Use ``table.restore`` to roll back a bad run.
    """

    table: Table

    @classmethod
    def within(cls, warehouse: Warehouse, name: str) -> "LatestPredictions":
        """Return the latest-run table called ``name`` in ``warehouse``."""
        return cls(warehouse.table(name, partition_by=("inference_date",)))

    def merge(self, predictions: DataFrame) -> None:
        """Upsert the date partitions for which ``predictions`` has a newer run. Repeated or older runs are ignored."""
        incoming = predictions.select("inference_date", "predicted_at")
        latest_incoming = Lookup.of(
            incoming.groupBy("inference_date").agg(
                F.max("predicted_at").alias("newest_at")
            )
        )
        inference_dates = [
            row.inference_date for row in latest_incoming.table.collect()
        ]
        stored = self.table.read_partitions(inference_dates, incoming.schema)
        stored = stored.groupBy("inference_date").agg(
            F.max("predicted_at").alias("stored_at")
        )
        runs_to_upsert = Lookup.of(
            latest_incoming.table.join(stored, "inference_date", "left")
            .filter(col("stored_at").isNull() | (col("newest_at") > col("stored_at")))
            .select("inference_date", col("newest_at").alias("predicted_at"))
        )
        if not runs_to_upsert.table.isEmpty():
            self.table.update(
                lambda: runs_to_upsert.attach(
                    predictions, ["inference_date", "predicted_at"], how="inner"
                )
            )
        else:
            self.table.sync_catalog()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest run for each date."""
        return self.table.read(schema)


def _add_delivery_field(schema: StructType) -> StructType:
    return StructType(list(schema)).add("delivery", "string")
