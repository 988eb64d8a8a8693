"""Tests for schema conformance and table writes."""

import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from cohortvalue import runtime
from cohortvalue.errors import InputError
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.sources import folders, schemas
from cohortvalue.sources.prediction_tables import LatestPredictions, PredictionHistory
from cohortvalue.sources.readers import Inputs
from cohortvalue.sources.warehouse import Warehouse
from tests.support import DAY, assert_rows, days_ago, table


@pytest.fixture
def runs(spark):
    def make_predictions(*rows):
        records = [
            {
                "inference_date": day,
                "predicted_at": datetime(2025, 1, 2, hour),
                "user_id": user_id,
            }
            for day, hour, user_id in rows
        ]
        return table(spark, schemas.PREDICTIONS, records)

    return make_predictions


def test_conform_normalizes_column_names_types_and_nan(spark):
    rows = [
        (7, "2025-01-01", "n/a", float("nan"), True, "kept"),
        (8, "2025-01-01 10:30:00", "2.5", 1.0, False, None),
    ]
    schema = "USER_ID int, Report_Date string, CLICKS string, impressions double, space_user boolean, Extra string"
    conformed_df = schemas.conform(
        create_literal_table(spark, rows, schema), schemas.SIGNUPS
    )
    assert conformed_df.columns == [
        "user_id",
        "report_date",
        "clicks",
        "impressions",
        "space_user",
        "extra",
    ]
    assert_rows(
        conformed_df, [("7", DAY, None, None, 1, "kept"), ("8", DAY, 2.5, 1.0, 0, None)]
    )


def test_conform_raises_on_unparseable_date(spark):
    signups = schemas.conform(
        create_literal_table(spark, [("31.12.2024",)], "report_date string"),
        schemas.SIGNUPS,
    )
    with pytest.raises(
        PySparkException, match="Cannot read report_date as a date: 31.12.2024"
    ):
        signups.filter(col("report_date") == DAY).count()


def test_history_append_keeps_reruns_and_is_idempotent_per_delivery(warehouse, runs):
    history = PredictionHistory.within(warehouse, "history")
    history.append(runs((DAY, 1, "a"), (days_ago(1), 1, "b")), "first")
    for _ in range(2):
        history.append(runs((DAY, 2, "a"), (DAY, 2, "a")), "second")
    assert_rows(
        history.read().select("user_id", F.hour("predicted_at")),
        [("a", 1), ("b", 1), ("a", 2), ("a", 2)],
    )
    assert history.dates("second", [days_ago(1), DAY]) == {DAY}


def test_failed_append_exposes_no_partial_data(spark, warehouse):
    history = PredictionHistory.within(warehouse, "history")
    df = spark.range(100, numPartitions=4).withColumn("inference_date", lit(DAY))
    history.append(df.limit(3), "good")
    failing_df = df.withColumn(
        "id", when(col("id") < 99, col("id")).otherwise(raise_error("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        history.append(failing_df, "bad")
    assert history.read().count() == 3 and history.dates("bad", [DAY]) == set()


def test_read_delivery_lists_only_requested_partitions(warehouse, runs):
    history = PredictionHistory.within(warehouse, "history")
    df = runs((DAY, 1, "a"), (days_ago(1), 1, "b"))
    history.append(df, "first")
    delivery_df = history.read_delivery("first", [DAY], df.schema)
    assert_rows(delivery_df.select("user_id"), [("a",)])
    assert all(f"inference_date={DAY}" in path for path in delivery_df.inputFiles())


def test_failed_replace_preserves_existing_table(spark, warehouse, monkeypatch):
    report_table = warehouse.table("report")
    report_table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        report_table.replace(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('disk full')) AS id"
            )
        )
    assert report_table.read().count() == 3

    def failing_write_text(*args):
        raise OSError("not allowed")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="not allowed"):
        patch.setattr(folders, "write_text", failing_write_text)
        report_table.replace(spark.range(5))
    assert report_table.read().count() == 3
    report_table.replace(report_table.read().limit(2))
    assert report_table.read().count() == 2


def test_append_registers_new_partitions_in_catalog(spark, tmp_path, runs):
    spark.sql("CREATE DATABASE deliveries")
    history = PredictionHistory.within(
        Warehouse(spark, str(tmp_path), "deliveries"), "history"
    )
    deliveries = [
        (days_ago(1), "first"),
        (DAY, "the team's rerun"),
        (DAY, "the team's rerun"),
    ]
    for day, delivery_id in deliveries:
        history.append(runs((day, 1, "a")), delivery_id)
    history.append(runs(), "empty")
    assert_rows(
        spark.table("deliveries.history").select("inference_date", "delivery"),
        set(deliveries),
    )


def test_merge_keeps_latest_run_per_inference_date(warehouse, runs):
    latest_table = LatestPredictions.within(warehouse, "latest")
    newer_df = runs(
        (DAY, 5, "new"),
        (DAY, 5, "new"),
        (DAY, 5, None),
        (DAY, 4, "superseded on arrival"),
    )
    older_df = runs((DAY, 3, "old"), (days_ago(1), 3, "other day"))
    for batch_df in (older_df, newer_df, newer_df, runs((DAY, 1, "late")), runs()):
        latest_table.merge(batch_df)
    assert_rows(
        latest_table.read().select("user_id"),
        [("new",), ("new",), (None,), ("other day",)],
    )


@pytest.mark.parametrize("partition_by", [(), ("inference_date",)])
def test_tables_round_trip_through_catalog(spark, tmp_path, runs, partition_by):
    database = f"marketing_{len(partition_by)}"
    with pytest.raises(InputError, match=database):
        Warehouse(spark, str(tmp_path), database)
    spark.sql(f"CREATE DATABASE {database}")
    output_table = Warehouse(spark, os.path.relpath(tmp_path), database).table(
        "stored_predictions", partition_by
    )
    for day, user_id in ((days_ago(1), "replaced"), (DAY, "kept")):
        output_table.replace(runs((day, 1, user_id)))
        predictions = Inputs(spark, database, in_catalog=True).predictions()
        assert_rows(predictions.select("inference_date", "user_id"), [(day, user_id)])


def test_checkpoints_and_scratch_output_use_shared_folder(spark):
    shared_dir = urlparse(runtime.shared_folder(spark)).path
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    runtime.checkpoint(spark.range(3))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    )
    assert Path(urlparse(Warehouse.scratch(spark).root).path).is_relative_to(shared_dir)


def make_mock_session(master, settings):
    """Return a mock SparkSession with no checkpoint directory set."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_setting_is_required_except_in_local_mode():
    yarn_session = make_mock_session(
        "yarn", {runtime.CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert (
        runtime.shared_folder(yarn_session)
        == yarn_session.sparkContext.folder
        == "hdfs:///shared"
    )
    assert Path(runtime.shared_folder(make_mock_session("local[2]", {}))).is_dir()
    with pytest.raises(InputError, match=runtime.CHECKPOINT_SETTING):
        runtime.shared_folder(make_mock_session("yarn", {}))
