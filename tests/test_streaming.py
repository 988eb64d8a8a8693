"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import logging
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnull

from cohortvalue.columns import AD_DIMENSIONS, DAY0_PAYER, FORECASTS
from cohortvalue.functions.frames import stack
from cohortvalue.models.proceeds import ProceedsModel
from cohortvalue.operators.rollup import roll_up
from cohortvalue.sources import folders, schemas
from cohortvalue.sources.readers import read_stream
from cohortvalue.sources.warehouse import Table, Warehouse
from cohortvalue.streaming import comparison, scoring, totals
from cohortvalue.streaming.live_tables import StreamTarget
from tests.support import DAY, assert_rows, days_ago, make_signups, table


class LandingFolder:
    """Streaming file source where each ``deliver`` call writes one file, read as one micro-batch."""

    def __init__(self, spark, folder, schema, **defaults):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.shared = defaults

    def deliver(self, *rows):
        batch_df = table(self.spark, self.schema, rows, **self.shared)
        batch_df.coalesce(1).write.mode("append").parquet(self.folder)
        return batch_df

    def stream(self):
        return read_stream(self.spark, self.folder, self.schema, files_per_batch=1)


@pytest.fixture
def target(warehouse):
    return StreamTarget(warehouse, "live")


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a stream and injects a failure at a given step of the ``live`` table commit."""
    original_write_text = folders.write_text
    original_replace_partitions = Table.replace_partitions

    def replace_partitions_then_fail(table, df):
        original_replace_partitions(table, df)
        raise OSError("stopped")

    def run_with_failure(start_stream, failure_point="after"):
        def failing_write_text(spark, path, text=""):
            is_snapshot = "output/live/table_version=" in path
            is_commit_marker = "output/live/_commits" in path
            if (failure_point == "before" and is_snapshot) or (
                failure_point == "between" and is_commit_marker
            ):
                raise OSError("stopped")
            is_partial_write = failure_point == "halfway" and is_snapshot
            original_write_text(spark, path, text[:20] if is_partial_write else text)
            if is_commit_marker or is_partial_write:
                raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(folders, "write_text", failing_write_text)
            patch.setattr(Table, "replace_partitions", replace_partitions_then_fail)
            start_stream().when_finished()

    return run_with_failure


@pytest.mark.parametrize("moment", ["before", "between", "halfway", "after"])
def test_rollup_recovers_from_crash_without_data_loss_or_duplicates(
    spark, tmp_path, target, crash, moment
):
    defaults = {
        **dict.fromkeys(AD_DIMENSIONS, "x"),
        "user_id": "u",
        "eur_marketing_spend": 2.0,
    }
    source = LandingFolder(
        spark,
        tmp_path / "in",
        schemas.PREDICTIONS,
        report_date=DAY,
        expected_proceeds_d8=3.0,
        **defaults,
    )

    def start_stream():
        return totals.maintain_rollup(source.stream(), target)

    batches = [
        source.deliver({}, {"adgroup_id": "untouched"}, {"report_date": days_ago(40)})
    ]
    start_stream().when_finished()
    batches.append(
        source.deliver({"expected_proceeds_d8": 9.0}, {"report_date": days_ago(400)})
    )
    crash(start_stream, moment)
    expected_df = roll_up(stack(batches if moment == "after" else batches[:1]))
    assert_rows(target.read(expected_df.schema), expected_df.collect())
    batches.append(source.deliver({"adgroup_id": None}))
    assert_rows(start_stream().when_finished(), roll_up(stack(batches)).collect())


def test_late_row_rewrites_only_its_date_partition(spark, tmp_path):
    spark.sql("CREATE DATABASE streamed")
    target = StreamTarget(
        Warehouse(spark, str(tmp_path / "output"), "streamed"), "live"
    )
    source = LandingFolder(
        spark,
        tmp_path / "in",
        schemas.PREDICTIONS,
        user_id="u",
        **dict.fromkeys(AD_DIMENSIONS, "x"),
    )

    def ingest_and_list_files(*ages):
        source.deliver(*({"report_date": days_ago(age)} for age in ages))
        totals.maintain_rollup(source.stream(), target).when_finished()
        return {
            (path, path.stat().st_mtime_ns)
            for path in Path(target.warehouse.path("live")).rglob("*.parquet")
        }

    changed_files = ingest_and_list_files(1, 2, 3) ^ ingest_and_list_files(2)
    assert {path.parent.name for path, _ in changed_files} == {f"period={days_ago(2)}"}
    user_counts = spark.table("streamed.live").select("report_date", "total_users")
    assert_rows(user_counts, [(days_ago(1), 1), (days_ago(2), 2), (days_ago(3), 1)])


def test_totals_use_latest_run_regardless_of_arrival_order(spark, tmp_path, target):
    def make_row(day, hour, channel):
        return {
            "inference_date": day,
            "predicted_at": datetime(2025, 2, 1, hour),
            "channel_group": channel,
        }

    source = LandingFolder(spark, tmp_path / "in", schemas.PREDICTIONS, user_id="u")
    next_day = days_ago(-1)
    source.deliver(
        make_row(DAY, 2, "superseded"),
        make_row(next_day, 2, "superseded by a run without channels"),
    )
    source.deliver(make_row(DAY, 3, "social"), make_row(next_day, 3, None))
    source.deliver(
        make_row(DAY, 3, "social"),
        make_row(DAY, 1, "late and old"),
        make_row(next_day, 2, "late and old"),
    )
    latest_totals = totals.maintain_latest_run_totals(
        source.stream(), target
    ).when_finished()
    assert_rows(
        latest_totals.select("inference_date", "channel_group", "total_users"),
        [(DAY, "social", 2)],
    )


def test_forecasts_are_joined_regardless_of_arrival_order(
    spark, tmp_path, target, crash
):
    measures = {
        "total_spend": 1.0,
        "eur_proceeds_d8": 10.0,
        "expected_proceeds_d8": 12.0,
    }
    challenger = LandingFolder(
        spark,
        tmp_path / "new",
        schemas.CHALLENGER,
        report_date=datetime(2025, 1, 1),
        **measures,
    )
    incumbent = LandingFolder(
        spark,
        tmp_path / "prod",
        schemas.INCUMBENT,
        report_date=DAY,
        eur_b2c_proceeds_d8=10.0,
    )

    def start_stream():
        return comparison.monitor_forecasts(
            challenger.stream(), incumbent.stream(), target
        )

    challenger.deliver({"adgroup_id": "a"}, {"report_date": datetime(2025, 1, 2)})
    incumbent.deliver(
        {"eur_exp_proceeds_d8": 11.0},
        {"eur_exp_proceeds_d8": 8.0, "report_date": days_ago(-1)},
    )
    assert_rows(start_stream().when_finished(), [(days_ago(-1), 1, 2, 2, 0, 0, 1)])
    challenger.deliver({"adgroup_id": None})
    incumbent.deliver(*[{"adgroup_id": "a", "eur_exp_proceeds_d8": 14.0}] * 2)
    crash(start_stream)
    assert_rows(
        start_stream().when_finished(),
        [(days_ago(-1), 1, 2, 2, 0, 0, 1), (DAY, 3, 2, 3, 2, 1, 0)],
    )
    state_files = (
        Table(spark, target.private_path("tables/arrivals")).read().inputFiles()
    )
    assert sorted(Path(path).parent.name for path in state_files) == [
        f"period={DAY}",
        f"period={days_ago(-1)}",
    ]


@pytest.fixture
def arrivals(spark, tmp_path):
    payer = {
        "is_trial_subscription": 0,
        "eur_proceeds_d0": 5.0,
        "eur_proceeds_d8": 5.0,
        "eur_marketing_spend": 10.0,
    }
    return LandingFolder(
        spark,
        tmp_path / "in",
        schemas.SIGNUPS,
        report_date=DAY,
        channel_group="social",
        **payer,
    )


@pytest.fixture
def trainer(spark):
    def make_trainer(growth_ratio):
        payer = {
            "is_trial_subscription": 0,
            "eur_proceeds_d0": 1.0,
            "eur_proceeds_d8": 1.0,
            "product_name": "p",
        }
        history = make_signups(
            spark, [payer], report_date=days_ago(150), eur_proceeds_d100=growth_ratio
        )
        return lambda: ProceedsModel.fit(history, None, DAY, segments=[DAY0_PAYER])

    return make_trainer


def test_scoring_reuses_original_model_after_restart(
    arrivals, trainer, target, crash, caplog
):
    caplog.set_level(logging.INFO, "cohortvalue")
    arrivals.deliver(
        {"user_id": "first"}, {"user_id": "too old", "report_date": days_ago(1)}
    )
    crash(lambda: scoring.score_signups(arrivals.stream(), trainer(3.0), DAY, target))
    arrivals.deliver(
        {"user_id": "second"}, {"user_id": "second"}, {"is_trial_subscription": None}
    )
    scored_df = scoring.score_signups(
        arrivals.stream(), trainer(9.0), DAY, target
    ).when_finished()
    assert_rows(
        scored_df.select("user_id", *FORECASTS),
        [("first", 5, 15), ("second", 5, 15), ("second", 5, 15)],
    )
    assert scored_df.filter(isnull("predicted_at")).isEmpty()
    assert "3 signups, 1 of them in no segment" in caplog.text


def test_day0_return_accumulates_across_batches_in_running_stream(
    arrivals, trainer, warehouse
):
    target = StreamTarget(warehouse, "live", interval="100 milliseconds", period="day")
    live_table = scoring.maintain_day0_return(
        arrivals.stream(), trainer(3.0), DAY, target
    )
    try:
        assert live_table.read().isEmpty()
        arrivals.deliver({"user_id": "a"}, {"is_trial_subscription": 1})
        arrivals.deliver({"eur_proceeds_d8": None}, {"channel_group": None})
        live_table.query.processAllAvailable()
    finally:
        live_table.query.stop()
    assert_rows(
        live_table.read().select(
            "total_users", "total_spend", *FORECASTS, "exp_roi_d100"
        ),
        [(1, 20, 5, 15, 0.75)],
    )
