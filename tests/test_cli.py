"""Tests for the command-line interface."""

import logging
from pathlib import Path

import pytest

from cohortvalue import cli
from cohortvalue.operators.pairing import ForecastSides
from cohortvalue.plans import publishing
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("job", cli.JOBS)
def test_help_prints_usage_for_every_job(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert f"usage: cohortvalue {job}" in capsys.readouterr().out


def test_rollup_reads_from_input_or_warehouse_table(inputs, warehouse):
    cli.main(["rollup", inputs.location, warehouse.root])
    rollup_from_input = warehouse.table(publishing.ROLLUP_TABLE).read().collect()
    warehouse.table("copied").append(inputs.predictions())
    cli.main(["rollup", "unused", warehouse.root, "--from-table", "copied"])
    assert rollup_from_input
    assert_rows(warehouse.table(publishing.ROLLUP_TABLE).read(), rollup_from_input)


def test_invalid_arguments_exit_with_error_message(inputs, warehouse):
    with pytest.raises(SystemExit, match="error: Give either a list of dates"):
        cli.main(["backfill", inputs.location, warehouse.root, "--first", "2025-01-01"])


def test_job_preserves_log_level(inputs, warehouse, caplog):
    caplog.set_level(logging.ERROR, "cohortvalue")
    with pytest.raises(SystemExit):
        cli.main(["backfill", inputs.location, warehouse.root, "--first", "2025-01-01"])
    assert logging.getLogger("cohortvalue").level == logging.ERROR


def test_evaluate_reads_rollup_table_and_writes_result(spark, inputs, warehouse):
    cli.main(["rollup", inputs.location, warehouse.root])
    cli.main(
        [
            "evaluate",
            inputs.location,
            warehouse.root,
            "--from-table",
            publishing.ROLLUP_TABLE,
        ]
    )
    (result_dir,) = Path(warehouse.path("reports")).glob("result_of_evaluate_*")
    pairs = (
        ForecastSides.of(
            warehouse.table(publishing.ROLLUP_TABLE).read(), inputs.incumbent()
        )
        .cleaned()
        .pairs()
    )
    assert (
        spark.read.parquet(str(result_dir)).filter("scope = 'overall'").first().n_rows
        == pairs.count()
        > 0
    )
