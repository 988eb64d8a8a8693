"""Tests that bulk scoring jobs use batch scoring and match the unbatched model's forecasts."""

import pytest

from cohortvalue.columns import FORECASTS
from cohortvalue.models import batch_scoring, ensemble
from cohortvalue.models.proceeds import ProceedsModel
from cohortvalue.models.stages import as_pipeline
from cohortvalue.operators.cohorts import cohort
from cohortvalue.plans import saved_models
from cohortvalue.sources import schemas
from cohortvalue.sources.readers import read_stream
from cohortvalue.streaming.live_tables import StreamTarget
from cohortvalue.streaming.scoring import score_signups
from tests.support import DAY, assert_rows, recorded_plans


@pytest.fixture(scope="module")
def model(inputs, few_trees):
    return ProceedsModel.fit(inputs.signups(), inputs.products(), DAY, few_trees)


def treat_as_large(monkeypatch):
    monkeypatch.setattr(ensemble, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(batch_scoring, "MIN_NODES", 1)


def test_streaming_job_uses_batch_scoring(
    spark, monkeypatch, inputs, model, warehouse, tmp_path
):
    treat_as_large(monkeypatch)
    signups = cohort(inputs.signups(), DAY)
    landing_dir = str(tmp_path / "landing")
    signups.write.parquet(landing_dir)
    stream = read_stream(spark, landing_dir, schemas.SIGNUPS)
    target = StreamTarget(warehouse, "live")
    with recorded_plans(spark) as plans:
        scored = score_signups(stream, lambda: model, DAY, target).when_finished()
    assert any("ArrowEvalPython" in plan for plan in plans)
    assert_rows(
        scored.select("user_id", *FORECASTS),
        model.predict(signups).select("user_id", *FORECASTS).collect(),
    )


def test_drift_tracking_batch_scores_each_segment_separately(
    spark, monkeypatch, inputs, model, warehouse
):
    monkeypatch.setattr(saved_models, "load_saved", lambda *_: as_pipeline(model, DAY))
    with monkeypatch.context() as patch:
        patch.setattr(
            saved_models,
            "_forecast",
            lambda df, pipeline: pipeline.transform(df).dropna(subset="user_type"),
        )
        expected = saved_models.track_model_drift(
            inputs.signups(), warehouse
        ).result.collect()
    treat_as_large(monkeypatch)
    with recorded_plans(spark) as plans:
        weekly_drift = saved_models.track_model_drift(
            inputs.signups(), warehouse
        ).result
    assert expected and any(
        "ArrowEvalPython" in plan and "Union" in plan for plan in plans
    )
    assert_rows(weekly_drift, expected)
