"""Tests that batch scoring of large models matches MLlib's row-by-row probabilities."""

import pytest

from cohortvalue.models import batch_scoring, ensemble
from cohortvalue.models.ensemble import Ensemble
from cohortvalue.models.learners import BoostedTrees, RandomForest
from tests.support import get_physical_plan
from tests.test_binned_trees import assemble, predict_probabilities, make_labelled_data


def is_batched(model, df):
    return "ArrowEvalPython" in get_physical_plan(model.predict(df, vectorize=assemble))


@pytest.mark.parametrize(
    "learner", [RandomForest(10, 8), BoostedTrees(3, 3), RandomForest(2, 2, 10_000)]
)
def test_batch_scoring_matches_mllib_after_save_and_load(
    spark, monkeypatch, tmp_path, learner
):
    df, class_counts = make_labelled_data(spark, 3)
    model = Ensemble.fit(df, class_counts, learner, assemble)
    infinity_expr = "CASE id % 50 WHEN 0 THEN double('inf') WHEN 1 THEN double('-inf') ELSE x0 END AS x0"
    df = df.selectExpr("id", infinity_expr, *df.columns[3:])
    expected = predict_probabilities(model, df)
    assert not is_batched(model.in_batches(), df)

    monkeypatch.setattr(ensemble, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(batch_scoring, "MIN_NODES", 1)
    model.save(spark, str(tmp_path / "trees"))
    loaded = Ensemble.load(spark, str(tmp_path / "trees")).in_batches()
    assert is_batched(loaded, df) and not is_batched(model, df)
    assert predict_probabilities(loaded, df) == pytest.approx(
        expected, rel=0, abs=1e-14
    )
    assert (
        predict_probabilities(loaded, df.filter("id = 7"))
        == predict_probabilities(loaded, df)[7]
    ).all()
    assert loaded.predict(df.filter("id < 0"), vectorize=assemble).collect() == []


def test_deep_trees_fall_back_to_mllib_scoring(spark, monkeypatch):
    df, class_counts = make_labelled_data(spark, 2)
    model = Ensemble.fit(df, class_counts, RandomForest(2, 9), assemble)
    monkeypatch.setattr(ensemble, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(batch_scoring, "MIN_NODES", 1)
    assert not is_batched(model.in_batches(), df)
