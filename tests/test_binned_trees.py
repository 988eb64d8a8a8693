"""Tests that histogram-based training on large, binned datasets produces the same trees as MLlib."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from cohortvalue.models import binned_trees, ensemble, histograms, splits
from cohortvalue.models.ensemble import Ensemble
from cohortvalue.models.learners import BoostedTrees, RandomForest

N_ROWS = 3000


def assemble(rows, name):
    return VectorAssembler(
        inputCols=[col for col in rows.columns if col[0] == "x"], outputCol=name
    ).transform(rows)


def make_labelled_data(spark, n_classes):
    """Return a labelled DataFrame and its class counts.

    Three numeric features (often 0), a constant and four one-hot indicators yield both sparse and dense vectors.
    """
    rng = np.random.default_rng(1)
    numeric = rng.normal(size=(3, N_ROWS)) * (rng.random((3, N_ROWS)) < 0.8)
    category = rng.integers(4, size=N_ROWS)
    score = (
        numeric[0] - numeric[1] * numeric[2] + (category == 2) + rng.normal(size=N_ROWS)
    )
    labels = np.digitize(score, [0.8, 2.0][: n_classes - 1])
    columns = [*numeric, np.ones(N_ROWS), *np.eye(4)[category].T]
    data = {"id": np.arange(N_ROWS), "label": labels} | {
        f"x{index}": column for index, column in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(data)), np.bincount(labels).tolist()


def predict_probabilities(model, rows):
    scored = model.predict(rows, vectorize=assemble).select("id", "probabilities")
    return np.array([row.probabilities for row in sorted(scored.collect())])


def treat_as_large(monkeypatch):
    monkeypatch.setattr(ensemble, "MIN_BINNED_ROWS", 1)
    monkeypatch.setattr(ensemble, "BINNED_PARTITION_ROWS", (1500, 1500))


def test_large_training_set_uses_all_rows_without_mllib_fit(spark, monkeypatch):
    monkeypatch.setattr(GBTClassifier, "_fit", None)
    monkeypatch.setattr(RandomForestClassifier, "_fit", None)
    df = spark.range(150_000).selectExpr(
        "int(id % 3 = 0) AS label", "array(double(id % 3)) AS features"
    )
    boosted, forest = (
        Ensemble.fit(df, [100_000, 50_000], learner)
        for learner in (BoostedTrees(1, 1), RandomForest(2, 2))
    )
    assert (
        boosted.stages[0].trees[0]._java_obj.rootNode().impurityStats().rawCount()
        == 150_000
    )
    scored = forest.predict(df.distinct()).selectExpr("features[0]", "probabilities[1]")
    assert dict(scored.collect()) == {0: 1, 1: 0, 2: 0}


def test_binned_boosting_matches_mllib_probabilities(spark, monkeypatch):
    (df, class_counts), learner = make_labelled_data(spark, 2), BoostedTrees(5, 3)
    expected = Ensemble.fit(df, class_counts, learner, assemble)
    treat_as_large(monkeypatch)
    binned = Ensemble.fit(df, class_counts, learner, assemble)
    assert predict_probabilities(binned, df) == pytest.approx(
        predict_probabilities(expected, df), abs=1e-6
    )
    assert predict_probabilities(binned.first_trees(2), df) == pytest.approx(
        predict_probabilities(expected.first_trees(2), df), abs=1e-6
    )


def test_binned_forest_matches_mllib_on_same_bootstrap_sample(spark, monkeypatch):
    (df, class_counts), learner = make_labelled_data(spark, 3), RandomForest(
        1, 4, min_samples_split=60, colsample=1.0
    )
    df = df.selectExpr(
        "id", "label", *(f"round({name} * 3) AS {name}" for name in df.columns[2:])
    )
    bootstrap_counts = histograms.draw_bootstrap_counts(
        [learner.seed, 1, 0, 0, 0], N_ROWS, learner.subsample
    )
    bootstrap_sample = (
        ensemble._spread(df, N_ROWS)
        .toArrow()
        .take(np.arange(N_ROWS).repeat(bootstrap_counts))
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForest,
            "estimator",
            lambda _, estimator=learner.estimator(): estimator.setBootstrap(False),
        )
        expected = Ensemble.fit(
            spark.createDataFrame(bootstrap_sample), class_counts, learner, assemble
        )
    monkeypatch.setattr(ensemble, "MIN_BINNED_ROWS", 1)
    assert predict_probabilities(
        Ensemble.fit(df, class_counts, learner, assemble), df
    ) == pytest.approx(predict_probabilities(expected, df))


def test_binned_forest_is_identical_with_collected_or_shuffled_histograms(
    spark, monkeypatch, tmp_path
):
    treat_as_large(monkeypatch)
    monkeypatch.setattr(ensemble, "THRESHOLD_ROWS", 500)
    (df, class_counts), learner = make_labelled_data(spark, 3), RandomForest(
        20, 3, subsample=0.8
    )
    expected = predict_probabilities(
        Ensemble.fit(df, class_counts, learner, assemble), df
    )
    monkeypatch.setattr(binned_trees, "MAX_COLLECTED_CELLS", 0)
    Ensemble.fit(df, class_counts, learner, assemble).save(
        spark, str(tmp_path / "forest")
    )
    assert (
        predict_probabilities(Ensemble.load(spark, str(tmp_path / "forest")), df)
        == expected
    ).all()
    assert expected.mean(axis=0) == pytest.approx(
        np.array(class_counts) / N_ROWS, abs=0.01
    )


def test_row_subsampling_is_deterministic_and_differs_per_tree():
    arrays = {
        "codes": np.zeros((1, 100_000), np.uint8),
        "labels": np.zeros(100_000, np.uint8),
        "margins": None,
    }
    block = histograms.Block(
        **arrays, goes_left=np.ones((1, 256), bool), bundles=[0], masks={}, place=(0, 0)
    )
    bootstrap_sizes = [
        histograms.class_totals(block, (tree_id,), [], 0.6, 1)[0].item()
        for tree_id in (1, 1, 2)
    ]
    subsample_sizes = [
        histograms.residual_totals(block, (tree_id,), [], 0.6, [])[0].item()
        for tree_id in (1, 1, 2)
    ]
    for first, repeated, other in (bootstrap_sizes, subsample_sizes):
        assert first == repeated != other
        assert [first, other] == pytest.approx([60_000] * 2, rel=0.02)


def test_bootstrap_counts_follow_poisson_distribution():
    frequencies = (
        np.bincount(histograms.draw_bootstrap_counts([1], 1_000_001, 0.8)) / 1_000_001
    )
    assert frequencies[:4] == pytest.approx(
        np.exp(-0.8) * 0.8 ** np.arange(4) / [1, 1, 2, 6], abs=0.002
    )


@pytest.mark.parametrize(
    "learner", [RandomForest(5, 4, subsample=0.8), BoostedTrees(2, 4, subsample=0.8)]
)
def test_histogram_subtraction_matches_full_aggregation(spark, monkeypatch, learner):
    treat_as_large(monkeypatch)
    (df, class_counts), calls, with_siblings = (
        make_labelled_data(spark, 2),
        [],
        splits.with_siblings,
    )
    monkeypatch.setattr(
        splits,
        "with_siblings",
        lambda *args: calls.append(args) or with_siblings(*args),
    )
    subtraction_probs = predict_probabilities(
        Ensemble.fit(df, class_counts, learner, assemble), df
    )
    assert len(calls) == learner.n_estimators * 3
    count_slice = slice(None) if isinstance(learner, RandomForest) else slice(1)
    for child_hists, parent_hists, _ in calls:
        assert (
            2 * child_hists[count_slice, :, -1].sum(axis=0)
            <= parent_hists[count_slice, :, -1].sum(axis=0)
        ).all()
    for max_cells in (0, 1000):
        monkeypatch.setattr(binned_trees, "MAX_KEPT_CELLS", max_cells)
        assert (
            predict_probabilities(Ensemble.fit(df, class_counts, learner, assemble), df)
            == subtraction_probs
        ).all()


def test_histograms_are_downcast_only_when_lossless():
    assert histograms.narrowed(np.array([3.0, 2**24])).dtype == np.float32
    assert histograms.narrowed(np.array([3.0, 2**24 + 1])).tolist() == [3, 2**24 + 1]


def test_boosting_truncates_lineage_and_does_not_resend_previous_deep_trees(
    spark, monkeypatch
):
    treat_as_large(monkeypatch)
    (df, class_counts), original_grow, calls = (
        make_labelled_data(spark, 2),
        binned_trees.BinnedTrainer._grow,
        [],
    )

    def spy_grow(trainer, blocks, tree_ids, histogram_fn, split_rule):
        calls.append(
            (
                b"SQLExecutionRDD" in blocks.toDebugString(),
                len(histogram_fn.keywords["added"]),
            )
        )
        return original_grow(trainer, blocks, tree_ids, histogram_fn, split_rule)

    monkeypatch.setattr(binned_trees.BinnedTrainer, "_grow", spy_grow)
    probs_with_caching = predict_probabilities(
        Ensemble.fit(df, class_counts, BoostedTrees(3, 4), assemble), df
    )
    assert calls == [(True, 0), (False, 0), (False, 0)]
    monkeypatch.setattr(binned_trees, "MAX_READDED_DEPTH", 4)
    assert (
        predict_probabilities(
            Ensemble.fit(df, class_counts, BoostedTrees(3, 4), assemble), df
        )
        == probs_with_caching
    ).all()


def test_batched_binning_uses_less_memory_than_raw_features():
    features = np.random.default_rng(2).normal(size=(120_000, 16))
    thresholds = [np.linspace(-1, 1, count) for count in (0, 1, 3, 31) * 4]

    def to_record_batch(rows):
        nulls = {
            "size": pa.nulls(len(rows), pa.int32()),
            "indices": pa.nulls(len(rows), pa.list_(pa.int32())),
        }
        values = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
        )
        vectors = pa.record_batch(
            {"type": np.ones(len(rows), np.int8), **nulls, "values": values}
        )
        return pa.record_batch(
            {
                "vector": vectors.to_struct_array(),
                "label": (rows[:, 0] > 0).astype(float),
            }
        )

    batches = list(map(to_record_batch, np.array_split(features, 13)))
    tracemalloc.start()
    try:
        (packed,) = histograms.pack(batches, thresholds)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    block = pickle.loads(packed["block"][0].as_py())
    expected = [
        values <= edge
        for values, bin_edges in zip(features.T, thresholds)
        for edge in bin_edges
    ]
    actual = [
        left_mask[block.codes[bundle]]
        for left_mask, bundle in zip(block.goes_left[:-1], block.bundles)
    ]
    assert np.array_equal(actual, expected) and np.array_equal(
        block.labels, features[:, 0] > 0
    )
    assert peak_bytes < features.nbytes
