"""Tests for feature encoding, outlier flags, nearest neighbours and oversampling against brute-force NumPy results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, count, count_if

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.operators import features
from cohortvalue.operators.cohorts import SegmentRun, filter_segment
from cohortvalue.operators.features import (
    EXPERIMENT_FEATURES,
    LAG_FEATURES,
    TRIAL_FEATURES,
    FeatureEncoder,
    FeatureSpec,
)
from cohortvalue.queries import features as queries
from tests.support import DAY, assert_rows, days_ago, make_signups

SCHEMA = "x double, constant double, absent double, kind string"
SPEC = FeatureSpec(numeric=("x", "constant", "absent"), categorical=("kind",))


def compute_expected_encoding(
    train_df: pd.DataFrame, df: pd.DataFrame, spec: FeatureSpec
) -> pd.DataFrame:
    encoded = {}
    for name in spec.numeric:
        train_values = train_df[name].fillna(train_df[name].median())
        values = df[name].fillna(train_df[name].median())
        encoded[name] = (
            (values - train_values.mean()) / (train_values.std(ddof=0) or 1)
            if spec.scaled
            else values
        )
    for name in spec.categorical:
        fill_value = spec.missing_category or train_df[name].mode().min()
        vocabulary = {
            value: index
            for index, value in enumerate(
                sorted(set(train_df[name].fillna(fill_value)))
            )
        }
        encoded[name] = pd.Series(
            [vocabulary.get(value) for value in df[name].fillna(fill_value)],
            df.index,
            object,
        )
    return pd.DataFrame(encoded)


def compute_pairwise_distances(numeric: np.ndarray, codes: np.ndarray) -> np.ndarray:
    squared = ((numeric[:, None] - numeric) ** 2).sum(axis=2) + 2.0 * (
        codes[:, None] != codes
    ).sum(axis=2)
    np.fill_diagonal(squared, np.inf)
    return np.sqrt(squared)


def compute_robust_distances(points: np.ndarray) -> np.ndarray:
    inliers = points
    for _ in range(11):
        centered = points - inliers.mean(axis=0)
        precision = np.linalg.pinv(
            np.cov(inliers.T, ddof=0), rcond=1e-9, hermitian=True
        )
        distances = np.einsum("ij,jk,ik->i", centered, precision, centered)
        inliers = points[distances <= np.median(distances)]
    return distances


def test_imputation_scaling_and_unseen_categories(spark):
    values = [(1.0, "b"), (2.0, "b"), (3.0, "a"), (4.0, "a"), (float("nan"), None)]
    encoder = FeatureEncoder.fit(
        create_literal_table(
            spark, [(x, 0.1, None, kind) for x, kind in values], SCHEMA
        ),
        SPEC,
    )
    restored = FeatureEncoder.restore(encoder.rules(), encoder.vocabulary.table)
    assert (restored.numeric, restored.categorical) == (
        encoder.numeric,
        encoder.categorical,
    )
    df = create_literal_table(
        spark,
        [(None, 0.1, None, None), (4.5, 1.1, 3.0, "b"), (2.5, None, None, "A")],
        SCHEMA,
    )
    encoded_df = restored.with_vector(df)
    expected = [(0, 0, 0, 1, 0), (2, 1, 3, 0, 1), (0, 0, 0, 0, 0)]
    assert_rows([row.features.toArray() for row in encoded_df.collect()], expected)
    assert_rows([row.features for row in encoder.matrix(df).collect()], expected)
    assert_rows(encoded_df.drop("features"), df.collect())


def test_empty_training_set_returns_default_statistics(spark):
    stats = features.compute_numeric_stats(
        create_literal_table(spark, [], SCHEMA), SPEC.numeric
    )
    assert_rows(stats, [(name, 0, 0, 0, 1) for name in SPEC.numeric])


def test_missing_feature_column_raises(spark):
    df = create_literal_table(spark, [(0.0, 0.0, 0.0, kind) for kind in "abc"], SCHEMA)
    with pytest.raises(InputError, match="kind"):
        FeatureEncoder.fit(df.drop("kind"), SPEC)


def test_high_cardinality_categories_and_products_are_encoded(spark, tmp_path):
    records = [
        {
            "user_id": f"{n}",
            "target_market": f"{n:04}",
            "product_name": f"{n % 1500:04}",
            "is_trial_subscription": flag,
        }
        for n in range(6000)
        for flag in (0, 1)
    ]
    proceeds = {
        "eur_proceeds_d0": 0.0,
        "eur_proceeds_d8": 1.0,
        "eur_proceeds_d100": 1.0,
    }
    signups = make_signups(spark, records, report_date=days_ago(150), **proceeds)
    signups.write.parquet(str(tmp_path / "signups.parquet"))

    trials = queries.trial_feature_matrix(spark, str(tmp_path))
    assert_rows(
        trials.select("user_id", "target_market_pos"),
        [(f"{n}", n) for n in range(6000)],
    )
    lag_payers = queries.lag_feature_matrix(spark, str(tmp_path)).select(
        "user_id", "target_market_pos", "class_index"
    )
    assert_rows(lag_payers, [(f"{n}", n, n % 1500) for n in range(6000)] * 2)
    encoder = FeatureEncoder.fit(signups, FeatureSpec((), ("target_market",)))
    vector = encoder.with_vector(signups.where("user_id = '5999'")).first().features
    assert isinstance(vector, SparseVector) and vector == SparseVector(
        6000, {5999: 1.0}
    )


def test_trial_feature_matrix(spark, data_dir, inputs):
    run = SegmentRun.of(inputs.signups(), "trial", DAY)
    train_df = run.training[8].toPandas()
    expected = []
    for role, df in (("train", train_df), ("inference", run.cohort.toPandas())):
        encoded = compute_expected_encoding(train_df, df, TRIAL_FEATURES).itertuples(
            index=False
        )
        for row, values in zip(df.itertuples(), encoded):
            label = int(row.eur_proceeds_d8 > 0) if role == "train" else None
            expected.append((role, row.user_id, row.report_date, label, *values))
    assert_rows(queries.trial_feature_matrix(spark, data_dir), expected)


def test_lag_feature_matrix(spark, data_dir, inputs):
    run = SegmentRun.of(inputs.signups(), "lag_payer", DAY)
    expected = []
    cohort_df = run.cohort.toPandas().assign(label=None)
    for horizon in (8, 100):
        train_df = run.training[horizon].toPandas()
        proceeds = train_df[f"eur_proceeds_d{horizon}"]
        fallback_classes = (proceeds > 0).map(
            {True: "unknown_product", False: "no_purchase"}
        )
        classes = train_df.product_name.fillna(fallback_classes).mask(
            proceeds <= 0, "no_purchase"
        )
        train_df["label"] = classes.map(sorted(set(classes)).index)
        for role, df in (("train", train_df), ("inference", cohort_df)):
            row_pairs = zip(
                df.itertuples(),
                compute_expected_encoding(train_df, df, LAG_FEATURES).itertuples(
                    index=False
                ),
            )
            expected += [
                (horizon, role, row.user_id, row.report_date, row.label, *values)
                for row, values in row_pairs
            ]
    assert_rows(queries.lag_feature_matrix(spark, data_dir), expected)


def test_trial_outlier_flags(spark, data_dir, inputs):
    trials = filter_segment(inputs.signups(), "trial").toPandas()
    distances = compute_robust_distances(
        compute_expected_encoding(
            trials, trials, FeatureSpec(EXPERIMENT_FEATURES.numeric)
        ).to_numpy()
    )
    is_outlier = distances > np.quantile(distances, 0.99)
    expected = zip(
        trials.user_id,
        trials.report_date,
        trials.eur_proceeds_d8 > 0,
        distances.tolist(),
        is_outlier.tolist(),
    )
    assert_rows(queries.trial_outlier_flags(spark, data_dir), expected, tolerance=1e-7)


def test_minority_neighbours(spark, data_dir, inputs):
    train_df = SegmentRun.of(inputs.signups(), "trial", DAY).training[8].toPandas()
    converted_df = train_df[train_df.eur_proceeds_d8 > 0]
    encoded = compute_expected_encoding(
        train_df, converted_df, EXPERIMENT_FEATURES
    ).to_numpy(float)
    knn_distances = np.sort(
        compute_pairwise_distances(
            *np.hsplit(encoded, [len(EXPERIMENT_FEATURES.numeric)])
        )
    )[:, :5]
    expected = [
        (row.user_id, row.report_date, rank + 1, distance)
        for row, distances in zip(converted_df.itertuples(), knn_distances)
        for rank, distance in enumerate(distances)
    ]
    exact_df = queries.minority_neighbours(spark, data_dir, hashing=None)
    assert_rows(
        exact_df.select("user_id", "report_date", "neighbour_rank", "distance"),
        expected,
    )

    approx_rows = queries.minority_neighbours(spark, data_dir).collect()
    kth_distances = {row[:2]: row[3] for row in expected}
    assert_rows([row[:3] for row in approx_rows], [row[:3] for row in expected])
    assert (
        np.mean([row.distance <= kth_distances[row[:2]] + 1e-9 for row in approx_rows])
        >= 0.9
    )


def test_trial_class_balancing(spark, data_dir, inputs):
    train_df = SegmentRun.cut(inputs.signups(), "trial", DAY).training[8]
    n_total, n_converted = train_df.agg(
        count("*"), count_if(col("eur_proceeds_d8") > 0)
    ).first()
    assert_rows(
        queries.trial_class_balancing(spark, data_dir)
        .groupBy("is_synthetic", "converted")
        .count(),
        [
            (False, 0, n_total - n_converted),
            (False, 1, n_converted),
            (True, 1, n_total - 2 * n_converted),
        ],
    )
