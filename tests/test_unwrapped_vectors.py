"""Tests that feature vectors built as plain structs match their MLlib equivalents."""

import numpy as np
from pyspark.sql.functions import col, expr

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.models.ensemble import Ensemble
from cohortvalue.models.histograms import iter_feature_columns
from cohortvalue.models.learners import RandomForest
from cohortvalue.operators.features import FeatureEncoder, FeatureSpec
from tests.test_binned_trees import treat_as_large

SCHEMA = "id int, x double, kind string, size string"
ROWS = [
    (0, 1.0, "a", "s"),
    (1, 0.0, "b", "s"),
    (2, None, "c", "m"),
    (3, -4.0, None, "l"),
    (4, 2.0, "new", "new"),
]


def make_rows_and_encoder(spark):
    df = create_literal_table(spark, ROWS, SCHEMA)
    return df, FeatureEncoder.fit(
        df.filter("id < 4"), FeatureSpec(("x",), ("kind", "size"))
    )


def assert_same_values(df, unwrapped_col, array_col):
    arrow_table = df.select(
        unwrapped_col.alias("unwrapped"), array_col.alias("array")
    ).toArrow()
    columns = list(iter_feature_columns(arrow_table["unwrapped"].combine_chunks()))
    actual = np.zeros((len(arrow_table), len(columns)))
    for feature_index, (row_indices, values) in enumerate(columns):
        actual[row_indices, feature_index] = values
    assert actual.tolist() == arrow_table["array"].to_pylist()


def test_unwrapped_vectors_match_arrays_for_imputed_and_unseen_values(spark):
    df, encoder = make_rows_and_encoder(spark)
    assert_same_values(
        encoder.compact(encoder.with_unwrapped(df, "own"), "own"),
        col("own"),
        encoder.array(),
    )


def test_binning_from_unwrapped_vectors_gives_same_predictions(spark, monkeypatch):
    treat_as_large(monkeypatch)
    df, encoder = make_rows_and_encoder(spark)
    compact_df = encoder.compact(
        df.selectExpr("*", "explode(sequence(1, 600))"), expr("id % 2 AS label")
    )

    def fit_and_predict(unwrapped):
        ensemble = Ensemble.fit(
            compact_df, [1800, 1200], RandomForest(8, 2), encoder.assemble, unwrapped
        )
        return sorted(ensemble.predict(df, vectorize=encoder.with_vector).collect())

    assert fit_and_predict(encoder.unwrapped()) == fit_and_predict(None)
