"""Tests for distribution statistics, using NumPy as the reference implementation."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.functions.weights import WEIGHTED
from cohortvalue.operators import distributions
from cohortvalue.operators.accuracy import compute_binary_metrics, compute_error_metrics
from cohortvalue.operators.distributions import Distribution, exact_quantile
from cohortvalue.operators.features import compute_numeric_stats
from cohortvalue.operators.profiling import audit_nulls
from cohortvalue.queries.predictions import approx_error_density, approx_error_quantiles
from tests.support import assert_rows

_random = np.random.default_rng(3)
SAMPLES = {
    "long tail": _random.lognormal(0, 3, 501) * _random.choice([-1, 1], 501),
    "mostly zero": np.r_[np.zeros(400), _random.normal(size=100)],
    "one bucket": 1000 + _random.random(200) / 100,
    "constant": np.full(7, 0.1),
    "pair": np.array([-2.0, 5.0]),
    "far outlier": np.r_[_random.normal(size=3000), 1e4],
}


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        (name, value)
        for name, values in SAMPLES.items()
        for value in [*values.tolist(), None]
    ]
    return create_literal_table(spark, rows, "sample string, x double")


def kernel_density(values, points):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2)
    return kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


def test_box_stats(samples):
    expected = []
    for name, values in SAMPLES.items():
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        ]
        summary = (
            len(values),
            1,
            values.mean(),
            values.std(ddof=1),
            values.min(),
            q1,
            median,
            q3,
            values.max(),
        )
        expected.append(
            (
                name,
                "x",
                *summary,
                inliers.min(),
                inliers.max(),
                len(values) - len(inliers),
            )
        )
    assert_rows(Distribution.of(samples, ["x"], ["sample"]).box_stats(), expected)


def test_quantiles(samples):
    levels = {"low": 0.0, "third": 1 / 3, "p80": 0.8, "p99": 0.99, "high": 1.0}
    expected = [
        (name, "x", *np.quantile(values, list(levels.values())))
        for name, values in SAMPLES.items()
    ]
    assert_rows(Distribution.of(samples, ["x"], ["sample"]).quantiles(levels), expected)


@pytest.mark.parametrize("name", SAMPLES)
def test_exact_quantile_with_iterative_range_refinement(samples, name, monkeypatch):
    monkeypatch.setattr(distributions, "_RANGES_PER_PASS", 8)
    df = samples.where(col("sample") == name)
    for level in (0.5, 0.99):
        assert exact_quantile(df, "x", level) == pytest.approx(
            np.quantile(SAMPLES[name], level), rel=1e-12
        )


def test_skewed_bucket_is_split_to_limit_per_task_sort_size(spark, monkeypatch):
    monkeypatch.setattr(distributions, "MAX_SORTED_VALUES", 50)
    monkeypatch.setattr(distributions, "_RANGES_PER_PASS", 16)
    values = np.repeat(1e6 + np.random.default_rng(1).random(5000) * 100, [1, 4] * 2500)
    distribution = Distribution.of(
        create_literal_table(spark, zip([*values.tolist(), None]), "x double"), ["x"]
    ).checkpointed()
    quartiles = np.quantile(values, [0.25, 0.5, 0.75])
    expected = (
        "x",
        len(values),
        1,
        values.mean(),
        values.std(ddof=1),
        values.min(),
        *quartiles,
        values.max(),
    )
    assert_rows(distribution.describe(), [expected])
    bucket_sizes = [
        row["count"]
        for row in distribution.ranked_near([0.5])
        .groupBy("offset", "cell")
        .count()
        .collect()
    ]
    assert max(bucket_sizes) <= 50 and len(bucket_sizes) <= 3


def test_weights_are_treated_as_frequencies(spark):
    df = create_literal_table(spark, [(1.0, 3), (10.0, 1)], "x double, weight int")
    summary_df = Distribution.of(df, ["x"], weights=WEIGHTED).describe()
    assert_rows(summary_df, [("x", 4, 0, 3.25, 4.5, 1, 1, 1, 3.25, 10)])


@pytest.mark.parametrize(
    "report",
    [
        lambda df: compute_error_metrics(df, forecast="x", actual="y"),
        lambda df: compute_numeric_stats(df, ["x"]),
        lambda df: compute_binary_metrics(df, col("x") > 1, col("x") > 2),
    ],
    ids=["errors", "fill values", "calls"],
)
def test_column_named_weight_is_ignored_by_default(spark, report):
    df = create_literal_table(
        spark,
        [(1.0, 0.0, 1), (2.0, 0.0, 1), (9.0, 0.0, 80)],
        "x double, y double, weight int",
    )
    assert_rows(report(df), report(df.drop("weight")).collect())


def test_empty_input_has_summary_rows_but_no_histogram_or_density(samples):
    empty_df = samples.limit(0)
    distribution = Distribution.of(empty_df, ["x"])
    assert_rows(distribution.box_stats(), [("x", 0, 0, *[None] * 9, 0)])
    assert_rows(distribution.quantiles({"median": 0.5}), [("x", None)])
    assert distribution.histogram().isEmpty() and distribution.density().isEmpty()
    assert exact_quantile(empty_df, "x", 0.5) is None
    assert_rows(audit_nulls(empty_df, ["x"]), [("x", 0, 0, None)])


def test_histograms(samples):
    histograms = (
        Distribution.of(samples, ["x"], ["sample"])
        .histogram(bins=7)
        .toPandas()
        .sort_values("bin")
    )
    for name, bins in histograms.groupby("sample"):
        expected_counts = (
            [7, *[0] * 6]
            if name == "constant"
            else np.histogram(SAMPLES[name], 7)[0].tolist()
        )
        assert bins.n_rows.tolist() == expected_counts
        assert (bins.bin_low.iloc[0], bins.bin_high.iloc[-1]) == pytest.approx(
            (min(SAMPLES[name]), max(SAMPLES[name]))
        )


@pytest.mark.parametrize(("exact", "allowed"), [(True, 1e-7), (False, 0.01)])
def test_density(samples, exact, allowed):
    curves = (
        Distribution.of(samples, ["x"], ["sample"])
        .density(exact=exact)
        .toPandas()
        .sort_values("point")
    )
    assert set(curves["sample"]) == set(SAMPLES) - {"constant"}
    for name, curve in curves.groupby("sample"):
        values = SAMPLES[name]
        expected = kernel_density(values, np.linspace(values.min(), values.max(), 200))
        assert np.abs(curve.density - expected).max() <= allowed * expected.max()


def test_approx_error_density_deviates_by_at_most_one_percent_of_peak(
    spark, data_dir, inputs
):
    trials = inputs.predictions().where("user_type = 'trial'").toPandas()
    errors = (
        (trials.expected_proceeds_d8 - trials.eur_proceeds_d8)
        .dropna()
        .groupby(trials.inference_date)
    )
    curves = approx_error_density(spark, data_dir).toPandas().groupby("inference_date")
    assert set(curves.groups) == {day for day, values in errors if values.nunique() > 1}
    for day, curve in curves:
        expected = kernel_density(
            errors.get_group(day).to_numpy(), curve.error.to_numpy()
        )
        assert (
            len(curve) == 200
            and np.abs(curve.density - expected).max() <= 0.01 * expected.max()
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, inputs):
    predictions = inputs.predictions().toPandas()
    for row in approx_error_quantiles(spark, data_dir).collect():
        errors = (
            predictions[f"expected_proceeds_d{row.horizon}"]
            - predictions[f"eur_proceeds_d{row.horizon}"]
        ).abs()
        errors = errors[predictions.user_type == row.user_type].dropna()
        assert (row.n_rows, row.min_error, row.max_error) == (
            len(errors),
            errors.min(),
            errors.max(),
        )
        for level in (25, 50, 75, 95):
            low = errors.quantile(level / 100 - 0.001, "lower")
            high = errors.quantile(level / 100 + 0.001, "higher")
            assert low <= row[f"p{level}"] <= high
