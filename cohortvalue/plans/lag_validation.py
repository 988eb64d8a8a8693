"""Validate the late payer model on all signups that have matured since its training windows ended."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from cohortvalue.columns import HORIZONS, LAG_PAYER
from cohortvalue.functions import labels
from cohortvalue.functions.dates import DateLike, days_before
from cohortvalue.functions.frames import create_literal_table, alias_columns, stack
from cohortvalue.functions.numeric import null_to_zero
from cohortvalue.models.lag_payer import CALIBRATION_FOLDS, LAG_BOOSTING, LagPayerModel
from cohortvalue.models.learners import Learner
from cohortvalue.models.proceeds import ModelSettings
from cohortvalue.operators import cohorts, purchase_classes
from cohortvalue.operators.geo import TierRules, with_country_group
from cohortvalue.operators.reliability import calibration_error, compute_decile_rates
from cohortvalue.reporting import JobResult, sort_report, publish_reports
from cohortvalue.runtime import checkpoint
from cohortvalue.sources.warehouse import Warehouse

MIN_PROBABILITY = 1e-15
CALIBRATED_SETTINGS = ModelSettings(calibration_folds=CALIBRATION_FOLDS)


def validate_lag_model(
    signups: DataFrame,
    day: DateLike,
    learner: Learner = LAG_BOOSTING,
    window_days: int = cohorts.TRAINING_WINDOW_DAYS,
) -> DataFrame:
    """Train as of ``day`` and compare expected and actual buyer counts per ``horizon`` and ``class_name``.

    ``log_loss`` is the one-vs-rest loss over the horizon's ``n_test`` rows. ``baseline_log_loss`` is the same metric
    using the class's share of the training rows as the prediction. Classes unseen in training have probability 0.
    Both losses are null if there are no test rows.
    """
    training_sets, test_sets = _split_late_payers(signups, day, window_days)
    model = LagPayerModel(learner=learner).fit(*training_sets.values()).in_batches()
    return stack(
        _compute_class_losses(
            model, horizon, training_sets[horizon], test_sets[horizon]
        )
        for horizon in HORIZONS
    )


def check_calibration(
    signups: DataFrame,
    day: DateLike,
    settings: ModelSettings = CALIBRATED_SETTINGS,
    warehouse: Warehouse | None = None,
) -> JobResult:
    """Train as of ``day`` and compare predicted and actual purchase rates per ``horizon`` and ``decile``.

    The model is identical to the one the daily job trains with the same ``settings``. Each horizon's weighted
    calibration error is reported. A horizon without test rows has ten empty deciles.
    """
    training_sets, test_sets = _split_late_payers(
        signups, day, settings.window_days, settings.tier_rules
    )
    model = LagPayerModel(
        learner=settings.lag_learner, calibration_folds=settings.calibration_folds
    )
    model = model.fit(*training_sets.values()).in_batches()

    def score_horizon(horizon: int) -> DataFrame:
        outcome = {
            "horizon": horizon,
            "bought": labels.purchase_class(horizon) != labels.NO_PURCHASE,
        }
        return model.purchase_probability(test_sets[horizon], horizon).select(
            "probability", *alias_columns(outcome)
        )

    horizons = create_literal_table(signups.sparkSession, zip(HORIZONS), "horizon int")
    deciles = checkpoint(
        compute_decile_rates(
            stack(map(score_horizon, HORIZONS)),
            col("probability"),
            col("bought"),
            horizons,
        )
    )
    reports = {
        "Calibration error per horizon": sort_report(
            calibration_error(deciles, ["horizon"]), "horizon"
        )
    }
    column_renames = {
        "n_rows_in_group": "n_test",
        "n_positive_in_group": "n_test_buyers",
        "n_positive": "n_buyers",
    }
    return JobResult(
        deciles.withColumnsRenamed(column_renames), publish_reports(reports, warehouse)
    )


def _split_late_payers(
    signups: DataFrame, day: DateLike, window_days: int, rules: TierRules = TierRules()
) -> tuple[Mapping[int, DataFrame], Mapping[int, DataFrame]]:
    """Split late payers per horizon into a training set as of ``day`` and a test set of all later matured rows."""
    late_payers = cohorts.filter_segment(
        with_country_group(signups, day, rules=rules), LAG_PAYER
    )
    latest_date = cohorts.get_latest_date(signups) or day
    test_ranges = {
        horizon: (days_before(day, horizon), days_before(latest_date, horizon))
        for horizon in HORIZONS
    }
    test_sets = {
        horizon: late_payers.filter(col("report_date").between(*bounds))
        for horizon, bounds in test_ranges.items()
    }
    return (
        cohorts.SegmentRun.cut(late_payers, LAG_PAYER, day, window_days).training,
        test_sets,
    )


def _compute_class_losses(
    model: LagPayerModel, horizon: int, training: DataFrame, test: DataFrame
) -> DataFrame:
    test = test.withColumn("bought", labels.purchase_class(horizon))
    probability = col("probability")
    outcome_probability = when(
        col("class_name") == col("bought"), probability
    ).otherwise(1 - probability)
    predicted = (
        model.class_probabilities(test, [horizon])
        .groupBy("class_name")
        .agg(
            F.sum(probability).alias("expected_count"),
            F.sum(_negative_log_likelihood(outcome_probability)).alias("loss"),
        )
    )
    class_shares = purchase_classes.compute_class_values(
        purchase_classes.compute_class_totals(training, horizon)
    )
    actuals = test.groupBy(col("bought").alias("class_name")).agg(
        count("*").alias("n_actual")
    )
    class_stats = class_shares.join(actuals, "class_name", "full").join(
        predicted, "class_name", "left"
    )

    n_actual = null_to_zero("n_actual")
    share = null_to_zero("share")
    n_test = F.sum(n_actual).over(Window.partitionBy(lit(horizon)))
    baseline_loss = n_actual * _negative_log_likelihood(share) + (
        n_test - n_actual
    ) * _negative_log_likelihood(1 - share)
    output_columns = {
        "horizon": horizon,
        "class_name": col("class_name"),
        "n_test": n_test,
        "n_actual": n_actual,
        "expected_count": null_to_zero("expected_count"),
        "log_loss": try_divide(coalesce("loss", baseline_loss), n_test),
        "baseline_log_loss": try_divide(baseline_loss, n_test),
    }
    return class_stats.select(*alias_columns(output_columns))


def _negative_log_likelihood(probability: Column) -> Column:
    return -log(greatest(probability, lit(MIN_PROBABILITY)))
