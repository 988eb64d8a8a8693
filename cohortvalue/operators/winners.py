"""Label ads as winners or losers by day-8 ROI, and evaluate how well each forecast predicts the label.

The reports take labeled rows (``verdicts``), either unaggregated or pre-aggregated with their ``weights``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, try_divide

from cohortvalue.functions.frames import alias_columns, explode_variants, stack
from cohortvalue.functions.numeric import clip, ratio_or_zero
from cohortvalue.functions.weights import UNWEIGHTED, Weights
from cohortvalue.operators.accuracy import (
    MODELS,
    classification_accuracy,
    confusion_counts,
    class_metrics,
)
from cohortvalue.operators.distributions import Distribution

# An ad is a winner if its net ROI is above this threshold, i.e. day-8 proceeds exceed 25% of its spend.
WINNER_ROI_THRESHOLD = -0.75

# Maps each net ROI column to the label column derived from it.
WINNER_LABEL_COLUMNS = {
    "actual_roi": "actual_winner",
    "pred_roi_new": "pred_winner_new",
    "pred_roi_prod": "pred_winner_prod",
}

# Input columns required by label_daily_winners.
DAILY_INPUTS = ("forecast_new", "actual_prod", "forecast_prod", "spend_prod")

# The (actual, predicted) labels of each confusion matrix cell.
_OUTCOMES = {
    "true_positives": (True, True),
    "false_negatives": (True, False),
    "false_positives": (False, True),
    "true_negatives": (False, False),
}


def label_daily_winners(
    pairs: DataFrame, threshold: float = WINNER_ROI_THRESHOLD
) -> DataFrame:
    """Add net ROI and winner labels per ad group and day, using the production model's actuals and spend."""
    roi_inputs = [
        ("actual_prod", "spend_prod"),
        ("forecast_new", "spend_prod"),
        ("forecast_prod", "spend_prod"),
    ]
    return _with_winner_labels(pairs, roi_inputs, threshold)


def label_adgroup_winners(
    totals: DataFrame, threshold: float = WINNER_ROI_THRESHOLD
) -> DataFrame:
    """Add net ROI and winner labels per ad group, using the challenger's actuals and each forecast's own spend."""
    roi_inputs = [
        ("actual_new", "spend_new"),
        ("forecast_new", "spend_new"),
        ("forecast_prod", "spend_prod"),
    ]
    return _with_winner_labels(totals, roi_inputs, threshold)


def report_by_grain(
    verdicts: Mapping[str, DataFrame],
    report_fn: Callable[[DataFrame, Weights], DataFrame],
    weights: Weights = UNWEIGHTED,
) -> DataFrame:
    """Apply ``report_fn`` to each grain's labeled rows and union the results with a ``grain`` column."""
    return stack(
        report_fn(df, weights).select(lit(grain).alias("grain"), "*")
        for grain, df in verdicts.items()
    )


def confusion_matrix(verdicts: DataFrame, weights: Weights = UNWEIGHTED) -> DataFrame:
    """Count rows for all eight combinations of model, actual label and predicted label, including zero counts."""
    cells = explode_variants(
        {"actual_winner": actual, "predicted_winner": predicted, "n_rows": col(outcome)}
        for outcome, (actual, predicted) in _OUTCOMES.items()
    )
    return _count_outcomes_by_model(verdicts, weights).select("model", cells)


def classification_report(
    verdicts: DataFrame, weights: Weights = UNWEIGHTED
) -> DataFrame:
    """Return each model's per-class metrics, their macro and support-weighted averages, and overall accuracy."""
    winner = class_metrics(positive=True)
    loser = class_metrics(positive=False)
    support = winner["support"] + loser["support"]

    def average_metrics(
        winner_weight: Column, loser_weight: Column
    ) -> dict[str, Column]:
        total_weight = winner_weight + loser_weight
        return {
            metric: ratio_or_zero(
                winner[metric] * winner_weight + loser[metric] * loser_weight,
                total_weight,
            )
            for metric in ("precision", "recall", "f1")
        } | {"support": support}

    metrics_by_label = {
        "winner": winner,
        "loser": loser,
        "macro_avg": average_metrics(lit(1), lit(1)),
        "weighted_avg": average_metrics(winner["support"], loser["support"]),
    }
    per_label = explode_variants(
        {"label": label, **metrics} for label, metrics in metrics_by_label.items()
    )
    return _count_outcomes_by_model(verdicts, weights).select(
        "model", per_label, classification_accuracy().alias("accuracy")
    )


def accuracy_by_channel(
    verdicts: DataFrame, weights: Weights = UNWEIGHTED
) -> DataFrame:
    """Return winner percentage, model accuracies and their gap in percentage points per channel, largest first."""
    return (
        verdicts.dropna(subset=["channel_group"])
        .groupBy("channel_group")
        .agg(
            weights.count().alias("n_rows"),
            (100 * weights.mean(col("actual_winner"))).alias("winners_pct"),
            *alias_columns(
                {
                    f"accuracy_{model}_pct": 100 * weights.mean(_is_correct(model))
                    for model in MODELS
                }
            ),
        )
        .withColumn("accuracy_gap", col("accuracy_new_pct") - col("accuracy_prod_pct"))
        .orderBy(desc("n_rows"), "channel_group")
    )


def accuracy_by_day(verdicts: DataFrame, weights: Weights = UNWEIGHTED) -> DataFrame:
    """Return the number of labeled ads and each model's accuracy, as a fraction, per day."""
    accuracies = {
        f"{model}_accuracy": weights.mean(_is_correct(model)) for model in MODELS
    }
    return verdicts.groupBy("report_date").agg(
        weights.count().alias("n_ads"), *alias_columns(accuracies)
    )


def compute_roi_histograms(
    verdicts: Mapping[str, DataFrame], weights: Weights = UNWEIGHTED, bound: float = 2.0
) -> DataFrame:
    """Compute histograms of actual and predicted net ROI per grain, clipped to ``[-bound, bound]``."""
    roi_df = stack(df.withColumn("grain", lit(grain)) for grain, df in verdicts.items())
    distribution = Distribution.of(
        roi_df,
        {name: clip(name, -bound, bound) for name in WINNER_LABEL_COLUMNS},
        ["grain"],
        weights,
    )
    return distribution.histogram().withColumnRenamed("measure", "series")


def _with_winner_labels(
    df: DataFrame, roi_inputs: list[tuple[str, str]], threshold: float
) -> DataFrame:
    """Add net ROI and winner label columns. An ad with no spend has a null ROI and is labeled a loser."""
    roi_exprs = {
        name: try_divide(proceeds, spend) - 1
        for name, (proceeds, spend) in zip(WINNER_LABEL_COLUMNS, roi_inputs)
    }
    label_exprs = {
        label: coalesce(col(name) > threshold, lit(False))
        for name, label in WINNER_LABEL_COLUMNS.items()
    }
    return df.withColumns(roi_exprs).withColumns(label_exprs)


def _count_outcomes_by_model(verdicts: DataFrame, weights: Weights) -> DataFrame:
    return verdicts.agg(
        explode_variants(
            {
                "model": name,
                **confusion_counts(
                    col("actual_winner"), col(f"pred_winner_{model}"), weights
                ),
            }
            for model, name in MODELS.items()
        )
    )


def _is_correct(model: str) -> Column:
    return col(f"pred_winner_{model}") == col("actual_winner")
