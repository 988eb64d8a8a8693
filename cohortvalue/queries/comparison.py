"""Queries that compare the challenger and incumbent forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from cohortvalue.functions.frames import round_double_columns
from cohortvalue.functions.weights import WEIGHT, WEIGHTED
from cohortvalue.operators import discrepancies, winners
from cohortvalue.operators.accuracy import ERROR_INPUTS, with_errors
from cohortvalue.operators.distributions import Distribution
from cohortvalue.operators.pairing import FALLBACK_KEYS, ForecastSides
from cohortvalue.plans import evaluation
from cohortvalue.reporting import publish_reports
from cohortvalue.runtime import checkpoint
from cohortvalue.sources.readers import Inputs
from cohortvalue.sources.warehouse import Warehouse

_CLASSIFICATION_COLUMNS = (
    *winners.WINNER_LABEL_COLUMNS,
    *winners.WINNER_LABEL_COLUMNS.values(),
)


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast accuracy on paid ad-group days, overall and per channel."""
    return evaluation.compare_forecasts(
        _load_forecasts(spark, data_dir), Warehouse.scratch(spark)
    ).result


def strict_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast accuracy when joining on the full attribution key, including unpaid rows and small forecasts."""
    return evaluation.compare_on_strict_keys(
        _load_forecasts(spark, data_dir), Warehouse.scratch(spark)
    ).result


def adgroup_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast accuracy on ad-group totals over the full period, overall and per channel."""
    return evaluation.compare_adgroup_totals(
        _load_forecasts(spark, data_dir), Warehouse.scratch(spark)
    ).result


def comparison_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' cleaned forecasts and errors for each ad group and day."""
    return _load_aligned_forecasts(spark, data_dir).cleaned().pairs()


def comparison_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap between the tables and the joined row count for each candidate join key."""
    return _load_aligned_forecasts(spark, data_dir).key_overlap()


def comparison_fallback_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' errors per channel and network, joining only on channel, network and date."""
    return (
        _load_aligned_forecasts(spark, data_dir)
        .cleaned()
        .pooled_errors(FALLBACK_KEYS, by=["channel_group", "marketing_network_id"])
    )


def comparison_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available rows, matched rows and rows dropped for missing values per challenger date."""
    return _load_aligned_forecasts(spark, data_dir).date_coverage()


def adgroup_total_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actuals, forecasts and spend by ad group over the full period, with both models' errors."""
    return _load_aligned_forecasts(spark, data_dir).cleaned().adgroup_totals()


def zero_actual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the challenger's forecasts for matched ad-group days with zero actual proceeds."""
    zero_actuals_df = (
        _load_aligned_forecasts(spark, data_dir)
        .cleaned()
        .matched_challenger_rows()
        .filter("actual_new = 0")
    )
    box_stats = Distribution.of(
        zero_actuals_df, ["forecast_new"], weights=WEIGHTED
    ).box_stats()
    return box_stats.withColumnRenamed("n_values", "n_rows").drop(
        "measure", "n_missing"
    )


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of errors, differences in actuals, and forecasts for days with zero actual proceeds."""
    pairs = (
        _load_aligned_forecasts(spark, data_dir)
        .cleaned()
        .weighted_pairs([*ERROR_INPUTS, "actual_prod"])
    )
    return discrepancies.compute_error_histograms(with_errors(pairs), WEIGHTED)


def actuals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile proceeds, spend and signups between the two tables."""
    pairs = (
        _load_aligned_forecasts(spark, data_dir)
        .cleaned()
        .weighted_pairs(discrepancies.RECONCILED_COLUMNS)
    )
    return discrepancies.reconcile(pairs, WEIGHTED)


def proceeds_discrepancy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad-group days where actual proceeds differ between the tables by more than 1%."""
    return evaluation.audit_proceeds(
        _load_forecasts(spark, data_dir), Warehouse.scratch(spark)
    ).result


def discrepancy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, quartiles and range of proceeds discrepancies, in EUR and percent."""
    return discrepancies.summary(_load_discrepancies(spark, data_dir), WEIGHTED)


def discrepancy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discrepancies in actual proceeds by channel, by network and by day."""
    discrepancies_df = _load_discrepancies(
        spark, data_dir, *discrepancies.DIMENSIONS.values()
    )
    breakdown = checkpoint(
        discrepancies.summarize_by_dimension(discrepancies_df, WEIGHTED)
    )
    publish_reports(
        {
            "Differences in actual proceeds": round_double_columns(breakdown).orderBy(
                desc("n_rows"), "group_value"
            )
        }
    )
    return breakdown


def largest_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten ad-group days with the largest relative difference in actual proceeds."""
    return discrepancies.get_largest_discrepancies(
        _load_discrepancies(spark, data_dir, *discrepancies.DISPLAY_DIMENSIONS),
        WEIGHTED,
    )


def discrepancy_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the relative differences in actual proceeds, per channel."""
    return discrepancies.compute_box_stats_by_channel(
        _load_discrepancies(spark, data_dir, "channel_group"), WEIGHTED
    )


def daily_winner_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ad-group day as a winner or loser by its actual net return and by each model's forecast."""
    labeled_df = evaluation.analyze_daily_winners(
        _load_forecasts(spark, data_dir), Warehouse.scratch(spark)
    ).result
    return labeled_df.select(
        "report_date", "channel_group", "adgroup_id", *_CLASSIFICATION_COLUMNS
    )


def adgroup_winner_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ad group as a winner or loser over the full period, by actuals and by each model's forecast."""
    labeled_df = evaluation.analyze_adgroup_winners(
        _load_forecasts(spark, data_dir), Warehouse.scratch(spark)
    ).result
    return labeled_df.select("adgroup_id", "channel_group", *_CLASSIFICATION_COLUMNS)


def winner_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's winner/loser confusion matrix at the ad-group day and ad-group grains."""
    return winners.report_by_grain(
        _classify_winners(spark, data_dir), winners.confusion_matrix, WEIGHTED
    )


def winner_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy of each model's winner/loser predictions at both grains."""
    return winners.report_by_grain(
        _classify_winners(spark, data_dir), winners.classification_report, WEIGHTED
    )


def winner_accuracy_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's winner/loser classification accuracy per channel, largest channel first."""
    accuracy = winners.report_by_grain(
        _classify_winners(spark, data_dir, "channel_group"),
        winners.accuracy_by_channel,
        WEIGHTED,
    )
    return accuracy.orderBy("grain", desc("n_rows"), "channel_group")


def winner_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's winner/loser classification accuracy per day."""
    pairs = (
        _load_aligned_forecasts(spark, data_dir)
        .cleaned()
        .weighted_pairs(winners.DAILY_INPUTS)
    )
    return winners.accuracy_by_day(winners.label_daily_winners(pairs), WEIGHTED)


def roi_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of actual and predicted net returns at the ad-group day and ad-group grains."""
    return winners.compute_roi_histograms(_classify_winners(spark, data_dir), WEIGHTED)


def _load_forecasts(spark: SparkSession, data_dir: str) -> ForecastSides:
    inputs = Inputs(spark, data_dir)
    return ForecastSides.of(
        inputs.challenger(keep_nan=True), inputs.incumbent(keep_nan=True)
    )


def _load_aligned_forecasts(spark: SparkSession, data_dir: str) -> ForecastSides:
    return _load_forecasts(spark, data_dir).on_challenger_dates()


def _load_discrepancies(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> DataFrame:
    pairs = (
        _load_aligned_forecasts(spark, data_dir)
        .cleaned()
        .weighted_pairs([*dimensions, *discrepancies.ACTUAL_COLUMNS])
    )
    return discrepancies.find_proceeds_discrepancies(pairs)


def _classify_winners(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> dict[str, DataFrame]:
    forecasts = _load_aligned_forecasts(spark, data_dir).cleaned()
    return {
        "daily": winners.label_daily_winners(
            forecasts.weighted_pairs([*dimensions, *winners.DAILY_INPUTS])
        ),
        "adgroup": winners.label_adgroup_winners(forecasts.adgroup_totals()).withColumn(
            WEIGHT, lit(1)
        ),
    }
