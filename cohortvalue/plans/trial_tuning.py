"""Validate and tune the trial model using its revenue error on hold-out dates."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_if,
    desc_nulls_last,
    lit,
    row_number,
)

from cohortvalue.columns import TRIAL
from cohortvalue.errors import InputError
from cohortvalue.functions import labels
from cohortvalue.functions.dates import (
    DateLike,
    parse_dates,
    date_range,
    days_before,
    sample_dates,
)
from cohortvalue.functions.frames import (
    create_literal_table,
    select_existing_columns,
    alias_columns,
    explode_variants,
    stack,
)
from cohortvalue.models.ensemble import Ensemble, from_feature_vector
from cohortvalue.models.grid_search import (
    LEDGER_FOLDER,
    FitLedger,
    Scorer,
    content_digest,
    score_candidates,
)
from cohortvalue.models.learners import BoostedTrees, Learner, grid, variations
from cohortvalue.models.trial import TRIAL_LEARNER, TrialModel
from cohortvalue.operators import cohorts, trial_values
from cohortvalue.operators.accuracy import compute_error_metrics, rmse
from cohortvalue.operators.features import TRIAL_FEATURES, FeatureEncoder
from cohortvalue.reporting import JobResult, publish_reports
from cohortvalue.runtime import (
    checkpoint,
    map_concurrently,
    checkpoint_with_metrics,
    memoize_thread_safe,
)
from cohortvalue.sources.warehouse import Warehouse, timestamp_literal, utc_now

PARAMETER_GRID = {
    "n_estimators": (50, 100, 200),
    "max_depth": (3, 6, 9),
    "learning_rate": (0.01, 0.1, 0.3),
    "subsample": (0.6, 0.8, 1.0),
    "colsample_bytree": (0.6, 0.8, 1.0),
}
METRICS = ("rmse", "mae", "r2", "mean_error", "median_error")
HOLDOUT_DAYS = 5
SEARCH_TABLE = "trial_search_metrics"

_PARAMETERS_SCHEMA = "n_estimators int, max_depth int, learning_rate double, subsample double, colsample_bytree double"
_SCORED_SCHEMA = "eur_proceeds_d8 double, expected_proceeds_d8 double"
_FORECASTS_SCHEMA = f"inference_date date, {_SCORED_SCHEMA}, baseline double"


def validate_trial_model(
    signups: DataFrame,
    dates: Iterable[DateLike],
    learner: Learner = TRIAL_LEARNER,
    window_days: int = cohorts.TRAINING_WINDOW_DAYS,
    warehouse: Warehouse | None = None,
) -> JobResult:
    """Retrain for each date and compare the day-8 error on its trials with a conversion-rate baseline."""
    spark = signups.sparkSession
    sizes = _compute_holdout_sizes(signups, parse_dates(dates), window_days)

    def train_and_score(day: date) -> DataFrame:
        train_df, holdout_df = _split_trials(signups, day, window_days)
        model = TrialModel(learner).fit(train_df)
        extra_columns = {
            "inference_date": day,
            "baseline": model.conversion_rate * col("conversion_value"),
        }
        return checkpoint(
            model.predict(holdout_df).select(
                "eur_proceeds_d8", "expected_proceeds_d8", *alias_columns(extra_columns)
            )
        )

    forecasts = stack(
        [
            create_literal_table(spark, [], _FORECASTS_SCHEMA),
            *map_concurrently(spark, train_and_score, _get_runnable_dates(sizes)),
        ]
    )
    baseline_error = col("baseline") - col("eur_proceeds_d8")
    baseline_metrics = forecasts.groupBy("inference_date").agg(
        rmse(baseline_error).alias("baseline_rmse")
    )
    metrics = checkpoint(
        sizes.join(
            compute_error_metrics(forecasts, ["inference_date"]).drop("n_scored"),
            "inference_date",
            "left",
        )
        .join(baseline_metrics, "inference_date", "left")
        .select("inference_date", "n_train", "n_scored", *METRICS, "baseline_rmse")
    )
    mean_metrics = metrics.agg(*_build_mean_exprs(*METRICS, "baseline_rmse"))
    return JobResult(
        metrics, publish_reports({"Means across the dates": mean_metrics}, warehouse)
    )


def search_trial_parameters(
    signups: DataFrame,
    warehouse: Warehouse,
    param_grid: Mapping[str, Sequence] = PARAMETER_GRID,
    dates: Iterable[DateLike] | None = None,
    draw_between: tuple[DateLike, DateLike] | None = None,
    seed: int = 42,
    window_days: int = cohorts.TRAINING_WINDOW_DAYS,
    base: BoostedTrees = TRIAL_LEARNER,
    one_at_a_time: bool = False,
) -> JobResult:
    """Grid search ``base`` over ``param_grid`` on each hold-out date and rank the candidates by their mean metrics.

    Pass ``dates`` explicitly, or sample them from ``draw_between`` (end exclusive) using ``seed``. Each candidate is the
    same model that validation and the daily job would train. Metrics per date and combination are appended to a table.

    MLlib runs a Spark job per tree level, so the default grid takes about half a million jobs for five dates. With
    ``one_at_a_time``, each parameter is varied separately, which takes a fortieth as many jobs.

    Each date is encoded once. Completed fits are cached in the warehouse's fit ledger, keyed by date, input rows and
    parameters. Rerunning after an interruption, or with more dates or parameter values, trains only the fits that are
    missing or whose input rows have changed.
    """
    spark = signups.sparkSession
    days = _resolve_holdout_dates(dates, draw_between, seed)
    candidates = (variations if one_at_a_time else grid)(base, param_grid)
    param_rows = [
        (index, *(getattr(learner, name) for name in PARAMETER_GRID))
        for index, learner in enumerate(candidates)
    ]
    parameters = create_literal_table(
        spark, param_rows, f"candidate int, {_PARAMETERS_SCHEMA}"
    )

    daily_metrics = _evaluate_candidates(
        signups, candidates, days, window_days, warehouse
    )
    search_metrics = (
        parameters.join(daily_metrics, "candidate")
        .drop("candidate")
        .withColumn("searched_at", timestamp_literal(utc_now()))
    )
    warehouse.table(SEARCH_TABLE).append(search_metrics)
    ranking = checkpoint(rank_combinations(parameters, daily_metrics))

    best_learner = candidates[ranking.filter("rank_rmse = 1").first().candidate]
    refit_metrics = validate_trial_model(
        signups, days, best_learner, window_days
    ).result
    ranking = ranking.drop("candidate").orderBy("rank_rmse")
    reports = {
        "All combinations, best first": ranking,
        **{
            f"Best by {metric}": get_top_combinations(ranking, metric)
            for metric in ("rmse", "mae", "r2")
        },
        "Mean rmse per parameter value": compute_parameter_impact(ranking),
        "The winner, refitted on each date": refit_metrics.orderBy("inference_date"),
        "The winner's means": refit_metrics.agg(*_build_mean_exprs(*METRICS)),
    }
    return JobResult(ranking, publish_reports(reports, warehouse))


def rank_combinations(parameters: DataFrame, daily_metrics: DataFrame) -> DataFrame:
    """Rank candidates by their mean metrics across dates, breaking ties by ascending parameter values."""
    mean_metrics = daily_metrics.groupBy("candidate").agg(
        F.count("rmse").alias("n_dates"), *_build_mean_exprs(*METRICS)
    )
    sort_orders = {"rmse": asc_nulls_last, "mae": asc_nulls_last, "r2": desc_nulls_last}
    ranks = {
        f"rank_{metric}": row_number().over(
            Window.orderBy(sort_order(metric), *PARAMETER_GRID)
        )
        for metric, sort_order in sort_orders.items()
    }
    return (
        parameters.join(mean_metrics, "candidate", "left")
        .fillna(0, ["n_dates"])
        .withColumns(ranks)
    )


def get_top_combinations(ranking: DataFrame, metric: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` parameter combinations by ``metric``, best first."""
    return ranking.orderBy(f"rank_{metric}").limit(count)


def compute_parameter_impact(ranking: DataFrame) -> DataFrame:
    """Compute the mean RMSE across combinations, grouped by parameter and value."""
    param_values = explode_variants(
        {"parameter": name, "value": col(name).cast("double")}
        for name in PARAMETER_GRID
    )
    mean_rmse = (
        ranking.select(param_values, "rmse")
        .groupBy("parameter", "value")
        .agg(*_build_mean_exprs("rmse"))
    )
    return mean_rmse.orderBy("parameter", "value")


def _resolve_holdout_dates(
    dates: Iterable[DateLike] | None,
    draw_between: tuple[DateLike, DateLike] | None,
    seed: int,
) -> list[date]:
    if (dates is None) == (draw_between is None):
        raise InputError(
            "Give either the hold-out dates, or a range to draw them from."
        )
    if dates is not None:
        return parse_dates(dates)
    start, end = draw_between
    return sample_dates(date_range(start, days_before(end, 1)), HOLDOUT_DAYS, seed)


def _split_trials(
    signups: DataFrame, day: date, window_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return a date's training trials and its hold-out trials with known day-8 proceeds, using that date's tiers."""
    run = cohorts.SegmentRun.of(signups, TRIAL, day, window_days)
    return run.training[8], run.cohort.dropna(subset=["eur_proceeds_d8"])


def _compute_holdout_sizes(
    signups: DataFrame, days: Sequence[date], window_days: int
) -> DataFrame:
    """Count training trials (``n_train``) and hold-out trials with known day-8 proceeds (``n_scored``) per date."""
    trials = cohorts.filter_segment(signups, TRIAL)

    def count_by_date(df: DataFrame, size_column: str, alias: str) -> DataFrame:
        window_sizes = cohorts.compute_window_sizes(df, days, window_days).filter(
            col("user_type") == TRIAL
        )
        return window_sizes.select("inference_date", col(size_column).alias(alias))

    holdout_counts = count_by_date(
        trials.dropna(subset=["eur_proceeds_d8"]), "n_inference", "n_scored"
    )
    return checkpoint(
        count_by_date(trials, "n_train_d8", "n_train").join(
            holdout_counts, "inference_date"
        )
    )


def _get_runnable_dates(sizes: DataFrame) -> list[date]:
    return sorted(
        row.inference_date
        for row in sizes.filter("n_train > 0 AND n_scored > 0").collect()
    )


def _evaluate_candidates(
    signups: DataFrame,
    candidates: Sequence[Learner],
    days: Sequence[date],
    window_days: int,
    warehouse: Warehouse,
) -> DataFrame:
    """Compute error metrics per ``candidate`` for each ``inference_date`` with both training and hold-out trials."""
    spark = signups.sparkSession
    runnable_dates = _get_runnable_dates(
        _compute_holdout_sizes(signups, days, window_days)
    )

    def prepare_dataset(day: date) -> tuple[DataFrame, str]:
        train_df, holdout_df = _split_trials(signups, day, window_days)
        combined_df = stack(
            [
                train_df.withColumn("is_train", lit(True)),
                holdout_df.withColumn("is_train", lit(False)),
            ]
        )
        df = checkpoint(
            select_existing_columns(
                combined_df,
                ["is_train", *TRIAL_FEATURES.columns, *trial_values.INPUT_COLUMNS],
            )
        )
        return df, f"trials_{day}_{content_digest(df)}"

    datasets = map_concurrently(spark, prepare_dataset, runnable_dates)
    encode_dataset = memoize_thread_safe(
        lambda index: _EncodedDay.of(datasets[index][0])
    )
    ledger = FitLedger(
        spark,
        warehouse.path(LEDGER_FOLDER),
        dict(enumerate(name for _, name in datasets)),
    )
    requested_fits = dict.fromkeys(ledger.names, range(len(candidates)))
    predictions = score_candidates(
        spark,
        candidates,
        requested_fits,
        lambda index, learner: encode_dataset(index).fit(learner),
        _SCORED_SCHEMA,
        ledger,
    )
    date_lookup = create_literal_table(
        spark, enumerate(runnable_dates), "dataset int, inference_date date"
    )
    return checkpoint(
        date_lookup.join(
            compute_error_metrics(predictions, ["dataset", "candidate"]), "dataset"
        ).drop("dataset")
    )


@dataclass(frozen=True)
class _EncodedDay:
    """One date's encoded training and hold-out sets, with hold-out conversion values, shared by all candidates."""

    encoder: FeatureEncoder
    training: DataFrame
    class_sizes: Sequence[int]
    held_out: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "_EncodedDay":
        train_df = df.filter("is_train")
        label = col("label")
        encoder = FeatureEncoder.fit(train_df, TRIAL_FEATURES)
        encoded_train_df, class_sizes = checkpoint_with_metrics(
            encoder.compact(train_df, labels.conversion_label().alias("label")),
            {"unconverted": count_if(label == 0), "converted": count_if(label == 1)},
        )
        totals = trial_values.compute_conversion_totals(train_df)
        holdout_df = trial_values.with_conversion_value(
            df.filter("NOT is_train"), totals
        )
        encoded_holdout_df = checkpoint(
            encoder.with_vector(holdout_df).select(
                "eur_proceeds_d8", "conversion_value", "features"
            )
        )
        return cls(
            encoder,
            encoded_train_df,
            [class_sizes["unconverted"], class_sizes["converted"]],
            encoded_holdout_df,
        )

    def fit(self, learner: Learner) -> Scorer:
        ensemble = Ensemble.fit(
            self.training,
            self.class_sizes,
            learner,
            self.encoder.assemble,
            self.encoder.unwrapped(),
        )

        def score(n_trees: int) -> DataFrame:
            predictions = ensemble.first_trees(n_trees).predict(
                self.held_out, vectorize=from_feature_vector
            )
            return trial_values.forecast_trial_proceeds(
                predictions.withColumn(
                    "conversion_probability", col("probabilities")[1]
                )
            )

        return score


def _build_mean_exprs(*metrics: str) -> list[Column]:
    return [avg(metric).alias(metric) for metric in metrics]
