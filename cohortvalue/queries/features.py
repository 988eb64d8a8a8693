"""Feature engineering queries that prepare signups for the classifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortvalue.columns import LAG_PAYER, TRIAL
from cohortvalue.functions import labels
from cohortvalue.functions.dates import DateLike
from cohortvalue.functions.frames import stack
from cohortvalue.operators import features
from cohortvalue.operators.cohorts import SegmentRun, filter_segment
from cohortvalue.operators.features import (
    EXPERIMENT_FEATURES,
    LAG_FEATURES,
    TRIAL_FEATURES,
    FeatureEncoder,
)
from cohortvalue.operators.hashed_neighbours import Hashing
from cohortvalue.operators.oversampling import Minority, balance_classes
from cohortvalue.operators.purchase_classes import fit_classes, with_class_index
from cohortvalue.plans import backfill, model_selection
from cohortvalue.queries.defaults import BACKFILL_FIRST, BACKFILL_LAST, SCORING_DAY
from cohortvalue.reporting import publish_reports
from cohortvalue.runtime import checkpoint, map_concurrently
from cohortvalue.sources.readers import Inputs


def trial_numeric_stats(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Compute imputation and scaling statistics for the trial model's numeric features."""
    run = SegmentRun.cut(Inputs(spark, data_dir).signups(), TRIAL, day)
    return features.compute_numeric_stats(run.training[8], TRIAL_FEATURES.numeric)


def trial_category_vocabulary(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Compute imputation values and one-hot indices for the trial model's categorical features."""
    run = SegmentRun.of(Inputs(spark, data_dir).signups(), TRIAL, day)
    return features.build_category_vocabulary(
        run.training[8], TRIAL_FEATURES.categorical
    )


def trial_feature_matrix(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Build the conversion model's compact feature matrix for the training and inference trials."""
    run = SegmentRun.of(Inputs(spark, data_dir).signups(), TRIAL, day)
    return _encode_train_and_inference(
        run.training[8],
        run.cohort,
        TRIAL_FEATURES,
        labels.conversion_label().alias("converted"),
    )


def lag_feature_matrix(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Build the compact late payer feature matrix for each horizon's purchase model."""
    run = SegmentRun.of(Inputs(spark, data_dir).signups(), LAG_PAYER, day)

    def encode(horizon: int) -> DataFrame:
        train_df = with_class_index(
            run.training[horizon], horizon, fit_classes(run.training[horizon], horizon)
        )
        matrix = _encode_train_and_inference(
            train_df, run.cohort, LAG_FEATURES, col("class_index")
        )
        return matrix.select(lit(horizon).alias("horizon"), "*")

    return stack(map_concurrently(spark, encode, run.training))


def backfill_encoder_history(
    spark: SparkSession,
    data_dir: str,
    first: DateLike = BACKFILL_FIRST,
    last: DateLike = BACKFILL_LAST,
) -> DataFrame:
    """Compute each classifier's imputation values, scaling statistics and one-hot indices for every backfill date."""
    return backfill.fit_encoder_history(
        Inputs(spark, data_dir).signups(), first=first, last=last
    ).table()


def trial_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's robust distance and flag the top 1% as outliers, which ``without_outliers`` drops."""
    flagged_trials = model_selection.flag_unusual_trials(
        filter_segment(Inputs(spark, data_dir).signups(), TRIAL)
    )
    flags = checkpoint(
        flagged_trials.select(
            "user_id", "report_date", "converted", "distance", "is_outlier"
        )
    )
    publish_reports(
        {
            "Trials before and after outlier removal": model_selection.outlier_effect(
                flags
            )
        }
    )
    return flags


def minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    day: DateLike = SCORING_DAY,
    hashing: Hashing | None = Hashing(),
) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class training trial.

    The search is exact if ``hashing`` is None.
    """
    minority = Minority.of(*_encode_trials(spark, data_dir, day), label="converted")
    return minority.resolve(minority.neighbours(hashing=hashing)).selectExpr(
        "source.user_id",
        "source.report_date",
        "neighbour_rank",
        "neighbour.user_id AS neighbour_user_id",
        "neighbour.report_date AS neighbour_report_date",
        "distance",
    )


def neighbour_search_recall(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Measure how each additional hash table affects the cost and recall of ``minority_neighbours``."""
    return Minority.of(
        *_encode_trials(spark, data_dir, day), label="converted"
    ).recall()


def trial_class_balancing(
    spark: SparkSession, data_dir: str, day: DateLike = SCORING_DAY
) -> DataFrame:
    """Oversample the training trials with synthetic rows to balance the converted and unconverted classes."""
    encoded_df, encoder = _encode_trials(spark, data_dir, day)
    balanced_df = balance_classes(
        encoded_df, encoder, "converted", identifiers=["user_id"]
    )
    return balanced_df.select(
        "is_synthetic",
        "converted",
        "user_id",
        "neighbour_user_id",
        "gap",
        *encoder.numeric_columns
    )


def _encode_train_and_inference(
    train_df: DataFrame,
    inference_df: DataFrame,
    spec: features.FeatureSpec,
    label: Column,
) -> DataFrame:
    encoder = FeatureEncoder.fit(train_df, spec)
    encoded_train_df = encoder.compact(
        train_df, lit("train").alias("role"), "user_id", "report_date", label
    )
    encoded_inference_df = encoder.compact(
        inference_df, lit("inference").alias("role"), "user_id", "report_date"
    )
    return stack([encoded_train_df, encoded_inference_df])


def _encode_trials(
    spark: SparkSession, data_dir: str, day: DateLike
) -> tuple[DataFrame, FeatureEncoder]:
    train_df = SegmentRun.of(Inputs(spark, data_dir).signups(), TRIAL, day).training[8]
    encoder = FeatureEncoder.fit(train_df, EXPERIMENT_FEATURES)
    return (
        encoder.matrix(
            train_df,
            "user_id",
            "report_date",
            labels.conversion_label().alias("converted"),
        ),
        encoder,
    )
