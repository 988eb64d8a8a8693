"""Score signups as they arrive, using models that are trained once and reused across restarts."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cohortvalue.columns import DAY0_PAYER
from cohortvalue.functions.dates import DateLike, as_date
from cohortvalue.functions.frames import empty_like
from cohortvalue.models.proceeds import ProceedsModel, create_empty_predictions
from cohortvalue.models.storage import has_settings, load_settings, save_settings
from cohortvalue.operators import cohorts
from cohortvalue.runtime import cached
from cohortvalue.sources.prediction_tables import PredictionHistory, add_run_metadata
from cohortvalue.streaming.live_tables import LiveTable, StreamTarget
from cohortvalue.streaming.totals import maintain_rollup

logger = logging.getLogger(__name__)


def load_or_train_model(
    target: StreamTarget, train: Callable[[], ProceedsModel]
) -> ProceedsModel:
    """Load the stream's original model, or train and save one if no complete saved model exists."""
    spark = target.warehouse.spark
    model_dir = target.private_path("model")
    if has_settings(spark, model_dir):
        return ProceedsModel.load(
            spark, f"{model_dir}/{load_settings(spark, model_dir)['version']}"
        )
    model, version = train(), uuid.uuid4().hex
    model.save(f"{model_dir}/{version}")
    save_settings(spark, model_dir, {"version": version})
    return model


def score_signups(
    signups: DataFrame,
    train: Callable[[], ProceedsModel],
    since: DateLike,
    target: StreamTarget,
) -> LiveTable:
    """Score streamed signups dated ``since`` or later and append the forecasts to a predictions table."""
    model = load_or_train_model(target, train).in_batches()
    history = PredictionHistory.within(target.warehouse, target.name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            n_rows, n_scored = (
                cohorts.with_segment(batch_df)
                .agg(count("*"), count("user_type"))
                .first()
            )
            logger.info(
                "Batch %d has %d signups, %d of them in no segment",
                batch_id,
                n_rows,
                n_rows - n_scored,
            )
            if n_scored:
                history.append(
                    add_run_metadata(model.predict(batch_df), col("report_date")),
                    f"batch-{batch_id}",
                )

    schema = add_run_metadata(
        create_empty_predictions(empty_like(signups)), col("report_date")
    ).schema
    return LiveTable(
        target.start(_filter_signups_since(signups, since), process_batch),
        lambda: history.read(schema),
    )


def maintain_day0_return(
    signups: DataFrame,
    train: Callable[[], ProceedsModel],
    since: DateLike,
    target: StreamTarget,
) -> LiveTable:
    """Incrementally update the expected return from day-0 payers by signup date and channel, starting at ``since``."""
    payers = cohorts.filter_segment(_filter_signups_since(signups, since), DAY0_PAYER)
    return maintain_rollup(
        payers,
        target,
        ("report_date", "channel_group"),
        load_or_train_model(target, train).predict,
    )


def _filter_signups_since(signups: DataFrame, since: DateLike) -> DataFrame:
    return signups.filter(col("report_date") >= as_date(since))
