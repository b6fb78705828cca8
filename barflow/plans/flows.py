"""End-to-end pipelines that chain batch and streaming jobs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barflow.ml.boosting import BoostingParams
from barflow.ml.registry import ModelRegistry
from barflow.plans.training import train_lookback_model
from barflow.plans.warehouse import process_pending_days
from barflow.sources.batch_log import BatchLog
from barflow.sources.day_table import DayTable
from barflow.sources.feeds import Feed
from barflow.streaming.forecast import forecast_full_windows, record_forecasts
from barflow.streaming.ingest import ingest_envelopes, open_landed_days


def run_daily_batch(
    spark: SparkSession,
    feed: Feed,
    lake: str,
    raw_table: str,
    warehouse: str,
    feature_table: str,
    output: str,
) -> DayTable:
    """Ingest all unread envelopes, then compute features for every pending day in the lake.

    Each stage tracks its own progress, so if a run is interrupted between stages, the next run completes it.
    """
    if feed.poll_every:
        raise ValueError("The daily run needs a feed that stops once it has caught up.")
    ingest_envelopes(spark, feed, lake, raw_table, output)
    return process_pending_days(
        open_landed_days(spark, output).read(), lake, warehouse, feature_table
    )


def train_and_forecast(
    spark: SparkSession,
    bars: str,
    feed: Feed,
    models: str,
    output: str,
    boosting: BoostingParams = BoostingParams(),
) -> BatchLog:
    """Train the lookback model on stored bars if the registry is empty, then run forecasts on the live feed.

    If the history is too short for a single training window, no model is produced and all predictions are null.
    """
    registry = ModelRegistry(spark, models)
    if registry.versions().isEmpty():
        train_lookback_model(spark, bars, models, boosting=boosting)
    if registry.versions().isEmpty():
        return forecast_full_windows(spark, feed, F.lit(None).cast("double"), output)
    return record_forecasts(spark, feed, models, output)
