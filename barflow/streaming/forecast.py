"""Streaming jobs that produce lookback windows, forecasts and price alerts from the live feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.common.hints import with_columns_evaluated_once
from barflow.functions.arrays import array_sum
from barflow.functions.times import timestamp_ntz_literal
from barflow.ml.external import external_forecast
from barflow.ml.registry import ModelRegistry
from barflow.ml.scoring import forecast, with_predictions
from barflow.operators.series import forecast_time, forecasts_to_puts
from barflow.schemas import LOOKBACK
from barflow.sources import paths
from barflow.sources.batch_log import BatchLog
from barflow.sources.feeds import Feed
from barflow.sources.tables import read_parquet
from barflow.streaming.lookback import TickBatch, run_windows
from barflow.streaming.serving import open_series, upsert_serving_batch

_TICK_SCHEMA = "seq bigint, symbol string, ts timestamp_ntz, close double"
_DAY_EXPR = "date(ts)"


def open_windows(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{output}/windows",
        f"{_TICK_SCHEMA}, closes array<double>",
        section=_DAY_EXPR,
    )


def open_forecasts(spark: SparkSession, output: str) -> BatchLog:
    """Open the forecasts table, with one row per tick. Only the job that hot-swaps models sets `model_id`."""
    schema = (
        f"{_TICK_SCHEMA}, forecast_ts timestamp_ntz, model_id bigint, prediction double"
    )
    return BatchLog(spark, f"{output}/forecasts", schema, section=_DAY_EXPR)


def open_dropped(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/dropped", _TICK_SCHEMA, section=_DAY_EXPR)


def open_alerts(spark: SparkSession, output: str) -> BatchLog:
    schema = f"{_TICK_SCHEMA}, window_mean double, window_sd double, z_score double"
    return BatchLog(spark, f"{output}/alerts", schema, section=_DAY_EXPR)


def serve_forecasts(
    spark: SparkSession, feed: Feed, models: str, output: str
) -> BatchLog:
    """Upsert each live tick into the actual series, and its one-minute-ahead forecast into the predicted series.

    Also maintains the trails shown by `read_dashboard`. Fails before reading any message if no compatible model exists.
    """
    prediction = forecast(ModelRegistry(spark, models).load(), "closes")

    def write_batch(batch: TickBatch) -> None:
        upsert_serving_batch(
            spark,
            forecasts_to_puts(batch.windows.withColumn("prediction", prediction)),
            batch.id,
            output,
        )

    run_windows(feed.open(spark), feed, output, write_batch)
    return open_series(spark, output)


def record_windows(spark: SparkSession, feed: Feed, output: str) -> BatchLog:
    """Append every full lookback window of the live feed to a table."""
    table = open_windows(spark, output)
    run_windows(
        feed.open(spark),
        feed,
        output,
        lambda batch: table.write(_filter_full_windows(batch.windows), batch.id),
    )
    return table


def forecast_in_order(
    spark: SparkSession, feed: Feed, models: str, output: str
) -> BatchLog:
    """Forecast only from ticks that advance their symbol's event time; record late and duplicate ticks as dropped."""
    prediction = forecast(ModelRegistry(spark, models).load(), "closes")
    table = open_forecasts(spark, output)

    def write_batch(batch: TickBatch) -> None:
        table.write(_forecast_rows(batch.windows, prediction), batch.id)
        open_dropped(spark, output).write(
            batch.ticks.filter(~F.col("accepted")), batch.id
        )

    run_windows(feed.open(spark), feed, output, write_batch, drop_late=True)
    return table


def forecast_from_history(
    spark: SparkSession,
    feed: Feed,
    bars: str,
    models: str,
    output: str,
    start: datetime,
) -> BatchLog:
    """Forecast from messages that arrived at or after `start`, seeding the windows with earlier stored bars.

    The first run's `start` is persisted: a restart resumes from the checkpoint and ignores the argument.
    """
    prediction = forecast(ModelRegistry(spark, models).load(), "closes")
    table = open_forecasts(spark, output)
    if saved_start := paths.read_marker(spark, f"{output}/start"):
        start = datetime.fromisoformat(saved_start)
    else:
        paths.write_marker(spark, f"{output}/start", start.isoformat())
    history = read_parquet(spark, bars, schemas.BAR_SCHEMA).filter(
        F.col("ts") < timestamp_ntz_literal(start)
    )
    messages = feed.open(spark).filter(
        F.col("arrived_at") >= timestamp_ntz_literal(start)
    )

    def write_batch(batch: TickBatch) -> None:
        table.write(_forecast_rows(batch.windows, prediction), batch.id)

    run_windows(messages, feed, output, write_batch, history=history)
    return table


def forecast_with_newest_model(
    spark: SparkSession, feed: Feed, models: str, output: str
) -> BatchLog:
    """Score each tick with the latest model saved as of its arrival time. Switching models needs no new warm-up."""
    registry = ModelRegistry(spark, models)
    table = open_forecasts(spark, output)
    registry.versions_taking(LOOKBACK)

    def write_batch(batch: TickBatch) -> None:
        versions = registry.versions_taking(LOOKBACK)
        activation_times = _model_activation_times(versions, batch.ticks)
        model_id_cases = (
            F.when(F.col("arrived_at") >= timestamp_ntz_literal(active_from), model_id)
            for model_id, active_from in activation_times.items()
        )
        assigned_df = _filter_full_windows(batch.windows).withColumn(
            "model_id", F.coalesce(*model_id_cases, F.lit(None)).cast("bigint")
        )
        scored_df = with_predictions(
            assigned_df,
            versions.filter(F.col("model_id").isin(*activation_times)),
            "model_id",
            "closes",
        )
        table.write(scored_df.withColumn("forecast_ts", forecast_time()), batch.id)

    run_windows(feed.open(spark), feed, output, write_batch)
    return table


def record_forecasts(
    spark: SparkSession, feed: Feed, models: str, output: str
) -> BatchLog:
    """Append the forecast for every full window to a table."""
    return forecast_full_windows(
        spark, feed, forecast(ModelRegistry(spark, models).load(), "closes"), output
    )


def forecast_with_external_model(
    spark: SparkSession, feed: Feed, model: str, output: str, scaler: str | None = None
) -> BatchLog:
    """Score every full window with an externally trained, pickled model and optional scaler."""
    return forecast_full_windows(
        spark, feed, external_forecast(spark, model, scaler, "closes"), output
    )


def raise_alerts(
    spark: SparkSession, feed: Feed, output: str, threshold: float = 4.0
) -> BatchLog:
    """Record each tick that is more than `threshold` standard deviations from the mean of the preceding closes."""
    table = open_alerts(spark, output)

    def write_batch(batch: TickBatch) -> None:
        table.write(
            _find_outliers(
                _filter_full_windows(batch.windows, LOOKBACK + 1), threshold
            ),
            batch.id,
        )

    run_windows(feed.open(spark), feed, output, write_batch, size=LOOKBACK + 1)
    return table


def forecast_full_windows(
    spark: SparkSession, feed: Feed, prediction: Column, output: str
) -> BatchLog:
    table = open_forecasts(spark, output)

    def write_batch(batch: TickBatch) -> None:
        table.write(
            _forecast_rows(_filter_full_windows(batch.windows), prediction), batch.id
        )

    run_windows(feed.open(spark), feed, output, write_batch)
    return table


def _filter_full_windows(windows: DataFrame, size: int = LOOKBACK) -> DataFrame:
    return windows.filter(F.size("closes") == size)


def _forecast_rows(windows: DataFrame, prediction: Column) -> DataFrame:
    return windows.withColumns(
        {
            "forecast_ts": forecast_time(),
            "model_id": F.lit(None).cast("bigint"),
            "prediction": prediction,
        }
    )


def _model_activation_times(
    versions: DataFrame, ticks: DataFrame
) -> dict[int, datetime]:
    """Map each model active during the ticks' arrival range to its activation time, in descending model ID order."""
    first_arrival, last_arrival = ticks.agg(
        F.min("arrived_at"), F.max("arrived_at")
    ).first()
    if first_arrival is None:
        return {}
    activation_times, active_from = {}, datetime.max
    available_models = versions.filter(
        F.col("saved_at") <= timestamp_ntz_literal(last_arrival)
    ).select("model_id", "saved_at")
    for model_id, saved_at in sorted(available_models.collect(), reverse=True):
        if saved_at < active_from:
            activation_times[model_id] = active_from = saved_at
        if active_from <= first_arrival:
            break
    return activation_times


def _find_outliers(windows: DataFrame, threshold: float) -> DataFrame:
    prior_closes = F.slice("closes", 1, LOOKBACK)
    mean = F.col("window_mean")
    non_constant_df = windows.filter(
        F.array_min(prior_closes) < F.array_max(prior_closes)
    )
    mean_df = with_columns_evaluated_once(
        non_constant_df, window_mean=array_sum(prior_closes) / LOOKBACK
    )
    sum_of_squares = array_sum(prior_closes, lambda close: (close - mean) ** 2)
    stats_df = with_columns_evaluated_once(
        mean_df, window_sd=F.sqrt(sum_of_squares / (LOOKBACK - 1))
    )
    scored_df = stats_df.withColumn(
        "z_score", F.try_divide(F.col("close") - mean, "window_sd")
    )
    return scored_df.filter(F.abs("z_score") > threshold)
