"""Streaming jobs on the live tick feed. Each runs until all available input is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.common.scratch import new_scratch_path
from barflow.functions.arrays import array_to_columns
from barflow.operators.activity import filter_heavy_hitters
from barflow.plans.flows import train_and_forecast
from barflow.schemas import LOOKBACK
from barflow.sources.feeds import FileFeed
from barflow.sources.tables import table_path
from barflow.streaming import forecast, monitors, serving

WARM_START = datetime(2024, 1, 1)


def live_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the real and predicted series served by the live forecast job."""
    table = forecast.serve_forecasts(
        spark, _tick_feed(sf_dir), _models_path(sf_dir), new_scratch_path(spark, "live")
    )
    return table.read().select("series", "symbol", "ts", "close")


def live_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live job's dashboard data: the latest 100 points of each real and predicted series."""
    output_path = new_scratch_path(spark, "dashboard")
    forecast.serve_forecasts(
        spark, _tick_feed(sf_dir), _models_path(sf_dir), output_path
    )
    return serving.read_dashboard(spark, output_path)


def stream_lookback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every complete lookback window of a symbol's last 32 closes, in arrival order."""
    windows = forecast.record_windows(
        spark, _tick_feed(sf_dir), new_scratch_path(spark, "lookback")
    ).read()
    return windows.select("seq", "symbol", "ts", *array_to_columns("closes", LOOKBACK))


def stream_drop_late_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tick's outcome under strict ordering: `accepted` and scored, or dropped as late or duplicate."""
    output_path = new_scratch_path(spark, "in-order")
    accepted = forecast.forecast_in_order(
        spark, _tick_feed(sf_dir), _models_path(sf_dir), output_path
    ).read()
    dropped = (
        forecast.open_dropped(spark, output_path)
        .read()
        .withColumn("accepted", F.lit(False))
    )
    all_ticks = accepted.withColumn("accepted", F.lit(True)).unionByName(
        dropped, allowMissingColumns=True
    )
    return all_ticks.select("seq", "symbol", "ts", "close", "accepted", "prediction")


def stream_model_swap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the live feed, hot-swapping each newly saved model without losing window state."""
    table = forecast.forecast_with_newest_model(
        spark, _tick_feed(sf_dir), _models_path(sf_dir), new_scratch_path(spark, "swap")
    )
    return table.read().select("seq", "symbol", "forecast_ts", "model_id", "prediction")


def stream_warm_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast from `WARM_START` onwards, with lookback windows initialized from stored history."""
    bars_path = table_path(sf_dir, "stored_bars")
    output_path = new_scratch_path(spark, "warm-start")
    table = forecast.forecast_from_history(
        spark,
        _tick_feed(sf_dir),
        bars_path,
        _models_path(sf_dir),
        output_path,
        WARM_START,
    )
    return table.read().select("seq", "symbol", "forecast_ts", "prediction")


def retrain_and_serve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on stored history, save it and use it to forecast the live feed."""
    bars_path = table_path(sf_dir, "stored_bars")
    output_path = new_scratch_path(spark, "retrained")
    table = train_and_forecast(
        spark, bars_path, _tick_feed(sf_dir), f"{output_path}/models", output_path
    )
    return table.read().select("seq", "symbol", "close", "forecast_ts", "prediction")


def stream_price_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ticks that deviate by more than four standard deviations from their symbol's last 32 closes."""
    return forecast.raise_alerts(
        spark, _tick_feed(sf_dir), new_scratch_path(spark, "alerts")
    ).read()


def stream_dedup_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the live feed, dropping resent ticks but keeping corrections."""
    return (
        monitors.deduplicate_ticks(
            spark, _tick_feed(sf_dir), new_scratch_path(spark, "unique")
        )
        .read()
        .drop("day")
    )


def stream_tick_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate ticks into five-minute candles, accepting late ticks up to ten minutes after the candle ends."""
    table = monitors.build_candles(
        spark, _tick_feed(sf_dir), new_scratch_path(spark, "candles")
    )
    return table.read().drop("first_tick", "last_tick")


def stream_feed_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each symbol's feed. Gaps between sessions are outages."""
    return monitors.track_sessions(
        spark, _tick_feed(sf_dir), new_scratch_path(spark, "sessions")
    ).read()


def stream_lag_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly percentiles of tick arrival lag."""
    return (
        monitors.track_lags(spark, _tick_feed(sf_dir), new_scratch_path(spark, "lags"))
        .read()
        .drop("sketch")
    )


def approx_busiest_symbols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the heavy hitters: symbols that account for at least 2% of a day's messages."""
    traffic = monitors.track_traffic(
        spark, _tick_feed(sf_dir), new_scratch_path(spark, "traffic")
    )
    return filter_heavy_hitters(traffic.read())


def _tick_feed(sf_dir: str) -> FileFeed:
    return FileFeed(table_path(sf_dir, "tick_messages"))


def _models_path(sf_dir: str) -> str:
    return table_path(sf_dir, "forecast_models")
