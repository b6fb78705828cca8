"""Dashboard and forecast evaluation queries on the served real and predicted series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.common.scratch import new_scratch_path
from barflow.functions.parsing import parse_number
from barflow.ml.regimes import compute_hourly_features, with_regimes
from barflow.operators import evaluation, series
from barflow.plans.publishing import export_cells
from barflow.sources.feeds import FileFeed
from barflow.sources.tables import load_table, table_path
from barflow.streaming import serving

_RECENT_POINT_COLUMNS = ("series", "symbol", "recency", "ts", "close")


def serving_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dashboard data: the latest 100 real and predicted points per symbol in the serving store."""
    points = decode_series_cells(spark, sf_dir).filter(F.col("status") == "ok")
    return series.recent_points(points, newer_if_greater=("row_key",)).select(
        *_RECENT_POINT_COLUMNS
    )


def decode_series_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each row of the serving store into a typed point, flagging malformed rows."""
    return series.decode_cells(load_table(spark, sf_dir, "series_cells"))


def encode_series_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export cells for a bulk load of the serving store and read them back as text."""
    cells = export_cells(
        spark, table_path(sf_dir, "series_puts"), new_scratch_path(spark, "cells")
    )
    cell_text = F.col("cell_value").cast("string")
    price = F.when(F.col("qualifier") == series.PRICE_CELL, parse_number(cell_text))
    return cells.select(
        "series",
        "row_key",
        "qualifier",
        "put_seq",
        cell_text.alias("cell_text"),
        price.alias("price"),
    )


def latest_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the latest real and predicted prices into one row per symbol."""
    return series.pivot_latest_points(load_table(spark, sf_dir, "series_puts"))


def align_real_pred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align real and predicted prices by timestamp, including timestamps present in only one series."""
    return series.align_real_and_predicted(load_table(spark, sf_dir, "series_puts"))


def forecast_error_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE, MAE, bias and coverage of each symbol's forecasts by day, by month and overall."""
    return evaluation.error_report(align_real_pred(spark, sf_dir))


def forecast_skill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute directional accuracy and forecast skill relative to a naive no-change baseline."""
    return evaluation.forecast_skill(align_real_pred(spark, sf_dir))


def forecast_trading_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest holding a symbol only when a rise is forecast, reporting daily returns, total return and drawdown."""
    return evaluation.trading_backtest(load_table(spark, sf_dir, "series_puts"))


def worst_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each symbol's ten largest forecast errors."""
    return evaluation.worst_forecasts(align_real_pred(spark, sf_dir))


def approx_error_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the empirical 90% prediction interval per symbol and month."""
    return evaluation.error_bands(align_real_pred(spark, sf_dir))


def forecast_errors_by_regime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate forecast errors by hourly volatility regime."""
    hourly_regimes = with_regimes(
        compute_hourly_features(load_table(spark, sf_dir, "stored_bars"))
    )
    return evaluation.errors_by_regime(align_real_pred(spark, sf_dir), hourly_regimes)


def upsert_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the stream of puts into the serving table, then compact it to remove superseded versions."""
    table = serving.upsert_series(
        spark, _puts_feed(sf_dir), new_scratch_path(spark, "series")
    )
    table.compact()
    return table.read()


def stream_latest_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest value per series and symbol after streaming all puts."""
    return (
        serving.track_latest(
            spark, _puts_feed(sf_dir), new_scratch_path(spark, "latest")
        )
        .read()
        .drop("version")
    )


def stream_recent_trails(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dashboard's latest 100 points per series and symbol after streaming all puts."""
    return (
        serving.track_trails(
            spark, _puts_feed(sf_dir), new_scratch_path(spark, "trails")
        )
        .read()
        .select(*_RECENT_POINT_COLUMNS)
    )


def stream_forecast_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each forecast's error once the real price arrives on the stream of puts."""
    return serving.score_forecasts(
        spark, _puts_feed(sf_dir), new_scratch_path(spark, "errors")
    ).read()


def _puts_feed(sf_dir: str) -> FileFeed:
    return FileFeed(table_path(sf_dir, "series_puts"))
