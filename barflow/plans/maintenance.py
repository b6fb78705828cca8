"""Maintenance of streaming job output tables."""

import logging

from pyspark.sql import SparkSession

from barflow.streaming import forecast, ingest, lookback, monitors, serving

log = logging.getLogger(__name__)

_TABLES = (
    ingest.open_landed_days,
    ingest.open_rejects,
    forecast.open_windows,
    forecast.open_forecasts,
    forecast.open_dropped,
    forecast.open_alerts,
    monitors.open_unique_ticks,
    monitors.open_candles,
    monitors.open_sessions,
    monitors.open_lags,
    monitors.open_traffic,
    serving.open_series,
    serving.open_latest,
    serving.open_trails,
    serving.open_errors,
    serving.open_waiting_puts,
)


def compact_output(spark: SparkSession, output: str) -> list[str]:
    """Compact the tables of a stopped streaming job, and return the directories now eligible for expiration.

    A running job compacts its tables automatically.
    """
    for open_table in _TABLES:
        open_table(spark, output).compact()
    return list_superseded(spark, output)


def list_superseded(spark: SparkSession, output: str) -> list[str]:
    """List a streaming job's output directories that are eligible for expiration. Safe to call while the job runs.

    Nothing is deleted, since readers may still be using the superseded directories.
    """
    tables = (
        open_table(spark, output) for open_table in (*_TABLES, lookback.open_state)
    )
    superseded_paths = [path for table in tables for path in table.superseded()]
    for path in superseded_paths:
        log.info("Superseded: %s", path)
    return superseded_paths
