"""Data quality checks on the stored history and the live feed, and views that combine the two."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import quality, timeline
from barflow.operators.sketches import count_distinct_points
from barflow.operators.ticks import decode_ticks, materialize_ticks, valid_ticks
from barflow.sources.tables import load_table, read_messages, table_path

HISTORY_END = datetime(2024, 11, 30, 23, 59)


def daily_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows received, dropped in cleaning, late or conflicting, and missing minutes, per symbol and landed day."""
    return quality.audit_load(load_table(spark, sf_dir, "raw_bars"))


def implausible_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored bars that satisfy the table constraints but contain invalid values."""
    return quality.find_invalid_bars(load_table(spark, sf_dir, "stored_bars"))


def price_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored bars whose close spikes relative to both adjacent bars, which suggests a bad print."""
    return quality.find_price_spikes(load_table(spark, sf_dir, "stored_bars"))


def frozen_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of ten or more stored bars with the same close, which suggest a stale feed."""
    return quality.find_stale_prices(load_table(spark, sf_dir, "stored_bars"))


def gap_repairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build minute bars from the live feed to backfill gaps in the stored history."""
    return quality.build_backfill_bars(
        load_table(spark, sf_dir, "stored_bars"), _load_ticks(spark, sf_dir)
    )


def bar_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in each symbol's minute history."""
    return quality.bar_gaps(load_table(spark, sf_dir, "stored_bars"))


def tick_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize rejected, duplicate and out-of-order ticks per symbol and arrival date."""
    return quality.feed_health(
        decode_ticks(read_messages(spark, table_path(sf_dir, "tick_messages")))
    )


def reconcile_batch_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the live and batch layers per symbol and day: prices that match, differ or exist in only one layer."""
    return quality.reconcile(
        load_table(spark, sf_dir, "stored_bars"),
        load_table(spark, sf_dir, "series_puts"),
    )


def source_time_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each symbol's history and live time ranges, and whether they are contiguous, overlap or leave a gap."""
    return timeline.compute_time_bounds(
        load_table(spark, sf_dir, "raw_bars"), _load_ticks(spark, sf_dir)
    )


def rebase_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shift history and ticks onto one timeline where history ends at `HISTORY_END` and ticks start a minute later."""
    ticks = materialize_ticks(read_messages(spark, table_path(sf_dir, "tick_messages")))
    return timeline.rebase_timestamps(
        load_table(spark, sf_dir, "stored_bars"), ticks, HISTORY_END
    )


def merged_price_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one price series per symbol, preferring final batch prices and falling back to live ticks."""
    return timeline.merge_prices(
        load_table(spark, sf_dir, "stored_bars"), _load_ticks(spark, sf_dir)
    )


def approx_distinct_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and price points in the live feed by day, by month and overall."""
    return count_distinct_points(_load_ticks(spark, sf_dir))


def _load_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return valid_ticks(load_table(spark, sf_dir, "tick_messages"))
