"""Streaming jobs that clean and monitor the live feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.common.hints import repartition_across_cores
from barflow.common.scratch import cached
from barflow.functions.times import MINUTE, day_of
from barflow.operators import activity
from barflow.operators.sequences import with_day
from barflow.operators.ticks import first_copies, valid_ticks, fill_missing_symbol
from barflow.sources.batch_log import BatchLog
from barflow.sources.feeds import Feed
from barflow.streaming.runner import run_stream

SESSION_GAP_SECONDS = 5 * MINUTE

_BOUNDARY_TICK_TYPE = "struct<ts timestamp_ntz, seq bigint, close double>"
CANDLE_SCHEMA = (
    "symbol string, start_ts timestamp_ntz, open double, high double, low double, close double, ticks bigint, "
    f"first_tick {_BOUNDARY_TICK_TYPE}, last_tick {_BOUNDARY_TICK_TYPE}"
)
SESSION_SCHEMA = (
    "symbol string, started_at timestamp_ntz, ended_at timestamp_ntz, messages bigint"
)
LAG_SCHEMA = "hour_start timestamp_ntz, ticks bigint, max_lag double, p50 double, p95 double, p99 double, sketch binary"
TRAFFIC_SCHEMA = "day date, symbol string, messages bigint"


def open_unique_ticks(spark: SparkSession, output: str) -> BatchLog:
    schema = f"{schemas.TICK_SCHEMA}, day date"
    return BatchLog(
        spark,
        f"{output}/unique_ticks",
        schema,
        sort_by=("day", "symbol", "ts"),
        section="day",
    )


def open_candles(spark: SparkSession, output: str) -> BatchLog:
    sort_cols = ("symbol", "start_ts")
    return BatchLog(
        spark,
        f"{output}/candles",
        CANDLE_SCHEMA,
        activity.merge_candles,
        sort_by=sort_cols,
        section="date(start_ts)",
    )


def open_sessions(spark: SparkSession, output: str) -> BatchLog:
    merge_fn = partial(activity.merge_sessions, gap_seconds=SESSION_GAP_SECONDS)
    return BatchLog(
        spark,
        f"{output}/sessions",
        SESSION_SCHEMA,
        merge_fn,
        section="date(started_at)",
    )


def open_lags(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{output}/lags",
        LAG_SCHEMA,
        activity.merge_lags,
        section="date(hour_start)",
    )


def open_traffic(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(
        spark,
        f"{output}/traffic",
        TRAFFIC_SCHEMA,
        activity.merge_traffic,
        section="day",
    )


def deduplicate_ticks(spark: SparkSession, feed: Feed, output: str) -> BatchLog:
    """Append the first occurrence of each tick, dropping duplicates no matter how late they arrive.

    A tick with a different close is a correction and is kept. Deduplicating against the output table avoids an
    unbounded state store. Each micro-batch reads only the days that its ticks fall on.
    """
    table = open_unique_ticks(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ticks_df = with_day(
            first_copies(valid_ticks(repartition_across_cores(batch_df)))
        )
        if not batch_id:
            table.write(ticks_df, batch_id)
            return
        with cached(ticks_df):
            existing_df = table.read(table.sections_of(ticks_df))
            table.write(
                ticks_df.join(existing_df, ["symbol", "ts", "close"], "left_anti"),
                batch_id,
            )

    run_stream(feed.open(spark), feed, output, process_batch)
    return table


def build_candles(
    spark: SparkSession,
    feed: Feed,
    output: str,
    width_seconds: int = 5 * MINUTE,
    grace_seconds: int = 10 * MINUTE,
) -> BatchLog:
    """Build event-time candles, dropping ticks that arrive `grace_seconds` or more after their window ends."""
    table = open_candles(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            activity.tick_candles(
                valid_ticks(repartition_across_cores(batch_df)),
                width_seconds,
                grace_seconds,
            ),
            batch_id,
        )

    run_stream(feed.open(spark), feed, output, process_batch)
    return table


def track_sessions(spark: SparkSession, feed: Feed, output: str) -> BatchLog:
    """Sessionize each symbol's messages by inactivity gap. A late message can still merge two sessions."""
    table = open_sessions(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(activity.feed_sessions(batch_df, SESSION_GAP_SECONDS), batch_id)

    run_stream(
        fill_missing_symbol(feed.open(spark)).select("symbol", "arrived_at"),
        feed,
        output,
        process_batch,
    )
    return table


def track_lags(spark: SparkSession, feed: Feed, output: str) -> BatchLog:
    """Track hourly percentiles of tick arrival lag. Quantile sketches are stored in the table, not in memory."""
    table = open_lags(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            activity.hourly_lags(valid_ticks(repartition_across_cores(batch_df))),
            batch_id,
        )

    run_stream(feed.open(spark), feed, output, process_batch)
    return table


def track_traffic(spark: SparkSession, feed: Feed, output: str) -> BatchLog:
    """Count messages per symbol and arrival date. Key cardinality is low enough for exact counts."""
    table = open_traffic(spark, output)
    day = day_of("arrived_at").alias("day")
    unit_counts_df = fill_missing_symbol(feed.open(spark)).select(
        day, "symbol", F.lit(1).alias("messages")
    )
    run_stream(
        unit_counts_df,
        feed,
        output,
        lambda batch_df, batch_id: table.write(
            activity.merge_traffic(batch_df), batch_id
        ),
    )
    return table
