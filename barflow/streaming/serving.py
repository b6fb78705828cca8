"""Streaming jobs that process puts (writes) to the real and predicted series."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.times import MINUTE, day_of, timestamp_ntz_literal, add_seconds
from barflow.operators.activity import match_forecasts
from barflow.operators.series import (
    last_write_wins,
    latest_per_series,
    recent_points,
    valid_puts,
)
from barflow.sources.batch_log import BatchLog, keep_latest_version
from barflow.sources.feeds import Feed
from barflow.streaming.runner import run_aggregate, run_stream

FORECAST_ERROR_SCHEMA = (
    "pred_seq bigint, real_seq bigint, symbol string, ts timestamp_ntz, pred_close double, real_close double, "
    "error double, in_time boolean"
)


def open_series(spark: SparkSession, output: str) -> BatchLog:
    """Open the serving table, keyed by series, symbol and timestamp. Filtering on `series` prunes partitions."""
    schema = f"{schemas.POINT_SCHEMA}, put_count bigint"
    return BatchLog(
        spark,
        f"{output}/series",
        schema,
        last_write_wins,
        ("series",),
        ("symbol", "ts"),
        "date(ts)",
    )


def open_latest(spark: SparkSession, output: str) -> BatchLog:
    schema = f"{schemas.POINT_SCHEMA}, version bigint"
    merge_fn = keep_latest_version("series", "symbol")
    return BatchLog(spark, f"{output}/latest", schema, merge_fn)


def open_trails(spark: SparkSession, output: str) -> BatchLog:
    schema = f"{schemas.POINT_SCHEMA}, recency int"
    return BatchLog(spark, f"{output}/trails", schema, _get_recent_points)


def open_errors(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(
        spark, f"{output}/errors", FORECAST_ERROR_SCHEMA, section="date(ts)"
    )


def open_waiting_puts(spark: SparkSession, output: str) -> BatchLog:
    schema = f"{schemas.PUT_SCHEMA}, batch_id bigint"
    return BatchLog(
        spark,
        f"{output}/waiting_puts",
        schema,
        sort_by=("written_at",),
        section="date(written_at)",
    )


def read_dashboard(
    spark: SparkSession, output: str, points: int = schemas.MAX_RECENT_POINTS
) -> DataFrame:
    """Read each symbol's most recent real and predicted points from the `trails` table maintained in `output`.

    The latest points have recency 1. The full serving table is not scanned.
    """
    if not 1 <= points <= schemas.MAX_RECENT_POINTS:
        raise ValueError(f"A trail holds 1 to {schemas.MAX_RECENT_POINTS} points.")
    recent_df = open_trails(spark, output).read().filter(F.col("recency") <= points)
    return recent_df.select("series", "symbol", "recency", "ts", "close")


def upsert_serving_batch(
    spark: SparkSession, puts: DataFrame, batch_id: int, output: str
) -> None:
    """Upsert a micro-batch into the serving table and its most recent points into the dashboard's `trails` table."""
    series_table = open_series(spark, output)
    series_table.write(last_write_wins(puts), batch_id)
    open_trails(spark, output).write(
        recent_points(series_table.read_batch(batch_id)), batch_id
    )


def upsert_series(spark: SparkSession, feed: Feed, output: str) -> BatchLog:
    """Upsert puts into the serving table, using last-write-wins per series, symbol and timestamp."""
    run_stream(
        feed.open(spark, schemas.PUT_SCHEMA),
        feed,
        output,
        lambda puts, batch_id: upsert_serving_batch(spark, puts, batch_id, output),
    )
    return open_series(spark, output)


def track_latest(spark: SparkSession, feed: Feed, output: str) -> BatchLog:
    """Maintain the latest point for each series and symbol."""
    return run_aggregate(
        latest_per_series(feed.open(spark, schemas.PUT_SCHEMA)),
        feed,
        output,
        open_latest(spark, output),
    )


def track_trails(spark: SparkSession, feed: Feed, output: str) -> BatchLog:
    """Maintain the dashboard's recent points. Only a batch's latest N points can be among the overall latest N."""
    table = open_trails(spark, output)
    run_stream(
        feed.open(spark, schemas.PUT_SCHEMA),
        feed,
        output,
        lambda puts, batch_id: table.write(_get_recent_points(puts), batch_id),
    )
    return table


def score_forecasts(
    spark: SparkSession, feed: Feed, output: str, within_seconds: int = 10 * MINUTE
) -> BatchLog:
    """Append the forecast error for each pair of predicted and real puts written at most `within_seconds` apart.

    Puts are buffered in a table sorted by write time. Each micro-batch reads only the time range it can match.
    """
    errors_table = open_errors(spark, output)
    buffer_table = open_waiting_puts(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffer_table.write(
            valid_puts(batch_df).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            batch_id,
        )
        puts = buffer_table.read_batch(batch_id)
        min_written_at, max_written_at = puts.agg(
            F.min("written_at"), F.max("written_at")
        ).first()
        if batch_id and min_written_at is not None:
            tolerance = timedelta(seconds=within_seconds)
            day_bounds = (
                day_of(add_seconds("written_at", offset))
                for offset in (-within_seconds, within_seconds)
            )
            days = buffer_table.sections_of(
                puts.select(F.explode(F.sequence(*day_bounds)).alias("written_at"))
            )
            puts = buffer_table.read(days).filter(
                F.col("written_at").between(
                    timestamp_ntz_literal(min_written_at - tolerance),
                    timestamp_ntz_literal(max_written_at + tolerance),
                )
            )
        flagged_df = puts.withColumn("is_new", F.col("batch_id") == batch_id)
        errors_table.write(match_forecasts(flagged_df, within_seconds), batch_id)

    run_stream(feed.open(spark, schemas.PUT_SCHEMA), feed, output, process_batch)
    return errors_table


def _get_recent_points(puts: DataFrame) -> DataFrame:
    return recent_points(last_write_wins(puts))
