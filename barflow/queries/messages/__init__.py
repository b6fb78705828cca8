"""Queries that ingest, audit and publish envelopes and tick messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.common.scratch import new_scratch_path
from barflow.functions.times import format_timestamp
from barflow.operators import envelopes
from barflow.operators.ticks import decode_ticks
from barflow.operators.timeline import slice_at
from barflow.plans import publishing
from barflow.plans.loading import import_bars
from barflow.schemas import BATCH_ROWS
from barflow.sources.feeds import FileFeed
from barflow.sources.tables import load_table, read_messages, table_path
from barflow.streaming import ingest


def ingest_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the batch feed and return the raw table: the stored bars, plus each new bar with its envelope's `seq`."""
    run_dir = new_scratch_path(spark, "ingest")
    import_bars(spark, table_path(sf_dir, "stored_bars"), f"{run_dir}/raw")
    feed = FileFeed(table_path(sf_dir, "bar_envelopes"))
    return (
        ingest.ingest_envelopes(
            spark, feed, f"{run_dir}/lake", f"{run_dir}/raw", run_dir
        )
        .read()
        .drop("day")
    )


def land_envelopes_as_sent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land each day's first envelope as raw CSV and return all fields, including unknown columns and invalid values."""
    run_dir = new_scratch_path(spark, "as-sent")
    fields = ingest.land_as_sent(
        spark, FileFeed(table_path(sf_dir, "bar_envelopes")), f"{run_dir}/lake", run_dir
    )
    return fields.select(
        "file_path",
        "line_no",
        "column_no",
        "column_name",
        "seq",
        "number_value",
        "text_value",
    )


def unpack_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode parseable envelopes into one typed row per bar, including incomplete and duplicate bars."""
    return envelopes.explode_envelope_bars(
        envelopes.parse_envelopes(_load_envelopes(spark, sf_dir))
    )


def envelope_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each envelope's size, time range, lake path and status (landed, skipped, empty or unreadable)."""
    return envelopes.envelope_manifest(_load_envelopes(spark, sf_dir))


def lost_envelope_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the missing ranges of source rows so that they can be requested again."""
    return envelopes.find_missing_ranges(_load_envelopes(spark, sf_dir))


def decode_tick_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode tick messages into typed ticks, with a reject reason for each quarantined message."""
    decoded = publishing.split_tick_messages(
        spark, table_path(sf_dir, "tick_messages"), new_scratch_path(spark, "ticks")
    )
    return decoded.select("seq", "symbol", "ts", "close", "reject_reason")


def publish_bar_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each symbol's history in envelopes of 1,440 bars and return the envelopes."""
    published = publishing.publish_envelopes(
        spark, table_path(sf_dir, "stored_bars"), new_scratch_path(spark, "envelopes")
    )
    return published.select(
        "symbol",
        F.col("seq").alias("batch_no"),
        "first_index",
        "row_count",
        "first_ts",
        "last_ts",
        "payload",
    )


def publish_tick_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each bar as a tick message, then decode the messages read back from the sink."""
    published = publishing.publish_ticks(
        spark, table_path(sf_dir, "stored_bars"), new_scratch_path(spark, "tick-feed")
    )
    return decode_ticks(published).select(
        "symbol",
        F.col("seq").alias("message_no"),
        format_timestamp("ts").alias("ts_text"),
        "close",
        "payload",
    )


def slice_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the batch of 1,440 bars that starts at the last batch boundary in the first half of the history."""
    bars = load_table(spark, sf_dir, "stored_bars")
    return slice_at(bars, cursor=bars.count() // (2 * BATCH_ROWS) * BATCH_ROWS)


def _load_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_messages(spark, table_path(sf_dir, "bar_envelopes"))
