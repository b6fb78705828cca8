"""Publish historical bars as messages, and convert served points and tick messages between formats."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.common.scratch import materialize
from barflow.common.skew import salted_join
from barflow.functions.times import utc_now
from barflow.operators.envelopes import pack_envelopes
from barflow.operators.sequences import with_row_index, with_day
from barflow.operators.series import encode_cells, last_write_wins
from barflow.operators.ticks import decode_ticks, tick_payload
from barflow.sources.batch_log import BatchLog
from barflow.sources.day_table import collect_distinct_days
from barflow.sources.feeds import KafkaTopic
from barflow.sources.tables import read_messages, read_parquet

log = logging.getLogger(__name__)

OUTGOING_SCHEMA = f"{schemas.MESSAGE_SCHEMA}, first_index bigint, row_count bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"
CURSOR_SCHEMA = (
    "symbol string, next_index bigint, next_seq bigint, last_ts timestamp_ntz"
)
LEDGER_SCHEMA = "symbol string, day date, catch_up boolean, bars bigint, checksum bigint, times array<timestamp_ntz>"
DECODED_SCHEMA = (
    f"{schemas.TICK_SCHEMA}, reject_reason string, payload string, outcome string"
)


def publish_envelopes(
    spark: SparkSession,
    bars: str,
    output: str,
    topic: KafkaTopic | None = None,
    catch_up_topic: KafkaTopic | None = None,
    batch_rows: int = schemas.BATCH_ROWS,
) -> DataFrame:
    """Publish each symbol's unsent bars as column-major envelopes of `batch_rows` rows, and return the new messages.

    Late bars (older than the symbol's last published bar) are routed to `output`/catch_up and `catch_up_topic`.
    """

    def build_envelopes(unsent: DataFrame) -> DataFrame:
        batch_no = F.col("next_seq") + F.expr(f"position div {int(batch_rows)}")
        indexed = unsent.withColumns(
            {"row_idx": F.col("next_index") + F.col("position"), "batch_no": batch_no}
        )
        return pack_envelopes(indexed).withColumnRenamed("batch_no", "seq")

    return _publish(
        read_parquet(spark, bars, schemas.BAR_SCHEMA),
        build_envelopes,
        output,
        topic,
        catch_up_topic,
    )


def publish_ticks(
    spark: SparkSession,
    bars: str,
    output: str,
    topic: KafkaTopic | None = None,
    catch_up_topic: KafkaTopic | None = None,
) -> DataFrame:
    """Publish the timestamp and close of each symbol's unsent bars in time order, and return the new messages.

    Late bars (older than the symbol's last published bar) are routed to `output`/catch_up and `catch_up_topic`.
    """

    def build_ticks(unsent: DataFrame) -> DataFrame:
        seq = F.col("next_seq") + F.col("position")
        ts = F.col("ts")
        range_columns = {
            "first_index": seq,
            "row_count": F.lit(1).cast("bigint"),
            "first_ts": ts,
            "last_ts": ts,
        }
        return unsent.withColumns(
            {"seq": seq, "payload": tick_payload(), **range_columns}
        )

    closes = read_parquet(spark, bars, schemas.BAR_SCHEMA).select(
        "symbol", "ts", "close"
    )
    return _publish(closes, build_ticks, output, topic, catch_up_topic)


def split_tick_messages(spark: SparkSession, messages: str, output: str) -> DataFrame:
    """Write valid messages to outcome=accepted as typed ticks, and the rest to outcome=rejected with raw payloads."""
    is_rejected = F.col("reject_reason").isNotNull()
    decoded = decode_ticks(read_messages(spark, messages)).withColumns(
        {
            "payload": F.when(is_rejected, F.col("payload")),
            "outcome": F.when(is_rejected, "rejected").otherwise("accepted"),
        }
    )
    table = BatchLog(
        spark,
        output,
        DECODED_SCHEMA,
        partition_by=("outcome",),
        section="date(arrived_at)",
    )
    return table.add_changes(decoded)


def export_cells(spark: SparkSession, puts: str, output: str) -> DataFrame:
    """Export the current points as binary cells, partitioned by series, for bulk loading into a wide-column store.

    Subsequent runs append only the cells of new or updated points, as newer versions.
    """
    cells = encode_cells(
        last_write_wins(read_parquet(spark, puts, schemas.POINT_SCHEMA))
    )
    layout = {
        "partition_by": ("series",),
        "sort_by": ("row_key", "qualifier"),
        "section": "date(right(row_key, 19))",
    }
    return BatchLog(spark, output, schemas.CELL_SCHEMA, **layout).add_changes(cells)


def _publish(
    bars: DataFrame,
    build_messages: Callable[[DataFrame], DataFrame],
    output: str,
    topic: KafkaTopic | None,
    catch_up_topic: KafkaTopic | None,
) -> DataFrame:
    """Publish unsent bars, recording their keys in a ledger first so an interrupted run resumes with the same bars."""
    spark, bars = bars.sparkSession, with_day(bars)
    ledger = BatchLog(spark, f"{output}/ledger", LEDGER_SCHEMA, section="day")
    batch_id = _open_cursors(spark, output).next_id()
    if not ledger.has(0):
        ledger.write(
            _build_ledger_entries(bars.withColumn("catch_up", F.lit(False))), batch_id
        )
        return _send(bars, build_messages, output, topic, batch_id).withColumn(
            "catch_up", F.lit(False)
        )
    if not ledger.has(batch_id):
        unsent = salted_join(
            _find_unsent_keys(bars, ledger),
            _open_cursors(spark, output).read(),
            ["symbol"],
            "left",
        )
        is_late = F.coalesce(F.col("ts") < F.col("last_ts"), F.lit(False))
        ledger.write(
            _build_ledger_entries(unsent.withColumn("catch_up", is_late)), batch_id
        )
    entries = ledger.read_batch(batch_id)
    keys = entries.select("symbol", "catch_up", F.explode("times").alias("ts"))
    pending = materialize(
        bars.filter(F.col("day").isin(collect_distinct_days(entries))).join(
            keys, ["symbol", "ts"]
        )
    )
    routes = [(False, output, topic)]
    if late_count := pending.filter("catch_up").count():
        log.warning(
            "%d bars are older than what was already published, and go to %s/catch_up",
            late_count,
            output,
        )
        routes.insert(0, (True, f"{output}/catch_up", catch_up_topic))
    sent = (
        _send(
            pending.filter(F.col("catch_up") == is_catch_up),
            build_messages,
            path,
            sink,
            batch_id,
        ).withColumn("catch_up", F.lit(is_catch_up))
        for is_catch_up, path, sink in routes
    )
    return reduce(DataFrame.union, sent)


def _build_ledger_entries(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "day", "catch_up").agg(
        *_count_and_checksum(), F.collect_list("ts").alias("times")
    )


def _count_and_checksum() -> list[Column]:
    return [F.count("*").alias("bars"), F.bit_xor(F.xxhash64("ts")).alias("checksum")]


def _find_unsent_keys(bars: DataFrame, ledger: BatchLog) -> DataFrame:
    """Return the keys missing from the ledger, anti-joining only the symbol-days whose count or checksum differs."""
    day_key = ["symbol", "day"]
    ledger_stats = (
        ledger.read().groupBy(*day_key).agg(F.sum("bars"), F.bit_xor("checksum"))
    )
    changed = materialize(
        bars.groupBy(*day_key)
        .agg(*_count_and_checksum())
        .subtract(ledger_stats)
        .select(day_key)
    )
    days = collect_distinct_days(changed)
    sent_keys = (
        ledger.read(days)
        .join(changed, day_key)
        .select("symbol", F.explode("times").alias("ts"))
    )
    candidates = (
        bars.filter(F.col("day").isin(days))
        .select(*day_key, "ts")
        .join(changed, day_key)
    )
    return materialize(candidates.join(sent_keys, ["symbol", "ts"], "left_anti"))


def _open_cursors(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/cursors", CURSOR_SCHEMA, fold=_merge_cursors)


def _send(
    bars: DataFrame,
    build_messages: Callable[[DataFrame], DataFrame],
    output: str,
    topic: KafkaTopic | None,
    batch_id: int,
) -> DataFrame:
    """Write messages to the outbox at `output`/messages (readable by `FileFeed`), then send them to `topic` if given.

    Per-symbol cursors are derived from the written messages and committed last, so an interruption never loses messages.
    """
    spark = bars.sparkSession
    outbox = BatchLog(
        spark,
        f"{output}/messages",
        OUTGOING_SCHEMA,
        sort_by=("symbol", "seq"),
        section="date(arrived_at)",
    )
    cursors, start_offsets = _open_cursors(spark, output), {
        name: F.lit(0) for name in ("next_index", "next_seq")
    }
    if batch_id:
        bars = salted_join(bars, cursors.read().drop("last_ts"), ["symbol"], "left")
        start_offsets = {
            name: F.coalesce(name, default) for name, default in start_offsets.items()
        }
    messages = build_messages(
        with_row_index(bars, "position").withColumns(start_offsets)
    )
    outbox.write(messages.withColumn("arrived_at", utc_now()), batch_id)
    sent = outbox.read_batch(batch_id)
    if topic:
        topic.send(sent)
    next_offsets = sent.withColumns(
        {
            "next_index": F.col("first_index") + F.col("row_count"),
            "next_seq": F.col("seq") + 1,
        }
    )
    cursors.write(_merge_cursors(next_offsets), batch_id)
    return sent


def _merge_cursors(cursors: DataFrame) -> DataFrame:
    return cursors.groupBy("symbol").agg(
        *(F.max(name).alias(name) for name in ("next_index", "next_seq", "last_ts"))
    )
