"""Tick messages: {"timestamp": "2024-01-05 09:30:00", "close": 12.345}, keyed by symbol."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.common.hints import with_columns_evaluated_once
from barflow.common.scratch import materialize
from barflow.functions.parsing import (
    JSON_NUMBER,
    PARSER_LIMIT,
    TIME,
    finite_or_null,
    sanitize_json_object,
    parse_json_object,
    let,
    matches,
    parse_number,
    parse_time,
)
from barflow.functions.times import format_timestamp
from barflow.schemas import UNKEYED

_BEFORE_TIME = '{"timestamp": "'
_BEFORE_CLOSE = '", "close": '
_TIME_LENGTH = 19
_CANONICAL_PAYLOAD_PATTERN = (
    rf"\Q{_BEFORE_TIME}\E{TIME}\Q{_BEFORE_CLOSE}\E{JSON_NUMBER}\}}"
)
_EMPTY_PAYLOAD_PATTERN = r"\s*+(?:null|\{\s*+\})?\s*+"


def fill_missing_symbol(messages: DataFrame) -> DataFrame:
    """Set the symbol to UNKEYED for messages without a key."""
    return messages.withColumn("symbol", F.coalesce("symbol", F.lit(UNKEYED)))


def tick_payload() -> Column:
    """Serialize a row's `ts` and `close` as a JSON payload."""
    close = F.col("close").cast("string")
    return F.concat(
        F.lit(_BEFORE_TIME),
        format_timestamp("ts"),
        F.lit(_BEFORE_CLOSE),
        close,
        F.lit("}"),
    )


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Add `ts` and `close` to valid messages and a `reject_reason` to invalid ones."""
    reject_reason = (
        F.when(_is_valid(), None)
        .when(
            F.col("payload").isNull() | matches("payload", _EMPTY_PAYLOAD_PATTERN),
            "empty",
        )
        .when(F.col("tick").isNull(), "bad_json")
        .when(F.col("tick.ts").isNull(), "bad_timestamp")
        .otherwise("bad_close")
    )
    tick_fields = (
        F.when(_is_valid(), F.col("tick")[name]).alias(name) for name in ("ts", "close")
    )
    return _parse_messages(messages).select(
        *messages.columns, *tick_fields, reject_reason.alias("reject_reason")
    )


def valid_ticks(messages: DataFrame) -> DataFrame:
    """Return the valid messages, with `ts` and `close` in place of the payload."""
    return (
        _parse_messages(messages)
        .filter(_is_valid())
        .select(*messages.columns, "tick.*")
        .drop("payload")
    )


def materialize_ticks(messages: DataFrame) -> DataFrame:
    """Materialize the valid ticks as a typed intermediate table for operators that scan them more than once."""
    return materialize(valid_ticks(messages).drop("arrived_at"))


def first_copies(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks by symbol, timestamp and close, keeping the first arrival.

    A different close for the same symbol and timestamp is a correction and is retained.
    """
    return ticks.groupBy("symbol", "ts", "close").agg(
        F.min("seq").alias("seq"), F.min_by("arrived_at", "seq").alias("arrived_at")
    )


def _is_valid() -> Column:
    return F.col("tick.ts").isNotNull() & F.col("tick.close").isNotNull()


def _parse_messages(messages: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        fill_missing_symbol(messages), tick=_parse_tick()
    )


@cache
def _parse_tick() -> Column:
    """Parse the payload into a tick struct with invalid fields set to null, or null if it is not a JSON object.

    Nearly all messages use the canonical format. Extracting their fields by position is several times faster than
    invoking the JSON parser, which is the fallback for all other formats. A payload that the parser may have rejected
    only for exceeding its depth or length limits is parsed again with the offending parts removed.
    """

    def build_tick(ts: Column, close: Column) -> Column:
        return F.struct(ts.alias("ts"), close.alias("close"))

    def parse_fields(body: Column, get_field: Callable[[str], Column]) -> Column:
        return F.when(
            body.isNotNull(),
            build_tick(
                parse_time(get_field("timestamp")), parse_number(get_field("close"))
            ),
        )

    fast_path = build_tick(
        F.substring("payload", len(_BEFORE_TIME) + 1, _TIME_LENGTH).try_cast(
            "timestamp_ntz"
        ),
        finite_or_null(
            F.substring_index(F.substring_index("payload", " ", -1), "}", 1).try_cast(
                "double"
            )
        ),
    )
    json_fallback = let(
        parse_json_object("payload", "timestamp string, close string"),
        lambda body: parse_fields(body, body.getField),
    )
    sanitized_fallback = let(
        F.when(F.length("payload") > PARSER_LIMIT, sanitize_json_object("payload")),
        lambda body: parse_fields(
            body, lambda name: F.get_json_object(body, f"$.{name}")
        ),
    )
    return F.when(matches("payload", _CANONICAL_PAYLOAD_PATTERN), fast_path).otherwise(
        F.coalesce(json_fallback, sanitized_fallback)
    )
