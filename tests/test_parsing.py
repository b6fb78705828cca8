"""Tests for the strict parsers, using synthetic and deliberately malformed payloads."""

import json
import math
import random
import struct
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions import times
from barflow.functions.lake_paths import path_day
from barflow.functions.parsing import parse_number, parse_time
from barflow.operators.envelopes import (
    explode_envelope_bars,
    envelope_manifest,
    parse_envelopes,
)
from barflow.operators.ticks import decode_ticks, tick_payload, valid_ticks
from tests.made_up import START, minute

T = '"2024-01-05 00:00:00"'


def evaluate_expression(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression("text")).collect())


def make_messages_df(spark, payloads):
    return spark.createDataFrame(
        [(seq, "A", payload, START) for seq, payload in enumerate(payloads)],
        schemas.MESSAGE_SCHEMA,
    )


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = {
        text: datetime.fromisoformat(text)
        for text in ("2024-02-29 23:59:59", "2024-03-10 02:30:00")
    }
    invalid = [
        *(
            "2023-02-29 00:00:00",
            "2024-01-05 24:00:00",
            "2024-01-05 23:59:60",
            "0000-01-01 00:00:00",
        ),
        *(
            "2024-1-5 00:00:00",
            "2024-01-05T00:00:00",
            "2024-01-05 00:00:00\n",
            " 2024-01-05 00:00:00",
        ),
        *("2024-01-05 00:00:00.0", "2024-01-05", "٢٠٢٤-01-05 00:00:00", "", None),
    ]
    assert evaluate_expression(
        spark, parse_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"4.1e-05": 4.1e-05, " -3 ": -3.0, "+.5": 0.5, "7.": 7.0, "1E3": 1000.0}
    invalid = [
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x10",
        "1_0",
        "1 2",
        "\t1",
        "1\n",
        ".",
        "e5",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_path_day_accepts_only_valid_day_file_paths(spark):
    valid = {
        "A/2024/2/data_29.csv": date(2024, 2, 29),
        "a b·Ω/2023/12/data_1.csv": date(2023, 12, 1),
    }
    invalid = [
        *(
            "A/2023/2/data_29.csv",
            "A/2024/02/data_1.csv",
            "A/2024/13/data_1.csv",
            "A/2024/1/data_1.csv.tmp",
        ),
        *("2024/1/data_1.csv", "old/A/2024/1/data_1.csv", "A/2024/1/data_1xcsv"),
    ]
    assert evaluate_expression(
        spark, path_day, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_time_arithmetic_ignores_the_daylight_saving_gap(spark):
    ts = times.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 34, 56, 789000))
    before_gap = times.timestamp_ntz_literal(datetime(2024, 3, 10, 1))
    columns = (
        times.floor_timestamp(ts, 300),
        times.format_timestamp(ts),
        times.add_seconds(before_gap, 3600),
    )
    assert tuple(
        spark.range(1)
        .select(*columns, times.exact_seconds_between(before_gap, ts))
        .first()
    ) == (
        datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:34:56",
        datetime(2024, 3, 10, 2),
        5696.789,
    )


def test_decode_ticks_assigns_first_matching_reject_reason(spark):
    def make_tick(close: str, suffix: str = "}") -> str:
        return f'{{"timestamp": {T}, "close": {close}{suffix}'

    payloads_by_reason = {
        None: [
            *map(make_tick, ("0", "-1.5e2", '" 1.5 "')),
            make_tick("1", ', "x": [NaN, {"close": "y"}]}'),
            f"\n{make_tick('1')} ",
        ],
        "empty": [None, "", " \n", "null", " null ", "{}", "{ }"],
        "bad_json": [
            *(
                "{bad",
                "7",
                '"text"',
                "[]",
                "NULL",
                "{},{}",
                f"[{make_tick('1')}]",
                make_tick("1").replace('"', "'"),
            ),
            *(
                make_tick("1", suffix)
                for suffix in (
                    "",
                    ",}",
                    "}}",
                    "} x",
                    "},",
                    "}{}",
                    "},null",
                    "}]}",
                    '}],"seal":1}',
                )
            ),
            *(make_tick(number) for number in ("01", "+1", ".5", "1.", "nan", "1e")),
        ],
        "bad_timestamp": [
            *(
                '{"close": 1}',
                '{"timestamp": 5, "close": "x"}',
                '{"timestamp": null}',
                f'{{"timestamp": [{T}]}}',
            ),
            *(
                make_tick("1").replace("timestamp", "Timestamp"),
                make_tick("1").replace("01-05", "02-30"),
            ),
        ],
        "bad_close": [
            *(
                make_tick(close)
                for close in (
                    "null",
                    "NaN",
                    "-Infinity",
                    "1e999",
                    '"abc"',
                    '""',
                    "true",
                    "[1]",
                    '{"a": 1}',
                )
            ),
            f'{{"timestamp": {T}, "relay": {{"close": 1}}}}',
        ],
    }
    expected = {
        payload: reason
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    decoded = decode_ticks(make_messages_df(spark, expected)).collect()
    assert {row.payload: row.reject_reason for row in decoded} == expected
    assert all(
        (row.ts is None) == (row.close is None) == (row.reject_reason is not None)
        for row in decoded
    )


def test_decode_ticks_rejects_infinity_aliases_and_accepts_oversized_extra_fields(
    spark,
):
    def make_tick(extra: str, close: str = "2.5") -> str:
        return f'{{{extra}, "timestamp": {T}, "close": {close}}}'

    nested_json = '[{"close": "]", "k": ' * 550 + "[1, 2]" + "}, null]" * 550
    long_number, long_name = "1" * 1200, "n" * 60_000
    cases = [
        *(
            (make_tick(f'"x": {token}'), "bad_json")
            for token in ("+INF", "+Infinity", "-INF", "INF")
        ),
        (make_tick('"x": 1', close="-INF"), "bad_json"),
        (make_tick(r'"x": "\" +INF", "y": -Infinity'), None),
        *(
            (make_tick(extra), None)
            for extra in (
                f'"x": {nested_json}',
                f'"x": {long_number}',
                f'"{long_name}": 1',
            )
        ),
        (make_tick('"x": 1', close="2.5" + "0" * 1200), None),
        (make_tick(f'"x": {nested_json}', close="[2.5]"), "bad_close"),
        *(
            (make_tick(f'"x": {nested_json.replace("[1, 2]", malformed)}'), "bad_json")
            for malformed in ("[1 2]", "[1, 2}", "+INF", "1[]")
        ),
        *(
            (make_tick(f'"x": {long_number}') + suffix, "bad_json")
            for suffix in ("}", " {}")
        ),
    ]
    decoded = (
        decode_ticks(make_messages_df(spark, [payload for payload, _ in cases]))
        .drop("payload")
        .collect()
    )
    assert [(row.reject_reason, row.close) for row in decoded] == [
        (reason, None if reason else 2.5) for _, reason in cases
    ]


@pytest.mark.parametrize(
    "respell", [lambda payload: payload, lambda payload: F.concat(F.lit(" "), payload)]
)
def test_finite_closes_round_trip_through_tick_payload(spark, respell):
    rng = random.Random(1)
    closes = [
        x
        for (x,) in struct.iter_unpack("d", rng.randbytes(8 * 2000))
        if math.isfinite(x)
    ] + [0.0, 5e-324, 1e7]
    rows = [("A", minute(n), close) for n, close in enumerate(closes)]
    ticks = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double")
    decoded = valid_ticks(
        ticks.select("symbol", respell(tick_payload()).alias("payload"))
    )
    assert sorted(decoded.collect()) == sorted(ticks.collect())


def test_envelope_values_are_matched_by_index(spark):
    payload = {
        "close": {"9": 2, "10": 1.5, "77": 9.0},
        "open": {"10": "1.5", "9": 3.0},
        "timestamp": {
            "10": str(minute(1)),
            "note": str(START),
            "9": str(minute(5)),
            "11": "pending",
        },
        "high": {"11": math.nan, "9": True},
        "low": [1, 2],
    }
    bars = explode_envelope_bars(
        parse_envelopes(make_messages_df(spark, [json.dumps(payload)]))
    ).drop("seq", "symbol")
    assert [tuple(bar) for bar in bars.collect()] == [
        (9, minute(5), 3.0, None, None, 2.0, None),
        (10, minute(1), None, None, None, 1.5, None),
        (11, None, None, None, None, None, None),
    ]


def test_zero_padded_envelope_indices_are_deduplicated(spark):
    keys = ["007", "7", "07", "008", "08", "00", "0"]
    payload = {
        "timestamp": dict.fromkeys(keys, str(START)),
        "close": {key: len(key) for key in keys},
    }
    bars = explode_envelope_bars(
        parse_envelopes(make_messages_df(spark, [json.dumps(payload)]))
    )
    assert bars.select("row_idx", "close").collect() == [(0, 1), (7, 1), (8, 2)]


def test_manifest_sorts_indices_numerically_and_marks_malformed_json_unreadable(spark):
    valid = json.dumps(
        {
            "timestamp": {"10": "2024-01-04 23:00:00", "9": str(START)},
            "open": {"9": 1.0},
        }
    )
    malformed = [
        valid[:-1],
        valid + "x",
        valid.replace("1.0", "1.0,"),
        '{"timestamp": "2024-01-05 00:00:00"}',
    ]
    manifest = envelope_manifest(
        make_messages_df(
            spark, [valid, valid, '{"timestamp": {"0": null}}', *malformed]
        )
    ).orderBy("seq")
    rows = manifest.collect()
    assert [row.status for row in rows] == ["landed", "skipped", "empty"] + [
        "unreadable"
    ] * len(malformed)
    assert rows[0][3:] == (2, START, datetime(2024, 1, 4, 23), "A/2024/1/data_4.csv")
