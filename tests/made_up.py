"""Small test tables. All symbols, prices and corrupted payloads are synthetic."""

import json
import math
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barflow import schemas
from barflow.common import skew
from barflow.operators import envelopes, sequences
from barflow.schemas import OHLCV_COLUMNS
from barflow.sources import batch_log
from barflow.sources.csv_lake import escape_folder_name
from barflow.sources.tables import INPUT_SCHEMAS, table_path

START = datetime(2024, 1, 5)
SYMBOLS = ["HOT", "HOT", "HOT", "hot", "HOT ", "Ω·1", "_A+B%20", "a|b", "UNKEYED"]

# Periods that span midnight, a year boundary, a leap day, the hold-out date and New York's daylight-saving gap.
PERIOD_STARTS = [
    datetime(2023, 12, 8, 23, 45),
    datetime(2023, 12, 31, 23, 40),
    datetime(2024, 1, 20, 12, 0),
    datetime(2024, 2, 29, 23, 35),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 10, 23, 50),
]

_NODE_FIELDS = [(name, pa.int32()) for name in ("tree_no", "node_no", "feature")]
_NODE_FIELDS += [
    ("threshold", pa.float64()),
    ("below", pa.int32()),
    ("above", pa.int32()),
    ("leaf", pa.float64()),
]
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
}


def shrink_blocks(monkeypatch) -> None:
    """Lower size thresholds so that small tables exercise the code paths for large and skewed data."""
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(sequences, "ARRIVAL_BLOCK_BITS", 3)
    monkeypatch.setattr(envelopes, "INDEX_BLOCK_BITS", 2)
    monkeypatch.setattr(batch_log, "COMPACT_EVERY", 3)


def minute(offset: float, start: datetime = START) -> datetime:
    return start + timedelta(minutes=offset)


def flat_bar(symbol: str, ts: datetime | None, close: float | None, *extra) -> tuple:
    return (symbol, ts, close, close, close, close, 1.0, *extra)


def tick_message(
    seq: int,
    symbol: str | None,
    ts: datetime,
    close: float,
    arrived_at: datetime | None = None,
) -> tuple:
    return (
        seq,
        symbol,
        json.dumps({"timestamp": str(ts), "close": close}),
        arrived_at or ts,
    )


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    columns = (
        column.split()
        for column in schema.replace(schemas.TREE_NODES_TYPE, "nodes").split(", ")
    )
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_rows(path: Path, rows: list[tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_table(folder: Path, name: str, rows: list[tuple]) -> str:
    return write_rows(Path(table_path(str(folder), name)), rows, INPUT_SCHEMAS[name])


def append_feed_file(folder: Path, table: pa.Table) -> None:
    """Add a file to a feed folder, with a later modification time than the previous files."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    pq.write_table(table, folder / f"{file_index}.parquet")
    os.utime(folder / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)


def write_empty_tables(folder: Path) -> str:
    """Write empty input tables, except for one model, which the forecasting jobs require to start."""
    for name in INPUT_SCHEMAS:
        write_table(
            folder,
            name,
            (
                [random_model(random.Random(0), 1, START)]
                if name == "forecast_models"
                else []
            ),
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all input tables in random row order, skewed to one symbol and with far more bad data than a real feed."""
    rng = random.Random(seed)
    bars = _generate_bars(rng)
    tables = {
        "stored_bars": [bar for bar in bars if rng.random() < 0.95],
        "raw_bars": _generate_deliveries(rng, bars),
        "tick_messages": _generate_ticks(rng, _generate_bars(rng)),
        "bar_envelopes": _generate_envelopes(rng, _generate_bars(rng)),
        "lake_lines": _generate_lake_lines(rng, bars),
        "series_puts": _generate_puts(rng, bars),
        "series_cells": _generate_cells(rng, bars),
        "forecast_models": [
            random_model(rng, *model) for model in zip((5, 3, 9, 7), PERIOD_STARTS[1:])
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)
    return str(folder)


def write_lake_files(tables_dir: str, folder: Path) -> str:
    """Write the files described by the `lake_lines` table."""
    for line in (
        pq.read_table(table_path(tables_dir, "lake_lines"))
        .sort_by("line_no")
        .to_pylist()
    ):
        symbol, subpath = line["file_path"].split("/", 1)
        path = folder / escape_folder_name(symbol) / subpath
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            print(line["line_text"], file=file)
    return str(folder)


def random_model(rng: random.Random, model_id: int, saved_at: datetime) -> tuple:
    """Generate a model row with unbalanced trees, non-contiguous node IDs and random node order."""
    nodes = []
    node_ids = iter(rng.sample(range(1, 100_000), 5000))

    def build_subtree(tree_id: int, node_id: int, depth: int) -> None:
        if depth == 0 or rng.random() < 0.15:
            nodes.append((tree_id, node_id, None, None, None, None, rng.uniform(-9, 9)))
            return
        left_id, right_id = next(node_ids), next(node_ids)
        nodes.append(
            (
                tree_id,
                node_id,
                rng.randrange(32),
                rng.randrange(-8, 8) / 4,
                left_id,
                right_id,
                None,
            )
        )
        build_subtree(tree_id, left_id, depth - 1)
        build_subtree(tree_id, right_id, depth - 1)

    for tree_id, depth in ((0, 0), (3, 7), (4, 2), (11, 5)):
        build_subtree(tree_id, 0, depth)
    rng.shuffle(nodes)
    centers = [rng.randrange(98, 103) for _ in range(32)]
    scales = [rng.choice([1, 2, 4]) for _ in range(32)]
    return (model_id, minute(10, saved_at), centers, scales, 100.0, nodes)


def _generate_bars(rng: random.Random) -> list[tuple]:
    bars = {
        ("ONE", START): flat_bar("ONE", START, 5.0),
        ("ZERO", START): flat_bar("ZERO", START, 0.0),
    }
    for day in range(40):
        bars["RARE", minute(day * 1440)] = flat_bar(
            "RARE", minute(day * 1440), 4.1e-05 * (1 + day % 7)
        )
        bars["FLAT", minute(day, PERIOD_STARTS[2])] = flat_bar(
            "FLAT", minute(day, PERIOD_STARTS[2]), 0.1
        )
    for symbol in SYMBOLS:
        close = 100.0
        for start in PERIOD_STARTS:
            offset = rng.choice([0, 0, 17 / 60, 59 / 60]) if symbol == "HOT" else 0
            for step in range(rng.choice([2, 25, 45, 60])):
                open_price = close
                close = close + rng.randrange(-3, 4) / 4
                high = max(open_price, close) + rng.choice([0, 0.5, -1])
                low = min(open_price, close)
                reported_close = (
                    rng.choice([0.0, close * 3]) if rng.random() < 0.02 else close
                )
                if rng.random() < 0.93:
                    ts = minute(step + offset, start)
                    bars[symbol, ts] = (
                        symbol,
                        ts,
                        open_price,
                        high,
                        low,
                        reported_close,
                        rng.choice([0.0, -1.0, 2.5, 7.0, 9.25]),
                    )
    return sorted(bars.values(), key=lambda bar: (bar[1], bar[0]))


def _inject_faults(
    rng: random.Random, values: list, faults: list, fault_rate: float = 0.02
) -> list:
    return [
        rng.choice(faults) if rng.random() < fault_rate else value for value in values
    ]


def _generate_deliveries(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    rows = []
    for symbol, ts, *values in bars:
        midnight = datetime.combine(ts.date(), datetime.min.time())
        for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
            landed_at = midnight + timedelta(
                days=rng.choice([1, 1, 1, 2, 9, 70]), minutes=5
            )
            corrupted = _inject_faults(
                rng, values, [None, math.nan, math.inf, -math.inf, 1.5, 200.0]
            )
            rows.append(
                (symbol, None if rng.random() < 0.01 else ts, *corrupted, landed_at)
            )
    return rows + [rows[50]] * 300


def _generate_ticks(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    templates = ['{"timestamp": "%s", "close": %r}'] * 25 + [
        '{"timestamp":"%s","close":" %r "}',
        ' {"x": {"close": 1}, "timestamp": "%s",\n"close": %r, "y": NaN} ',
        '{"timestamp": "%s", "Close": %r}',
        '{"timestamp": "%s", "close": "%rd"}',
        '{"timestamp": "%sZ", "close": %r}',
        '{"timestamp": "%s", "close": [%r]}',
        '{"timestamp": "%s", "close": %r} x',
        '[{"timestamp": "%s", "close": %r}]',
        '{"timestamp": "%s", "close": %r',
        "{'timestamp': '%s', 'close': %r}",
    ]
    rows = []
    for symbol, sent_at, _, _, _, close, _ in bars:
        ts = minute(rng.choice([0] * 30 + [-1, -7, -14, -3000, 2]), sent_at)
        for _ in range(rng.choice([1] * 8 + [2, 3])):
            (payload,) = _inject_faults(
                rng,
                [rng.choice(templates) % (ts, close)],
                [None, "", " ", "null", "{ }", "7"],
            )
            delay = rng.choice([0, 0, 0.25, 1.5, 1.5, 1.5, -4, 300, 600, 900, -90_000])
            (key,) = _inject_faults(rng, [symbol], [None])
            rows.append(
                (
                    len(rows) ** 2 - 5000,
                    key,
                    payload,
                    sent_at + timedelta(seconds=delay),
                )
            )
    return rows + [(10**15 + i, *rows[0][1:]) for i in range(200)]


def _generate_envelopes(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    payloads = [
        ("HOT", text)
        for text in (
            None,
            "",
            "null",
            "[]",
            "{}",
            '{"timestamp": {}}',
            '{"timestamp": ["x"]}',
        )
    ]
    for symbol in sorted({bar[0] for bar in bars}):
        history = list(enumerate(bar for bar in bars if bar[0] == symbol))
        start = 0
        while chunk := history[start : start + rng.choice([1, 8, 30])]:
            start += len(chunk) + rng.choice([0, 0, 0, 3, -(len(chunk) // 2)])
            chunk = [entry for entry in chunk if rng.random() < 0.97]
            indices = [str(index) for index, _ in chunk]
            timestamps = _inject_faults(
                rng,
                [str(bar[1]) for _, bar in chunk],
                [None, 5, "2024-02-30 00:00:00", str(START)],
            )
            columns = {
                "timestamp": dict(zip(indices, timestamps))
                | rng.choice([{}, {"note": str(START), "1.5": None}])
            }
            for position, name in enumerate(OHLCV_COLUMNS, 2):
                faults = [None, math.nan, "1.5", True, 3, [1]]
                values = _inject_faults(
                    rng, [bar[position] for _, bar in chunk], faults, 0.01
                )
                entries = [
                    *zip(indices, values),
                    *rng.choice([[], [], [("999999", 1.0)]]),
                ]
                columns[name] = dict(
                    rng.sample(entries, len(entries))[1:]
                    if rng.random() < 0.1
                    else entries
                )
            columns["volume"] = rng.choice([columns["volume"]] * 12 + [None, 4])
            text = json.dumps(
                dict(rng.sample(list(columns.items()), rng.choice([6] * 12 + [5])))
            )
            copies = (
                [text] * rng.choice([1, 1, 2]) if rng.random() < 0.93 else [text[:-9]]
            )
            payloads += [
                (None if symbol == "UNKEYED" else symbol, copy) for copy in copies
            ]
    rng.shuffle(payloads)
    return [
        (3 * i, symbol, payload, minute(i))
        for i, (symbol, payload) in enumerate(payloads)
    ]


def _generate_lake_lines(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    default_header = ["timestamp", *OHLCV_COLUMNS]
    headers, files = [default_header] * 4 + [
        default_header[::-1],
        [*default_header, "trades"],
        default_header[:-1],
    ], {}
    for symbol, ts, *values in bars:
        day = minute(rng.choice([0, 0, 10]), ts)
        path = f"{symbol}/{day.year}/{day.month}/data_{day.day}.csv"
        lines = files.setdefault(path, [",".join(rng.choice(headers))])
        fields = dict(zip(default_header, map(str, [ts, *values])), trades="-3")
        faults = [
            "",
            "nan",
            "None",
            "1e999",
            " 2.5",
            "+.5",
            "0x1p3",
            "2024-02-30 00:00:00",
            "1,2",
        ]
        for _ in range(rng.choice([1] * 6 + [2])):
            line = ",".join(
                _inject_faults(
                    rng, [fields[name] for name in lines[0].split(",")], faults, 0.01
                )
            )
            lines += _inject_faults(rng, [line], ["", " ", lines[0], line[:25]])
    sample = max(files.values(), key=len)
    invalid_paths = [
        "A/2024/4/data_1.csv.tmp",
        "A/2024/04/data_2.csv",
        "A/2024/2/data_30.csv",
        "old/A/2024/4/data_3.csv",
    ]
    files |= {path: sample for path in invalid_paths} | {
        "hot/2024/10/data_1.csv": sample[:1]
    }
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_puts(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    rows = []
    for symbol, ts, _, _, _, close, _ in bars:
        for series in ("pred", "real"):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 4])):
                (price,) = _inject_faults(
                    rng,
                    [close + rng.choice([0, 0, 0.25, -0.5])],
                    [None, math.nan, math.inf, 0.0],
                )
                written_at = minute(rng.choice([-1, 0, 0, 0, 9, 10, 10.001, -500]), ts)
                rows.append(
                    (
                        2 * len(rows),
                        series,
                        symbol,
                        None if rng.random() < 0.01 else ts,
                        price,
                        written_at,
                    )
                )
    return rows


def _generate_cells(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    rows = []
    for symbol, ts, _, _, _, close, _ in bars:
        row_key = rng.choice([f"{symbol}|{ts}"] * 20 + [symbol, f"{symbol}|"])
        for series in ("pred", "real"):
            reported_ts = minute(rng.choice([0, 0, 0, 1]), ts)
            for qualifier, value in (
                ("price:close", close),
                ("time:timestamp", reported_ts),
                ("price:open", 1),
            ):
                for version in range(rng.choice([0] + [1] * 12 + [3])):
                    (cell,) = _inject_faults(
                        rng,
                        [str(value).encode()],
                        [b"", b"nan", b"\xff\xfe1", b"2024-01-05T00:00:00"],
                    )
                    rows += [
                        (
                            row_key,
                            series,
                            qualifier,
                            len(rows) - 9 * version * 10**6,
                            cell,
                        )
                    ] * rng.choice([1, 2])
    return rows
