"""Tests for batch job output after an initial run, a rerun and a partial failure."""

import csv
import json
import math
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.parsing import DECIMAL
from barflow.operators.lake import parse_lines
from barflow.operators.series import decode_cells, last_write_wins
from barflow.plans import backtest, lake, loading, publishing, warehouse
from barflow.plans.flows import run_daily_batch
from barflow.queries import features, messages, serving
from barflow.queries.plain_sql import sql_for
from barflow.sources.batch_log import BatchLog
from barflow.sources.csv_lake import CsvLake, LineArchive
from barflow.sources.day_table import DayTable
from barflow.sources.feeds import FileFeed
from barflow.sources.tables import load_table, table_path
from barflow.streaming.ingest import ingest_envelopes, land_as_sent, open_rejects
from tests.compare import assert_same_rows, data_file_mtimes, sql_to_pandas, run_sql
from tests.made_up import (
    START,
    append_feed_file,
    flat_bar,
    minute,
    make_arrow_table,
    write_table,
)

MINUTES_PER_DAY = 1440


def make_delivered_bars(
    symbol: str,
    day_offset: int,
    closes: list[float],
    landed_day: int | None = None,
    first_minute: int = 0,
) -> list:
    landed_at = minute(
        MINUTES_PER_DAY * (day_offset + 1 if landed_day is None else landed_day)
    )
    return [
        flat_bar(symbol, minute(MINUTES_PER_DAY * day_offset + n), close, landed_at)
        for n, close in enumerate(closes, first_minute)
    ]


def ingest(spark, feed_dir: Path, output_dir: Path) -> DayTable:
    return ingest_envelopes(
        spark,
        FileFeed(str(feed_dir)),
        f"{output_dir}/lake",
        f"{output_dir}/raw",
        f"{output_dir}/job",
    )


def collect_closes(table) -> list[tuple]:
    return sorted(
        (row.symbol, (row.day - START.date()).days, row.close)
        for row in table.read().collect()
    )


def test_build_features_overwrites_only_processed_symbol_days(spark, tmp_path):
    output_paths = str(tmp_path / "warehouse"), str(tmp_path / "keyed")
    initial_rows = [
        row
        for symbol in "AB"
        for day in (0, 1)
        for row in make_delivered_bars(symbol, day, [1.0, 2.0, 3.0])
    ]
    warehouse.build_features(
        spark, write_table(tmp_path / "1", "raw_bars", initial_rows), *output_paths
    )
    mtimes_before = data_file_mtimes(tmp_path / "warehouse/day=2024-01-05")
    updates_path = write_table(
        tmp_path / "2", "raw_bars", make_delivered_bars("A", 1, [5.0, 6.0, 7.0, 8.0])
    )
    for _ in range(2):
        table = warehouse.build_features(spark, updates_path, *output_paths)
        assert collect_closes(table) == [
            ("A", 0, 2),
            ("A", 1, 6),
            ("A", 1, 7),
            ("B", 0, 2),
            ("B", 1, 2),
        ]
        keyed_table = DayTable(spark, output_paths[1], schemas.FEATURE_ROW_SCHEMA)
        assert collect_closes(keyed_table) == [
            ("A", 0, 2),
            ("A", 1, 2),
            ("A", 1, 7),
            ("B", 0, 2),
            ("B", 1, 2),
        ]
    assert data_file_mtimes(tmp_path / "warehouse/day=2024-01-05") == mtimes_before


def test_build_features_clears_processed_day_with_no_features(spark, tmp_path):
    for closes in ([1.0, 2.0, 3.0], [1.0, math.nan, 3.0]):
        bars_path = write_table(
            tmp_path, "raw_bars", make_delivered_bars("A", 0, closes)
        )
        table = warehouse.build_features(spark, bars_path, str(tmp_path / "warehouse"))
    assert collect_closes(table) == []


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    on_time_rows = [
        row
        for symbol in "AB"
        for day in (0, 1)
        for row in make_delivered_bars(symbol, day, [1.0, 2.0, 3.0])
    ]
    bars_path = write_table(
        tmp_path,
        "raw_bars",
        on_time_rows + make_delivered_bars("A", 1, [4.0], landed_day=9, first_minute=3),
    )
    warehouse_path = str(tmp_path / "warehouse")
    cutoff = minute(9 * MINUTES_PER_DAY)
    table = warehouse.build_features(
        spark, bars_path, warehouse_path, landed_before=cutoff
    )
    mtimes_before = data_file_mtimes(tmp_path / "warehouse/day=2024-01-05")
    for _ in range(2):
        assert warehouse.refresh_features(
            spark, bars_path, warehouse_path, cutoff
        ).collect() == [("A", date(2024, 1, 6))]
        assert collect_closes(table) == [
            ("A", 0, 2),
            ("A", 1, 2),
            ("A", 1, 3),
            ("B", 0, 2),
            ("B", 1, 2),
        ]
    assert data_file_mtimes(tmp_path / "warehouse/day=2024-01-05") == mtimes_before


def test_backfill_handles_out_of_order_files_and_recovers_from_failure(
    spark, odd_tables, odd_lake, tmp_path, fail_once
):
    warehouse_path = str(tmp_path / "warehouse")
    keyed_path = str(tmp_path / "keyed")
    start_date, end_date = features.BACKFILL_DAYS
    warehouse.process_lake_day(
        spark, odd_lake, warehouse_path, keyed_path, day=end_date
    )
    with fail_once(DayTable, "append"):
        warehouse.backfill_features(
            spark, odd_lake, warehouse_path, start_date, date(2024, 1, 1), keyed_path
        )
    warehouse.backfill_features(
        spark, odd_lake, warehouse_path, start_date, end_date, keyed_path
    )
    expected = run_sql(sql_for(features.backfill_features), odd_tables)
    for path in (warehouse_path, keyed_path):
        assert_same_rows(warehouse.open_warehouse(spark, path).read(), expected)


def test_backfill_succeeds_for_date_range_without_files(spark, odd_lake, tmp_path):
    table = warehouse.backfill_features(
        spark, odd_lake, str(tmp_path), date(2020, 1, 30), date(2020, 2, 2)
    )
    assert collect_closes(table) == []


def test_nightly_run_processes_latest_file_per_symbol(
    spark, odd_tables, odd_lake, tmp_path
):
    table = warehouse.process_lake_day(spark, odd_lake, str(tmp_path))
    assert_same_rows(
        table.read(), run_sql(sql_for(features.newest_lake_day_features), odd_tables)
    )


def test_daily_batch_recovers_from_failure_between_stages(
    spark, odd_tables, tmp_path, fail_once
):
    feed = FileFeed(table_path(odd_tables, "bar_envelopes"))
    output_paths = [
        str(tmp_path / name) for name in ("lake", "raw", "warehouse", "keyed", "job")
    ]
    with fail_once(DayTable, "replace"):
        run_daily_batch(spark, feed, *output_paths)
    run_daily_batch(spark, feed, *output_paths)
    mtimes_before = [data_file_mtimes(Path(path)) for path in output_paths[:4]]
    run_daily_batch(spark, feed, *output_paths)
    assert [data_file_mtimes(Path(path)) for path in output_paths[:4]] == mtimes_before
    expected = run_sql(sql_for(features.daily_batch_run), odd_tables)
    for path in output_paths[2:4]:
        assert_same_rows(warehouse.open_warehouse(spark, path).read(), expected)


def test_ingest_writes_each_day_once_and_quarantines_invalid_records(spark, tmp_path):
    def make_envelope(seq: int, closes: dict[int, float | None]) -> tuple:
        columns = {"timestamp": {n + 9: str(minute(n)) for n in closes}}
        columns |= {
            name: {n + 9: close for n, close in closes.items()}
            for name in schemas.OHLCV_COLUMNS
        }
        return (seq, "A", json.dumps(columns), START)

    # The last payload is intentionally truncated.
    first_batch = [make_envelope(1, {-1: 1.0, 0: None}), make_envelope(2, {})]
    second_batch = [make_envelope(3, {-1: 7.0, 0: 2.0}), (4, "A", "{", START)]
    for batch in (first_batch, second_batch):
        append_feed_file(
            tmp_path / "feed", make_arrow_table(batch, schemas.MESSAGE_SCHEMA)
        )
        table = ingest(spark, tmp_path / "feed", tmp_path)
    assert collect_closes(table) == [("A", -1, 1), ("A", 0, 2)]
    assert list(data_file_mtimes(tmp_path / "lake")) == ["A/2024/1/data_5.csv"]
    assert (tmp_path / "lake/A/2024/1/data_5.csv").read_text().splitlines() == [
        "timestamp,open,high,low,close,volume",
        "2024-01-04 23:59:00,1.0,1.0,1.0,1.0,1.0",
        "2024-01-05 00:00:00,,,,,",
    ]
    rejects_df = (
        open_rejects(spark, str(tmp_path / "job"))
        .read()
        .select("seq", "reason", "row_idx", "payload")
    )
    assert sorted(rejects_df.collect()) == [
        (1, "incomplete", 9, None),
        (4, "unreadable", None, "{"),
    ]


def test_landed_days_are_immutable_but_partial_loads_are_completed(spark, tmp_path):
    initial_rows = make_delivered_bars("A", 0, [1.0, 2.0]) * 2
    late_rows = make_delivered_bars(
        "A", 0, [9.0], landed_day=5, first_minute=7
    ) + make_delivered_bars("B", 0, [3.0], landed_day=5)
    for rows in (initial_rows[:1], initial_rows, late_rows, initial_rows + late_rows):
        table = loading.land_deliveries(
            spark, write_table(tmp_path, "raw_bars", rows), str(tmp_path / "lake")
        )
    assert collect_closes(table) == [
        ("A", 0, 1),
        ("A", 0, 1),
        ("A", 0, 2),
        ("A", 0, 2),
        ("B", 0, 3),
    ]


def test_append_after_partial_load_adds_no_duplicate_keys(spark, tmp_path):
    rows = make_delivered_bars("A", 0, [1.0, 2.0, 3.0]) + make_delivered_bars(
        "A", 1, [4.0]
    )
    raw_path = str(tmp_path / "raw")
    batch_paths = (
        write_table(tmp_path, "raw_bars", batch) for batch in (rows[:2], rows, rows)
    )
    appended_dfs = [
        loading.append_bars(spark, batch_path, raw_path) for batch_path in batch_paths
    ]
    assert [df.count() for df in appended_dfs] == [2, 2, 0]
    assert collect_closes(DayTable(spark, raw_path, schemas.RAW_ROW_SCHEMA)) == [
        ("A", 0, 1),
        ("A", 0, 2),
        ("A", 0, 3),
        ("A", 1, 4),
    ]


def test_merge_recovers_from_failed_partition_swap_without_data_loss(
    spark, tmp_path, monkeypatch
):
    stored_rows = [
        row[:-1]
        for row in make_delivered_bars("A", 0, [1.0, 2.0])
        + make_delivered_bars("B", 0, [3.0])
        + make_delivered_bars("A", 1, [4.0])
    ]
    table = loading.import_bars(
        spark, write_table(tmp_path, "stored_bars", stored_rows), str(tmp_path / "raw")
    )
    corrections_path = write_table(
        tmp_path, "raw_bars", make_delivered_bars("A", 0, [9.0])
    )
    original_swap_in = DayTable._swap_in

    def fail_after_partial_swap(self, df):
        original_swap_in(self, df.limit(1))
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(DayTable, "_swap_in", fail_after_partial_swap)
        loading.merge_corrections(spark, corrections_path, table.path)
    for _ in range(2):
        assert loading.merge_corrections(spark, corrections_path, table.path).isEmpty()
        assert collect_closes(table) == [
            ("A", 0, 2),
            ("A", 0, 9),
            ("A", 1, 4),
            ("B", 0, 3),
        ]
    loading.append_bars(
        spark,
        write_table(tmp_path, "raw_bars", make_delivered_bars("C", 0, [5.0])),
        table.path,
    )
    table.recover()
    assert len(collect_closes(table)) == 5


def test_export_writes_special_character_symbols_once_under_lake_root(spark, tmp_path):
    symbols = [
        "BTC/USD",
        "..",
        ".",
        "_x",
        "",
        "a:b",
        "100%",
        "%41",
        "a+b c",
        "Ω",
        "k=v",
        "[a]*",
        "#?",
    ]
    rows = sorted(
        (symbol, minute(1 / 60), 0.1 + 0.2, 1e22, 5e-324, -2e-5, 123456789.125)
        for symbol in symbols
    )
    bars_path = write_table(tmp_path, "stored_bars", rows)
    lake_root = tmp_path / "my [lake]"
    for _ in range(2):
        csv_lake = lake.export_lake(spark, bars_path, str(lake_root))
    assert len(data_file_mtimes(lake_root)) == len(symbols)
    assert (
        sorted(
            parse_lines(csv_lake.lines())
            .select("symbol", "ts", *schemas.OHLCV_COLUMNS)
            .collect()
        )
        == rows
    )


@pytest.mark.parametrize("split_bytes", [1 << 27, 1500], ids=["whole", "in splits"])
def test_csv_lake_lines_match_archive(spark, odd_tables, odd_lake, split_bytes):
    expected = (
        LineArchive(spark, table_path(odd_tables, "lake_lines")).lines().collect()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        assert sorted(CsvLake(spark, odd_lake).lines().collect()) == sorted(expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reads_part_files_with_mixed_line_endings_as_one_file(spark, tmp_path):
    parts_dir = tmp_path / "A/2024/1/data_5.csv"
    parts_dir.mkdir(parents=True)
    for name, content in {
        "part-0.csv": b"a,b\r1\r\n2\n",
        "part-1.csv": b"a,b\n",
        "part-2.csv": b"b,a\n3",
    }.items():
        (parts_dir / name).write_bytes(content)
    lines_df = (
        CsvLake(spark, str(tmp_path))
        .lines([START.date()])
        .selectExpr("line_no", "line_text", "header[0]")
    )
    assert sorted(lines_df.collect()) == [
        (1, "a,b", "a"),
        (2, "1", "a"),
        (3, "2", "a"),
        (4, "3", "b"),
    ]


def test_raw_lake_keeps_first_envelope_per_day_verbatim(spark, tmp_path):
    # The column names and values are synthetic edge cases.
    payload = {
        "note, quoted": {"10": 'say "hi",\nbye', "9": "NaN", "77": "no such index"},
        "timestamp": {"10": str(START), "x": "no index", "9": None, "11": "soon"},
        "source": '{"9": "text, not a map"}',
        "close": {"9": math.nan, "10": 1e-300, "11": " 2.5 "},
        "empty": {},
    }
    later_payload = {"timestamp": {"0": str(START)}}
    for batch in ([(1, {}), (2, payload), (3, later_payload)], [(4, later_payload)]):
        rows = [(seq, None, json.dumps(body), START) for seq, body in batch]
        append_feed_file(
            tmp_path / "feed", make_arrow_table(rows, schemas.MESSAGE_SCHEMA)
        )
        fields_df = land_as_sent(
            spark,
            FileFeed(str(tmp_path / "feed")),
            f"{tmp_path}/lake",
            f"{tmp_path}/job",
        )
    (path,) = data_file_mtimes(tmp_path / "lake")
    with open(tmp_path / "lake" / path, newline="") as file:
        header, *lines = csv.reader(file)
    assert (path, header) == (
        "UNKEYED/2024/1/data_5.csv",
        ["note, quoted", "timestamp", "close", "empty"],
    )
    assert [line[:2] for line in lines] == [
        ["NaN", "None"],
        ['say "hi",\nbye', str(START)],
        ["", "soon"],
    ]
    rows = fields_df.orderBy("line_no", "column_no").collect()
    assert [(row.line_no, row.column_name) for row in rows] == [
        (n, name) for n in (2, 3, 4) for name in header
    ]
    assert {row.seq for row in rows} == {2}
    assert [row.text_value or row.number_value for row in rows] == [
        *("NaN", "None", "nan", None),
        *('say "hi",\nbye', str(START), 1e-300, None),
        *(None, "soon", 2.5, None),
    ]


def test_raw_lake_contains_all_values_from_landed_envelopes(spark, tables):
    manifest_sql = sql_for(messages.envelope_manifest)
    landed_sql = f"SELECT * FROM ({manifest_sql}) JOIN bar_envelopes USING (seq) WHERE status = 'landed'"
    expected = {}
    for envelope in (
        run_sql(landed_sql, tables).select(["lake_path", "seq", "payload"]).to_pylist()
    ):
        columns = {
            name: field
            for name, field in json.loads(envelope["payload"]).items()
            if isinstance(field, dict)
        }
        for line_no, index in enumerate(
            sorted(filter(str.isdigit, columns["timestamp"]), key=int), 2
        ):
            for column_no, (name, entries) in enumerate(columns.items(), 1):
                text = str(entries.get(index, ""))
                value = (
                    (float(text), None)
                    if re.fullmatch(f" *{DECIMAL} *", text)
                    else (None, text or None)
                )
                expected[envelope["lake_path"], line_no, column_no] = (
                    name,
                    envelope["seq"],
                    *value,
                )
    assert {
        row[:3]: row[3:]
        for row in messages.land_envelopes_as_sent(spark, tables).collect()
    } == expected


def test_scanning_twice_quarantines_each_malformed_line_once(spark, tmp_path):
    (tmp_path / "lake/A/2024/1").mkdir(parents=True)
    (tmp_path / "lake/A/2024/1/data_5.csv").write_bytes(
        b"close,timestamp\r\n1,2024-01-05 00:00:00\r\n\r\n1,2,3\r\n"
    )
    for _ in range(2):
        scanned_df = lake.scan_lake(
            spark, str(tmp_path / "lake"), str(tmp_path / "bad")
        )
    assert sorted(scanned_df.select("line_no", "ts", "close", "status").collect()) == [
        (2, START, 1.0, "incomplete"),
        (4, None, None, "malformed"),
    ]
    assert lake.open_quarantine(spark, str(tmp_path / "bad")).read().collect() == [
        ("A/2024/1/data_5.csv", 4, "1,2,3")
    ]


def test_lake_compaction_is_idempotent(spark, odd_lake, tmp_path):
    first_result = lake.compact_lake(spark, odd_lake, str(tmp_path)).read().toArrow()
    assert_same_rows(
        lake.compact_lake(spark, odd_lake, str(tmp_path)).read(),
        first_result,
        exact=True,
    )


def test_published_envelopes_contain_all_bars_in_order(spark, any_tables):
    bars_by_symbol = sql_to_pandas(
        "SELECT * FROM stored_bars ORDER BY ts", any_tables
    ).groupby("symbol")
    envelopes = messages.publish_bar_envelopes(spark, any_tables).collect()
    expected_batches = [
        (symbol, batch_no)
        for symbol, bars in bars_by_symbol
        for batch_no in range(math.ceil(len(bars) / 1440))
    ]
    assert sorted(row[:2] for row in envelopes) == sorted(expected_batches)
    for row in envelopes:
        bars = bars_by_symbol.get_group(row.symbol).reset_index()[
            1440 * row.batch_no :
        ][:1440]
        assert row[2:6] == (
            bars.index[0],
            len(bars),
            bars["ts"].min(),
            bars["ts"].max(),
        )
        columns = bars.assign(timestamp=bars["ts"].map(str)).rename(index=str)
        expected = [
            (name, list(columns[name].items()))
            for name in ("timestamp", *schemas.OHLCV_COLUMNS)
        ]
        assert json.loads(row.payload, object_pairs_hook=list) == expected


def test_published_ticks_contain_all_closes_in_order(spark, any_tables):
    published_df = messages.publish_tick_messages(spark, any_tables)
    sql = """SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS message_no,
                    strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, close FROM stored_bars"""
    assert_same_rows(published_df.drop("payload"), run_sql(sql, any_tables), exact=True)
    assert all(
        json.loads(row.payload) == {"timestamp": row.ts_text, "close": row.close}
        for row in published_df.collect()
    )


def test_publishing_resumes_from_cursor_and_round_trips_through_ingest(
    spark, tmp_path, fail_once
):
    rows = [
        flat_bar(symbol, minute(n), 1.0 + n)
        for n in range(8)
        for symbol in ("AB" if n > 5 else "A")
    ]

    def publish(row_count: int) -> None:
        bars_path = write_table(tmp_path, "stored_bars", rows[:row_count])
        publishing.publish_envelopes(spark, bars_path, str(tmp_path), batch_rows=3)

    with fail_once(BatchLog, "write", after=1):
        publish(4)
    assert not Path(tmp_path, "cursors").exists()
    for _ in range(3):
        publish(len(rows))
    published_df = spark.read.parquet(str(tmp_path / "messages")).select(
        "symbol", "seq", "first_index", "row_count"
    )
    assert sorted(published_df.collect()) == [
        ("A", 0, 0, 3),
        ("A", 1, 3, 1),
        ("A", 2, 4, 3),
        ("A", 3, 7, 1),
        ("B", 0, 0, 2),
    ]
    table = ingest(spark, tmp_path / "messages", tmp_path)
    assert sorted(table.read().drop("day", "seq").collect()) == sorted(rows)


@pytest.mark.parametrize(
    "publish", [publishing.publish_envelopes, publishing.publish_ticks]
)
def test_late_arriving_bars_are_published_once_as_catch_up(
    spark, tmp_path, fail_once, publish
):
    def publish_bars(minutes):
        bars_path = write_table(
            tmp_path, "stored_bars", [flat_bar("A", minute(n), 1.0) for n in minutes]
        )
        return publish(spark, bars_path, str(tmp_path))

    def read_published_minutes(subdir: str) -> list[int]:
        payloads = [
            row.payload
            for row in spark.read.parquet(str(tmp_path / subdir))
            .orderBy("seq")
            .collect()
        ]
        return [
            int(match) for match in re.findall(r" 00:(\d\d):00", " ".join(payloads))
        ]

    publish_bars([0, 1, 5, 6, 7])
    with fail_once(BatchLog, "write", after=3):
        publish_bars(range(10))
    assert sorted(
        publish_bars(range(10)).groupBy("catch_up").sum("row_count").collect()
    ) == [(False, 2), (True, 3)]
    assert publish_bars(range(10)).isEmpty()
    assert (
        read_published_minutes("messages"),
        read_published_minutes("catch_up/messages"),
    ) == ([0, 1, 5, 6, 7, 8, 9], [2, 3, 4])


@pytest.mark.parametrize(
    "job, inputs",
    [
        (publishing.split_tick_messages, ["tick_messages"]),
        (publishing.export_cells, ["series_puts"]),
        (backtest.score_history, ["stored_bars", "forecast_models"]),
    ],
)
def test_rerun_leaves_output_table_unchanged(spark, odd_tables, tmp_path, job, inputs):
    job_args = [*(table_path(odd_tables, name) for name in inputs), str(tmp_path)]
    first_result = job(spark, *job_args).toArrow()
    mtimes_before = data_file_mtimes(tmp_path)
    assert_same_rows(job(spark, *job_args), first_result, exact=True)
    assert data_file_mtimes(tmp_path) == mtimes_before


def test_deliver_csv_skips_duplicate_file_and_loads_corrected_file(spark, tmp_path):
    counts = []
    for close in (1, 1, 2):
        (tmp_path / "bars.csv").write_text(
            f"timestamp,open,high,low,close,volume\n{START},1,1,1,{close},1\n"
        )
        counts.append(
            loading.deliver_csv(
                spark, str(tmp_path / "bars.csv"), str(tmp_path / "loads"), "A"
            ).count()
        )
    assert counts == [1, 1, 2]


def test_rejected_ticks_keep_their_payload(spark, tmp_path):
    # The second payload is intentionally malformed.
    rows = [
        (1, "A", json.dumps({"timestamp": str(START), "close": 1}), START),
        (2, None, "{bad", START),
    ]
    publishing.split_tick_messages(
        spark, write_table(tmp_path, "tick_messages", rows), str(tmp_path / "out")
    )
    output_df = spark.read.parquet(str(tmp_path / "out")).select(
        "outcome", "symbol", "close", "reject_reason", "payload"
    )
    assert sorted(output_df.collect()) == [
        ("accepted", "A", 1.0, None, None),
        ("rejected", "UNKEYED", None, "bad_json", "{bad"),
    ]


def test_exported_cells_decode_to_original_points(spark, any_tables, tmp_path):
    points_df = last_write_wins(load_table(spark, any_tables, "series_puts")).drop(
        "put_count"
    )
    cells_df = publishing.export_cells(
        spark, table_path(any_tables, "series_puts"), str(tmp_path)
    )
    assert {partition_dir.name for partition_dir in tmp_path.glob("*/series=*")} == {
        "series=real",
        "series=pred",
    }
    assert_same_rows(
        decode_cells(cells_df).drop("row_key", "status"),
        points_df.drop("seq"),
        exact=True,
    )
    encoded_df = serving.encode_series_cells(spark, any_tables)
    prices_df = (
        encoded_df.where(F.col("qualifier") == "price:close")
        .select("put_seq", "price")
        .toDF("seq", "close")
    )
    assert_same_rows(prices_df, points_df.select("seq", "close"), exact=True)
    timestamps_df = encoded_df.where(
        F.col("price").isNull() & F.col("row_key").endswith(F.col("cell_text"))
    )
    assert timestamps_df.count() == points_df.count()
