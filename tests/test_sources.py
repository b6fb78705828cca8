"""Tests for tables, feeds and connectors. Kafka and the database are mocked; only the calls to them are checked."""

import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from barflow import schemas
from barflow.common.scratch import materialize, get_checkpoint_dir
from barflow.plans.definitions import BINARY_COLLATION, TABLE_SCHEMAS, define_tables
from barflow.plans.loading import append_bars, deliver_csv
from barflow.queries.loading import define_sql_tables
from barflow.sources import batch_log, feeds, paths
from barflow.sources.batch_log import BatchLog
from barflow.sources.csv_lake import CsvLake, write_day_files
from barflow.sources.day_table import DayTable
from barflow.sources.feeds import (
    FileFeed,
    KafkaTopic,
    from_kafka_records,
    parse_feed,
    to_kafka_records,
)
from barflow.sources.keyed import open_keyed_table
from tests.made_up import START, flat_bar, minute, write_rows, write_table

KEY_SCHEMA = "symbol string, day date, ts timestamp_ntz"


def make_keys_df(spark, *days: date):
    return spark.createDataFrame([("A", day, START) for day in days], KEY_SCHEMA)


def test_read_month_prunes_partitions_outside_the_month(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), KEY_SCHEMA)
    table.append(
        make_keys_df(
            spark,
            date(2024, 1, 31),
            date(2024, 2, 1),
            date(2024, 2, 29),
            date(2023, 2, 1),
        )
    )
    partitions = {
        path.split("/")[-2] for path in table.read_month(2024, 2).inputFiles()
    }
    assert partitions == {"day=2024-02-01", "day=2024-02-29"}
    assert table.read([date(2020, 1, 1)]).collect() == []


def test_append_ignores_uncommitted_files_from_failed_write(spark, tmp_path):
    uncommitted_file = (
        tmp_path
        / "_temporary/0/task_202401050000_0001_m_000000/day=2024-01-05/part-0.parquet"
    )
    write_rows(uncommitted_file, [("A", START)], "symbol string, ts timestamp_ntz")
    table = DayTable(spark, str(tmp_path), KEY_SCHEMA)
    table.append(make_keys_df(spark, START.date()))
    assert table.read().count() == 1


def test_batch_log_counts_each_committed_batch_once(spark, tmp_path, monkeypatch):
    def make_counts_df(count: int):
        return spark.createDataFrame([("A", count)], "symbol string, n bigint")

    def sum_by_symbol(df):
        return df.groupBy("symbol").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(batch_log, "COMPACT_EVERY", 2)
    log = BatchLog(spark, str(tmp_path), "symbol string, n bigint", sum_by_symbol)
    for batch_id, count in ((0, 1), (1, 10), (1, 10), (2, 100)):
        log.write(make_counts_df(count), batch_id)
    write_rows(tmp_path / "batch=3/half-written.parquet", [("A", 5)], log.schema)
    assert log.read().collect() == [("A", 111)]
    assert not any("batch=0" in path for path in log.read().inputFiles())
    assert log.superseded() == [f"{tmp_path}/batch=0", f"{tmp_path}/batch=1"]
    log.write(make_counts_df(1000), 3)
    assert log.read().collect() == [("A", 1111)]


def test_compaction_bounds_files_read_per_day_and_preserves_late_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "COMPACT_EVERY", 4)
    log = BatchLog(spark, str(tmp_path), "id bigint, day date", section="day")
    files_by_batch = {}
    for batch_id in range(34):
        day = date(2024, 1, 1 if batch_id % 3 == 0 else 1 + batch_id // 2)
        log.write(
            spark.range(batch_id, batch_id + 1, numPartitions=1).withColumn(
                "day", F.lit(day)
            ),
            batch_id,
        )
        if batch_id in (5, 33):
            with monkeypatch.context() as patch:
                patch.delattr(paths, "child_names")
                files_by_batch[batch_id] = [
                    log.read([date(2024, 1, day)]).inputFiles() for day in (1, 2)
                ]
    assert (
        [len(files) for files in files_by_batch[33]]
        == [len(files) for files in files_by_batch[5]]
        == [3, 3]
    )
    assert len(set(files_by_batch[33][1]) & set(files_by_batch[5][1])) == 1
    for superseded_dir in log.superseded():
        for path in Path(superseded_dir).rglob("*.parquet"):
            path.write_bytes(b"deliberately corrupted for the test")
    assert sorted(row.id for row in log.read().collect()) == list(range(34))
    assert sorted(row.id for row in log.read([date(2024, 1, 1)]).collect()) == sorted(
        [1, *range(0, 34, 3)]
    )


def test_large_batch_log_is_read_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    exists_calls = []
    original_exists = paths.exists
    for batch_id in range(10):
        log.write(spark.range(1, numPartitions=1), batch_id)
    initial_files = log.read().inputFiles()
    manifest = json.loads((tmp_path / "_contents/11").read_text())
    # Write synthetic manifests for the later batches, as if they were all empty and already compacted.
    for version in range(12, 3301):
        (tmp_path / f"_contents/{version}").write_text(
            json.dumps(manifest | {"number": version, "newest_batch": 2999})
        )
    monkeypatch.delattr(paths, "child_names")
    monkeypatch.setattr(
        paths,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert (
        log.read().inputFiles() == initial_files
        and len(initial_files) == 1
        and len(exists_calls) < 25
    )
    assert log.next_id() == 3000


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_parse_feed_supports_file_and_kafka_uris():
    assert parse_feed("s3a://bucket/ticks?batch_limit=5") == FileFeed(
        "s3a://bucket/ticks", batch_limit=5
    )
    assert parse_feed(
        "kafka://a:9092,b:9092/ticks?poll_every=1+second&starting_offsets=latest"
    ) == KafkaTopic(
        "a:9092,b:9092", "ticks", poll_every="1 second", starting_offsets="latest"
    )


def test_kafka_records_preserve_payloads_and_per_symbol_order(spark):
    payload = json.dumps({"series": "real", "ts": str(START), "close": 1.5})
    messages = spark.createDataFrame(
        [(2, "Ω", "second", START), (1, "Ω", payload, START)], schemas.MESSAGE_SCHEMA
    )
    serialized = to_kafka_records(messages).collect()
    assert serialized == [("Ω".encode(), payload.encode()), ("Ω".encode(), b"second")]
    records = spark.createDataFrame(
        [(*serialized[0], 7)], "key binary, value binary, offset bigint"
    )
    records = records.withColumn("timestamp", F.lit(f"{START}Z").cast("timestamp"))
    assert from_kafka_records(records).collect() == [(7, "Ω", payload, START)]
    assert from_kafka_records(records, schemas.PUT_SCHEMA).collect() == [
        (7, "real", "Ω", START, 1.5, START)
    ]


def test_kafka_topic_passes_options_and_sends_bounded_batches_in_order(
    spark, monkeypatch
):
    # The broker address is a placeholder.
    topic = KafkaTopic("broker:9092", "ticks", batch_limit=5)
    calls = []
    records = spark.createDataFrame(
        [], "key binary, value binary, offset bigint, timestamp timestamp"
    )
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _, **options: calls.append(options) or records
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((options, writer._df.collect())),
    )
    monkeypatch.setattr(feeds, "SEND_MESSAGES", 2)
    base_options = {"format": "kafka", "kafka.bootstrap.servers": "broker:9092"}
    assert topic.open(spark).columns == ["seq", "symbol", "payload", "arrived_at"]
    assert calls.pop() == base_options | {
        "subscribe": "ticks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 5,
    }
    topic.send(
        spark.createDataFrame(
            [(seq, "A", str(seq), START) for seq in (9, 7, 5, 8, 6)],
            schemas.MESSAGE_SCHEMA,
        )
    )
    assert [options for options, _ in calls] == [base_options | {"topic": "ticks"}] * 3
    assert [[int(record.value) for record in batch] for _, batch in calls] == [
        [5, 6],
        [7, 8],
        [9],
    ]


def test_jdbc_table_limits_concurrent_connections(spark, monkeypatch):
    calls = []
    for connector in (DataFrameReader, DataFrameWriter):
        monkeypatch.setattr(
            connector, "jdbc", lambda *_, **options: calls.append(options)
        )
    # The JDBC URL is a placeholder.
    table, days = open_keyed_table(
        spark, "jdbc:mysql://db.example/p#raw", KEY_SCHEMA
    ), [date(2024, 1, n) for n in range(1, 31)]
    table.read(days)
    table.append(make_keys_df(spark, *days))
    assert (
        len(calls[0]["predicates"]) == 8
        and " OR ".join(calls[0]["predicates"]).count("day = ") == 30
    )
    assert calls[1]["properties"]["numPartitions"] == "8"


def test_table_ddl_matches_load_schemas_and_is_idempotent(
    spark, empty_tables, tmp_path
):
    bars_path = write_table(
        tmp_path, "stored_bars", [flat_bar("😀" * 40 + " ", START, 1.0)]
    )
    rows = define_tables(spark, [bars_path], str(tmp_path / "tables.sql")).collect()
    assert [row[:7] for row in rows[:3]] == [
        ("raw", 1, "symbol", "VARCHAR", False, 1, 41),
        ("raw", 2, "ts", "DATETIME", False, 2, None),
        ("raw", 3, "open", "DOUBLE", False, None, None),
    ]
    assert [row[:3] for row in rows if row.nullable] == [("features", 10, "moving_avg")]
    ddl = (tmp_path / "tables.sql").read_text()
    assert ddl.count(f"VARCHAR(41) {BINARY_COLLATION} NOT NULL") == 2 and all(
        row.definition in ddl for row in rows
    )
    with duckdb.connect() as connection:
        connection.execute(
            2 * ddl.replace(BINARY_COLLATION, "").replace("INDEX (day)", "")
        )
        for name, schema in TABLE_SCHEMAS.items():
            assert set(connection.table(name).columns) == set(
                StructType.fromDDL(schema).names
            )
    widths = [row.min_width for row in define_sql_tables(spark, empty_tables).collect()]
    assert widths == [1, *[None] * 6, 1, *[None] * 11]


def test_jdbc_append_inserts_only_new_keys_and_reads_with_day_predicates(
    spark, tmp_path, monkeypatch
):
    stored_rows = [("A", START.date(), START, *[9.0] * 5, None)]
    calls = []

    def fake_jdbc_read(_, url, table, predicates, properties):
        calls.append((url, table, predicates, properties["user"]))
        return spark.createDataFrame(stored_rows, schemas.RAW_ROW_SCHEMA)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *_, **__: stored_rows.extend(writer._df.collect()),
    )
    # The JDBC URL and user are placeholders.
    spark.conf.set("spark.barflow.jdbc.user", "loader")
    bars_path = write_table(
        tmp_path, "raw_bars", [flat_bar("A", minute(n), 1.0, START) for n in (0, 1440)]
    )
    for _ in range(2):
        append_bars(spark, bars_path, "jdbc:mysql://db.example/prices#raw")
    assert [(row[2], row[6]) for row in stored_rows] == [
        (START, 9.0),
        (minute(1440), 1.0),
    ]
    day_predicates = ["day = {d '2024-01-05'}", "day = {d '2024-01-06'}"]
    assert calls[0] == (
        "jdbc:mysql://db.example/prices",
        "raw",
        day_predicates,
        "loader",
    )


@pytest.mark.parametrize(
    "infer, time", [(False, "2024-03-10 02:30:00"), (True, "2024-03-10T02:30:00")]
)
def test_deliver_csv_maps_columns_by_name(spark, tmp_path, infer, time):
    (tmp_path / "history.csv").write_text(
        f"close,timestamp,open,high,low,volume\n4,{time},1.5,2e-5,3,nan\n"
    )
    delivered = deliver_csv(
        spark, str(tmp_path / "history.csv"), str(tmp_path / "deliveries"), "BTC", infer
    )
    assert delivered.drop("landed_at").collect() == [
        ("BTC", datetime(2024, 3, 10, 2, 30), 1.5, 2e-5, 3, 4, None)
    ]


def test_csv_lake_supports_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./data", tmp_path.as_uri()
    )
    lake_uri = "viewfs://test/data/lake"
    for text, overwrite, expected in (
        ("h\n1", False, "1"),
        ("h\n2", False, "1"),
        ("h\n3", True, "3"),
    ):
        files = spark.createDataFrame(
            [("a/Ω", START.date(), text)], "symbol string, day date, text string"
        )
        write_day_files(files, lake_uri, overwrite)
        lines = (
            CsvLake(spark, lake_uri)
            .lines([START.date()])
            .orderBy("line_no")
            .select("symbol", "line_text")
        )
        assert lines.collect() == [("a/Ω", "h"), ("a/Ω", expected)]
    assert [path.name for path in (tmp_path / "lake").glob("*/*")] == ["symbol=a%2FΩ"]
