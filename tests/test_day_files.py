"""Tests for the per-file overhead of writing, listing and reading a data lake with many small files."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from barflow.sources import csv_lake
from tests.compare import data_file_mtimes
from tests.made_up import START

DAY = START.date()


def test_writes_to_mounted_storage_bypass_dataframe_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(DataFrameWriter, "text")
    for text, replace, expected in (
        ("h\n1", False, "h\n1\n"),
        ("h\n2", False, "h\n1\n"),
        ("h\nΩ", True, "h\nΩ\n"),
    ):
        files = spark.createDataFrame(
            [(symbol, DAY, text) for symbol in ("A", "../b", "")],
            ["symbol", "day", "text"],
        )
        csv_lake.write_day_files(files, str(tmp_path), replace)
        contents = {
            path: (tmp_path / path).read_bytes().decode()
            for path in data_file_mtimes(tmp_path)
        }
        assert contents == {
            f"{folder}/2024/1/data_5.csv": expected for folder in ("A", "%2E.%2Fb", "%")
        }
        assert len(list(tmp_path.iterdir())) == 3


def test_multipart_day_is_written_atomically_without_per_part_folders(spark, tmp_path):
    def write_parts(text):
        parts = spark.range(3, numPartitions=3).toDF("part")
        parts = parts.withColumns(
            {"symbol": F.lit("A"), "day": F.lit(DAY), "text": text}
        )
        csv_lake.write_day_files(parts, str(tmp_path), replace=False)

    with pytest.raises(Exception, match="made-up crash"):
        write_parts(
            F.when(F.col("part") < 2, "h\nlost").otherwise(
                F.raise_error("made-up crash")
            )
        )
    assert data_file_mtimes(tmp_path) == {}
    write_parts(F.format_string("h\n%d", "part"))
    write_parts(F.lit("h\nlater"))
    part_files = sorted(tmp_path.glob("A/2024/1/data_5.csv/*"))
    assert [path.read_text() for path in part_files] == ["h\n0\n", "h\n1\n", "h\n2\n"]


@pytest.fixture
def wide_lake(spark, tmp_path):
    for symbol in range(400):
        (tmp_path / f"{symbol}/2024/1").mkdir(parents=True)
        (tmp_path / f"{symbol}/2024/1/data_5.csv").write_text(f"close\n{symbol}\n")
    return csv_lake.CsvLake(spark, str(tmp_path))


def max_stage_tasks(spark, action) -> int:
    """Run `action` and return the highest task count among its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_file_listing_uses_few_tasks(spark, wide_lake):
    files = []
    assert (
        max_stage_tasks(spark, lambda: files.extend(wide_lake.files().collect())) <= 4
    )
    assert sorted(files) == sorted(
        (f"{symbol}/2024/1/data_5.csv", str(symbol), DAY) for symbol in range(400)
    )


@contextmanager
def setting(spark, name: str, value: int):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def test_partition_discovery_for_one_day_uses_few_tasks(spark, wide_lake):
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    with setting(spark, f"{conf_prefix}.threshold", 32):
        assert (
            max_stage_tasks(spark, lambda: wide_lake.lines([DAY]))
            <= 4 * spark.sparkContext.defaultParallelism
        )
    assert spark.conf.get(f"{conf_prefix}.parallelism") == "10000"


@pytest.mark.parametrize(
    "limit, join", [(400, "BroadcastHashJoin"), (399, "ShuffledHashJoin")]
)
def test_header_join_avoids_sort_merge_join(spark, wide_lake, monkeypatch, limit, join):
    monkeypatch.setattr(csv_lake, "MAX_BROADCAST_SPLITS", limit)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 100):
        lines = (
            wide_lake.lines()
            .select("symbol", "line_no", "line_text", "header")
            .filter("line_no > 1")
        )
        assert sorted(lines.collect()) == sorted(
            (str(symbol), 2, str(symbol), ["close"]) for symbol in range(400)
        )
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert join in plan and "SortMergeJoin" not in plan
