"""Tests for the query plan and partitioning properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from barflow.common.skew import SALT, salt_hot_keys
from barflow.operators import sequences
from barflow.operators.cleaning import deduplicate_bars
from barflow.operators.features import feature_rows
from barflow.operators.ticks import valid_ticks
from barflow.queries.catalog import all_queries
from barflow.sources.csv_lake import CsvLake, LineArchive
from barflow.sources.day_table import repartition_by_day
from barflow.sources.feeds import FileFeed
from barflow.sources.tables import load_table, table_path
from barflow.streaming.serving import upsert_series
from tests.made_up import START

QUERIES = all_queries()


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_salting_spreads_duplicate_hot_key_rows_across_partitions(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    skewed = spark.range(0, 1_200_000, numPartitions=64).select(key.alias("key"))
    salted, replicated = salt_hot_keys(skewed, skewed.distinct(), ["key"])
    partition_sizes = (
        salted.repartition(8, "key", SALT)
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert partition_sizes.max() < 1.6 * partition_sizes.mean()
    assert replicated.where(F.col("key") > 0).count() == 800_000


def test_arrival_blocks_are_bounded_and_ordered_despite_seq_gaps(spark):
    messages = spark.range(300_000).select(
        F.lit("HOT").alias("symbol"), (F.col("id") * F.col("id")).alias("seq")
    )
    blocks = sequences.with_arrival_block(messages.orderBy(F.xxhash64("seq"))).groupBy(
        "block"
    )
    block_stats = (
        blocks.agg(F.min("seq"), F.max("seq"), F.count("*")).orderBy("block").collect()
    )
    assert max(stats[3] for stats in block_stats) <= 2**sequences.ARRIVAL_BLOCK_BITS
    assert all(
        previous[2] < current[1]
        for previous, current in zip(block_stats, block_stats[1:])
    )


def test_features_shuffle_once_for_deduplication_and_once_for_window_and_write(
    spark, tables
):
    deduplicated = sequences.with_day(
        deduplicate_bars(load_table(spark, tables, "raw_bars"))
    )
    plan = final_plan(feature_rows(repartition_by_day(deduplicated)))
    assert (
        count_shuffles(plan),
        plan.count("- Window "),
        plan.count("partial_min"),
    ) == (2, 1, 1)


def test_filtering_ticks_does_not_repeat_json_parsing(spark, tables):
    ticks = valid_ticks(load_table(spark, tables, "tick_messages")).where(
        F.col("close") > 1
    )
    assert final_plan(ticks).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "lookback_vectors",
        "exponential_average",
        "compare_saved_models",
        "bar_gaps",
        "fit_volatility_model",
    ],
)
def test_cross_day_queries_use_single_scan_and_no_broadcast(spark, tables, name):
    plan = final_plan(QUERIES[name](spark, tables))
    assert (plan.count("FileScan"), plan.count("Broadcast")) == (1, 0)


@pytest.mark.parametrize(
    "name", ["serving_feed", "worst_forecasts", "top_daily_movers"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, tables, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan(QUERIES[name](spark, tables))
    )


@pytest.mark.parametrize(
    "name",
    ["align_real_pred", "latest_points", "merged_price_view", "fill_minute_grid"],
)
def test_query_uses_single_shuffle(spark, tables, name):
    assert count_shuffles(final_plan(QUERIES[name](spark, tables))) == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, tables):
    plan = final_plan(QUERIES["daily_returns"](spark, tables))
    assert "GreaterThan(close,0.0)" in plan
    assert "ReadSchema: struct<symbol:string,ts:timestamp_ntz,close:double>" in plan


def test_series_filter_prunes_partitions(spark, odd_tables, tmp_path):
    table = upsert_series(
        spark, FileFeed(table_path(odd_tables, "series_puts")), str(tmp_path)
    )
    for path in tmp_path.glob("series/*/series=pred/*.parquet"):
        path.write_bytes(b"deliberately corrupted for the test")
    assert table.read().where(F.col("series") == "real").collect()


def test_csv_lake_opens_only_files_for_requested_days(spark, tmp_path):
    (tmp_path / "A/2024/1").mkdir(parents=True)
    for day in (5, 6):
        (tmp_path / f"A/2024/1/data_{day}.csv").write_text("timestamp\n")
    lines = CsvLake(spark, str(tmp_path)).lines([START.date()])
    (tmp_path / "A/2024/1/data_6.csv").unlink()
    assert [row.file_path for row in lines.collect()] == ["A/2024/1/data_5.csv"]


def test_line_archive_pushes_day_filter_down_to_parquet(spark, odd_tables):
    plan = final_plan(
        LineArchive(spark, table_path(odd_tables, "lake_lines")).lines([START.date()])
    )
    assert "StringEndsWith(file_path,/2024/1/data_5.csv)" in plan
