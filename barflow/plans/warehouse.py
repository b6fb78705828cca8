"""Compute and store features, overwriting symbol-days in the warehouse and inserting new keys into the feature table."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.common.scratch import cached, materialize
from barflow.functions.times import timestamp_ntz_literal
from barflow.operators.cleaning import deduplicate_bars
from barflow.operators.features import feature_rows, file_feature_rows
from barflow.operators.lake import deduplicate_bars_per_file
from barflow.operators.sequences import with_day
from barflow.sources.batch_log import BatchLog
from barflow.sources.csv_lake import open_lake
from barflow.sources.day_table import (
    DayTable,
    repartition_by_day,
    collect_distinct_days,
)
from barflow.sources.keyed import load_new_rows, open_keyed_table
from barflow.sources.tables import read_parquet

SYMBOL_DAY = ["symbol", "day"]


def open_warehouse(spark: SparkSession, warehouse: str) -> DayTable:
    return DayTable(spark, warehouse, schemas.FEATURE_ROW_SCHEMA)


def build_features(
    spark: SparkSession,
    deliveries: str,
    warehouse: str,
    feature_table: str | None = None,
    landed_before: datetime | None = None,
) -> DayTable:
    """Clean delivered bars, then compute and store features for every symbol-day they cover."""
    bars = read_parquet(spark, deliveries, schemas.DELIVERED_BAR_SCHEMA)
    if landed_before:
        bars = bars.filter(F.col("landed_at") < timestamp_ntz_literal(landed_before))
    symbol_days = with_day(bars).select(SYMBOL_DAY).distinct()
    return _write_features(
        feature_rows(repartition_by_day(with_day(deduplicate_bars(bars)))),
        symbol_days,
        warehouse,
        feature_table,
    )


def days_landed_since(bars: DataFrame, since: datetime) -> DataFrame:
    """Return the symbol-days with any row, valid or not, that landed at or after `since`."""
    recent_bars = bars.filter(
        (F.col("landed_at") >= timestamp_ntz_literal(since)) & F.col("ts").isNotNull()
    )
    return with_day(recent_bars).select(SYMBOL_DAY).distinct()


def refresh_features(
    spark: SparkSession,
    deliveries: str,
    warehouse: str,
    since: datetime,
    feature_table: str | None = None,
) -> DataFrame:
    """Fully recompute the symbol-days with rows that landed at or after `since`, and return those symbol-days."""
    bars = read_parquet(spark, deliveries, schemas.DELIVERED_BAR_SCHEMA)
    affected_days = materialize(days_landed_since(bars, since))
    if days := collect_distinct_days(affected_days):
        candidate_bars = with_day(
            bars.filter(F.col("ts") >= timestamp_ntz_literal(days[0]))
        ).filter(F.col("day").isin(days))
        # Deduplicate before the join to bound the number of rows per symbol-day.
        affected_bars = with_day(deduplicate_bars(candidate_bars)).join(
            affected_days, SYMBOL_DAY, "left_semi"
        )
        _write_features(
            feature_rows(repartition_by_day(affected_bars)),
            affected_days,
            warehouse,
            feature_table,
        )
    return affected_days


def process_lake_day(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    feature_table: str | None = None,
    day: date | None = None,
) -> DayTable:
    """Compute and store features for one day of the lake, defaulting to each symbol's latest day."""
    if day:
        return backfill_features(spark, lake, warehouse, day, day, feature_table)
    source = open_lake(spark, lake)
    latest_days = materialize(
        source.files().groupBy("symbol").agg(F.max("day").alias("day"))
    )
    return _process_files(
        source.lines(collect_distinct_days(latest_days), latest_days),
        latest_days,
        warehouse,
        feature_table,
    )


def backfill_features(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    first_day: date,
    last_day: date,
    feature_table: str | None = None,
) -> DayTable:
    """Backfill features for all lake files from `first_day` to `last_day` inclusive, in a single pass."""
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    source = open_lake(spark, lake)
    return _process_files(
        source.lines(days), source.files(days), warehouse, feature_table
    )


def process_pending_days(
    landed_days: DataFrame, lake: str, warehouse: str, feature_table: str | None = None
) -> DayTable:
    """Compute and store features for the symbol-days in `landed_days` that have not been fully processed yet.

    Each of their lake files holds a single ingested envelope, so its bars always fit in one task.
    """
    spark = landed_days.sparkSession
    processed_log = BatchLog(
        spark, f"{warehouse}/_processed", "symbol string, day date", section="day"
    )
    pending_days = materialize(
        landed_days.join(processed_log.read(), SYMBOL_DAY, "left_anti")
    )
    bars = deduplicate_bars_per_file(
        open_lake(spark, lake).lines(collect_distinct_days(pending_days), pending_days)
    )
    table = _write_features(
        feature_rows(repartition_by_day(bars)), pending_days, warehouse, feature_table
    )
    processed_log.add(pending_days)
    return table


def _process_files(
    lines: DataFrame, files: DataFrame, warehouse: str, feature_table: str | None
) -> DayTable:
    features = repartition_by_day(
        file_feature_rows(deduplicate_bars_per_file(lines)), "ts"
    )
    return _write_features(features, files.select(SYMBOL_DAY), warehouse, feature_table)


def _write_features(
    features: DataFrame,
    symbol_days: DataFrame,
    warehouse: str,
    feature_table: str | None,
) -> DayTable:
    spark = features.sparkSession
    table = open_warehouse(spark, warehouse)
    features = features.select(table.columns)
    if feature_table is None:
        table.replace(features, symbol_days)
        return table
    with cached(features):
        table.replace(features, symbol_days)
        load_new_rows(
            open_keyed_table(spark, feature_table, schemas.FEATURE_ROW_SCHEMA), features
        )
    return table
