"""CSV lake maintenance: export, validation and compaction to Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.common.scratch import materialize
from barflow.operators.lake import (
    deduplicate_bars_across_files,
    bars_to_csv,
    parse_lines,
)
from barflow.operators.sequences import packed, with_day
from barflow.plans.warehouse import open_warehouse
from barflow.sources.batch_log import BatchLog
from barflow.sources.csv_lake import CsvLake, open_lake, write_day_files
from barflow.sources.day_table import DayTable, repartition_by_day
from barflow.sources.tables import read_parquet


def export_lake(spark: SparkSession, bars: str, lake: str) -> CsvLake:
    """Write bars as one CSV file per symbol and day, overwriting any existing file for that symbol and day."""
    return _export(
        with_day(read_parquet(spark, bars, schemas.BAR_SCHEMA)),
        schemas.OHLCV_COLUMNS,
        lake,
    )


def export_warehouse(spark: SparkSession, warehouse: str, output: str) -> CsvLake:
    """Export the warehouse's feature rows as CSV in the lake layout, for tools without Parquet support."""
    return export_features(open_warehouse(spark, warehouse).read(), output)


def export_features(features: DataFrame, output: str) -> CsvLake:
    return _export(features, schemas.FEATURE_VALUE_COLUMNS, output)


def open_quarantine(spark: SparkSession, quarantine: str) -> BatchLog:
    return BatchLog(spark, quarantine, schemas.LAKE_LINE_SCHEMA)


def scan_lake(spark: SparkSession, lake: str, quarantine: str) -> DataFrame:
    """Parse every lake line into a typed bar with a status, and quarantine malformed lines with their raw text."""
    is_malformed = F.col("status") == "malformed"
    lines = parse_lines(open_lake(spark, lake).lines())
    scanned = materialize(
        lines.withColumn("line_text", F.when(is_malformed, F.col("line_text")))
    )
    open_quarantine(spark, quarantine).add_changes(scanned.filter(is_malformed))
    return scanned.select(
        "file_path", "line_no", "symbol", "day", "ts", *schemas.OHLCV_COLUMNS, "status"
    )


def compact_lake(spark: SparkSession, lake: str, output: str) -> DayTable:
    """Compact the lake's small files into a deduplicated Parquet table partitioned by day."""
    table = DayTable(spark, output, schemas.COMPACTED_BAR_SCHEMA)
    table.overwrite_days(
        repartition_by_day(
            deduplicate_bars_across_files(open_lake(spark, lake).lines())
        )
    )
    return table


def _export(df: DataFrame, value_columns: tuple[str, ...], lake: str) -> CsvLake:
    write_day_files(
        packed(df, "ts").withColumn("text", bars_to_csv("rows", value_columns)),
        lake,
        replace=True,
    )
    return CsvLake(df.sparkSession, lake)
