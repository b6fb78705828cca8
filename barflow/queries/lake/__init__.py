"""Schema inference, export and compaction queries for the CSV lake."""

from pyspark.sql import DataFrame, SparkSession

from barflow.common.scratch import new_scratch_path
from barflow.operators.lake import infer_schemas, parse_lines
from barflow.plans import lake
from barflow.plans.warehouse import build_features
from barflow.schemas import FEATURE_VALUE_COLUMNS, OHLCV_COLUMNS
from barflow.sources.csv_lake import open_lake
from barflow.sources.tables import table_path


def infer_lake_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of each lake file to detect schema drift."""
    return infer_schemas(open_lake(spark, table_path(sf_dir, "lake_lines")).lines())


def export_lake_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export stored bars to daily CSV files and read them back."""
    csv_lake = lake.export_lake(
        spark, table_path(sf_dir, "stored_bars"), new_scratch_path(spark, "lake")
    )
    return parse_lines(csv_lake.lines()).select(
        "file_path", "symbol", "ts", *OHLCV_COLUMNS
    )


def export_warehouse_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the warehouse's feature rows to daily CSV files and read them back."""
    run_dir = new_scratch_path(spark, "warehouse-csv")
    build_features(spark, table_path(sf_dir, "raw_bars"), f"{run_dir}/warehouse")
    csv_lake = lake.export_warehouse(spark, f"{run_dir}/warehouse", f"{run_dir}/csv")
    return parse_lines(csv_lake.lines(), FEATURE_VALUE_COLUMNS).select(
        "file_path", "symbol", "ts", *FEATURE_VALUE_COLUMNS
    )


def compact_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the lake into one deduplicated Parquet table, partitioned by bar date rather than file date."""
    return lake.compact_lake(
        spark, table_path(sf_dir, "lake_lines"), new_scratch_path(spark, "compacted")
    ).read()
