"""Queries that load daily deliveries into the landing lake and the keyed raw table."""

from pyspark.sql import DataFrame, SparkSession

from barflow.common.scratch import new_scratch_path
from barflow.operators import cleaning
from barflow.plans import definitions, loading
from barflow.sources.tables import load_table, table_path


def land_days_first_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landing lake, keeping only the first delivery for each symbol and day, unmodified."""
    return loading.land_deliveries(
        spark, table_path(sf_dir, "raw_bars"), new_scratch_path(spark, "landing")
    ).read()


def append_new_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the valid, deduplicated bars that are not already stored, and return the inserted rows."""
    raw_table_path = new_scratch_path(spark, "raw")
    loading.import_bars(spark, table_path(sf_dir, "stored_bars"), raw_table_path)
    return loading.append_bars(
        spark, table_path(sf_dir, "raw_bars"), raw_table_path
    ).drop("day", "seq")


def merge_corrected_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each bar's latest delivery and return the raw table with rows marked 'inserted', 'updated' or 'kept'."""
    raw_table_path = new_scratch_path(spark, "raw")
    table = loading.import_bars(
        spark, table_path(sf_dir, "stored_bars"), raw_table_path
    )
    changes = loading.merge_corrections(
        spark, table_path(sf_dir, "raw_bars"), raw_table_path
    )
    merged_bars = (
        table.read()
        .drop("day", "seq")
        .join(changes.select("symbol", "ts", "outcome"), ["symbol", "ts"], "left")
    )
    return merged_bars.fillna({"outcome": "kept"})


def constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find delivered rows that would violate the raw table's not-null or unique-key constraint."""
    return cleaning.find_constraint_violations(load_table(spark, sf_dir, "raw_bars"))


def define_sql_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the columns, constraints, keys and DDL of the SQL raw and feature tables."""
    bars_paths = [table_path(sf_dir, name) for name in ("raw_bars", "stored_bars")]
    return definitions.define_tables(
        spark, bars_paths, f"{new_scratch_path(spark, 'definitions')}/tables.sql"
    )
