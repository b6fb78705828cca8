"""Plain Parquet and CSV tables, read with an explicit schema."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow import schemas
from barflow.common.hints import repartition_across_cores
from barflow.functions.parsing import parse_number, parse_time
from barflow.functions.times import to_utc_ntz

INPUT_SCHEMAS = {
    "tick_messages": schemas.MESSAGE_SCHEMA,
    "bar_envelopes": schemas.MESSAGE_SCHEMA,
    "lake_lines": schemas.LAKE_LINE_SCHEMA,
    "raw_bars": schemas.DELIVERED_BAR_SCHEMA,
    "stored_bars": schemas.BAR_SCHEMA,
    "series_puts": schemas.PUT_SCHEMA,
    "series_cells": schemas.CELL_SCHEMA,
    "forecast_models": schemas.SAVED_MODEL_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load one of the standard input tables from `data_dir`."""
    return read_parquet(
        spark, table_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read exactly the columns of `schema`, in schema order, regardless of how the table is partitioned."""
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read messages for expensive processing, repartitioning small tables to use all cores in the cluster."""
    return repartition_across_cores(read_parquet(spark, path, schemas.MESSAGE_SCHEMA))


def read_bars_csv(
    spark: SparkSession,
    path: str,
    symbol: str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Read bars from CSV files with identical headers. Pass `symbol` for files without a symbol column.

    Fields are parsed strictly, and invalid values become null. With `infer_schema`, Spark takes an extra pass to infer
    the column types, which also accepts other timestamp formats.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        inferSchema=infer_schema,
        nanValue="nan",
        timeZone="UTC",
    )
    df = reader.csv(path)
    dtypes = dict(df.dtypes)
    ts = (
        to_utc_ntz("timestamp")
        if dtypes["timestamp"] == "timestamp"
        else parse_time(F.col("timestamp").cast("string"))
    )
    ohlcv_cols = (
        parse_number(F.col(name).cast("string")).alias(name)
        for name in schemas.OHLCV_COLUMNS
    )
    symbol_col = F.coalesce("symbol", F.lit("")) if symbol is None else F.lit(symbol)
    return df.select(symbol_col.alias("symbol"), ts.alias("ts"), *ohlcv_cols)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from joins and unions."""
    return spark.read.schema(schema).parquet().limit(0)


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer. A random attempt ID stops it from committing files left by a killed writer."""
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
    )
