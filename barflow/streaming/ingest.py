"""Consume the batch feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.common.hints import repartition_across_cores
from barflow.common.scratch import cached
from barflow.operators.cleaning import deduplicate_bars, is_complete
from barflow.operators.envelopes import (
    explode_envelope_bars,
    raw_payload_rows,
    first_envelope_per_day,
    parse_envelopes,
    with_lake_day,
)
from barflow.operators.lake import bars_to_csv, rows_to_quoted_csv, parse_quoted_fields
from barflow.operators.sequences import with_day
from barflow.sources.batch_log import BatchLog
from barflow.sources.csv_lake import CsvLake, write_day_files
from barflow.sources.day_table import repartition_by_day
from barflow.sources.feeds import Feed
from barflow.sources.keyed import KeyedTable, load_new_rows, open_keyed_table
from barflow.streaming.runner import run_stream

REJECT_SCHEMA = (
    f"reason string, seq bigint, row_idx bigint, {schemas.BAR_SCHEMA}, payload string"
)


def open_rejects(spark: SparkSession, output: str) -> BatchLog:
    """Open the dead-letter table of unparseable envelopes, with their payloads, and bars invalid for the raw table."""
    return BatchLog(spark, f"{output}/rejects", REJECT_SCHEMA, section="date(ts)")


def open_landed_days(spark: SparkSession, output: str) -> BatchLog:
    """Open the manifest of landed symbols and days with their envelope `seq`, so later stages need not list the lake."""

    def deduplicate_days(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol", "day").agg(F.min("seq").alias("seq"))

    return BatchLog(
        spark,
        f"{output}/landed_days",
        "symbol string, day date, seq bigint",
        deduplicate_days,
        section="day",
    )


def ingest_envelopes(
    spark: SparkSession, feed: Feed, lake: str, raw_table: str, output: str
) -> KeyedTable:
    """Land unread envelopes in the CSV lake, skipping existing daily files, and append new bars to the raw table."""
    table = open_keyed_table(spark, raw_table, schemas.RAW_ROW_SCHEMA)
    landed_days = open_landed_days(spark, output)
    rejects = open_rejects(spark, output)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        parsed_df = with_lake_day(parse_envelopes(repartition_across_cores(messages)))
        with cached(
            parsed_df.withColumn(
                "payload", F.when(F.col("bars").isNull(), F.col("payload"))
            )
        ) as envelopes:
            first_envelopes = first_envelope_per_day(envelopes)
            write_day_files(
                first_envelopes.withColumn("text", bars_to_csv("bars")),
                lake,
                replace=False,
            )
            landed_days.write(first_envelopes, batch_id)
            rejects.write(_extract_rejects(envelopes), batch_id)
            with cached(
                repartition_by_day(
                    with_day(
                        deduplicate_bars(
                            explode_envelope_bars(envelopes), prefer=("seq",)
                        )
                    )
                )
            ) as bars:
                load_new_rows(table, bars)

    run_stream(feed.open(spark), feed, output, process_batch)
    return table


def land_as_sent(spark: SparkSession, feed: Feed, lake: str, output: str) -> DataFrame:
    """Land the first envelope per symbol and day as a raw record, keeping all columns and values, even invalid ones.

    Returns every field read back from the lake's files. Each file holds one message, which bounds its size.
    """
    landed_days = open_landed_days(spark, output)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        envelopes = with_lake_day(
            parse_envelopes(repartition_across_cores(messages), values=())
        )
        with cached(first_envelope_per_day(envelopes, "payload")) as first_envelopes:
            write_day_files(
                first_envelopes.withColumn(
                    "text", rows_to_quoted_csv(raw_payload_rows())
                ),
                lake,
                replace=False,
            )
            landed_days.write(first_envelopes, batch_id)

    run_stream(feed.open(spark), feed, output, process_batch)
    files = (
        CsvLake(spark, lake).texts().join(landed_days.read(), ["symbol", "day"], "left")
    )
    return parse_quoted_fields(files.select("file_path", "seq", "text"))


def _extract_rejects(envelopes: DataFrame) -> DataFrame:
    unparseable_df = envelopes.filter(F.col("bars").isNull()).withColumn(
        "reason", F.lit("unreadable")
    )
    incomplete_df = (
        explode_envelope_bars(envelopes)
        .filter(~is_complete())
        .withColumn("reason", F.lit("incomplete"))
    )
    return incomplete_df.unionByName(unparseable_df, allowMissingColumns=True)
