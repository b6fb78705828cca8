"""Load delivered bars into the landing lake and the keyed raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.common.scratch import materialize
from barflow.common.skew import salted_join
from barflow.functions.times import utc_now
from barflow.operators.cleaning import (
    get_changed_bars,
    deduplicate_bars,
    content_digest,
    get_latest_bars,
    validate_constraints,
)
from barflow.operators.sequences import with_day
from barflow.sources import paths
from barflow.sources.day_table import BAR_KEY, DayTable, repartition_by_day
from barflow.sources.keyed import KeyedTable, filter_new_rows, open_keyed_table
from barflow.sources.tables import append_writer, read_bars_csv, read_parquet


def deliver_csv(
    spark: SparkSession,
    csv: str,
    deliveries: str,
    symbol: str | None = None,
    infer: bool = False,
) -> DataFrame:
    """Append a CSV export of bars to the deliveries table as a single load, and return the table.

    The append is skipped if a previous load contained exactly the same bars.
    """
    bars = read_bars_csv(spark, csv, symbol, infer)
    if not paths.exists(spark, deliveries) or not _is_already_loaded(bars, deliveries):
        append_writer(bars.withColumn("landed_at", utc_now())).parquet(deliveries)
    return read_parquet(spark, deliveries, schemas.DELIVERED_BAR_SCHEMA)


def import_bars(spark: SparkSession, bars: str, raw_table: str) -> KeyedTable:
    """Bootstrap a raw table from a Parquet export of bars that are already complete and deduplicated."""
    table = open_keyed_table(spark, raw_table, schemas.RAW_ROW_SCHEMA)
    table.append(
        filter_new_rows(
            table,
            repartition_by_day(
                _as_raw_rows(read_parquet(spark, bars, schemas.BAR_SCHEMA))
            ),
        )
    )
    return table


def append_bars(spark: SparkSession, deliveries: str, raw_table: str) -> DataFrame:
    """Append and return the valid delivered bars whose (symbol, ts) key is not yet in the raw table."""
    table = open_keyed_table(spark, raw_table, schemas.RAW_ROW_SCHEMA)
    delivered = read_parquet(spark, deliveries, schemas.BAR_SCHEMA)
    existing = table.read(table.days_touched_by(with_day(delivered)))
    new_rows = materialize(
        _as_raw_rows(
            deduplicate_bars(delivered).join(existing, ["symbol", "ts"], "left_anti")
        )
    )
    validate_constraints(new_rows, BAR_KEY, nullable=("seq",))
    table.append(repartition_by_day(new_rows))
    return new_rows


def merge_corrections(
    spark: SparkSession, deliveries: str, raw_table: str
) -> DataFrame:
    """Upsert the latest complete version of each bar into the raw table, and return the bars that changed.

    Only day partitions with changes are rewritten.
    """
    table = DayTable(spark, raw_table, schemas.RAW_ROW_SCHEMA)
    delivered = read_parquet(spark, deliveries, schemas.DELIVERED_BAR_SCHEMA)
    existing_days = table.days_touched_by(with_day(delivered))
    changes = materialize(
        _as_raw_rows(
            get_changed_bars(get_latest_bars(delivered), table.read(existing_days))
        )
    )
    table.replace(
        changes if existing_days else repartition_by_day(changes),
        scope=changes.select(BAR_KEY),
    )
    return changes


def land_deliveries(spark: SparkSession, deliveries: str, landing: str) -> DayTable:
    """Write the first delivery of each symbol-day to the landing table as is, ignoring later deliveries."""
    table = DayTable(spark, landing, schemas.LANDED_BAR_SCHEMA)
    day_key = ["symbol", "day"]
    delivered = with_day(
        read_parquet(spark, deliveries, schemas.DELIVERED_BAR_SCHEMA).filter(
            F.col("ts").isNotNull()
        )
    )
    existing_days = table.days_touched_by(delivered)
    existing = table.read(existing_days)
    source_stats = delivered.groupBy(*day_key).agg(
        F.min("landed_at").alias("first"), F.count("*").alias("count")
    )
    target_stats = existing.groupBy(*day_key).agg(F.min("landed_at").alias("owner"))
    day_stats = materialize(source_stats.join(target_stats, day_key, "left"))
    first_deliveries = salted_join(
        delivered, day_stats, day_key, counts=day_stats
    ).filter(F.col("landed_at") == F.coalesce("owner", "first"))
    # Subtract existing rows instead of skipping existing days, so that partially written days are completed.
    new_rows = (
        first_deliveries.select(table.columns).exceptAll(existing)
        if existing_days
        else first_deliveries
    )
    table.append(repartition_by_day(new_rows, F.spark_partition_id(), "ts", "close"))
    return table


def _as_raw_rows(bars: DataFrame) -> DataFrame:
    return with_day(bars).withColumn("seq", F.lit(None).cast("bigint"))


def _is_already_loaded(bars: DataFrame, deliveries: str) -> bool:
    digest = content_digest(*bars.columns).alias("digest")
    load_digests = (
        read_parquet(bars.sparkSession, deliveries, schemas.DELIVERED_BAR_SCHEMA)
        .groupBy("landed_at")
        .agg(digest)
    )
    return not load_digests.filter(
        F.col("digest") == bars.agg(digest).first().digest
    ).isEmpty()
