"""Optimizer hints for cases where the planner cannot estimate the per-row cost."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

LISTING_TASKS_PER_CORE = 4


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections do not re-evaluate them.

    Catalyst inlines a projected expression into every predicate that it pushes down through the projection, which
    would parse a payload once per condition. A generator acts as an optimization barrier.
    """
    computed_df = df.select(
        "*", *(column.alias(f"_{name}") for name, column in columns.items())
    )
    fields = ", ".join(f"_{name} AS {name}" for name in columns)
    return computed_df.selectExpr("*", f"inline(array(struct({fields})))").drop(
        *(f"_{name}" for name in columns)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_across_cores(messages_df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle. Payloads compress well but parse slowly."""
    cores = messages_df.sparkSession.sparkContext.defaultParallelism
    return (
        messages_df.repartition(cores, "symbol", "seq")
        if 2 * messages_df.rdd.getNumPartitions() <= cores
        else messages_df
    )


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism.

    By default Spark launches one task per directory, which costs more than listing a small directory does.
    """
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(
        conf_key,
        min(
            int(original_value),
            LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        ),
    )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
