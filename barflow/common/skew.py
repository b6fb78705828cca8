"""Key salting for joins on skewed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.common.hints import get_shuffle_partitions

SALT = "_salt"
ROWS_PER_SLICE = 10_000  # minimum target size of a salt bucket
SALT_BUCKETS_PER_PARTITION = 16  # enough for hash partitioning to balance the load
MAX_HOT_KEYS = (
    10_000  # bounds the broadcast size; any other key holds under 0.01% of the rows
)


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split each hot key of `df` into salt buckets and replicate its `lookup_df` rows to every bucket.

    The `SALT` column holds the bucket number. Other keys get a single bucket and are not replicated. Pass precomputed
    `counts` (`join_keys` and a `count` column) to avoid an extra scan.
    """
    spark = df.sparkSession
    counts = (df.groupBy(*join_keys).count() if counts is None else counts).select(
        *join_keys, "count"
    )
    hot_key_counts = (
        counts.filter(F.col("count") > ROWS_PER_SLICE)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if not hot_key_counts.num_rows:
        return df.withColumn(SALT, F.lit(0)), lookup_df.withColumn(SALT, F.lit(0))
    # Scale the bucket size with the data, so the bucket count and lookup replication track the partition count.
    bucket_size = sum(hot_key_counts["count"].to_pylist()) / (
        SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    )
    num_buckets = F.ceil(F.col("count") / max(bucket_size, ROWS_PER_SLICE)).alias(
        "_slices"
    )
    hot_keys_df = F.broadcast(
        spark.createDataFrame(hot_key_counts, counts.schema).select(
            *join_keys, num_buckets
        )
    )
    # Unlike a random salt, a hash is deterministic across task retries. The partition id spreads out exact duplicates.
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    row_salt = F.when(F.col("_slices").isNull(), 0).otherwise(
        F.pmod(row_hash, "_slices")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
    return (
        df.join(hot_keys_df, join_keys, "left").select(
            *df.columns, row_salt.alias(SALT)
        ),
        lookup_df.join(hot_keys_df, join_keys, "left").select(
            *lookup_df.columns, all_salts.alias(SALT)
        ),
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of `df` to spread them across tasks."""
    df, lookup_df = salt_hot_keys(df, lookup_df, join_keys, counts)
    return df.join(lookup_df, [*join_keys, SALT], how).drop(SALT)
