"""Train/test split strategies."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.times import timestamp_ntz_literal
from barflow.operators.timeline import TimeRanks

TRAIN, TEST, PURGED = "train", "test", "purged"

_HASH_BUCKETS = 1_000_000


def random_split(
    examples: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a `split` by hashing seed, symbol and timestamp. Unlike `randomSplit`, it is independent of partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "symbol", "ts"), F.lit(_HASH_BUCKETS))
    return examples.withColumn(
        "split", F.when(bucket < test_fraction * _HASH_BUCKETS, TEST).otherwise(TRAIN)
    )


def assign_first_example_to_train(
    examples: DataFrame, earliest_examples: DataFrame
) -> DataFrame:
    """Assign the first example by timestamp and symbol to the training set, so that the set is never empty.

    `earliest_examples` must contain that example.
    """
    first_key = earliest_examples.agg(F.min(F.struct("ts", "symbol"))).first()[0]
    if first_key is None:
        return examples
    is_first = (F.col("ts") == timestamp_ntz_literal(first_key.ts)) & (
        F.col("symbol") == first_key.symbol
    )
    return examples.withColumn(
        "split", F.when(is_first, TRAIN).otherwise(F.col("split"))
    )


def time_split(
    examples: DataFrame, train_fraction: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Add a chronological `split` with the cutoff at the exact `train_fraction` quantile of the timestamps.

    Examples up to the cutoff whose label falls after it are purged, so that no test price leaks into training.
    """
    ranks = TimeRanks(examples)
    if not ranks.total:
        return examples.withColumn("split", F.lit(TRAIN))
    cutoff = timestamp_ntz_literal(
        ranks.locate(math.ceil(train_fraction * ranks.total) - 1).ts
    )
    split = (
        F.when(F.col("ts") > cutoff, TEST)
        .when(F.col("label_ts") <= cutoff, TRAIN)
        .otherwise(PURGED)
    )
    return examples.withColumn("split", split)
