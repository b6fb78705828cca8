"""Completeness checks, deduplication and constraint validation for keyed tables."""

from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.common.scratch import materialize
from barflow.common.skew import salted_join
from barflow.functions.parsing import is_finite
from barflow.functions.times import start_of_day
from barflow.schemas import OHLCV_COLUMNS


class ConstraintError(ValueError):
    """Raised when rows to be loaded violate a not-null or unique-key constraint."""


@cache
def is_complete() -> Column:
    """Check that a bar has a timestamp and that all five OHLCV values are finite."""
    return reduce(and_, map(is_finite, OHLCV_COLUMNS), F.col("ts").isNotNull())


def content_digest(*columns: str) -> Column:
    """Return an aggregate that combines the row count with a checksum of `columns`, independent of row order."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(20)"))
    )


def deduplicate_bars(
    bars: DataFrame,
    key: tuple[str, ...] = ("symbol", "ts"),
    prefer: tuple[str, ...] = (),
) -> DataFrame:
    """One complete bar per `key`: the least by the `prefer` columns, then by (open, high, low, close, volume).

    Unlike `dropDuplicates` this picks the same bar on every run, and any number of copies shrinks before the shuffle.
    """
    deduplicated = (
        bars.filter(is_complete())
        .groupBy(*key)
        .agg(F.min(F.struct(*prefer, *OHLCV_COLUMNS)).alias("kept"))
    )
    return deduplicated.select(*key, "kept.*")


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the complete bar with the latest `landed_at` for each symbol and timestamp."""
    with_age = bars.withColumn("age", start_of_day("ts") - F.col("landed_at"))
    return deduplicate_bars(with_age, prefer=("age",)).drop("age")


def get_changed_bars(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the `source` bars that an upsert into `target` would apply, with `outcome` 'inserted' or 'updated'."""
    existing = target.select("symbol", "ts", F.struct(*OHLCV_COLUMNS).alias("before"))
    outcome = F.when(F.col("before").isNull(), "inserted").when(
        F.col("before") != F.struct(*OHLCV_COLUMNS), "updated"
    )
    joined = source.join(existing, ["symbol", "ts"], "left").withColumn(
        "outcome", outcome
    )
    return joined.filter(F.col("outcome").isNotNull()).drop("before")


def validate_constraints(
    df: DataFrame, key: list[str], nullable: tuple[str, ...] = ()
) -> None:
    """Raise `ConstraintError` if `key` is not unique or a column not listed in `nullable` contains nulls."""
    has_null = reduce(
        or_, (F.col(name).isNull() for name in df.columns if name not in nullable)
    )
    key_stats = df.groupBy(*key).agg(
        F.count("*").alias("key_rows"), F.bool_or(has_null).alias("has_null")
    )
    violations = key_stats.filter((F.col("key_rows") > 1) | F.col("has_null"))
    key_count, example = violations.agg(F.count("*"), F.min(F.struct("*"))).first()
    if key_count:
        raise ConstraintError(
            f"{key_count} keys break a not-null or unique-key rule, such as {example.asDict()}"
        )


def find_constraint_violations(bars: DataFrame) -> DataFrame:
    """Return rows that violate the raw table's constraints, with `bad_columns` and their key's row count `key_rows`."""
    key = ["symbol", "ts"]
    valid_ts_bars = bars.filter(F.col("ts").isNotNull())
    null_ts_bars = bars.filter(F.col("ts").isNull())
    duplicate_keys = materialize(
        valid_ts_bars.groupBy(*key).count().filter(F.col("count") > 1)
    )
    with_counts = salted_join(
        valid_ts_bars, duplicate_keys, key, "left", counts=duplicate_keys
    )
    violations = with_counts.filter(F.col("count").isNotNull() | ~is_complete())
    bad_columns = [
        F.when(F.col("ts").isNull(), "ts"),
        *(F.when(~is_finite(name), name) for name in OHLCV_COLUMNS),
    ]
    return (
        violations.withColumn("key_rows", F.coalesce("count", F.lit(1)))
        .unionByName(null_ts_bars, allowMissingColumns=True)
        .select(
            *bars.columns,
            F.concat_ws(",", *bad_columns).alias("bad_columns"),
            "key_rows",
        )
    )
