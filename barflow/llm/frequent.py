"""Approximate top-k selection from a table of counts, without a full sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRADES_PER_DOUBLING, LOTS = 16, 64


def most_frequent(
    counts: DataFrame, item_col: str, count_col: str, max_rows: int, group: Column
) -> DataFrame:
    """Return at most `max_rows` of the most frequent items in each `group`, a low-cardinality string column.

    Rows are bucketed by count on a log scale, in steps of 4%, and by item hash within each step. Only the bounded
    histogram of bucket sizes is used to find the lowest bucket that still fits. `counts` is read twice, so it should
    be materialized.
    """
    bucket = F.floor(GRADES_PER_DOUBLING * F.log2(count_col)) * LOTS + F.pmod(
        F.xxhash64(item_col), F.lit(LOTS)
    )
    histogram = counts.groupBy(group.alias("group"), bucket.alias("grade")).agg(
        F.count("*").alias("rows")
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("group").orderBy(F.desc("grade"))
    )
    top_buckets = histogram.withColumn("reached", cumulative_rows).filter(
        F.col("reached") <= max_rows
    )
    cutoffs = dict(top_buckets.groupBy("group").agg(F.min("grade")).collect())
    if not cutoffs:
        return counts.limit(0)
    return counts.filter(
        bucket
        >= F.map_from_arrays(F.lit(list(cutoffs)), F.lit(list(cutoffs.values())))[group]
    )
