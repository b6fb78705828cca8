"""Approximate aggregates using small, mergeable sketches, which avoid shuffling all of a group's rows to one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.times import day_of, report_periods
from barflow.schemas import FEATURE_COLUMNS

QUANTILE_ACCURACY = 10_000  # relative rank error of about 1 / QUANTILE_ACCURACY
DISTINCT_SKETCH_BITS = 14  # standard error of 0.8%


def quantile_aggregates(value: Column, **probabilities: float) -> list[Column]:
    """Return one named approximate quantile aggregate per probability, all computed from the same sketch."""
    estimates = F.percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def bin_edges(
    value: Column | str, num_bins: int, accuracy: int = QUANTILE_ACCURACY
) -> Column:
    """Return an aggregate that estimates the `num_bins` - 1 cut points between equal-frequency bins."""
    return F.percentile_approx(
        value, [i / num_bins for i in range(1, num_bins)], accuracy
    )


def compute_feature_bins(examples: DataFrame, num_bins: int = 32) -> DataFrame:
    """Compute the quantile cut points of each feature across all symbols."""
    feature_values = examples.unpivot([], list(FEATURE_COLUMNS), "feature", "value")
    feature_stats = feature_values.groupBy("feature").agg(
        F.count("*").alias("examples"), bin_edges("value", num_bins).alias("cuts")
    )
    cut_points = feature_stats.select(
        "feature", "examples", F.posexplode("cuts").alias("position", "cut_value")
    )
    return cut_points.select(
        "feature", (F.col("position") + 1).alias("cut_no"), "examples", "cut_value"
    )


def count_distinct_points(ticks: DataFrame) -> DataFrame:
    """Count ticks and estimate distinct symbols and points by day, by month and overall, using daily HLL sketches."""
    key_hashes = {"symbols": F.xxhash64("symbol"), "points": F.xxhash64("symbol", "ts")}
    daily_sketches = ticks.groupBy(day_of("ts").alias("day")).agg(
        F.count("*").alias("ticks"),
        *(
            F.hll_sketch_agg(key_hash, DISTINCT_SKETCH_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in key_hashes
    )
    period_sketches = daily_sketches.withColumn(
        "period", F.explode(report_periods("day"))
    )
    return period_sketches.groupBy("period").agg(
        F.sum("ticks").alias("ticks"), *estimates
    )
