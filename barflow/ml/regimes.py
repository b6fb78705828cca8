"""Market regime detection using k-means on each symbol's hourly spread and price move."""

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.common.scratch import materialize
from barflow.functions.times import HOUR, floor_timestamp

log = logging.getLogger(__name__)

Center = tuple[float, float]

CONVERGENCE_TOLERANCE = 0.002  # Converged once centers move less than this fraction of the data's standard deviation
MAX_INITIALIZATIONS = 10


def compute_hourly_features(bars: DataFrame, min_bars: int = 10) -> DataFrame:
    """Compute `spread` (log of max over min close) and `move` (first-to-last log return) per symbol and hour."""
    grouped = bars.filter(F.col("close") > 0).groupBy(
        "symbol", floor_timestamp("ts", HOUR).alias("hour_start")
    )
    hourly_df = grouped.agg(
        F.count("*").alias("bars"),
        F.log(F.max("close") / F.min("close")).alias("spread"),
        F.log(F.max_by("close", "ts") / F.min_by("close", "ts")).alias("move"),
    )
    return hourly_df.filter(F.col("bars") >= min_bars).drop("bars")


def with_regimes(
    hourly_df: DataFrame, num_regimes: int = 4, seed: int = 42
) -> DataFrame:
    """Add each hour's `regime`, numbered by ascending spread, and that regime's cluster center."""
    hourly_df = materialize(hourly_df)
    centers = sorted(
        _fit_centers(hourly_df.select("spread", "move"), num_regimes, seed)
    ) or [(0.0, 0.0)]

    def build_candidate(regime: int, center: Center) -> Column:
        distance = (F.col("spread") - center[0]) ** 2 + (F.col("move") - center[1]) ** 2
        fields = {
            "regime": regime,
            "center_spread": center[0],
            "center_move": center[1],
        }
        return F.struct(
            distance.alias("distance"),
            *(F.lit(value).alias(name) for name, value in fields.items())
        )

    nearest = F.array_min(
        F.array(
            *(build_candidate(*indexed_center) for indexed_center in enumerate(centers))
        )
    )
    return (
        hourly_df.withColumn("nearest", nearest)
        .select(*hourly_df.columns, "nearest.*")
        .drop("distance")
    )


def _fit_centers(points: DataFrame, k: int, seed: int) -> list[Center]:
    """Return centers from the first run with no empty cluster that explains half the variance, else the best run."""
    weighted = points.groupBy("spread", "move").count()
    sample = weighted.limit(k + 1).collect()
    if len(sample) <= k:
        return [(row.spread, row.move) for row in sample]
    num_rows, variance = points.agg(
        F.count("*"), F.var_pop("spread") + F.var_pop("move")
    ).first()
    vectors = weighted.select(
        array_to_vector(F.array("spread", "move")).alias("features"), "count"
    )
    estimator = KMeans(
        k=k,
        weightCol="count",
        initSteps=k,
        maxIter=200,
        tol=CONVERGENCE_TOLERANCE * math.sqrt(variance),
    )
    results = []
    for attempt in range(MAX_INITIALIZATIONS):
        model = estimator.setSeed(seed + attempt).fit(vectors)
        num_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        results.append(
            (
                num_empty,
                cost,
                [tuple(center.tolist()) for center in model.clusterCenters()],
            )
        )
        if not num_empty and cost <= num_rows * variance / 2:
            break
    else:
        log.warning(
            "None of %d starts filled every regime and explained half the variance; using the best",
            MAX_INITIALIZATIONS,
        )
    return min(results)[2]
