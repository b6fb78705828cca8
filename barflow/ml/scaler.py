"""Per-position feature scaling for lookback windows."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = "slot int, windows bigint, center double, scale double, min_close double, max_close double"


def center_and_scale(value: str) -> list[Column]:
    """Return aggregates for the mean and population standard deviation, using a scale of 1 for constant values."""
    has_variance = (F.min(value) < F.max(value)) & (F.stddev_pop(value) > 0)
    return [
        F.avg(value).alias("center"),
        F.when(has_variance, F.stddev_pop(value)).otherwise(1.0).alias("scale"),
    ]


def fit_scaler(windows: DataFrame) -> DataFrame:
    """Compute one row of scaling statistics per position in `closes`, where slot 0 is the oldest."""
    closes = windows.select(F.posexplode("closes").alias("slot", "close"))
    return closes.groupBy("slot").agg(
        F.count("*").alias("windows"),
        *center_and_scale("close"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )


@dataclass(frozen=True)
class Scaler:
    centers: np.ndarray
    scales: np.ndarray

    @classmethod
    def from_slots(cls, slot_stats: DataFrame, min_max: bool = False) -> "Scaler":
        """Build a standard scaler from `fit_scaler` output, or a min-max scaler to [0, 1] if `min_max` is set."""
        stats_pdf = slot_stats.toPandas().sort_values("slot")
        if not min_max:
            return cls(stats_pdf["center"].to_numpy(), stats_pdf["scale"].to_numpy())
        ranges = (stats_pdf["max_close"] - stats_pdf["min_close"]).to_numpy()
        return cls(stats_pdf["min_close"].to_numpy(), np.where(ranges > 0, ranges, 1.0))

    def transform(self, windows: np.ndarray) -> np.ndarray:
        return (windows - self.centers) / self.scales
