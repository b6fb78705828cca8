"""GARCH(1,1) with variance targeting, per symbol.

The variance h follows h' = (1 - alpha - beta) * base + alpha * r**2 + beta * h. Equivalently,
h = base + alpha / (1 - beta) * (m - base), where m is the exponential moving average of squared returns with decay
beta. `smoothing` can therefore provide each day's exact initial state, so days are scored independently against all
candidate parameters and their losses are summed.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.market import minute_returns
from barflow.operators.sequences import packed
from barflow.operators.smoothing import exponential_smooth, with_initial_levels

_CHUNK_RETURNS = 128


def fit_garch(
    bars: DataFrame, grid_steps: int = 20, min_returns: int = 30
) -> DataFrame:
    """Grid search alpha and beta (step 1 / `grid_steps`, alpha + beta < 1) to minimize the mean of ln(h) + r**2 / h."""
    grid = np.arange(grid_steps) / grid_steps
    alpha_idx, beta_idx = np.array(
        [(a, b) for a in range(grid_steps) for b in range(grid_steps - a)]
    ).T
    gains = grid[alpha_idx] / (1 - grid[beta_idx])

    def score_day(
        squared_returns: np.ndarray, initial_levels: np.ndarray, base: float
    ) -> tuple[np.ndarray, ...]:
        levels = (
            np.vstack(
                [
                    initial_levels,
                    exponential_smooth(squared_returns, grid, initial_levels),
                ]
            )
            - base
        )
        losses = np.zeros(len(gains))
        for offset in range(0, len(squared_returns), _CHUNK_RETURNS):
            chunk = squared_returns[offset : offset + _CHUNK_RETURNS, None]
            variances = base + gains * levels[offset : offset + len(chunk)].take(
                beta_idx, axis=1
            )
            losses += (np.log(variances) + chunk / variances).sum(axis=0)
        return (
            grid[alpha_idx],
            grid[beta_idx],
            losses,
            base + gains * levels[-1, beta_idx],
        )

    @F.pandas_udf(
        "alpha array<double>, beta array<double>, loss array<double>, variance array<double>"
    )
    def score_udf(
        squared_returns: pd.Series, initial_levels: pd.Series, base: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            list(map(score_day, squared_returns, initial_levels, base)),
            columns=["alpha", "beta", "loss", "variance"],
        )

    squared_returns = (
        minute_returns(bars)
        .withColumn("square", F.col("return") * F.col("return"))
        .drop("return")
    )
    daily_df = packed(squared_returns, "ts").select(
        "symbol", "day", F.col("rows.square").alias("values")
    )
    daily_df = with_initial_levels(daily_df, grid, "mean").withColumnsRenamed(
        {"value_count": "return_count", "seed": "base_variance"}
    )
    keys = ["symbol", "return_count", "base_variance"]
    candidates = (
        daily_df.where(
            (F.col("return_count") >= min_returns) & (F.col("base_variance") > 0)
        )
        .withColumn("scores", score_udf("values", "start", "base_variance"))
        .select(*keys, "day", "scores.*")
        .select(
            *keys, "day", F.inline(F.arrays_zip("alpha", "beta", "loss", "variance"))
        )
        .groupBy(*keys, "alpha", "beta")
        .agg(
            (F.sum("loss") / F.col("return_count")).alias("loss"),
            F.sqrt(F.max_by("variance", "day")).alias("next_volatility"),
        )
    )
    best = candidates.groupBy(*keys).agg(
        F.min(F.struct("loss", "alpha", "beta", "next_volatility")).alias("best")
    )
    return best.select(
        *keys, "best.alpha", "best.beta", "best.loss", "best.next_volatility"
    )
