"""Exponential smoothing over a symbol's full history, parallelized by day.

The recurrence level = decay * level + (1 - decay) * value is linear, so a day with n values ends at decay**n * start
plus its final level when initialized to zero. A prefix scan over these daily terms gives each day's exact initial level.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.common.hints import repartition_by_keys
from barflow.operators.sequences import join_summaries, packed, with_day


def exponential_smooth(
    values: np.ndarray, decays: np.ndarray, initial_level: np.ndarray | float
) -> np.ndarray:
    """Compute the level after each value (rows) for each decay (columns) in log2(len(values)) vectorized steps."""
    levels = np.outer(values, 1 - decays)
    levels[0] += decays * initial_level
    stride = 1
    while stride < len(levels):
        levels[stride:] += decays**stride * levels[:-stride]
        stride *= 2
    return levels


def with_initial_levels(
    daily_values: DataFrame, decays: np.ndarray, seed: Literal["first", "mean"]
) -> DataFrame:
    """Add `start`, the day's initial level for each decay, to rows of `symbol`, `day` and ordered `values`.

    Each symbol is seeded with its first or mean value. Also adds that value as `seed` and the symbol's `value_count`.
    """

    @F.pandas_udf("length bigint, first double, total double, reached array<double>")
    def summarize_days(values: pd.Series) -> pd.DataFrame:
        rows = [
            (len(day), day[0], day.sum(), exponential_smooth(day, decays, 0.0)[-1])
            for day in values
        ]
        return pd.DataFrame(rows, columns=["length", "first", "total", "reached"])

    def compute_initial_levels(history: pa.Table) -> pa.Table:
        history = history.sort_by("day").combine_chunks()
        lengths = history["length"].to_numpy()
        seed_value = (
            history["first"][0].as_py()
            if seed == "first"
            else history["total"].to_numpy().sum() / lengths.sum()
        )
        initial_levels = [np.full(len(decays), seed_value)]
        for length, day_contribution in zip(
            lengths[:-1], history["reached"].to_numpy()
        ):
            initial_levels.append(
                decays**length * initial_levels[-1] + day_contribution
            )
        symbol_stats = {
            "seed": np.full(len(initial_levels), seed_value),
            "value_count": np.full(len(initial_levels), lengths.sum()),
        }
        return pa.table(
            {
                "symbol": history["symbol"],
                "day": history["day"],
                "start": initial_levels,
                **symbol_stats,
            }
        )

    summaries = daily_values.select(
        "symbol", "day", summarize_days("values").alias("summary")
    ).select("symbol", "day", "summary.*")
    schema = (
        "symbol string, day date, start array<double>, seed double, value_count bigint"
    )
    return join_summaries(
        daily_values,
        repartition_by_keys(summaries, "symbol")
        .groupBy("symbol")
        .applyInArrow(compute_initial_levels, schema),
    )


def compute_emas(bars: DataFrame, spans: Sequence[int] = (6, 32)) -> DataFrame:
    """Compute `ema_<span>`, the close's exponential moving average at each bar, with smoothing factor 2 / (span + 1)."""
    decays = 1 - 2 / (np.array(spans) + 1)
    ema_cols = [f"ema_{span}" for span in spans]

    @F.pandas_udf(", ".join(f"{name} array<double>" for name in ema_cols))
    def smooth_days(values: pd.Series, initial_levels: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                list(exponential_smooth(day, decays, level).T)
                for day, level in zip(values, initial_levels)
            ],
            columns=ema_cols,
        )

    daily_values = packed(with_day(bars.select("symbol", "ts", "close")), "ts")
    daily_values = daily_values.select(
        "symbol", "day", "rows.ts", F.col("rows.close").alias("values")
    )
    smoothed = with_initial_levels(daily_values, decays, "first").withColumn(
        "averages", smooth_days("values", "start")
    )
    ema_arrays = smoothed.select(
        "symbol", "ts", F.col("values").alias("close"), "averages.*"
    )
    return ema_arrays.select("symbol", F.inline(F.arrays_zip("ts", "close", *ema_cols)))
