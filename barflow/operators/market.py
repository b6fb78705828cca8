"""Candles, returns and risk metrics computed from bars that are unique per symbol and timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.common.scratch import materialize
from barflow.common.skew import salted_join
from barflow.functions.times import (
    DAY,
    MINUTE,
    epoch_seconds,
    floor_timestamp,
    add_seconds,
    seconds_between,
)
from barflow.operators.sequences import (
    with_preceding_max,
    with_time_range_columns,
    top_per_group,
    value_at_offset,
    with_day,
)
from barflow.operators.sketches import quantile_aggregates


def log_return(close: Column, previous_close: Column) -> Column:
    """Compute the log return between two closes, or null unless both are positive."""
    return F.when(
        (close > 0) & (previous_close > 0), F.log(F.try_divide(close, previous_close))
    )


def minute_returns(bars: DataFrame) -> DataFrame:
    """Compute the log `return` of each bar whose symbol has a bar exactly one minute earlier."""
    prices = bars.select("symbol", "ts", "close").filter(F.col("close") > 0)
    lagged = with_time_range_columns(
        prices, {"earlier": value_at_offset("close", -MINUTE)}, before=MINUTE
    )
    minute_return = log_return(F.col("close"), F.col("earlier"))
    return lagged.filter(F.col("earlier").isNotNull()).select(
        "symbol", "day", "ts", minute_return.alias("return")
    )


def return_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate the tail quantiles and median of each symbol's one-minute returns."""
    quantiles = quantile_aggregates(
        F.col("return"), p01=0.01, p05=0.05, p50=0.5, p95=0.95, p99=0.99
    )
    return (
        minute_returns(bars)
        .groupBy("symbol")
        .agg(F.count("*").alias("return_count"), *quantiles)
    )


def forward_fill_minutes(bars: DataFrame) -> DataFrame:
    """Resample to one row per minute between each day's first and last bar, forward-filling the close."""
    minute_bars = (
        with_day(bars)
        .repartition("symbol", "day")
        .groupBy("symbol", "day", floor_timestamp("ts", MINUTE).alias("minute"))
        .agg(F.max_by("close", "ts").alias("close"), F.sum("volume").alias("volume"))
    )
    next_minute = F.lead("minute").over(
        Window.partitionBy("symbol", "day").orderBy("minute")
    )
    duration_minutes = F.coalesce(
        seconds_between("minute", next_minute) / MINUTE, F.lit(1)
    )
    with_duration = minute_bars.withColumn("lasts", duration_minutes.cast("int"))
    stale_minutes = F.col("stale_minutes")
    return with_duration.withColumn(
        "stale_minutes", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
    ).select(
        "symbol",
        add_seconds("minute", stale_minutes * MINUTE).alias("ts"),
        "close",
        F.when(stale_minutes == 0, F.col("volume")).otherwise(0.0).alias("volume"),
        stale_minutes,
    )


def candles(
    bars: DataFrame, widths_minutes: tuple[int, ...] = (5, 60, 1440)
) -> DataFrame:
    """Build midnight-aligned candles of several widths in one scan by rolling up the narrowest candles."""
    min_width = min(widths_minutes)
    if any(width % min_width or DAY % (width * MINUTE) for width in widths_minutes):
        raise ValueError(
            "Each width must be a multiple of the narrowest and divide a day."
        )

    def build_candle_aggs(time_col: str) -> list[Column]:
        return [
            F.min_by("open", time_col).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", time_col).alias("close"),
            *(
                F.sum(name).alias(name)
                for name in ("volume", "bars", "turnover", "traded")
            ),
        ]

    traded_volume = F.when(F.col("volume") > 0, F.col("volume"))
    turnover = traded_volume * ((F.col("high") + F.col("low")) / 2)
    weighted_bars = bars.withColumns(
        {"bars": F.lit(1), "traded": traded_volume, "turnover": turnover}
    )
    base_candles = weighted_bars.groupBy(
        "symbol", floor_timestamp("ts", min_width * MINUTE).alias("start")
    ).agg(*build_candle_aggs("ts"))
    return (
        base_candles.withColumn("width_minutes", F.explode(F.lit(list(widths_minutes))))
        .groupBy(
            "symbol",
            "width_minutes",
            floor_timestamp("start", F.col("width_minutes") * MINUTE).alias("start_ts"),
        )
        .agg(*build_candle_aggs("start"))
        .withColumn("vwap", F.try_divide("turnover", "traded"))
        .drop("turnover", "traded")
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's daily close, return since the previous trading day, and daily realized volatility."""
    previous_close = F.lag("close").over(
        Window.partitionBy("symbol", "day").orderBy("ts")
    )
    bar_returns = with_day(bars.filter(F.col("close") > 0)).withColumn(
        "step", F.log(F.col("close") / previous_close)
    )
    daily_stats = bar_returns.groupBy("symbol", "day").agg(
        F.count("*").alias("bars"),
        F.max_by("close", "ts").alias("close"),
        F.sqrt(F.sum(F.col("step") * F.col("step"))).alias("realized_volatility"),
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    return daily_stats.select(
        "symbol",
        "day",
        "bars",
        "close",
        F.lag("day").over(symbol_window).alias("previous_day"),
        (F.col("close") / F.lag("close").over(symbol_window) - 1).alias("day_return"),
        "realized_volatility",
    )


def top_movers(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's `count` symbols with the largest absolute return from first open to last close."""
    valid_bars = with_day(bars.filter((F.col("open") > 0) & (F.col("close") > 0)))
    daily_prices = valid_bars.groupBy("symbol", "day").agg(
        F.min_by("open", "ts").alias("open"), F.max_by("close", "ts").alias("close")
    )
    daily_moves = daily_prices.withColumn("move", F.col("close") / F.col("open") - 1)
    top_moves = top_per_group(
        daily_moves, ["day"], [F.abs("move").desc(), "symbol"], count, "place"
    )
    return top_moves.select("day", "place", "symbol", "open", "close", "move")


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and the first time the price recovered to the preceding peak."""
    prices = bars.select("symbol", "ts", "close").filter(F.col("close") > 0)
    # Negate the timestamp so that max picks the earliest row when closes or drawdowns tie.
    tiebreaker = -epoch_seconds("ts")
    peak_candidate = F.struct("close", tiebreaker.alias("earliness"), "ts")
    with_peak = with_preceding_max(
        with_day(prices), peak_candidate, ["ts"], "peak"
    ).withColumn("peak", F.greatest("peak", peak_candidate))
    drawdown = F.struct(
        (1 - F.col("close") / F.col("peak.close")).alias("drawdown"),
        tiebreaker.alias("earliness"),
        F.col("peak.ts").alias("peak_ts"),
        F.col("peak.close").alias("peak_close"),
        F.col("ts").alias("trough_ts"),
        F.col("close").alias("trough_close"),
    )
    max_drawdowns = with_peak.groupBy("symbol").agg(
        F.max(drawdown).alias("fall"), F.count("*").alias("count")
    )
    max_drawdowns = materialize(
        max_drawdowns.select("symbol", "fall.*", "count").drop("earliness")
    )
    recoveries = (
        salted_join(
            prices,
            max_drawdowns.filter(F.col("drawdown") > 0),
            ["symbol"],
            counts=max_drawdowns,
        )
        .filter(
            (F.col("ts") > F.col("trough_ts")) & (F.col("close") >= F.col("peak_close"))
        )
        .groupBy("symbol")
        .agg(F.min("ts").alias("recovered_ts"))
    )
    return max_drawdowns.drop("count").join(recoveries, "symbol", "left")


def leader_correlations(
    bars: DataFrame,
    num_leaders: int = 10,
    lags_minutes: tuple[int, ...] = (0, 1),
    min_pairs: int = 10,
) -> DataFrame:
    """Compute correlation and beta of each symbol's minute returns against the symbols with the most bars (leaders).

    Each return joins to at most one return per leader and lag, so the cost is linear in the number of bars.
    """
    top_symbols = (
        bars.groupBy("symbol")
        .count()
        .orderBy(F.desc("count"), "symbol")
        .limit(num_leaders)
    )
    leader_returns = minute_returns(
        bars.filter(F.col("symbol").isin([row.symbol for row in top_symbols.collect()]))
    )
    leader_returns = leader_returns.withColumn(
        "lag_minutes", F.explode(F.lit(list(lags_minutes)))
    ).select(
        F.col("symbol").alias("leader"),
        "lag_minutes",
        add_seconds("ts", F.col("lag_minutes") * MINUTE).alias("ts"),
        F.col("return").alias("lead"),
    )
    pairs = (
        minute_returns(bars)
        .join(leader_returns, "ts")
        .filter(F.col("symbol") != F.col("leader"))
    )
    both_have_variance = (F.min("return") < F.max("return")) & (
        F.min("lead") < F.max("lead")
    )
    covariance = F.when(both_have_variance, F.covar_pop("return", "lead"))
    pair_stats = pairs.groupBy("symbol", "leader", "lag_minutes").agg(
        F.count("*").alias("pairs"),
        F.try_divide(covariance, F.sqrt(F.var_pop("return") * F.var_pop("lead"))).alias(
            "correlation"
        ),
        F.try_divide(covariance, F.var_pop("lead")).alias("beta"),
    )
    return pair_stats.filter(F.col("pairs") >= min_pairs)
