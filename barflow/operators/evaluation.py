"""Evaluation metrics for served forecasts. `aligned` is the output of `series.align_real_and_predicted`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.times import HOUR, floor_timestamp, month_of, report_periods
from barflow.operators.sequences import (
    with_time_range_columns,
    top_per_group,
    value_at_offset,
    with_day,
)
from barflow.operators.series import valid_puts
from barflow.operators.sketches import quantile_aggregates
from barflow.schemas import HORIZON_SECONDS, PRED, REAL


def root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def error_report(aligned: DataFrame) -> DataFrame:
    """Compute RMSE, MAE, bias and coverage per symbol by day, by month and overall, rolled up from daily sums."""
    error = F.col("error")
    daily_sums = (
        with_day(aligned.filter(F.col("real_close").isNotNull()))
        .groupBy("symbol", "day")
        .agg(
            F.count("*").alias("points"),
            F.count(error).alias("paired"),
            F.sum(error * error).alias("squared"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error).alias("signed"),
        )
    )

    def average_over_pairs(sum_col: str) -> Column:
        return F.try_divide(F.sum(sum_col), F.sum("paired"))

    return (
        daily_sums.withColumn("period", F.explode(report_periods("day")))
        .groupBy("symbol", "period")
        .agg(
            F.sum("points").alias("real_points"),
            F.sum("paired").alias("pairs"),
            F.sqrt(average_over_pairs("squared")).alias("rmse"),
            average_over_pairs("absolute").alias("mae"),
            average_over_pairs("signed").alias("bias"),
        )
    )


def forecast_skill(aligned: DataFrame) -> DataFrame:
    """Compute RMSE relative to a naive no-change baseline, and directional accuracy, per symbol and month."""
    forecast = F.col("pred_close")
    actual = F.col("real_close")
    base = F.col("base")
    with_baseline = with_time_range_columns(
        aligned,
        {"base": value_at_offset("real_close", -HORIZON_SECONDS)},
        before=HORIZON_SECONDS,
    )
    monthly_metrics = (
        with_baseline.filter(
            forecast.isNotNull() & actual.isNotNull() & base.isNotNull()
        )
        .groupBy("symbol", month_of("ts").alias("month"))
        .agg(
            F.count("*").alias("cases"),
            root_mean_square(forecast - actual).alias("model_rmse"),
            root_mean_square(base - actual).alias("naive_rmse"),
            F.count_if(actual != base).alias("moves"),
            F.count_if(F.signum(forecast - base) * F.signum(actual - base) > 0).alias(
                "hits"
            ),
        )
    )
    return monthly_metrics.select(
        "symbol",
        "month",
        "cases",
        "model_rmse",
        "naive_rmse",
        F.try_divide("model_rmse", "naive_rmse").alias("error_ratio"),
        "moves",
        "hits",
        F.try_divide("hits", "moves").alias("hit_rate"),
    )


def trading_backtest(puts: DataFrame) -> DataFrame:
    """Compare the log return of going long only when a rise is forecast with buy-and-hold, per symbol and day.

    Only the first put of each point is used, and a minute is traded only if its forecast and entry price were both
    served before its outcome. Each day is aggregated to its return, peak, trough and maximum intraday drawdown, which
    is enough to compute the cumulative return and drawdown over a symbol's full history.
    """
    put = F.struct("seq", "close")
    first_puts = (
        F.min(F.when(F.col("series") == series, put)).alias(series)
        for series in (REAL, PRED)
    )
    points = valid_puts(puts).groupBy("symbol", "ts").agg(*first_puts)
    actual = F.col(REAL)
    forecast = F.col(PRED)
    base = F.col("base")
    cases = with_time_range_columns(
        points,
        {"base": value_at_offset(REAL, -HORIZON_SECONDS)},
        before=HORIZON_SECONDS,
    ).filter(
        (actual["close"] > 0)
        & (base["close"] > 0)
        & (actual["seq"] > base["seq"])
        & (actual["seq"] > forecast["seq"])
    )
    log_return = F.log(actual["close"] / base["close"])
    is_long = forecast["close"] > base["close"]
    zero = F.lit(0.0)
    intraday_window = Window.partitionBy("symbol", "day").orderBy("ts")
    history_window = Window.partitionBy("symbol").orderBy("day")
    running_totals = cases.withColumn(
        "total",
        F.sum(F.when(is_long, log_return).otherwise(zero)).over(intraday_window),
    )
    daily_stats = (
        running_totals.withColumn(
            "peak", F.greatest(F.max("total").over(intraday_window), zero)
        )
        .groupBy("symbol", "day")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(is_long).alias("held"),
            F.max_by("total", "ts").alias("strategy_return"),
            F.sum(log_return).alias("benchmark_return"),
            F.max("peak").alias("peak"),
            F.min("total").alias("trough"),
            F.max(F.col("peak") - F.col("total")).alias("fall"),
        )
        .withColumn("total_return", F.sum("strategy_return").over(history_window))
    )
    opening_return = F.col("total_return") - F.col("strategy_return")
    previous_peak = F.max(opening_return + F.col("peak")).over(
        history_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    drawdowns = daily_stats.withColumn(
        "fall", F.greatest("fall", previous_peak - opening_return - F.col("trough"))
    )
    return drawdowns.withColumn(
        "max_drawdown", F.max("fall").over(history_window)
    ).drop("peak", "trough", "fall")


def worst_forecasts(aligned: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each symbol's `top_n` largest absolute forecast errors relative to the actual price."""
    pairs = aligned.filter((F.col("real_close") > 0) & F.col("pred_close").isNotNull())
    errors = pairs.withColumn(
        "relative_error", F.try_divide(F.abs("error"), "real_close")
    )
    top_errors = top_per_group(
        errors, ["symbol"], [F.desc("relative_error"), "ts"], top_n, "place"
    )
    return top_errors.select(
        "symbol", "place", "ts", "real_close", "pred_close", "relative_error"
    )


def error_bands(aligned: DataFrame) -> DataFrame:
    """Compute the median and central 90% interval of the actual-to-forecast price ratio, per symbol and month."""
    pairs = aligned.filter((F.col("real_close") > 0) & (F.col("pred_close") > 0))
    ratio = F.try_divide("real_close", "pred_close")
    return pairs.groupBy("symbol", month_of("ts").alias("month")).agg(
        F.count("*").alias("pairs"),
        *quantile_aggregates(
            ratio, lower_ratio=0.05, median_ratio=0.5, upper_ratio=0.95
        )
    )


def errors_by_regime(aligned: DataFrame, hourly_regimes: DataFrame) -> DataFrame:
    """Compute MAE and bias relative to the actual price, grouped by the `regime` of each forecast's trading hour."""
    relative_error = F.try_divide("error", "real_close")
    hour_key = ["symbol", "hour_start"]
    hourly_errors = (
        aligned.filter((F.col("real_close") > 0) & F.col("pred_close").isNotNull())
        .withColumn("hour_start", floor_timestamp("ts", HOUR))
        .groupBy(*hour_key)
        .agg(
            F.count("*").alias("paired"),
            F.sum(F.abs(relative_error)).alias("absolute"),
            F.sum(relative_error).alias("signed"),
        )
    )
    return (
        hourly_errors.join(hourly_regimes, hour_key)
        .groupBy("regime", "center_spread", "center_move")
        .agg(
            F.count("*").alias("hours"),
            F.sum("paired").alias("pairs"),
            (F.sum("absolute") / F.sum("paired")).alias("relative_mae"),
            (F.sum("signed") / F.sum("paired")).alias("relative_bias"),
        )
    )
