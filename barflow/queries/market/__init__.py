"""Reports and statistical models on the stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barflow.ml import autoregression
from barflow.ml.garch import fit_garch
from barflow.ml.regimes import compute_hourly_features, with_regimes
from barflow.operators import market
from barflow.operators.smoothing import compute_emas
from barflow.sources.tables import load_table


def fill_minute_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each trading day to a regular minute series, forward-filling the close over gaps."""
    return market.forward_fill_minutes(_load_bars(spark, sf_dir))


def resample_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample bars to five-minute, hourly and daily candles."""
    return market.candles(_load_bars(spark, sf_dir))


def exponential_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of the close over each symbol's full history."""
    return compute_emas(_load_bars(spark, sf_dir))


def daily_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each symbol's daily close, return and realized volatility."""
    return market.daily_returns(_load_bars(spark, sf_dir))


def top_daily_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten symbols with the largest price moves on each day."""
    return market.top_movers(_load_bars(spark, sf_dir))


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and when the price recovered."""
    return market.max_drawdown(_load_bars(spark, sf_dir))


def leader_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each symbol's minute returns with those of the ten most active symbols, at lags of 0 and 1 minute."""
    return market.leader_correlations(_load_bars(spark, sf_dir))


def approx_return_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate tail quantiles and median of each symbol's one-minute returns."""
    return market.return_quantiles(_load_bars(spark, sf_dir))


def fit_autoregression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an AR(3) baseline per symbol that predicts the next minute's return."""
    return autoregression.fit_autoregression(_load_bars(spark, sf_dir))


def fit_volatility_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast the next minute's volatility."""
    return fit_garch(_load_bars(spark, sf_dir))


def volatility_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the trading hours of all symbols into four regimes, ordered from low to high volatility."""
    return with_regimes(compute_hourly_features(_load_bars(spark, sf_dir)))


def _load_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "stored_bars")
