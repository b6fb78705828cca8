"""Validate approximate results and statistical fits against brute-force computations."""

import itertools

import numpy as np
import pandas as pd
import pytest

from barflow import schemas
from barflow.ml.autoregression import fit_autoregression
from barflow.ml.regimes import with_regimes
from barflow.queries import features, live, market, quality, serving
from tests.compare import assert_quantile, sql_to_pandas
from tests.made_up import flat_bar, minute

RETURNS_SQL = "WITH {{returns}} SELECT * FROM returns ORDER BY ts"
TICKS_SQL = "WITH {{decoded_messages}}, {{ticks}} SELECT * FROM ticks"


def test_return_quantiles(spark, any_tables):
    returns = sql_to_pandas(RETURNS_SQL, any_tables).groupby("symbol")["r"]
    rows = market.approx_return_quantiles(spark, any_tables).collect()
    assert {row.symbol: row.return_count for row in rows} == returns.size().to_dict()
    for row, percentile in itertools.product(rows, (1, 5, 50, 95, 99)):
        assert_quantile(
            row[f"p{percentile:02}"], returns.get_group(row.symbol), percentile / 100
        )


def test_feature_bins(spark, any_tables):
    examples = sql_to_pandas(
        "WITH {{stored_days}}, {{examples}} SELECT * FROM examples", any_tables
    )
    rows = features.approx_feature_bins(spark, any_tables).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        itertools.product(schemas.FEATURE_COLUMNS, range(1, 32), [len(examples)])
    )
    for row in rows:
        assert_quantile(row.cut_value, examples[row.feature], row.cut_no / 32)


def test_error_bands(spark, any_tables):
    sql = """WITH {{points}}
        SELECT symbol, date_trunc('month', ts)::DATE AS month, real_close / pred_close AS ratio
        FROM real_points JOIN pred_points USING (symbol, ts) WHERE real_close > 0 AND pred_close > 0"""
    ratios = sql_to_pandas(sql, any_tables).groupby(["symbol", "month"])["ratio"]
    rows = serving.approx_error_bands(spark, any_tables).collect()
    assert {row[:2]: row.pairs for row in rows} == ratios.size().to_dict()
    for row in rows:
        for estimate, quantile in zip(row[3:], (0.05, 0.5, 0.95), strict=True):
            assert_quantile(estimate, ratios.get_group(row[:2]), quantile)


def test_distinct_points(spark, any_tables):
    ticks = sql_to_pandas(TICKS_SQL, any_tables)
    periods = pd.concat(
        ticks.assign(period=ticks["ts"].dt.strftime(fmt))
        for fmt in ("%Y-%m-%d", "%Y-%m", "all")
    )
    groups = periods.groupby("period")
    rows = quality.approx_distinct_points(spark, any_tables).collect()
    assert {row.period: row.ticks for row in rows} == groups.size().to_dict()
    for row in rows:
        group = groups.get_group(row.period)
        assert row.symbols == pytest.approx(group["symbol"].nunique(), rel=0.05, abs=2)
        assert row.points == pytest.approx(
            len(group.drop_duplicates(["symbol", "ts"])), rel=0.05, abs=2
        )


def test_lag_percentiles(spark, any_tables):
    ticks = sql_to_pandas(TICKS_SQL, any_tables)
    lags = (
        (ticks["arrived_at"] - ticks["ts"])
        .dt.total_seconds()
        .groupby(ticks["arrived_at"].dt.floor("h"))
    )
    rows = live.stream_lag_percentiles(spark, any_tables).collect()
    assert {row.hour_start: row.ticks for row in rows} == lags.size().to_dict()
    assert {row.hour_start: row.max_lag for row in rows} == lags.max().to_dict()
    for row, percentile in itertools.product(rows, (50, 95, 99)):
        assert_quantile(
            row[f"p{percentile}"], lags.get_group(row.hour_start), percentile / 100
        )


def test_autoregression_matches_least_squares(spark, any_tables):
    expected = {}
    for symbol, rows in sql_to_pandas(RETURNS_SQL, any_tables).groupby("symbol"):
        returns = rows.set_index("ts")["r"]
        samples = (
            pd.concat([returns.shift(lag, freq="min") for lag in range(4)], axis=1)
            .dropna()
            .to_numpy()
        )
        if len(samples) >= 20:
            design_matrix = np.column_stack([np.ones(len(samples)), samples[:, 1:]])
            coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, samples[:, 0])
            rmse = np.sqrt(np.mean((design_matrix @ coefficients - samples[:, 0]) ** 2))
            expected[symbol] = (
                len(samples),
                *([*coefficients, rmse] if rank == 4 else [None] * 5),
            )
    fitted = {
        row.symbol: row[1:]
        for row in market.fit_autoregression(spark, any_tables).collect()
    }
    assert fitted == {
        symbol: pytest.approx(fit, abs=1e-10) for symbol, fit in expected.items()
    }


@pytest.mark.parametrize(
    "close",
    [lambda n: 5.0, lambda n: 1.01**n, lambda n: 5.0 + n % 2],
    ids=["flat", "steady", "zigzag"],
)
def test_rank_deficient_autoregression_returns_nulls(spark, close):
    bars = spark.createDataFrame(
        [flat_bar("A", minute(n), close(n)) for n in range(40)], schemas.BAR_SCHEMA
    )
    assert tuple(fit_autoregression(bars).first()) == ("A", 36, *[None] * 5)


def test_garch_matches_exhaustive_grid_search(spark, any_tables):
    def evaluate_garch(
        squared_returns: np.ndarray, alpha: np.ndarray | float, beta: np.ndarray | float
    ) -> tuple:
        base_variance = squared_returns.mean()
        variance, loss = base_variance, 0.0
        for squared_return in squared_returns:
            loss = loss + np.log(variance) + squared_return / variance
            variance = (
                (1 - alpha - beta) * base_variance
                + alpha * squared_return
                + beta * variance
            )
        return loss / len(squared_returns), np.sqrt(variance)

    returns = sql_to_pandas(RETURNS_SQL, any_tables).groupby("symbol")["r"]
    squared_by_symbol = {
        symbol: r.to_numpy() ** 2 for symbol, r in returns if len(r) >= 30 and r.any()
    }
    grid = np.array([(a / 20, b / 20) for a in range(20) for b in range(20 - a)]).T
    rows = market.fit_volatility_model(spark, any_tables).collect()
    assert {row.symbol: row.return_count for row in rows} == {
        symbol: len(squared_returns)
        for symbol, squared_returns in squared_by_symbol.items()
    }
    for row in rows:
        squared_returns = squared_by_symbol[row.symbol]
        expected = (
            squared_returns.mean(),
            *evaluate_garch(squared_returns, row.alpha, row.beta),
        )
        assert (row.base_variance, row.loss, row.next_volatility) == pytest.approx(
            expected, rel=1e-9
        )
        assert row.loss == pytest.approx(
            evaluate_garch(squared_returns, *grid)[0].min(), rel=1e-9
        )


def test_regime_clustering_converges(spark, any_tables):
    sql = """SELECT symbol, date_trunc('hour', ts) AS hour_start, ln(max(close) / min(close)) AS spread,
                    ln(arg_max(close, ts) / arg_min(close, ts)) AS move
             FROM stored_bars WHERE close > 0 GROUP BY ALL HAVING count(*) >= 10 ORDER BY ALL"""
    expected = sql_to_pandas(sql, any_tables)
    hourly_regimes = (
        market.volatility_regimes(spark, any_tables)
        .orderBy("symbol", "hour_start")
        .toArrow()
        .to_pandas()
    )
    pd.testing.assert_frame_equal(
        hourly_regimes[expected.columns], expected, rtol=1e-12
    )
    points = hourly_regimes[["spread", "move"]].to_numpy()
    centers = (
        hourly_regimes.groupby("regime")[["center_spread", "center_move"]]
        .first()
        .to_numpy()
    )
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    variance = points.var(axis=0).sum()
    assert len(centers) == 4 and centers.tolist() == sorted(centers.tolist())
    assert (distances.argmin(axis=1) == hourly_regimes["regime"]).all()
    assert (
        (hourly_regimes.groupby("regime")[["spread", "move"]].mean() - centers) ** 2
    ).sum(axis=1).max() <= 0.02**2 * variance
    assert distances.min(axis=1).mean() <= variance / 2


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_no_empty_regimes_with_few_distinct_points(spark, distinct):
    points = [(0.0, 0.0)] * 500 + [(1000.0**n, 0.0) for n in range(distinct - 1)]
    regimes = (
        with_regimes(spark.createDataFrame(points, "spread double, move double"))
        .select("regime")
        .distinct()
    )
    assert sorted(row.regime for row in regimes.collect()) == list(
        range(min(distinct, 4))
    )


def test_errors_by_regime(spark, odd_tables):
    sql = """WITH {{points}}
        SELECT symbol, date_trunc('hour', ts) AS hour_start, pred_close / real_close - 1 AS miss
        FROM real_points JOIN pred_points USING (symbol, ts) WHERE real_close > 0"""
    hourly_regimes = market.volatility_regimes(spark, odd_tables)
    errors_by_regime = (
        sql_to_pandas(sql, odd_tables)
        .merge(hourly_regimes.toPandas())
        .groupby("regime")["miss"]
    )
    rows = serving.forecast_errors_by_regime(spark, odd_tables).collect()
    expected = {
        regime: pytest.approx((len(errors), errors.abs().mean(), errors.mean()))
        for regime, errors in errors_by_regime
    }
    assert {row.regime: row[-3:] for row in rows} == expected
