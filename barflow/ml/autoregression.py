"""Per-symbol autoregressive baseline that predicts the next minute's return from lagged returns."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.times import MINUTE
from barflow.operators.market import log_return
from barflow.operators.sequences import with_time_range_columns, value_at_offset

# Features are treated as collinear if a linear combination has variance below this fraction of their mean square.
DEPENDENCE_TOLERANCE = 1e-12


def fit_autoregression(
    bars: DataFrame, order: int = 3, min_samples: int = 20
) -> DataFrame:
    """Return each symbol's least-squares `intercept`, `weight_<k>` and `rmse`, all null if the fit is not unique.

    Spark aggregates each symbol's means and covariances; only that small matrix is solved in Python.
    """
    lags = range(order + 1)
    lag_columns = {
        f"close_{k}": value_at_offset("close", -k * MINUTE) for k in range(1, order + 2)
    }
    valid_bars = bars.select("symbol", "ts", "close").where(F.col("close") > 0)
    lagged = with_time_range_columns(
        valid_bars, lag_columns, before=(order + 1) * MINUTE
    ).dropna(subset=list(lag_columns))
    closes = [F.col(name) for name in ("close", *lag_columns)]
    samples = lagged.select(
        "symbol", *(log_return(closes[k], closes[k + 1]).alias(f"r{k}") for k in lags)
    )
    lag_pairs = list(combinations_with_replacement(lags, 2))
    moments = samples.groupBy("symbol").agg(
        F.count("*").alias("cases"),
        F.array(*(F.avg(f"r{k}") for k in lags)).alias("means"),
        F.array(*(F.covar_pop(f"r{i}", f"r{j}") for i, j in lag_pairs)).alias(
            "covariances"
        ),
    )
    output_columns = ["intercept", *(f"weight_{k}" for k in lags[1:]), "rmse"]

    @F.pandas_udf(", ".join(f"{name} double" for name in output_columns))
    def least_squares_udf(means: pd.Series, covariances: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            list(map(_least_squares, means, covariances)), columns=output_columns
        )

    fitted = moments.where(F.col("cases") >= min_samples).withColumn(
        "fit", least_squares_udf("means", "covariances")
    )
    return fitted.select("symbol", "cases", "fit.*")


def _least_squares(means: np.ndarray, upper_triangle: np.ndarray) -> list[float]:
    """Solve the normal equations from means and covariances. Index 0 is the target and the rest are features."""
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    cov_xx = covariance[1:, 1:]
    cov_xy = covariance[0, 1:]
    rms = np.sqrt(np.diag(cov_xx) + means[1:] ** 2)
    if (
        not rms.all()
        or np.linalg.eigvalsh(cov_xx / np.outer(rms, rms))[0] < DEPENDENCE_TOLERANCE
    ):
        return [np.nan] * (len(means) + 1)
    weights = np.linalg.solve(cov_xx, cov_xy)
    return [
        means[0] - weights @ means[1:],
        *weights,
        np.sqrt(max(covariance[0, 0] - weights @ cov_xy, 0.0)),
    ]
