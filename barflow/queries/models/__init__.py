"""Queries that train boosted-tree models to predict the next close, and backtest saved models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barflow.common.scratch import new_scratch_path
from barflow.functions.times import month_of
from barflow.ml.registry import ModelRegistry
from barflow.ml.scoring import compare_models, forecast_ahead
from barflow.operators.features import feature_rows, forecast_cases
from barflow.plans import backtest, training
from barflow.plans.lake import export_features
from barflow.plans.warehouse import build_features
from barflow.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from barflow.sources.tables import load_table, table_path

HOLD_OUT_FROM = date(2024, 3, 1)
FORECAST_STEPS = 15


def monthly_retrain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest month's examples, scored by the model refitted on 80% of them, with the held-out RMSE."""
    run_dir = new_scratch_path(spark, "retrain")
    build_features(spark, table_path(sf_dir, "raw_bars"), f"{run_dir}/warehouse")
    scored = training.retrain_month(spark, f"{run_dir}/warehouse", f"{run_dir}/models")
    return scored.select("symbol", "ts", LABEL_COLUMN, "split", "prediction", "rmse")


def retrain_from_csv_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest month's examples back from daily CSV files, retrain on them and score them."""
    run_dir = new_scratch_path(spark, "csv-retrain")
    export_features(
        feature_rows(load_table(spark, sf_dir, "stored_bars")), f"{run_dir}/warehouse"
    )
    scored = training.retrain_from_csv(
        spark, f"{run_dir}/warehouse", f"{run_dir}/models"
    )
    features = (
        scored["x"][index].alias(name) for index, name in enumerate(FEATURE_COLUMNS)
    )
    return scored.select(
        "symbol", "ts", *features, LABEL_COLUMN, "split", "prediction", "rmse"
    )


def retrain_catchup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every example, scored by a model of its own month, with that month's held-out RMSE."""
    scored = training.retrain_missed_months(
        spark, _bars_path(sf_dir), new_scratch_path(spark, "models")
    )
    return scored.select(
        "symbol",
        "ts",
        month_of("ts").alias("month"),
        LABEL_COLUMN,
        "split",
        "prediction",
        "rmse",
    )


def per_symbol_retrain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every example, scored by a model of its own symbol, with that symbol's held-out RMSE."""
    scored = training.retrain_per_symbol(
        spark, _bars_path(sf_dir), new_scratch_path(spark, "models")
    )
    return scored.select("symbol", "ts", LABEL_COLUMN, "split", "prediction", "rmse")


def walk_forward_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each month's examples with the previous month's model."""
    run_dir = new_scratch_path(spark, "walk-forward")
    scored = training.walk_forward(
        spark, _bars_path(sf_dir), f"{run_dir}/models", f"{run_dir}/report"
    )
    return scored.select(
        "symbol", "ts", "train_month", "train_rows", "close", LABEL_COLUMN, "prediction"
    )


def tune_tree_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score examples from `HOLD_OUT_FROM` onwards with each candidate depth and tree count, flagging the `best`."""
    scored = training.tune_trees(
        spark, _bars_path(sf_dir), new_scratch_path(spark, "models"), HOLD_OUT_FROM
    )
    return scored.select(
        "max_depth", "trees", "symbol", "ts", LABEL_COLUMN, "prediction", "rmse", "best"
    )


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the importance of each of the four features in the boosted model."""
    return training.feature_importance(
        feature_rows(load_table(spark, sf_dir, "stored_bars"))
    )


def train_lookback_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a scaler and trees on windows with labels before `HOLD_OUT_FROM`, then score every 32-close window."""
    scored = training.train_lookback_model(
        spark, _bars_path(sf_dir), new_scratch_path(spark, "models"), HOLD_OUT_FROM
    )
    return scored.select("symbol", "ts", LABEL_COLUMN, "split", "prediction")


def fit_lookback_scaler(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the center, scale and range of each of the 32 lookback positions."""
    return backtest.fit_lookback_scaler(
        spark, _bars_path(sf_dir), new_scratch_path(spark, "scaler")
    )


def score_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the live model on every stored bar, returning the forecast and the actual price."""
    return backtest.score_history(
        spark,
        _bars_path(sf_dir),
        _open_model_registry(spark, sf_dir).path,
        new_scratch_path(spark, "backtest"),
    )


def score_ticks_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each live tick with the previous month's four-feature model, avoiding look-ahead bias."""
    run_dir = new_scratch_path(spark, "tick-scores")
    messages_path = table_path(sf_dir, "tick_messages")
    training.fit_monthly_models(spark, _bars_path(sf_dir), f"{run_dir}/models")
    return backtest.score_ticks(
        spark,
        messages_path,
        _bars_path(sf_dir),
        f"{run_dir}/models",
        f"{run_dir}/scores",
    )


def compare_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the monthly errors of all saved live models with each other and with a naive no-change baseline."""
    return compare_models(
        forecast_cases(load_table(spark, sf_dir, "stored_bars")),
        _open_model_registry(spark, sf_dir).versions(),
    )


def multi_step_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the fifteen minutes after each day's last bar."""
    return forecast_ahead(
        load_table(spark, sf_dir, "stored_bars"),
        _open_model_registry(spark, sf_dir).load(),
        FORECAST_STEPS,
    )


def _bars_path(sf_dir: str) -> str:
    return table_path(sf_dir, "stored_bars")


def _open_model_registry(spark: SparkSession, sf_dir: str) -> ModelRegistry:
    return ModelRegistry(spark, table_path(sf_dir, "forecast_models"))
