"""Backtest saved models on historical data."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.ml import scaler
from barflow.ml.registry import ModelRegistry, month_scope
from barflow.ml.scoring import forecast, with_predictions
from barflow.operators.features import (
    join_features_as_of,
    forecast_cases,
    lookback_windows,
)
from barflow.operators.series import forecast_time
from barflow.operators.ticks import materialize_ticks
from barflow.sources import paths
from barflow.sources.batch_log import BatchLog, keep_latest_version
from barflow.sources.tables import read_messages, read_parquet

PREDICTION_SCHEMA = "symbol string, ts timestamp_ntz, forecast_ts timestamp_ntz, prediction double, actual double"
TICK_PREDICTION_SCHEMA = "seq bigint, symbol string, ts timestamp_ntz, close double, bar_ts timestamp_ntz, prediction double"


def score_history(
    spark: SparkSession, bars: str, models: str, output: str
) -> DataFrame:
    """Forecast one minute ahead from every historical lookback window using the active model."""
    model = ModelRegistry(spark, models).load()
    model_inputs = forecast_cases(read_parquet(spark, bars, schemas.BAR_SCHEMA))
    predictions = model_inputs.withColumns(
        {"forecast_ts": forecast_time(), "prediction": forecast(model, "closes")}
    )
    return _upsert_changed_rows(predictions, output, PREDICTION_SCHEMA, "symbol", "ts")


def score_ticks(
    spark: SparkSession, messages: str, bars: str, models: str, output: str
) -> DataFrame:
    """Score each stored tick with a point-in-time four-feature forecast.

    Applies the previous month's model to the last completed bar. The prediction is null if either is missing.
    """
    ticks = materialize_ticks(read_messages(spark, messages))
    tick_features = join_features_as_of(
        ticks, read_parquet(spark, bars, schemas.BAR_SCHEMA)
    )
    feature_vector = F.when(
        F.col("volatility").isNotNull(), F.array(*schemas.FEATURE_COLUMNS)
    )
    model_inputs = tick_features.withColumns(
        {"x": feature_vector, "scope": month_scope(months_back=1)}
    )
    monthly_models = ModelRegistry(spark, models).in_service()
    return _upsert_changed_rows(
        with_predictions(model_inputs, monthly_models),
        output,
        TICK_PREDICTION_SCHEMA,
        "symbol",
        "seq",
    )


def fit_lookback_scaler(
    spark: SparkSession, bars: str, output: str, min_max: bool = False
) -> DataFrame:
    """Fit the per-position scaler, writing its statistics to `output`/slots.

    The fitted scaler is saved to `output`/scaler.pkl for scoring jobs to load.
    """
    windows = lookback_windows(read_parquet(spark, bars, schemas.BAR_SCHEMA))
    slot_stats = _upsert_changed_rows(
        scaler.fit_scaler(windows), f"{output}/slots", scaler.SCHEMA, "slot"
    )
    paths.write_bytes(
        spark,
        f"{output}/scaler.pkl",
        cloudpickle.dumps(scaler.Scaler.from_slots(slot_stats, min_max)),
    )
    return slot_stats


def _upsert_changed_rows(
    df: DataFrame, output: str, schema: str, *key_cols: str
) -> DataFrame:
    """Upsert `df` into the output table by `key_cols`, writing only new or changed rows."""
    table = BatchLog(
        df.sparkSession,
        output,
        f"{schema}, version bigint",
        keep_latest_version(*key_cols),
    )
    return table.add_changes(df).drop("version")
