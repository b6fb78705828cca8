"""Batch inference with saved models. Spark partitions the rows; each task scores its Arrow batches with NumPy."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.times import day_of, month_of, add_seconds
from barflow.ml.ensemble import Ensemble, as_matrix
from barflow.ml.per_key import RecordFunction, apply_per_key
from barflow.operators.evaluation import root_mean_square
from barflow.operators.features import lookback_windows
from barflow.operators.sequences import top_per_group, with_day
from barflow.schemas import HORIZON_SECONDS, LOOKBACK

NODE_BYTES = 40


def predict_complete_vectors(
    predict: Callable[[np.ndarray], np.ndarray], vectors: pa.Array, width: int
) -> pa.Array:
    """Apply `predict` to vectors of length `width` and return null for the rest."""
    is_complete = (
        pc.equal(pc.list_value_length(vectors), width)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    predictions = np.zeros(len(vectors))
    if is_complete.any():
        predictions[is_complete] = predict(as_matrix(vectors.filter(is_complete)))
    return pa.array(predictions, mask=~is_complete)


def forecast(model: Ensemble, vectors: Column | str) -> Column:
    """Return the model's prediction, or null if the lookback window is incomplete."""

    @F.arrow_udf("double")
    def predict_batch(batch: pa.Array) -> pa.Array:
        return predict_complete_vectors(model.predict, batch, len(model.centers))

    return predict_batch(vectors)


def with_predictions(
    df: DataFrame, models: DataFrame, key: str = "scope", features_col: str = "x"
) -> DataFrame:
    """Add a `prediction` from the single model that matches each row's `key`, or null if there is no match."""
    scorer = RecordFunction(
        lambda record: Ensemble.from_record(record).predict, pa.float64()
    )
    records = models.select(key, "centers", "scales", "base_score", "nodes")
    return apply_per_key(
        df,
        records,
        key,
        F.col(features_col),
        scorer,
        "prediction",
        F.size("nodes") * NODE_BYTES,
    )


def compare_models(cases: DataFrame, models: DataFrame) -> DataFrame:
    """Rank models by monthly RMSE on `features.forecast_cases`, alongside the RMSE of a naive no-change baseline."""
    model_ids = F.lit(
        [row.model_id for row in models.select("model_id").collect()]
    ).cast("array<bigint>")
    model_cases = cases.filter(F.col("actual").isNotNull()).select(
        month_of("ts").alias("month"),
        "closes",
        "close",
        "actual",
        F.explode(model_ids).alias("model_id"),
    )
    monthly_metrics = (
        with_predictions(model_cases, models, "model_id", "closes")
        .groupBy("month", "model_id")
        .agg(
            F.count("*").alias("cases"),
            root_mean_square(F.col("prediction") - F.col("actual")).alias("rmse"),
            root_mean_square(F.col("close") - F.col("actual")).alias("naive_rmse"),
        )
    )
    rank_window = Window.partitionBy("month").orderBy("rmse", F.desc("model_id"))
    return monthly_metrics.withColumn("place", F.row_number().over(rank_window))


def forecast_ahead(
    bars: DataFrame, model: Ensemble, steps: int, lookback: int = LOOKBACK
) -> DataFrame:
    """Recursively forecast `steps` minutes past each day's last bar, feeding predictions back in as inputs."""

    @F.arrow_udf("array<double>")
    def predict_steps(windows: pa.Array) -> pa.Array:
        closes = as_matrix(windows)
        for _ in range(steps):
            closes = np.column_stack([closes, model.predict(closes[:, -lookback:])])
        return pa.FixedSizeListArray.from_arrays(
            closes[:, lookback:].ravel(), steps
        ).cast(pa.list_(pa.float64()))

    # An end-of-day window only needs the last `lookback` bars of that day and of earlier days.
    closing_bars = top_per_group(
        with_day(bars), ["symbol", "day"], [F.desc("ts")], lookback, "recency"
    )
    origins = lookback_windows(closing_bars, lookback).filter(
        ~day_of("label_ts").eqNullSafe(day_of("ts"))
    )
    step = F.col("position") + 1
    return origins.select(
        "symbol",
        "ts",
        F.posexplode_outer(predict_steps("closes")).alias("position", "prediction"),
    ).select(
        "symbol",
        F.col("ts").alias("origin_ts"),
        step.alias("step"),
        add_seconds("ts", step * HORIZON_SECONDS).alias("forecast_ts"),
        "prediction",
    )
