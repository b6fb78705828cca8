"""Scoring with an externally trained model, such as an XGBoost or scikit-learn estimator."""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from barflow.common.scratch import new_scratch_path
from barflow.ml.scoring import predict_complete_vectors
from barflow.schemas import LOOKBACK
from barflow.sources import paths


def external_forecast(
    spark: SparkSession,
    model_path: str,
    scaler_path: str | None,
    vectors: Column | str,
    width: int = LOOKBACK,
) -> Column:
    """Compute `model.predict(scaler.transform(x))` from pickle files on shared storage; null for incomplete windows.

    Executors fetch each file once and must have the libraries it references installed. Unpickling can execute
    arbitrary code, so load only trusted files.
    """
    model_name = _distribute_file(spark, model_path)
    scaler_name = scaler_path and _distribute_file(spark, scaler_path)

    @F.arrow_udf("double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        estimator = _unpickle(model_name)
        transformer = _unpickle(scaler_name) if scaler_name else None

        def predict(windows: np.ndarray) -> np.ndarray:
            return np.ravel(
                estimator.predict(
                    windows if transformer is None else transformer.transform(windows)
                )
            )

        for batch in batches:
            yield predict_complete_vectors(predict, batch, width)

    return predict_udf(vectors)


def _distribute_file(spark: SparkSession, path: str) -> str:
    """Distribute a uniquely named copy of the file, since Spark ships each file name only once per application."""
    copy_path = new_scratch_path(spark, "pickle")
    paths.copy_file(spark, path, copy_path)
    spark.sparkContext.addFile(paths.qualified(spark, copy_path))
    return copy_path.rpartition("/")[2]


def _unpickle(file_name: str):
    with open(SparkFiles.get(file_name), "rb") as file:
        return pickle.load(file)
