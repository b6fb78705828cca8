"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_app_scratch_dirs: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/barflow/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the scratch directory as Parquet and read them back.

    This truncates the lineage and gives the planner accurate size statistics, so it broadcasts the result only if it is
    small. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = f"{_get_app_scratch_dir(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Lineage is preserved, so Spark can recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which Hadoop deletes on JVM exit."""
    key = spark.sparkContext.applicationId, get_checkpoint_dir(spark)
    if key not in _app_scratch_dirs:
        scratch_dir = new_scratch_path(spark, "steps")
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _app_scratch_dirs[key] = scratch_dir
    return _app_scratch_dirs[key]
