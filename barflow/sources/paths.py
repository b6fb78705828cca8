"""File and directory operations for any file system that Spark is configured to access."""

import re
from functools import lru_cache
from pathlib import Path
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = _hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute, percent-encoded URI."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString().rstrip("/")


def mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Return `path` as a local path, assumed to be mounted on every node, or None if its scheme is not `file`."""
    uri = urlsplit(qualified(spark, path))
    return Path(unquote(uri.path)) if uri.scheme == "file" else None


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    hadoop_conf = spark._jsc.hadoopConfiguration()
    _hadoop_class(spark, "fs.FileUtil").copy(
        *resolve(spark, source), *resolve(spark, target), False, hadoop_conf
    )


def move_into_place(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a staged file to `target`, which must not exist. The rename is atomic if the file system supports it."""
    fs, hadoop_path = resolve(spark, target)
    if fs.exists(hadoop_path) or not fs.rename(resolve(spark, draft)[1], hadoop_path):
        raise FileExistsError(f"Another writer has taken {target}.")


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder`. Use only on a uniquely named directory that the caller has just created."""
    fs, hadoop_path = resolve(spark, folder)
    fs.delete(hadoop_path, True)


def child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the entry names that start with `prefix`, with the prefix removed. Return [] if `folder` does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file."""
    write_bytes(spark, path, text.encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@lru_cache
def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")
