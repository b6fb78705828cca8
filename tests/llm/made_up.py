"""Synthetic text data and shared test helpers."""

import random
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 34 !!",
    "twice the same",
    "twice the same",
    "İstanbul ΟΔΟΣ é 漢字かな 😀 　\x00\x1c end\r\n",
    "z" * 30_000,
    "many lines\n" * 5_000,
]
SYLLABLES = {
    "ka": ["ka", "ki", "to", "na", "mi", "ru", "se", "ho"],
    "br": ["brz", "szcz", "wy", "dzi", "prz", "ch", "ą", "ów"],
    "el": ["λο", "γος", "πα", "τη", "μου", "κε", "ρι", "σα"],
    "qu": ["qux", "vv", "jef", "xy", "fjo", "gl", "ux", "lv"],
}


def generate_prose(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate random sentences in a synthetic language."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **columns,
        }
    )
    return spark.createDataFrame(table).coalesce(2)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in names))


def values(df: DataFrame, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def read_frame(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{table_name}.parquet"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "embeddings"):
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return pa.table(connection.sql(sql))
