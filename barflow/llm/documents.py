"""Shared helpers for document DataFrames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.common.scratch import materialize

MAX_BROADCAST_IDS = 1_000_000


def normalize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        F.col("doc_id").cast("bigint"), normalize_text().alias("text")
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and deduplicate by `key`, keeping the row whose `content` sorts first."""
    df = df.filter(F.col(key).isNotNull())
    # Check the keys first to avoid shuffling the content when there are no duplicates.
    if not df.groupBy(key).count().filter(F.col("count") > 1).count():
        return df
    row_num = F.row_number().over(Window.partitionBy(key).orderBy(content))
    return materialize(
        df.select(F.struct("*").alias("row"), row_num.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def sample_by_id(df: DataFrame, size: int) -> DataFrame:
    """Deterministically sample up to `size` rows by hashing `doc_id`. Intended for narrow DataFrames."""
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so that only likely candidates reach the single task that selects the sample.
    candidates_df = df.filter(normalized_hash <= (2 * size + 100) / max(df.count(), 1))
    return candidates_df.orderBy(normalized_hash, *df.columns).limit(size)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table if it is small, so that joining it does not shuffle the document text."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
