"""Build training sequences from raw documents: filter by quality and language, deduplicate, and pack.

spark-submit corpus_pipeline.py --tables <folder with documents and labels> --result <new folder>
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.common.scratch import materialize
from barflow.llm.language_id import LanguageIdentifier
from barflow.llm.near_duplicates import drop_near_duplicates
from barflow.llm.packing import assemble_sequences, pack_documents
from barflow.llm.quality import QualityClassifier
from barflow.llm.queries import GOOD_FROM, read_table, word_tokeniser
from barflow.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def with_small_batches(stage: Stage) -> Stage:
    """Cap the Arrow batch size, unless already configured, to limit Python memory usage on wide text rows."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@with_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose k-nearest-neighbour quality score is below the threshold."""
    labels_df = read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return docs.filter(QualityClassifier.fit(docs, labels_df).score() >= GOOD_FROM)


@with_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages or contain no letters."""
    return docs.filter(LanguageIdentifier.fit(docs).identify()["accepted"])


@with_small_batches
def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


@with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs of each document chunk and its position in a 2,048-token sequence."""
    return pack_documents(docs, word_tokeniser(spark))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into padded training sequences of 2,048 tokens."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--result",
        required=True,
        help="new folder in which to save the sequences as Parquet",
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the submitted cluster",
    )
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline", args.local_cores), args.tables)
    ).write.parquet(args.result)


if __name__ == "__main__":
    main()
