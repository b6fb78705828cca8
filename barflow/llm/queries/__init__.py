"""Predefined queries that apply each operator to a data folder's `documents`, `labels` or `embeddings` table.

Models are evaluated on a held-out fold, assigned by a checksum of the id so that other tools can reproduce the split.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.common.hints import with_columns_evaluated_once
from barflow.llm.byte_bpe import ByteBpe, read_ranks
from barflow.llm.fingerprints import merkle_tree
from barflow.llm.language_id import LanguageIdentifier
from barflow.llm.language_model import LanguageModel
from barflow.llm.licences import scan_licences
from barflow.llm.near_duplicates import cluster_near_duplicates
from barflow.llm.packing import pack_documents
from barflow.llm.quality import QualityClassifier
from barflow.llm.token_cache import TOKEN_ID_DTYPE
from barflow.llm.tokenising import Tokeniser
from barflow.llm.toxicity import ToxicityClassifier, text_digest
from barflow.llm.vector_search import build_index, search
from barflow.sources.tables import table_path

GOOD_FROM, TOXIC_FROM = (
    0.5,
    0.3,
)  # for toxicity, a false negative costs more than a false positive


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def word_tokeniser(spark: SparkSession) -> Tokeniser:
    return Tokeniser(spark, vocabulary_path("word_bpe_49k.json"), end_id=1)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's canonical digest and the licences it matches or references."""
    return scan_licences(read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th embedding, find the top 5 others by inner product, in fixed point with 8 fractional bits."""

    def to_fixed_point(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(component.cast("double") * 256)
        )

    vectors = read_table(spark, sf_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
    )
    return search(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % 50 == 0),
        k=5,
        skip_own=True,
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels of two thirds of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    return _predict_labels(
        docs, held_out, QualityClassifier.fit(docs, labels).score(), GOOD_FROM
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. A 75% training split supplies the confirmed positives and the class prior."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    by_digest = (
        docs.select("doc_id", text_digest().alias("digest"))
        .join(labels, "doc_id")
        .groupBy("digest")
    )
    prior = (
        by_digest.agg(F.max("toxic").alias("toxic")).agg(F.avg("toxic")).first()[0]
        or 0.0
    )
    classifier = ToxicityClassifier.fit(docs, labels.filter(F.col("toxic") == 1), prior)
    return _predict_labels(docs, held_out, classifier.score(), TOXIC_FROM)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"), word_tokeniser(spark)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's Merkle tree, to be stored and compared with a later version of the corpus."""
    return read_table(spark, sf_dir, "documents").select(
        "doc_id", merkle_tree().alias("tree")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    bpe = ByteBpe(spark, read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")))
    encoded = with_columns_evaluated_once(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"),
        ids=bpe.encode()["ids"],
    )
    return encoded.select(
        "doc_id",
        F.floor(F.length("ids") / TOKEN_ID_DTYPE.itemsize).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a minimum similarity of 0.8."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on a 90% split, plus a unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=10)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and whether the match is close enough to accept, training on a 75% split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = LanguageIdentifier.fit(docs.filter(~held_out)).identify()
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _predict_labels(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
