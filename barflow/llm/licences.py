"""Licence detection by matching digests of canonicalized text, using only Spark SQL functions.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, copyright lines and a
list of spelling variants. Any other change produces a different digest, so a modified licence never matches the
original.
"""

import tomllib
from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.common.hints import with_columns_evaluated_once
from barflow.common.scratch import materialize
from barflow.llm.documents import broadcast_if_small, normalize_text

# Word prefixes mapped to their canonical spelling.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalis": "capitaliz",
    "catalogue": "catalog",
    "categoris": "categoriz",
    "centre": "center",
    "emphasise": "emphasize",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "initialis": "initializ",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "maximis": "maximiz",
    "modell": "model",
    "offence": "offense",
    "optimis": "optimiz",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognis": "recogniz",
    "signall": "signal",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a line that starts, after any comment markers, with a copyright claim and a symbol, year or placeholder.
# Wrapped lines of licence terms may start with "copyright notice" or "(c) you must"; these do not match.
COPYRIGHT_LINE_PATTERN = r"(?md)^[^\p{L}\p{N}©(\n]*+(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+(?:\d{4}|copyright)).*+"
RIGHTS_RESERVED = "All rights reserved."  # often the second line of a copyright notice


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue (licence, text): full texts of short licences and standard notices for all."""
    catalogue = _load_bundled_toml("licences.toml")
    rows = []
    for licence, entry in catalogue["licences"].items():
        names = entry.get("names", [])
        notices = [
            template.format(name)
            for name in [licence, *names]
            for template in catalogue["notices"]
        ]
        text_variants = map(
            "\n".join,
            product(["", *names], ["", RIGHTS_RESERVED], entry.get("texts", [])),
        )
        rows += [
            {"licence": licence, "text": text} for text in (*notices, *text_variants)
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def known_digests(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue's digests plus precomputed full-text digests of long licences such as the GPL."""
    precomputed = _load_bundled_toml("licence_digests.toml")
    rows = [
        {"licence": licence, "digest": digest}
        for licence, digests in precomputed.items()
        for digest in digests
    ]
    return catalogue_digests(known_licences(spark)).unionByName(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    )


def catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct (licence, digest) rows for a catalogue (licence, text), skipping texts with no alphanumerics."""
    canonical = _canonical_lines(catalogue, "licence").select(
        "licence", _canonical_text(F.col("lines")).alias("form")
    )
    return (
        canonical.filter(F.col("form") != "")
        .select("licence", F.sha2("form", 256).alias("digest"))
        .dropna()
        .distinct()
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of text files named after their licences, such as the SPDX licence list."""
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(directory, wholetext=True).select(
        name.alias("licence"), F.col("value").alias("text")
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, whole paragraphs and whole lines against a catalogue (licence, text).

    Returns one row per document: doc_id, `digest` (SHA-256 of its canonical form), `licence` (the full-text match, or
    null) and `licences` (all matches, sorted). A null or empty text matches nothing. Rows with the same id (including
    null) and digest are merged into one. If several licences share a text, `licence` is the first by name. Uses
    `known_digests` if no catalogue is given.
    """
    lookup = (
        known_digests(docs.sparkSession)
        if catalogue is None
        else catalogue_digests(catalogue)
    )
    lookup = lookup.withColumnRenamed("digest", "key")

    texts = with_columns_evaluated_once(
        _canonical_lines(docs, "doc_id"), form=_canonical_text(F.col("lines"))
    )
    paragraphs = F.when(
        F.col("lines").contains("\n\n"), F.split("lines", "\n\n+")
    ).otherwise(F.array())
    part_digests = F.transform(
        F.concat(paragraphs, F.split("lines", "\n")),
        lambda part: F.sha2(_canonical_text(part), 256),
    )
    digests = texts.select(
        "doc_id", F.sha2("form", 256).alias("digest"), part_digests.alias("parts")
    )
    join_keys = digests.select(
        "doc_id",
        "digest",
        F.explode_outer(F.array_append("parts", F.col("digest"))).alias("key"),
    )

    is_full_text = F.col("key") == F.col("digest")
    matches = join_keys.join(broadcast_if_small(materialize(lookup)), "key", "left")
    matches = matches.filter(is_full_text | F.col("licence").isNotNull())
    return matches.groupBy("doc_id", "digest").agg(
        F.min(F.when(is_full_text, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
    )


def _load_bundled_toml(name: str) -> dict:
    return tomllib.loads(
        resources.files(__package__).joinpath(name).read_text(encoding="utf-8")
    )


def _canonical_lines(df: DataFrame, key_col: str) -> DataFrame:
    """Return `key_col` and `lines`, the text normalized to lowercase letters, digits and newlines."""
    lines = _replace(_replace(F.lower(normalize_text()), "\r\n", "\n"), "\r", "\n")
    lines = _replace(F.regexp_replace(lines, COPYRIGHT_LINE_PATTERN, ""), "&", " and ")
    space_delimited = F.concat(
        F.lit(" "),
        _replace(F.regexp_replace(lines, r"[^a-z \n\p{L}\p{N}]+", " "), "\n", "\n "),
    )
    words_df = with_columns_evaluated_once(
        df.select(key_col, "text"), words=space_delimited
    )
    respelled = F.col("words")
    for variant, canonical in SPELLINGS.items():
        respelled = _replace(respelled, f" {variant}", f" {canonical}")
    # A single regex check for all variants lets most texts skip the per-variant replacements.
    canonical_words = F.when(
        F.col("words").rlike(f" (?:{'|'.join(SPELLINGS)})"), respelled
    ).otherwise(F.col("words"))
    return with_columns_evaluated_once(
        words_df.drop("text"), lines=_replace(canonical_words, " ", "")
    ).drop("words")


def _canonical_text(lines: Column) -> Column:
    """Return the final canonical form, removing line breaks and treating copyright "owner" as "holder"."""
    return _replace(_replace(lines, "\n", ""), "copyrightowner", "copyrightholder")


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
