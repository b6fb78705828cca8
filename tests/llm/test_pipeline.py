import random

import pytest

import corpus_pipeline
from barflow.common.scratch import materialize
from tests.llm.made_up import documents, generate_prose


def write_corpus(
    spark, folder, texts: list, langs: list, quality_labels: list[tuple]
) -> str:
    docs = documents(spark, texts, lang=langs, source=["made up"] * len(texts))
    docs.selectExpr("doc_id", "text", "string(lang)", "string(source)").write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(quality_labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_prose(rng, 150, lang) for lang in ("ka", "br") * 40]
    low_quality = [
        generate_prose(rng, 100).upper().replace(" ", "!!! ") for _ in range(16)
    ]
    unknown_language = [generate_prose(rng, 150, "qu"), None]
    duplicates = [clean[0], clean[1] + " Brz."]
    langs = ["ka", "br"] * 40 + ["ka"] * 16 + [None, None, "ka", "br"]
    quality_labels = [(doc_id, int(doc_id < 80)) for doc_id in range(20, 92)]
    folder = write_corpus(
        spark,
        tmp_path,
        clean + low_quality + unknown_language + duplicates,
        langs,
        quality_labels,
    )

    docs, removed = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        removed[name] = sorted(
            {row.doc_id for row in input_docs.collect()}
            - {row.doc_id for row in docs.collect()}
        )
    assert removed == {
        "quality": list(range(80, 96)),
        "language": [96, 97],
        "near_duplicates": [98, 99],
        "packing": [],
    }


@pytest.mark.parametrize("texts", [[], ["the only text"]])
def test_pipeline_handles_empty_or_single_document_corpus(spark, tmp_path, texts):
    segments = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, ["en"] * len(texts), [])
    )
    assert segments.count() == len(texts)
