import hashlib
import random
import re
from collections import Counter

import pytest

from barflow.llm.__main__ import main
from barflow.llm.fingerprints import tree_similarity, locate_edits, merkle_tree
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    values,
    with_clashing_columns,
)


def brute_force_root(text: str | None) -> str:
    def hash_node(*parts: str) -> str:
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sentence_hashes = (
            hash_node("sentence", sentence)
            for sentence in re.split(r"(?<=[.!?]) ", paragraph)
        )
        sections[-1].append(hash_node("paragraph", *sentence_hashes))
        if not paragraph or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "root", *(hash_node("section", *hashes) for hashes in sections if hashes)
    )


def trees(spark, texts: list, ids: list | None = None):
    return with_clashing_columns(
        documents(spark, texts, ids), "change", "old"
    ).withColumn("tree", merkle_tree())


def test_roots_match_brute_force_and_differ_for_different_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "ab",
        "\n".join(map(str, range(20_000))),
    ]
    texts += ["a. b", "a.\nb", "a.  b", "a! b", "a. ", "a.", "Again. " * 20_000]
    trees_df = trees(spark, texts)
    roots = values(trees_df, "tree.root")
    assert roots == list(map(brute_force_root, texts))
    assert len(set(roots)) == len({text or "" for text in texts})
    assert values(trees(spark, []), "tree") == []


def test_similarity_is_fraction_of_characters_in_shared_paragraphs(spark):
    rng = random.Random(0)
    texts, other_texts = (
        ["\n".join(rng.choices(["", "a", "bb", "cccc"], k=6)) for _ in range(40)]
        for _ in range(2)
    )
    texts = [*texts, None, "x", "same"]
    other_texts = [*other_texts, "", "y", "same"]
    expected = []
    for pair in zip(texts, other_texts):
        left, right = (
            Counter(f"{text or ''}\n".splitlines(keepends=True)) for text in pair
        )
        expected.append(
            2
            * len("".join((left & right).elements()))
            / len("".join((left + right).elements()))
        )
    similarities = values(
        documents(spark, texts, other=other_texts),
        tree_similarity(merkle_tree("text"), merkle_tree("other")),
    )
    assert similarities == pytest.approx(expected) and similarities[-3:] == [1, 0, 1]


def test_similarity_counts_unchanged_sentences_in_edited_paragraph(spark):
    docs = documents(
        spark,
        ["One. Two! Six? Ten."] * 3,
        other=["One. Two! Six? Not.", "Ten.\nOne.", "One Two"],
    )
    assert values(
        docs, tree_similarity(merkle_tree("text"), merkle_tree("other"))
    ) == pytest.approx([3 / 4, 2 / 3, 0])


def test_insertion_preserves_other_section_hashes(spark):
    rng = random.Random(1)
    lines = [generate_prose(rng, 9) for _ in range(200)]
    old_hashes, new_hashes = map(
        set,
        values(
            trees(spark, ["\n".join(lines), "\n".join(["new", *lines])]),
            "tree.sections.hash",
        ),
    )
    assert len(old_hashes) > 10 and len(old_hashes - new_hashes) <= 1


def test_locate_edits_finds_added_and_removed_paragraphs(spark):
    rng = random.Random(2)
    lines = [generate_prose(rng, 9) + "😀" for _ in range(60)]
    old_texts = {1: "\n".join(lines), 2: "unchanged", 3: "gone", 5: "twice", 6: "a\nb"}
    edited_text = "\n".join(["first", *lines[:40], "other", *lines[41:]])
    new_texts = {1: edited_text, 2: "unchanged", 4: None, 5: "twice\ntwice", 6: "b\na"}
    old_with_duplicates_df = trees(
        spark, [*old_texts.values(), "gone", "no id"], [*old_texts, 3, None]
    )
    actual_edits = set()
    for edit in locate_edits(
        old_with_duplicates_df, trees(spark, list(new_texts.values()), list(new_texts))
    ).collect():
        text = (old_texts if edit.change == "removed" else new_texts)[edit.doc_id] or ""
        actual_edits.add(
            (
                edit.doc_id,
                edit.change,
                edit.paragraph,
                text[edit.start : edit.start + edit.length],
            )
        )
    assert actual_edits == {
        *(
            (1, "added", 0, "first"),
            (1, "removed", 40, lines[40]),
            (1, "added", 41, "other"),
        ),
        *((3, "removed", 0, "gone"), (4, "added", 0, ""), (5, "added", 1, "twice")),
    }
    assert locate_edits(trees(spark, []), trees(spark, [])).collect() == []


def test_cli_writes_merkle_trees(spark, tmp_path):
    documents(spark, ["one\ntwo"]).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "document-fingerprints",
            "--tables",
            str(tmp_path),
            "--result",
            f"{tmp_path}/trees",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/trees"), "tree.root") == [
        brute_force_root("one\ntwo")
    ]
