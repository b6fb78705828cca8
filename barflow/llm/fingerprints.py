"""Merkle trees over the paragraphs and sections of a text, in SQL functions only.

Paragraphs are what line feeds separate. A section ends at an empty paragraph, and also after a paragraph whose hash
says so: cuts that depend on content stay where they are when text is inserted before them. The leaves below a
paragraph are its sentences, so that a text of one long paragraph still resembles an edited copy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.common.scratch import materialize
from barflow.functions.parsing import let
from barflow.llm.documents import deduplicate_by_id, normalize_text

SECTION_BOUNDARY_THRESHOLD = "2"  # one in eight hexadecimal hashes sorts before this
SENTENCE_SPLIT_PATTERN = r" (?<=[.!?] )"


def merkle_tree(text: Column | str = "text") -> Column:
    """A struct of `root` and `sections`. Sections hold `paragraphs`, and those `sentences`.

    Each has a `hash`, and paragraphs and sentences a `length`. Hashes are SHA-256 in hexadecimal, so two roots are
    equal exactly if their texts are. A null text is an empty one, which has one paragraph of one empty sentence. Each
    row is handled by itself and no other column is touched.
    """

    def sentence(words: Column) -> Column:
        return F.struct(
            _node_hash("sentence", words).alias("hash"), F.length(words).alias("length")
        )

    def paragraph(words: Column) -> Column:
        def node(sentences: Column) -> Column:
            digest = _node_hash("paragraph", sentences["hash"])
            return F.struct(
                digest.alias("hash"),
                F.length(words).alias("length"),
                sentences.alias("sentences"),
            )

        return let(F.transform(F.split(words, SENTENCE_SPLIT_PATTERN), sentence), node)

    def section(paragraphs: Column) -> Column:
        return F.struct(
            _node_hash("section", paragraphs["hash"]).alias("hash"),
            paragraphs.alias("paragraphs"),
        )

    def sections(paragraphs: Column) -> Column:
        def end(node: Column, place: Column) -> Column:
            closes = (
                (node["length"] == 0)
                | (node["hash"] < SECTION_BOUNDARY_THRESHOLD)
                | (place + 1 == F.size(paragraphs))
            )
            return F.when(closes, place + 1)

        def cut(ends: Column) -> Column:
            starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
            return F.zip_with(
                starts,
                ends,
                lambda start, stop: F.slice(paragraphs, start + 1, stop - start),
            )

        return F.transform(
            let(F.array_compact(F.transform(paragraphs, end)), cut), section
        )

    def tree(branches: Column) -> Column:
        return F.struct(
            _node_hash("root", branches["hash"]).alias("root"),
            branches.alias("sections"),
        )

    return let(
        let(F.transform(F.split(normalize_text(text), "\n"), paragraph), sections), tree
    )


def tree_similarity(one: Column, other: Column) -> Column:
    """The share of two trees' characters that lie in sentences common to both: 0 to 1, and 1 for equal roots.

    A repeated sentence is common as often as the text with fewer copies has it. Null if either tree is null.
    """

    def signed(tree: Column, sign: int) -> Column:
        def leaf(sentence: Column) -> Column:
            return F.struct(
                sentence["hash"].alias("hash"),
                (sign * (sentence["length"] + 1.0)).alias("size"),
            )

        return F.transform(
            F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"]), leaf
        )

    def tally(digest: Column, balance: Column, common: Column, total: Column) -> Column:
        return F.struct(
            digest.alias("hash"),
            balance.alias("balance"),
            common.alias("common"),
            total.alias("total"),
        )

    def add(so_far: Column, leaf: Column) -> Column:
        # Sorting brings copies together, the other tree's first: they leave a debt that this tree's copies pay off.
        balance = F.when(so_far["hash"] == leaf["hash"], so_far["balance"]).otherwise(
            0.0
        )
        paid = F.when((leaf["size"] > 0) & (balance < 0), 2 * leaf["size"]).otherwise(
            0.0
        )
        total = so_far["total"] + F.abs(leaf["size"])
        return tally(
            leaf["hash"], balance + leaf["size"], so_far["common"] + paid, total
        )

    leaves = F.sort_array(F.concat(signed(one, 1), signed(other, -1)))
    zero = F.lit(0.0)
    share = F.aggregate(
        leaves,
        tally(F.lit(""), zero, zero, zero),
        add,
        lambda end: end["common"] / end["total"],
    )
    return F.when(one["root"] == other["root"], 1.0).otherwise(share)


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """The paragraphs by which two versions of a corpus differ, each given as doc_id and `tree`.

    Only branches that differ are opened: documents whose roots differ, and in them the sections that the other version
    lacks. Returns doc_id, change ("removed" from the old text or "added" in the new), and section, paragraph, start and
    length, counted from 0 in that text, the last two in code points. A paragraph that has only moved is no edit; of
    equal paragraphs the later ones are. A document that one version lacks, or has with a null tree, is removed or added
    whole. Rows without id are ignored, and a repeated id counts once, with its least root.
    """
    old, new = (
        deduplicate_by_id(version.select("doc_id", "tree"), content="tree")
        for version in (old, new)
    )
    both = old.toDF("doc_id", "old").join(new.toDF("doc_id", "new"), "doc_id", "full")
    edited = materialize(both.filter(~F.col("old.root").eqNullSafe(F.col("new.root"))))
    each_side = (
        "stack(2, 'removed', old.sections, 'added', new.sections) AS (change, sections)"
    )
    sides = edited.selectExpr("doc_id", each_side)

    sections = sides.select(
        "doc_id", "change", F.posexplode("sections").alias("section", "node")
    )
    characters = F.aggregate(
        "node.paragraphs.length", F.lit(0), lambda total, length: total + length + 1
    )
    in_text = Window.partitionBy("doc_id", "change").orderBy("section")
    placed = {
        "first": _exclusive_cumsum(F.size("node.paragraphs"), in_text),
        "start": _exclusive_cumsum(characters, in_text),
    }
    sections = _unmatched_nodes(sections.withColumns(placed), "section")

    children = F.posexplode("node.paragraphs").alias("place", "node")
    paragraphs = sections.select(
        "doc_id", "change", "section", "first", "start", children
    )
    in_section = Window.partitionBy("doc_id", "change", "section").orderBy("place")
    start = F.col("start") + _exclusive_cumsum(F.col("node.length") + 1, in_section)
    paragraphs = paragraphs.withColumns(
        {"paragraph": F.col("first") + F.col("place"), "start": start}
    )
    edits = _unmatched_nodes(paragraphs, "paragraph")
    return edits.select(
        "doc_id", "change", "section", "paragraph", "start", "node.length"
    )


def _unmatched_nodes(nodes: DataFrame, order: str) -> DataFrame:
    """The nodes that are left when equal ones of a document's two versions cancel each other."""
    twins = Window.partitionBy("doc_id", "node.hash")
    on_this_side = Window.partitionBy("doc_id", "node.hash", "change")
    on_other_side = F.count("*").over(twins) - F.count("*").over(on_this_side)
    surplus = F.row_number().over(on_this_side.orderBy(order)) > on_other_side
    return nodes.withColumn("surplus", surplus).filter("surplus").drop("surplus")


def _exclusive_cumsum(value: Column, window: Window) -> Column:
    return F.sum(value).over(window) - value


def _node_hash(level: str, content: Column) -> Column:
    """The level's name keeps a text from posing as the hashes of another."""
    return F.sha2(F.concat_ws(":", F.lit(level), content), 256)
