"""The copyright holders in these texts are fictional."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from barflow.llm import queries
from barflow.llm.licences import known_licences, read_licences, scan_licences
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    read_frame,
    with_clashing_columns,
)

SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def run_licence_scan(spark, texts: list, catalogue=None) -> list[tuple]:
    rows = scan_licences(documents(spark, texts), catalogue).collect()
    return [(row.licence, row.licences) for row in sorted(rows)]


def test_matches_reformatted_licence_but_not_altered_terms(spark):
    mit = min(
        (
            row.text
            for row in known_licences(spark).collect()
            if "free of charge" in row.text
        ),
        key=len,
    )
    rewrapped = textwrap.fill(
        mit.replace("sublicense", "sub-licence").replace("use, copy", "use,copy"), 40
    )
    reformatted = [
        mit.upper(),
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Made Up Ltd.\r\n © Someone Else\r\n{mit}",
        textwrap.indent(f"Copyright 2030 Nobody\n{rewrapped}", " * "),
        mit.replace('"', "“")
        .replace("software and", "software &")
        .replace("HOLDERS", "OWNERS"),
    ]
    altered = [
        mit.replace("without restriction", "with restriction"),
        f"{mit} But not for evil.",
        mit[:-40],
    ]
    assert (
        run_licence_scan(spark, reformatted + altered)
        == [("MIT", ["MIT"])] * 4 + [(None, [])] * 3
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="needs the licence texts that Debian installs"
)
def test_matches_long_licences_with_and_without_appendix(spark):
    files = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2.0": "GPL-2",
        "GPL-3.0": "GPL-3",
        "MPL-2.0": "MPL-2.0",
    }
    texts = [(SYSTEM_LICENCES / name).read_text() for name in files.values()]
    commented = [
        textwrap.indent(text.replace("License", "Licence"), "# ") for text in texts
    ]
    terms_only = [text.split("END OF TERMS AND CONDITIONS")[0] for text in texts]
    altered = [text.replace(" not ", " ") for text in texts]
    detected = [
        licence
        for licence, _ in run_licence_scan(
            spark, texts + commented + terms_only + altered
        )
    ]
    assert detected == [*files] * 3 + [None] * len(files)


def test_notices_match_only_whole_lines_or_paragraphs(spark):
    texts = [
        "filler\n" * 20_000
        + "// SPDX-License-Identifier: Apache-2.0\nmore\nreleased under the MIT licence",
        "# This is free and unencumbered software\n# released into the public domain.\n#\n# Usage follows.",
        "It is not released under the MIT License.",
        "All rights reserved.",
    ]
    reserved = "LicenseRef-All-Rights-Reserved"
    expected = [
        (None, ["Apache-2.0", "MIT"]),
        (None, ["Unlicense"]),
        (None, []),
        (reserved, [reserved]),
    ]
    assert run_licence_scan(spark, texts) == expected


def test_reads_custom_catalogue_from_folder(spark, tmp_path):
    files = {
        "Own-1.0": "Our organisation's\nlicence.",
        "Alias": "OUR ORGANIZATIONS LICENSE",
        "Void": "-",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.txt").write_text(text)
    detected = run_licence_scan(
        spark,
        ["our organization's license", "", "License: MIT"],
        read_licences(spark, str(tmp_path)),
    )
    assert detected == [("Alias", ["Alias", "Own-1.0"]), (None, []), (None, [])]


def test_edge_case_rows_match_nothing_and_ids_are_deduplicated(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "x", "no id"], [*range(len(EDGE_CASE_TEXTS)), 3, None]
    )
    rows = scan_licences(
        with_clashing_columns(docs, "licence", "key", "lines", "digest")
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1 and not any(
        row.licence or row.licences for row in rows
    )
    assert {
        row.doc_id for row in rows if row.digest == hashlib.sha256().hexdigest()
    } == {0, 1, 2}
    assert run_licence_scan(spark, []) == []


def test_query_detects_all_notices_without_python_udfs(spark, tables):
    result_df = queries.document_licences(spark, tables)
    detected = {row.doc_id: row.licences for row in result_df.collect()}
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
    notices = {
        "MIT": "Released under the MIT License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    }
    for doc in read_frame(tables, "documents").itertuples():
        assert all(
            licence in detected[doc.doc_id]
            for licence, line in notices.items()
            if line in doc.text.split("\n")
        )
        assert (
            not detected[doc.doc_id]
            or "licens" in doc.text.lower()
            or "reserved" in doc.text.lower()
        )
