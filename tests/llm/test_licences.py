"""Tests for licence lookup by normalized text hash. The copyright holders are fictional."""

import hashlib
import textwrap

from footfall.llm import licence_texts, queries
from footfall.llm.licences import builtin_licences, read_licences, scan_licences
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import (
    to_multiset,
    make_df,
    physical_plan,
    collect_rows,
    read_table_rows,
)

TEXTS = dict(reversed(list(licence_texts.full_texts())))
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_licence_matching_ignores_formatting_but_not_wording(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    bsd_variant = bsd.replace("HOLDER OR", "OWNER OR").replace(" and ", " & ")
    bsd_variant = bsd_variant.replace("\n2.", "\n *").replace("\n3.", "\n(c)")
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2031 A. Nobody\r\n© Nobody Ltd\r\n{mit}",
            "MIT",
            ["MIT"],
        ),
        (
            textwrap.indent(
                textwrap.fill(mit.upper().replace("SUBLICENSE", "sub-licence"), 21),
                " * ",
            ),
            "MIT",
            ["MIT"],
        ),
        (mit.replace('"', "”"), "MIT", ["MIT"]),
        (
            f"Copyright 2031 Nobody. All rights reserved.\n{bsd_variant}",
            "BSD-3-Clause",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        ),
        (TEXTS["BSD-2-Clause"], "BSD-2-Clause", ["BSD-2-Clause"]),
        (mit.replace("free of charge", "for a fee"), None, []),
        (f"{mit} No commercial use.", None, []),
        (
            f"{generate_text(1, 40_000)}\n\n{TEXTS['MPL-2.0']}\n\nSPDX-License-Identifier: ISC",
            None,
            ["ISC", "MPL-2.0"],
        ),
        (
            "code\nLicenced under GPLv2 or later\nLicensed under the GPL v3",
            None,
            ["GPL-2.0-or-later", "GPL-3.0-only"],
        ),
        ("This is not released under the MIT License.", None, []),
    ]
    result_df = scan_licences(
        documents(spark, enumerate(text for text, *_ in cases)), builtin_licences(spark)
    )
    assert collect_rows(result_df.orderBy("doc_id").select("licence", "licences")) == [
        case[1:] for case in cases
    ]


def test_handles_edge_case_documents_and_catalogue_entries(spark):
    licence_rows = [
        ("B", "One!"),
        ("A", "one"),
        ("A", "one"),
        ("Blank", "...\n"),
        ("Null", None),
        (None, "two words"),
    ]
    catalogue_df = make_df(spark, licence_rows, "licence string, text string")
    result = scan_licences(
        documents(spark, make_edge_case_documents()), catalogue_df
    ).collect()
    assert to_multiset(row[:1] for row in result) == to_multiset(
        row[:1] for row in make_edge_case_documents()
    )
    assert [
        (row.doc_id, row.licence, row.licences) for row in result if row.licences
    ] == [(4, "A", ["A", "B"])]
    digests = {row.doc_id: row.digest for row in result}
    assert [digests[i] for i in (1, 2, 3, 5)] == [
        hashlib.sha256(t).hexdigest() for t in (b"", b"", b"", b"twowords")
    ]


def test_reads_catalogue_from_directory_and_handles_empty_input(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as\nyou like.")
    catalogue_df = read_licences(spark, str(tmp_path))
    assert collect_rows(catalogue_df) == [("Own-1.0", "Do as\nyou like.")]
    assert collect_rows(scan_licences(documents(spark, []), catalogue_df)) == []


def test_query_detects_licence_notices_without_python_udfs(spark, datasets):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row.doc_id: [
            licence for line, licence in notices.items() if line in row.text.split("\n")
        ]
        for row in read_table_rows(datasets / "sf0.01", "documents")
    }
    result_df = queries.licence_findings(spark, str(datasets / "sf0.01"))
    assert {
        row.doc_id: row.licences for row in result_df.collect()
    } == expected and any(expected.values())
    assert "Python" not in physical_plan(result_df)
