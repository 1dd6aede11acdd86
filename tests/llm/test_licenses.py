"""Tests that license detection ignores formatting but does not match altered wording."""

import textwrap

from gradehouse.llm import license_texts as wordings
from gradehouse.llm.licenses import (
    load_common_licenses,
    license_digests,
    license_report,
    read_license_folder,
)
from gradehouse.operators.staging import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_IDS, documents, generate_text

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_detects_licenses_at_document_paragraph_and_line_level(spark):
    british_mit = wordings.MIT.replace("sublicense", "sub-licence").replace(
        " and ", " & "
    )
    commented_mit = textwrap.indent(
        textwrap.fill(british_mit.upper(), 23), " * "
    ).replace("\n", "\r\n")
    bulleted_bsd = wordings.BSD_3_CLAUSE.replace("holder nor", "owner nor")
    for number in "123":
        bulleted_bsd = bulleted_bsd.replace(f"\n{number}. ", "\n  * ")
    # The copyright holders and the altered licenses are fictional.
    cases = [
        (
            f"MIT License\n\nCopyright (c) 2021 A. Nobody\n\n{wordings.MIT}",
            "MIT",
            "document",
        ),
        (f"/*\n * © Nobody Ltd\n{commented_mit}\n */", "MIT", "document"),
        (
            f"Copyright 1999, Nobody. All rights reserved.\n\n{bulleted_bsd}",
            "BSD-3-Clause",
            "document",
        ),
        (wordings.BSD_2_CLAUSE, "BSD-2-Clause", "document"),
        (wordings.APACHE_HEADER.replace("http:", "https:"), "Apache-2.0", "document"),
        (
            f"{generate_text(1, 30)}\n \n{wordings.MPL_HEADER}\n\n{generate_text(2, 30)}",
            "MPL-2.0",
            "paragraph",
        ),
        (
            f"{generate_text(1, 30)}\nLicenced under CC BY-NC 4.0!",
            "CC-BY-NC-4.0",
            "line",
        ),
        (
            "# SPDX-License-Identifier: GPL-2.0-only\nimport this",
            "GPL-2.0-only",
            "line",
        ),
        ("All rights reserved.\nReleased under the ISC License.", "ISC", "line"),
        (wordings.MIT.replace("free of charge", "for a fee"), None, None),
        (wordings.MIT[:-30], None, None),
        ("Not released under the MIT License.", None, None),
        ("Licensed under CC BY-NC 3.0.", None, None),
        ("Copyright (c) 2021 A. Nobody", None, None),
    ]
    report = license_report(documents(spark, enumerate(text for text, *_ in cases)))
    results = {doc_id: fields for doc_id, *fields in report.collect()}
    assert [tuple(results[i][:2]) for i in range(len(cases))] == [
        case[1:] for case in cases
    ]
    assert results[8][2] == f"ISC,{ALL_RIGHTS_RESERVED}"


def test_license_digests_are_unique(spark):
    assert (
        load_common_licenses(spark)
        .groupBy("digest")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_custom_catalogue_ignores_blank_entries(spark):
    entries = [
        ("House", "Do as you please."),
        ("Blank", "..."),
        ("Null", None),
        (None, "kata"),
    ]
    catalogue = license_digests(
        create_small_df(spark, entries * 2, "license string, text string")
    )
    df = documents(spark, enumerate(["DO AS\nYOU PLEASE", "", "kata", wordings.MIT]))
    report = license_report(df, catalogue).select("doc_id", "licenses")
    assert_rows_equal(report, [(0, "House"), (1, None), (2, None), (3, None)])


def test_license_folder_extends_catalogue(spark, tmp_path):
    # Both licenses are synthetic.
    long_text = "\n\n".join(generate_text(clause, 150) for clause in range(40))
    short_text = generate_text(99, 30)
    (tmp_path / "Long-1.0+.txt").write_text(
        f"Copyright (C) 2007 Nobody\n\n{long_text}\n"
    )
    (tmp_path / "House rules").write_text(short_text)
    (tmp_path / "Empty.txt").write_text("")
    catalogue = read_license_folder(spark, str(tmp_path)).union(
        load_common_licenses(spark)
    )
    texts = [
        textwrap.fill(long_text.upper(), 60),
        short_text,
        long_text[:-20],
        wordings.MIT,
    ]
    report = license_report(documents(spark, enumerate(texts)), catalogue)
    expected = ["Long-1.0+", "House rules", None, "MIT"]
    assert_rows_equal(report.select("doc_id", "license"), list(enumerate(expected)))


def test_handles_edge_case_documents_and_empty_input(odd_documents, no_documents):
    expected = [
        (doc_id, "MIT" if doc_id == 2**63 - 1 else None) for doc_id in EDGE_CASE_IDS
    ]
    assert_rows_equal(
        license_report(odd_documents).select("doc_id", "license"), expected
    )
    assert license_report(no_documents).isEmpty()
