"""Tests for license detection on synthetic documents. Some license statements are deliberately reworded."""

import random
import textwrap

import pytest

from erario.llm import queries
from erario.llm.license_texts import TEMPLATES, LicenseTemplate
from erario.llm.licenses import scan_licenses
from tests.llm.made_up import (
    make_corpus,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LICENSE_STATEMENTS = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def run_license_scan(spark, texts, **options) -> list:
    return (
        scan_licenses(make_corpus(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_uniquely_identifies_each_template_in_wrapped_comment(spark):
    rng = random.Random(0)
    comments = [
        textwrap.fill(template.text, 50, subsequent_indent=" * ")
        for template in TEMPLATES
    ]
    results = run_license_scan(
        spark,
        [
            f"{random_text(rng, 200)}\n{comment}\n{random_text(rng, 200)}"
            for comment in comments
        ],
    )
    assert [
        [(finding.license, finding.edits) for finding in row.findings]
        for row in results
    ] == [[(template.license, 0)] for template in TEMPLATES]


def test_reports_missing_and_added_words(spark):
    statement = (
        TEMPLATES[0]
        .text.replace("free of charge, ", "")
        .replace("any person", "any company")
    )
    ((finding,),) = (
        row.findings for row in run_license_scan(spark, [f"😀 é\n{statement}\nend"])
    )
    assert (finding.license, finding.start, finding.end, finding.edits) == (
        "MIT",
        4,
        3 + len(statement),
        4,
    )
    assert (finding.missing_words, finding.added_words) == (
        ["free", "of", "charge", "person"],
        ["company"],
    )
    assert finding.saved_bytes > 150


def test_ignores_incidental_mentions_and_materially_different_statements(spark):
    texts = [
        "A driving license gives certain rights, and all seats are reserved.",
        "Licensed under the Apache License, Version 1.1.",
        "Offered under the GNU Library General Public License, version 2.",
        "This is not free and unencumbered software released into the public domain.",
    ]
    assert [row.licenses for row in run_license_scan(spark, texts)] == [[]] * len(texts)


def test_license_findings_agree_with_substring_search(spark, realistic):
    rows = collect_sorted_rows(
        queries.table(spark, realistic, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            sorted(
                name
                for statement, name in LICENSE_STATEMENTS.items()
                if statement in text
            ),
        )
        for doc_id, text in rows
    ]
    findings_df = queries.license_findings(spark, realistic)
    assert collect_sorted_rows(
        findings_df, "doc_id", "licenses"
    ) == expected and "Exchange" not in get_executed_plan(findings_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = (
        f"{random_text(random.Random(1), 100_000)} " + " ".join(LICENSE_STATEMENTS) * 40
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, "UNDER THE MIT LICENCE")] * 2,
        (None, "all rights\nreserved"),
    ]
    findings_df = scan_licenses(
        with_conflicting_columns(make_corpus(spark, rows), "findings licenses")
    )
    counts_df = findings_df.selectExpr("doc_id", "size(licenses)", "size(findings)")
    assert collect_sorted_rows(counts_df) == [
        (None, 1, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 5, 200),
        (4, 1, 1),
        (4, 1, 1),
    ]
    assert run_license_scan(spark, []) == []


def test_custom_templates_require_cue_and_break_ties_by_order(spark):
    templates = [
        LicenseTemplate(name, "Share this freely among friends and neighbours.")
        for name in ("first", "second")
    ]
    assert run_license_scan(
        spark, [templates[0].text], templates=templates, cues=["freely"]
    )[0].licenses == ["first"]
    with pytest.raises(ValueError, match="no cue"):
        run_license_scan(spark, [], templates=templates)
