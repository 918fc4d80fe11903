import textwrap

import pytest

from docklens.llm.license_templates import TEMPLATES, LicenseTemplate
from docklens.llm.licenses import scan_licenses
from docklens.llm.tables import read_table
from tests.llm.corpora import (
    make_df,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)

MIT = " ".join(TEMPLATES[0].text.split())


def run_license_scan(texts, **options):
    return sorted(scan_licenses(make_df(enumerate(texts)), **options).collect())


def test_detects_every_template_standalone_in_prose_and_in_comments():
    def format_as_comment(text):
        return textwrap.indent(
            textwrap.fill(" ".join(text.upper().split()), 40, break_long_words=False),
            " * ",
        )

    formatters = [
        str,
        lambda text: f"{prose(1, 300)} {text} {prose(2, 300)}",
        format_as_comment,
    ]
    rows = run_license_scan(
        [formatter(template.text) for template in TEMPLATES for formatter in formatters]
    )
    assert [
        [(finding.license, finding.differences) for finding in row.findings]
        for row in rows
    ] == [[(template.license, [])] for template in TEMPLATES for _ in formatters]


def test_wording_differences_determine_license_match():
    # These notices are intentionally modified.
    cases = {
        MIT.replace("any person", "anyone"): (["MIT"], [("any person", "anyone")]),
        MIT.replace("hereby granted", "hereby not granted"): ([], [("", "not")]),
        "Licensed under the MIT Licence": (["MIT"], [("released", "")]),
        "This page is not released under the MIT License.": ([], [("", "not")]),
        "Released under the Acme License.": ([], [("mit", "acme")]),
        "Licensed under the Apache License, Version 1.1": ([], [("2.0", "")]),
        "licensed under the GNU General Public License, version 9": ([], None),
    }
    for row, (licenses, differences) in zip(
        run_license_scan(cases), cases.values(), strict=True
    ):
        assert row.licenses == licenses, row
        assert differences is None or row.findings[0].differences == differences


def test_reports_each_notice_with_offsets():
    text = f"© École. All rights reserved. {prose(3, 100_000)}\nLicensed under CC BY-NC 4.0. All rights reserved"
    (row,) = run_license_scan([text])
    assert [text[finding.start : finding.end] for finding in row.findings] == [
        "All rights reserved",
        "Licensed under CC BY-NC 4.0",
        "All rights reserved",
    ]
    assert row.licenses == ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]
    assert all(finding.saved_bytes > 0 for finding in row.findings)


def test_no_findings_for_null_empty_or_non_license_text():
    texts = [
        None,
        "",
        "",
        "license " * 300,
        "She lost her driving license, and all seats were reserved for the public.",
    ]
    rows = scan_licenses(
        with_clashing_columns(make_df((None, text) for text in texts))
    ).collect()
    assert [(row.licenses, row.findings) for row in rows] == [([], [])] * len(texts)
    assert preserves_clashing_columns(rows)
    assert run_license_scan([]) == []


def test_custom_templates_require_cue():
    custom_templates = [
        LicenseTemplate("Beer", "If we meet some day you can buy me a beer in return.")
    ]
    with pytest.raises(ValueError, match="no cue"):
        run_license_scan([], templates=custom_templates)
    assert run_license_scan(
        [custom_templates[0].text], templates=custom_templates, cues="beer"
    )[0].licenses == ["Beer"]


def test_corpus_licenses_match_substring_search(spark, data_dir):
    rows = scan_licenses(read_table(spark, data_dir, "documents")).collect()
    for row in rows:
        assert row.licenses == sorted(
            {
                template.license
                for template in TEMPLATES
                if template.text.lower() in row.text.lower()
            }
        )
    assert len({name for row in rows for name in row.licenses}) >= 4
