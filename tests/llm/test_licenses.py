"""Tests for license scanning. Notices that differ from a real license's wording are synthetic."""

import textwrap

import pytest

from coldlake.llm.license_templates import TEMPLATES
from coldlake.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_sentence,
)


def findings(spark, texts, **options):
    findings_by_id = collect_by_id(
        scan_licenses(create_documents_df(spark, texts), **options), "findings"
    )
    return [findings_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.mark.parametrize("context", [0, 3, 7, 20, 50, 300])
def test_detects_every_template_in_wrapped_comment(spark, context):
    texts = [
        f"{generate_sentence(context, doc_id)}\n{textwrap.fill(text.upper(), 40, subsequent_indent=' * ')}\n"
        + generate_sentence(context, -doc_id)
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    actual = [
        [(finding.license, finding.wording) for finding in doc_findings]
        for doc_findings in findings(spark, texts)
    ]
    assert actual == [[(name, "exact")] for name, _ in TEMPLATES]


def test_wording_disambiguates_templates_with_similar_compression_scores(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 2.": (
            "GPL-2.0",
            "exact",
        ),
        "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "exact"),
        "Licensed under CC BY-NC-SA 4.0.": ("CC-BY-SA-4.0", "altered"),
        "Distributed under the MIT License.": ("MIT", "reworded"),
        "Licensed under the Apache License, Version 1.1.": ("Apache-2.0", "altered"),
        "See also the Mozilla Public License, version 2.0.": ("MPL-2.0", "altered"),
        "This file is not licensed under the MIT License.": ("MIT", "altered"),
    }
    actual = [
        (finding.license, finding.wording)
        for (finding,) in findings(spark, list(cases))
    ]
    assert dict(zip(cases, actual)) == cases


def test_reports_missing_and_added_words(spark):
    mit_template = next(text for name, text in TEMPLATES if name == "MIT")
    text = mit_template.replace("and/or sell", "but never sell").replace("hereby ", "")
    (row,) = scan_licenses(create_documents_df(spark, [text])).collect()
    (finding,) = row.findings
    assert (finding.missing, finding.added) == (
        ["hereby", "and", "or"],
        ["but", "never"],
    )
    assert (finding.license, finding.wording, row.licenses) == ("MIT", "altered", [])
    assert finding.saved_bytes > 100


def test_detects_multiple_notices_at_end_of_long_text(spark):
    notices = [
        "Released under the MIT License",
        "Licensed under CC BY 4.0",
        "All rights reserved",
    ]
    text = f"{generate_sentence(200_000, 1)} {'. '.join(notices * 2)}."
    (row,) = scan_licenses(create_documents_df(spark, [text])).collect()
    assert [
        text[finding.start : finding.end] for finding in row.findings
    ] == notices * 2
    assert row.licenses == ["CC-BY-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]


def test_ignores_license_keywords_in_ordinary_prose(spark):
    texts = [
        "Her driving license was released to the police under the bridge.",
        "All seats are reserved, by permission.",
        "He was released under the terms of his bail.",
        "Pubs are licensed under the law.",
        *EDGE_CASE_TEXTS,
    ]
    assert findings(spark, texts) == [[]] * len(texts)


def test_custom_templates_require_matching_cue(spark):
    custom_templates = [("House", "Sharing is for staff of the house only")]
    ((finding,),) = findings(
        spark, [custom_templates[0][1]], templates=custom_templates, cues=["sharing"]
    )
    assert finding.license == "House"
    with pytest.raises(ValueError, match="House"):
        findings(spark, [], templates=custom_templates)
