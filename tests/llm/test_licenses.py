"""Test that license notices are detected at any offset, with no false positives."""

from itertools import pairwise
from random import Random

import pytest

from dbvitals.llm.license_texts import LicenseTemplate, build_standard_templates
from dbvitals.llm.licenses import ROWS_PER_BAND, compute_num_bands, scan_licenses
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, VOCABULARY, documents, prose
from tests.rows import values


def test_detects_each_license_template_at_any_offset(spark):
    rng = Random(1)
    templates = build_standard_templates()
    texts = [
        " ".join([*prose(rng, i), template.text.upper(), *prose(rng, i % 3)])
        for i, template in enumerate(templates)
    ]
    matches = values(
        scan_licenses(documents(spark, enumerate(texts))), "matches", by="doc_id"
    )
    for template, text, [match] in zip(templates, texts, matches, strict=True):
        assert (match["license"], match["containment"]) == (template.license, 1)
        assert text[match["start"] : match["end"]] == template.text.upper().rstrip(".")


def test_edited_notice_detection_matches_brute_force_containment(spark):
    rng = Random(2)
    notices = [rng.sample(VOCABULARY[500:], size) for size in (6, 13, 26, 27, 90, 400)]
    texts = []
    for i in range(300):
        edit_rate = rng.uniform(0, 0.2)
        edited_notice = [
            "edit" if rng.random() < edit_rate else word for word in notices[i % 6]
        ]
        texts.append([*prose(rng, rng.randrange(700)), *edited_notice, *prose(rng, 50)])

    def find_expected_licenses(text):
        shingles = set(pairwise(text))
        containments = (
            len(shingles & set(pairwise(notice))) / (len(notice) - 1)
            for notice in notices
        )
        return [
            str(i) for i, containment in enumerate(containments) if containment >= 0.8
        ]

    templates = [
        LicenseTemplate(str(i), " ".join(notice)) for i, notice in enumerate(notices)
    ]
    result_df = scan_licenses(
        documents(spark, enumerate(map(" ".join, texts))), templates
    )
    expected = list(map(find_expected_licenses, texts))
    assert values(result_df, "licenses", by="doc_id") == expected
    assert 50 < sum(map(bool, expected)) < 250


def test_num_bands_is_minimal_for_target_false_negative_rate():
    num_bands = compute_num_bands(0.15, 1e-4)
    band_miss_prob = 1 - 0.15**ROWS_PER_BAND
    assert band_miss_prob**num_bands <= 1e-4 < band_miss_prob ** (num_bands - 1)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_doc = (1, f"All rights reserved. {LONG_TEXT} Released under the MIT License")
    result_df = scan_licenses(
        documents(
            spark, [*EDGE_CASE_ROWS, long_doc, (2, "All rights"), (3, "reserved")]
        )
    )
    actual = values(result_df, "doc_id", "licenses", by="doc_id")
    assert [doc_id for doc_id, _ in actual] == [-6, -6, -5, -4, -3, -2, -1, 1, 2, 3]
    assert [row for row in actual if row[1]] == [
        (1, ["LicenseRef-All-Rights-Reserved", "MIT"])
    ]
    assert scan_licenses(documents(spark)).isEmpty()
    assert values(scan_licenses(documents(spark, [(1, "text")]), []), "licenses") == [
        []
    ]
    with pytest.raises(ValueError, match="under 2 words"):
        scan_licenses(documents(spark), [LicenseTemplate("short", "MIT")])
