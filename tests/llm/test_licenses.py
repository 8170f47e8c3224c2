"""Tests for license detection: held-out accuracy, calibration, confirmation and offsets."""

import textwrap

import numpy as np
import pyarrow as pa
import pytest

from bankfolio.llm.licenses import scan_licenses
from bankfolio.llm.starter.models import license_model
from bankfolio.llm.starter.notices import labelled_paragraphs, templates
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, VERY_LONG_TEXT, documents, sort_rows
from tests.tables import collect_sorted_rows

MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
BSD = """\
Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
"""


def confirmed_families(*texts: str) -> list[list[str]]:
    predictions = license_model()(pa.array(texts))
    return [
        [finding["family"] for finding in findings if finding["similarity"] >= 0.7]
        for findings in predictions
    ]


def test_classifier_is_accurate_and_calibrated_on_held_out_paragraphs():
    texts, families = zip(*labelled_paragraphs(2000, seed=1))
    predictions = license_model()(pa.array(texts))
    pairs = list(zip(predictions, families))
    assert (
        np.mean(
            [
                (findings[0]["family"] if findings else None) == label
                for findings, label in pairs
            ]
        )
        > 0.98
    )
    outcomes = [
        (finding["probability"], finding["family"] == label)
        for findings, label in pairs
        for finding in findings
    ]
    confidence, accuracy = np.mean(outcomes, axis=0)
    assert abs(confidence - accuracy) < 0.02


def test_detects_notices_at_any_position_and_ignores_incidental_mentions(spark):
    families_by_text = {
        "Übersicht 𝒜\nThis library is released under the MIT license\nAll rights reserved.": [
            "MIT",
            "Proprietary",
        ],
        "// SPDX-License-Identifier: LGPL-2.1": ["LGPL"],
        "Photos licensed under CC BY-SA 4.0, text by the club.": ["CC-BY-SA"],
        VERY_LONG_TEXT
        + "\nLicensed under the Apache License, Version 2.0.": ["Apache"],
        "He lost his fishing license.\nThe MIT team released a report.": [],
    }
    rows = [*enumerate(families_by_text), *EDGE_CASE_DOCUMENTS]
    scanned_df = scan_licenses(documents(spark, rows), license_model())
    expected = [(doc_id, families_by_text.get(text, [])) for doc_id, text in rows]
    assert collect_sorted_rows(scanned_df, "doc_id", "families") == sort_rows(expected)
    text = rows[0][1]
    findings = scanned_df.filter("doc_id = 0").first().findings
    assert [text[finding.start : finding.end] for finding in findings] == text.split(
        "\n"
    )[1:]


def test_prediction_without_similar_template_is_reported_as_unconfirmed(spark):
    fragment = "Redistribution and use in source and binary forms, with or without"
    docs = documents(spark, [(1, fragment)])
    (row,) = scan_licenses(docs, license_model()).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("BSD", False)
    ]
    assert row.families == []


def test_line_wrapped_license_texts_are_confirmed(spark):
    families_by_text = {
        "Übersicht 𝒜\n" + MIT: ["MIT"],
        BSD: ["BSD", "Proprietary"],
        MIT.replace("\n", "\r\n"): ["MIT"],
        " * " + BSD.replace("\n", "\n * "): ["BSD", "Proprietary"],
        f"{VERY_LONG_TEXT}\n{MIT}{VERY_LONG_TEXT}": ["MIT"],
    }
    scanned_df = scan_licenses(
        documents(spark, list(enumerate(families_by_text))), license_model()
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "families") == list(
        enumerate(families_by_text.values())
    )
    (finding,) = [
        candidate
        for candidate in scanned_df.filter("doc_id = 0").first().findings
        if candidate.confirmed
    ]
    assert (
        next(iter(families_by_text))[finding.start : finding.end].split("\n")
        == MIT.split("\n")[:3]
    )


@pytest.mark.parametrize("width", [1, 20, 40, 72])
def test_detects_notice_once_at_any_wrap_width(width):
    wrapped = [
        textwrap.fill(text, width, break_long_words=False) for _, text in templates()
    ]
    assert confirmed_families(*wrapped) == [[family] for family, _ in templates()]


def test_detects_all_wrapped_notices_in_one_paragraph():
    text = MIT + "Released under\nthe ISC License.\n" + BSD.replace("\n\n", "\n") + MIT
    assert confirmed_families(text) == [["MIT", "ISC", "Proprietary", "BSD", "MIT"]]


def test_distinguishes_families_of_wrapped_notices_with_shared_wording():
    notice = "modify it under the terms of the GNU\n{} License as published\nby the Free Software"
    names = ["General Public", "Library General Public", "Free Documentation"]
    assert confirmed_families(*map(notice.format, names)) == [
        ["GPL"],
        ["LGPL"],
        ["GFDL"],
    ]


def test_lines_are_not_joined_across_paragraphs_or_documents():
    texts = [
        "All rights\nreserved.",
        "All rights\n \nreserved.",
        "All rights",
        "reserved.",
    ]
    assert confirmed_families(*texts) == [["Proprietary"], [], [], []]
