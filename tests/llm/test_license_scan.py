"""Test license signature rules on synthetic notices, overlap resolution, and the word offsets of matched phrases."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, sorted_rows, documents
from trajmill.llm import production, queries
from trajmill.llm.license_scan import (
    CONFIDENCE,
    Detection,
    LicenseScanner,
    default_rules,
    scan_licenses,
    suppress_overlaps,
)

SCANNER = LicenseScanner(default_rules(), {})
NO_ENDORSEMENT_CLAUSE = """Our name may not be used to endorse or promote products derived from this software
without specific prior written permission."""


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
        (" * Licensed under the Apache\n * License, Version 2.0", ["apache-2.0"]),
        ("the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("the GNU Lesser General Public License", ["lgpl"]),
        ("GNU Lesser General Public License v2.1 or later", ["lgpl-2.1-or-later"]),
        ("GNU Affero General Public License version 3", ["agpl-3.0"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
            ["cc-by-nc-sa-4.0"],
        ),
        ("https://creativecommons.org/licenses/by-sa/3.0/", ["cc-by-sa-3.0"]),
        (
            "GPLv2 or the 3-clause BSD license. All rights reserved.",
            ["gpl-2.0", "bsd-3-clause", "all-rights-reserved"],
        ),
        (
            "and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED",
            ["bsd-2-clause"],
        ),
        (f"{NO_ENDORSEMENT_CLAUSE} THIS SOFTWARE IS PROVIDED", ["bsd-3-clause"]),
        (f"{NO_ENDORSEMENT_CLAUSE} 10. THIS PACKAGE IS PROVIDED", ["artistic"]),
        ("Tous droits réservés.", ["all-rights-reserved"]),
        ("Er kam mit dem Zug. Submit license plates to the general public.", []),
    ],
)
def test_most_specific_rule_determines_license(text, labels):
    assert [detection.label for detection in SCANNER.scan(text.encode())[1]] == labels


def test_resolves_overlaps_by_containment_and_priority():
    outer = Detection("outer", "name", 0, 5)
    overlapping = Detection("beside", "name", 4, 7)
    suppressed = [
        ("inside", "name", 1, 3),
        ("later twin", "name", 0, 5),
        ("weaker", "family", 6, 20),
    ]
    disjoint = Detection("far", "notice", 10, 12)
    assert suppress_overlaps(
        [outer, *map(Detection._make, suppressed), disjoint, overlapping]
    ) == [outer, overlapping, disjoint]


def test_every_rule_match_contains_its_keyword():
    rules = default_rules()
    assert len(rules) > 300 and {rule.kind for rule in rules} == CONFIDENCE.keys()
    for rule in rules:

        @settings(max_examples=4)
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(text):
            assert f" {rule.keyword}" in f" {text}"

        assert_contains_keyword()


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, LONG_TEXT + " MIT license")]
    result_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "detections.start", "score"
    )
    assert sorted_rows(result_df) == sorted_rows(
        [*((doc_id, [], 0.0) for doc_id, _ in EDGE_CASE_ROWS), (9, [200_000], 0.8)]
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_reports_all_phrase_matches(spark, data_dir, tmp_path):
    texts = [
        None,
        "",
        "--",
        "MIT_license,mit\nLICENSE émit license mit\xa0license",
        "Lesser General Public License",
    ]
    texts += pq.read_table(data_dir / "documents.parquet")["text"].to_pylist()
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    rows = queries.license_findings(spark, tmp_path).sort("doc_id").collect()
    phrases = [
        (phrase.split(), label) for phrase, label in production.LICENSE_PHRASES.items()
    ]
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            n: label
            for n in range(len(words))
            for phrase, label in phrases
            if words[n : n + len(phrase)] == phrase
        }
        offset_range = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *offset_range,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
    assert rows[4].labels == "gpl,lgpl"
