"""Tests for license detection rules, keyword prefiltering and overlap resolution."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabgrid.llm import queries, queries_sql
from cabgrid.llm.licenses import (
    LicenseRule,
    LicenseScanner,
    scan_licenses,
    standard_rules,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_numbered_docs,
    make_edge_case_docs,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

SCANNER = LicenseScanner(standard_rules())

# Synthetic license notices and their expected labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "see https://creativecommons.org/licenses/by/4.0/": ["cc-by-4.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: GPL-3.0 OR BSD-3-Clause": ["gpl-3.0", "bsd-3-clause"],
    "SPDX-License-Identifier: Homemade": ["unknown"],
    "This is NOT licensed under the MIT License.": ["disclaimed"],
    "Copyright © 2020 Nobody. Tous droits réservés.": [
        "copyright",
        "all-rights-reserved",
    ],
    "Submit license plates; the mitten is reserved. An Apache 2 km away.": [],
}


def accepted(scanner: LicenseScanner, text: str) -> list[str]:
    return [
        label
        for label, *_, suppressed in scanner.scan(text.encode())["detections"]
        if not suppressed
    ]


@pytest.mark.parametrize("notice", NOTICES)
def test_most_specific_rule_takes_precedence(notice):
    assert accepted(SCANNER, notice) == NOTICES[notice]


def test_keyword_prefilter_has_no_false_negatives():
    rules = standard_rules()
    assert len(rules) > 300

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.data())
    def assert_rules_match(rule_batch, data):
        for rule in rule_batch:
            text = data.draw(
                st.from_regex(rule.pattern.replace("[^ ]", "[a-z]"), fullmatch=True)
            )
            detections = SCANNER.scan(text.encode())["detections"]
            assert (rule.label, rule.kind) in {
                detection[:2] for detection in detections
            }, text

    for start in range(0, len(rules), 20):
        assert_rules_match(rules[start : start + 20])


def test_resolves_overlaps_by_priority_then_containment():
    def detect_labels(*rule_specs: tuple[str, int]) -> list[str]:
        rules = [
            LicenseRule(pattern, "name", 1, priority, pattern[0], pattern)
            for pattern, priority in rule_specs
        ]
        return accepted(LicenseScanner(rules), "a b c d")

    assert detect_labels(("a b c", 1), ("b", 2)) == ["b"]
    assert detect_labels(("b", 1), ("a b c", 1)) == ["a b c"]
    assert detect_labels(("a b", 1), ("b c", 1)) == ["a b", "b c"]
    assert detect_labels(("a b", 3), ("b c", 2), ("c d", 1)) == ["a b", "c d"]
    assert detect_labels(("a .", 1), ("a b", 1)) == ["a ."]


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_docs()), "n_words", "detections"
    )
    rows = scan_licenses(docs).collect()
    assert_conflicting_columns_preserved(rows)
    assert [row.detections for row in rows] == [[]] * len(make_edge_case_docs())
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_retains_all_base_phrase_matches(spark, tmp_path):
    texts = [
        "cc by CC_BY\ncc by",
        "mit licenseé mit\xa0license",
        f"{generate_text(0, 50_000)} MIT-License",
    ]
    docs = documents(
        spark, make_numbered_docs([*NOTICES, *texts]) + make_edge_case_docs()
    )
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (str(tmp_path), sample_dir("sf0.01")):
        rows = queries.document_licenses(spark, data_dir).collect()
        assert_same_rows(
            [row[:6] for row in rows],
            fetch_sql_rows(data_dir, queries_sql.BASE_PHRASES),
        )
        for row in rows:
            labels = row.labels.split(",")
            assert labels == sorted(set(labels)) and {*row.base_labels.split(",")} <= {
                *labels,
                "",
            }
            assert (0 < row.score <= 1) if row.labels else row.score == 0
