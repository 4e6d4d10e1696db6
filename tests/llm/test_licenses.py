"""Tests for license rules, their keyword prefilters and the resolution of overlapping matches."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from latecast.llm.license_rules import RULES, Rule
from latecast.llm.licenses import with_licenses
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
)

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3": ["agpl-3"],
    (
        "GNU General Public License as published by the Free\n"
        " * Software Foundation; either version 2"
    ): ["gpl-2"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "see https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "Dual: GPLv3 or the MIT licence. All rights reserved.": [
        "all-rights-reserved",
        "gpl-3",
        "mit",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit dem Zug; submit license plates under the MIT dome.": [],
    "thunder the mit licenseé": [],
}


def test_assigns_most_specific_license_label(spark):
    texts = [
        f"{generate_text(1, 30)}\n{statement} {generate_text(2, 5)}"
        for statement in LICENSE_STATEMENTS
    ]
    rows = with_licenses(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert (
        dict(zip(LICENSE_STATEMENTS, (row.licenses for row in rows), strict=True))
        == LICENSE_STATEMENTS
    )
    assert all((0 < row.license_score <= 1) == bool(row.licenses) for row in rows)


def test_containing_match_overrides_rule_priority(spark):
    rules = [
        Rule("first", "b", "b c", 0.5),
        Rule("overlapping", "d", "c d", 0.9),
        Rule("containing", "a", "a b c", 0.4),
        Rule("ungated", "absent", "b", 1.0),
    ]
    row = with_licenses(table(spark, [(1, "B, c-d x a b c")]), rules).first()
    assert [(d.start, d.end, d.label, d.suppressed) for d in row.detections] == [
        (0, 2, "first", False),
        (1, 3, "overlapping", True),
        (4, 7, "containing", False),
        (5, 7, "first", True),
    ]
    assert (row.n_words, row.licenses, row.license_score) == (
        7,
        ["containing", "first"],
        0.5,
    )


def test_detects_every_match_in_text_of_repeated_statements(spark):
    result = with_licenses(table(spark, [(1, "cc by nc " * 20_000)]))
    unsuppressed_count_sql = "size(filter(detections, d -> NOT d.suppressed))"
    assert result.selectExpr(unsuppressed_count_sql, "licenses").first() == (
        20_000,
        ["cc-by-nc"],
    )


@pytest.mark.parametrize("first", range(0, len(RULES), 50))
@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 50]:
        match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(match.split()) & set(rule.keywords.split()), rule


def test_scans_edge_case_rows_without_shuffle_or_python_udf(spark):
    result = with_licenses(make_edge_case_documents(spark))
    rows = result.collect()
    assert [(row.licenses, row.license_score) for row in rows] == [([], 0)] * len(
        make_edge_case_rows()
    )
    assert {row.n_words for row in rows} == {0, 1, 4, 60, 30_000}
    assert "Exchange" not in get_physical_plan(
        result
    ) and "Python" not in get_physical_plan(result)
    assert_extra_columns_preserved(result, {"detections"})
