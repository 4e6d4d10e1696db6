"""Tests for PII patterns against reference regexes, and for the tagger on unseen sentences.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from latecast.llm.personal_data import fit_tagger, redact_spans, with_personal_data
from latecast.llm.pii_patterns import find_pattern_spans
from latecast.llm.skip_chain import SkipChainModel
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [
        (n, f"{generate_text(n, 12)}. {generate_text(-n, 25).capitalize()}.")
        for n in range(60)
    ]
    annotated_rows = [
        (f"ask colleague {name} now", [("name", 14, 19)])
        for name in map("Zob{}a".format, "bcdfghklmnpr")
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return fit_tagger(
        table(spark, texts), spark.createDataFrame(annotated_rows, schema)
    )


def found(model: SkipChainModel, text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in model.spans(text)]


def find_expected_spans(text: str) -> list[tuple]:
    def is_valid_card(digits: str) -> bool:
        luhn_digits = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: is_valid_card(re.sub(r"\D", "", match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(re.sub(r"\D", "", match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = (
    "a é 😀 @ . - _ + ( ) 0 1 255 256 1.2 4111 b.c 4111111111111111 +1555010".split()
    + [" "]
)


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_pattern_spans_match_reference_implementation(text):
    assert find_pattern_spans(text) == find_expected_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@a", "+1(", "a@b.c "])
def test_repetitive_input_does_not_cause_catastrophic_backtracking(unit):
    assert len(find_pattern_spans(unit * 200_000)) == {
        "1.": 50_000,
        "a@b.c ": 200_000,
    }.get(unit, 0)


def test_label_propagates_to_distant_mentions(tagger):
    filler = generate_text(1, 500)
    text = f"We met Dr. Quillon at noon. {filler}. Quillon left, so we thank Quillon in Paris."
    assert found(tagger, text) == [("name", "Quillon")] * 3
    assert found(tagger, text.replace("Dr. ", "")) == []
    unary_model = SkipChainModel(
        tagger.rows, tagger.word_weights, tagger.edge_weights * 0
    )
    assert len(unary_model.spans(text)) < 3


@pytest.mark.parametrize(
    ("text", "added"),
    [
        (
            "Write to ana.okafor@example.com today. Okafor answers fast.",
            [("name", "Okafor")],
        ),
        (
            "It is +1 (415) 555-0132 or just 555-0132, since 1987.",
            [("number", "555-0132")],
        ),
        ("password=hunter2 and then hunter2 again", [("secret", "hunter2")] * 2),
        ("and my name is Jorun Vastel, from Oslo", [("name", "Jorun Vastel")]),
        ("please ask colleague Tirmak now", [("name", "Tirmak")]),
        ("Licensed under the Apache License, Version 2.0.", []),
        ("BUY!! NOW,!! CHEAP!! Deal Deal Deal Deal", []),
    ],
)
def test_tagger_detects_pii_missed_by_patterns(tagger, text, added):
    pattern_matches = [
        (kind, text[start:end]) for kind, start, end in find_pattern_spans(text)
    ]
    assert found(tagger, text) == pattern_matches + added


def test_belief_propagation_on_tree_matches_exact_marginals():
    rng = np.random.default_rng(0)
    model = SkipChainModel({}, rng.normal(size=(3, 4)), rng.normal(size=(3, 4, 4)))
    edges = np.array([(0, 1, 0, 1.0), (1, 2, 1, 1.0)])
    node_beliefs, _ = model.beliefs(np.arange(3)[:, None], np.full(3, -1), edges)
    joint = np.einsum(
        "a,b,c,ab,bc->abc", *np.exp(model.word_weights), *np.exp(model.edge_weights[:2])
    )
    expected = [joint.sum(axis=axes) / joint.sum() for axes in ((1, 2), (0, 2), (0, 1))]
    assert np.allclose(node_beliefs, expected)


def test_spans_use_code_point_offsets_and_can_be_redacted(spark, tagger):
    rows = [
        (1, "😀 é bo@example.com, 10.0.0.1 and +4222222222222."),
        (2, None),
        (3, ""),
    ]
    tagged_df = with_personal_data(table(spark, rows), tagger).orderBy("doc_id")
    redacted = tagged_df.select(redact_spans(col("text"), col("spans"))).collect()
    assert [text for (text,) in redacted] == [
        "😀 é [email], [ip] and [phone].",
        None,
        "",
    ]


def test_edge_case_rows_have_no_personal_data(spark, tagger):
    tagged_df = with_personal_data(make_edge_case_documents(spark), tagger)
    assert [row.spans for row in tagged_df.collect()] == [[]] * len(
        make_edge_case_rows()
    )
    assert_extra_columns_preserved(tagged_df, {"spans"})
