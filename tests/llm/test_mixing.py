"""Tests for domain posteriors on unlabelled documents and token totals at fitted sampling rates."""

import pytest

from latecast.llm.domains import fit_domain_classifier
from latecast.llm.mixing import mix_documents, with_mixing_rates
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
)

DOMAIN_KEYWORDS = {
    "code": "def return import",
    "law": "hereby whereas clause",
    "news": "today said police",
}
TARGET_WEIGHTS = {"code": 2, "law": 1, "news": 1}


def get_domain(doc_id: int) -> str:
    return ("code", "law", "law", *["news"] * 7)[doc_id % 10]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (n, f"{generate_text(n, 10 + n % 70)} {DOMAIN_KEYWORDS[get_domain(n)]}")
        for n in range(1500)
    ]
    rows += [
        (2000 + n, f"{generate_text(n, 40)} def return hereby clause")
        for n in range(100)
    ]
    return table(spark, rows)


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    rows = [(n, get_domain(n)) for n in range(500)] + [
        (None, "law"),
        (501, None),
        (502, "other"),
    ]
    labels = table(spark, rows, "doc_id long, domain string")
    return fit_domain_classifier(corpus, labels, [*TARGET_WEIGHTS, "never seen"])


def compute_domain_shares(rows, weight_column: str) -> dict[str, float]:
    total = sum(row[weight_column] * row.tokens for row in rows)
    return {
        domain: sum(
            row[weight_column] * row.tokens * row.posteriors[domain] for row in rows
        )
        / total
        for domain in TARGET_WEIGHTS
    }


def test_token_shares_match_target_weights(corpus, classifier):
    result = with_mixing_rates(corpus, classifier, TARGET_WEIGHTS | {"never seen": 1})
    rows = result.collect()
    assert all(
        row.posteriors[get_domain(row.doc_id)] > 0.9
        for row in rows
        if row.doc_id < 2000
    )
    assert all(
        max(row.posteriors.values()) < 0.95 for row in rows if row.doc_id >= 2000
    )
    expected = {"code": 0.5, "law": 0.25, "news": 0.25}
    assert compute_domain_shares(rows, "rate") == pytest.approx(expected, abs=0.005)
    assert compute_domain_shares(rows, "copies") == pytest.approx(expected, abs=0.03)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert "Python" not in get_physical_plan(result)


def test_keeps_minority_domain_and_drops_untargeted_domain_without_upsampling(
    corpus, classifier
):
    mixed = mix_documents(
        corpus.filter("doc_id < 2000"), classifier, {"code": 1, "news": 1}, 1.0
    )
    ids = [row.doc_id for row in mixed.collect()]
    domains = [get_domain(n) for n in ids]
    assert len(set(ids)) == len(ids)
    assert (domains.count("code"), domains.count("law")) == (150, 0)
    assert 100 < domains.count("news") < 180


def test_classifies_minority_domain_from_low_frequency_keywords(spark):
    def make_text(n: int) -> str:
        # Each of the 30 keyword pairs appears in 1/30 of the legal texts.
        keywords = f" statute{n // 4 % 30} ruling{n // 4 % 30}" if n % 4 == 0 else ""
        return generate_text(n, 8) + keywords

    documents = table(spark, [(n, make_text(n)) for n in range(9000)])
    label_rows = [(n, "news" if n % 4 else "law") for n in range(8000)]
    labels = table(spark, label_rows, "doc_id long, domain string")
    classifier = fit_domain_classifier(documents, labels, ["law", "news"])
    for row in classifier.memberships(documents.filter("doc_id >= 8000")).collect():
        assert (row.posteriors[0] > 0.5) == (row.key.doc_id % 4 == 0)


def test_uses_significant_keywords_even_when_rare_within_domain(spark):
    def make_text(n: int) -> str:
        # 1% of the legal texts are in a second language with its own keywords.
        keywords = (
            "decreto ley" if n % 400 == 0 else "statute ruling" if n % 8 == 0 else ""
        )
        return f"{generate_text(n, 8)} {keywords}"

    documents = table(spark, [(n, make_text(n)) for n in range(9000)])
    label_rows = [(n, "news" if n % 4 else "law") for n in range(8000)]
    labels = table(spark, label_rows, "doc_id long, domain string")
    classifier = fit_domain_classifier(documents, labels, ["law", "news"])
    held_out = classifier.memberships(
        documents.filter("doc_id >= 8000 AND doc_id % 400 = 0")
    )
    assert [row.posteriors[0] > 0.9 for row in held_out.collect()] == [True] * 3


def test_near_duplicates_do_not_create_domain_keywords(spark):
    duplicated_text = generate_text(0, 60, "fr")
    rows = [
        (n, f"{generate_text(n, 20)} {DOMAIN_KEYWORDS['news' if n % 4 else 'law']}")
        for n in range(400)
    ]
    rows += [
        (400 + n, f"{duplicated_text} {generate_text(n, n % 3, 'de')}")
        for n in range(40)
    ]
    label_rows = [(n, "news" if n < 400 and n % 4 else "law") for n, _ in rows]
    labels = table(spark, label_rows, "doc_id long, domain string")
    classifier = fit_domain_classifier(table(spark, rows), labels, ["law", "news"])
    first, second = classifier.memberships(
        table(spark, enumerate([duplicated_text, ""]))
    ).collect()
    assert first.posteriors == pytest.approx(second.posteriors)


def test_counts_words_and_punctuation_runs_as_tokens(spark, classifier):
    expected = {
        "It's 12...": 5,
        "a_b\x00c\x7fd\te": 6,
        "été 中文😀": 2,
        "/09:@AZ[`az{": 7,
    }
    result = with_mixing_rates(
        table(spark, enumerate(expected)), classifier, TARGET_WEIGHTS
    )
    assert {row.text: row.tokens for row in result.collect()} == expected


def test_assigns_sampling_rate_to_all_edge_case_rows(spark, classifier):
    result = with_mixing_rates(
        make_edge_case_documents(spark), classifier, TARGET_WEIGHTS
    )
    rows = result.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.rate <= 4 and sum(row.posteriors.values()) == pytest.approx(1)
        for row in rows
    )
    assert {row.tokens for row in rows if not (row.text or "").strip()} == {0}
    assert_extra_columns_preserved(result, {"tokens", "posteriors", "rate", "copies"})


def test_corpus_is_unchanged_without_labels(spark):
    documents = make_edge_case_documents(spark)
    labels = table(spark, [], "doc_id long, domain string")
    mixed = mix_documents(
        documents,
        fit_domain_classifier(documents, labels, list(TARGET_WEIGHTS)),
        TARGET_WEIGHTS,
    )
    assert sorted(mixed.collect(), key=str) == sorted(documents.collect(), key=str)
