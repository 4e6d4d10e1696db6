"""Tests for language identification, evaluated on held-out texts."""

import pytest

from latecast.llm.language import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    table,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    languages = ["en"] * 6 + list(SYLLABLES)
    rows = [
        (n, generate_text(n, 40, languages[n % 10]), languages[n % 10])
        for n in range(1000)
    ]
    return fit_language_model(table(spark, rows, LABELLED_SCHEMA), max_examples=300)


def test_distinguishes_languages_within_a_family(model):
    assert model.families == [["de", "en"], ["es", "fr"]]
    assert model.pairs == [("de", "en"), ("es", "fr")]
    for lang in SYLLABLES:
        for seed in range(2000, 2050):
            predicted, score = model.identify(
                generate_text(seed, 4 + seed % 30, lang).title()
            )
            assert predicted == lang and 0.5 < score <= 1


def test_learns_every_label_regardless_of_label_count(spark):
    def make_text(language: int, n: int) -> str:
        # Each synthetic language has its own three-character alphabet.
        return "".join(chr(0x4E00 + 3 * language + (n + i) % 3) for i in range(12 + n))

    rows = [
        (n, make_text(language, n), f"x{language}")
        for language in range(205)
        for n in range(2)
    ]
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA), max_examples=100)
    assert [model.identify(make_text(n, 2))[0] for n in range(205)] == [
        f"x{n}" for n in range(205)
    ]


def test_prediction_uses_full_text(model):
    assert (
        model.identify(
            f"{generate_text(1, 2000, 'fr')} {generate_text(2, 30_000, 'de')}"
        )[0]
        == "de"
    )


def test_rejects_unseen_scripts_and_texts_without_letters(spark, model):
    texts = [
        generate_text(5000, 20, "es"),
        "это совсем другой язык и другое письмо",
        "12 + 34 ½ _",
        "",
        None,
    ]
    filtered = filter_by_language_score(table(spark, enumerate(texts)), model)
    assert [row.doc_id for row in filtered.collect()] == [0]
    assert {model.identify(text) for text in texts[2:]} == {("und", 0.0)}


def test_fits_and_predicts_on_edge_case_rows(spark):
    documents = make_edge_case_documents(spark)
    result = with_language(documents, fit_language_model(documents))
    rows = result.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (row.lang_pred == "und") == (not (row.text or "").strip())
        assert row.lang_pred in ("und", "en", "fr", "zh") and 0 <= row.score <= 1
    assert_extra_columns_preserved(result, {"lang_pred", "score"})


@pytest.mark.parametrize("label", [None, "en"])
def test_keeps_valid_texts_when_trained_on_at_most_one_language(spark, label):
    rows = [(n, generate_text(n, 30), label) for n in range(20)] + [
        (20, "1 2 3", label)
    ]
    documents = table(spark, rows, LABELLED_SCHEMA)
    assert (
        filter_by_language_score(documents, fit_language_model(documents)).count() == 20
    )
