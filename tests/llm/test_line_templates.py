"""Tests that injected boilerplate is removed and all other content is preserved."""

import random

import pytest

from latecast.llm.line_templates import drop_recurring_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    table,
)


def run_line_cleanup(spark, rows, **options) -> dict:
    result = drop_recurring_lines(table(spark, rows), **options).collect()
    return {row.doc_id: (row.text, row.dropped_lines) for row in result}


def word(number: int) -> str:
    """Encode a number as a unique alphabetic token, since digits would be masked."""
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:04}")


def test_drops_recurring_template_lines_except_in_first_document(spark):
    def make_lines(n: int) -> list[str]:
        return [
            (
                "Subscribe  to our newsletter"
                if n % 2
                else " Subscribe to our newsletter\r"
            ),
            f"The story {generate_text(n, 20)}",
            f"Viewed {n * 37} times since 2024-01-{n:02} at https://example.org/{generate_text(n, 1)}",
            "",
            f"Posted by {generate_text(n, 1, 'fr')} in the general forum",
            "Yes.",
            f"{generate_text(0, 70)} {generate_text(n, 1, 'es')} {generate_text(1, 70)}",
            f"{n}000 {n}111 {n}222",
            "Advertisement",
            "a line of only four documents" if n < 4 else generate_text(-n, 6),
        ]

    result = run_line_cleanup(spark, [(n, "\n".join(make_lines(n))) for n in range(12)])
    assert result.pop(0) == ("\n".join(make_lines(0)), [])
    assert result == {
        n: ("\n".join(make_lines(n)[1::2]), [0, 2, 4, 6, 8]) for n in range(1, 12)
    }


def test_recurrence_counts_documents_not_lines_or_duplicate_rows(spark):
    repeated_text = "\n".join(["the same chorus again"] * 9)
    rows = [(1, repeated_text)] * 6 + [
        (n, "nothing but boilerplate") for n in (2, 3, 4, 5, None)
    ]
    expected = {1: (repeated_text, [])} | dict.fromkeys((2, 3, 4, 5, None), ("", [0]))
    assert run_line_cleanup(spark, rows, keep_first=False) == expected


@pytest.mark.parametrize(
    "size, users, boards", [(50, 1000, 100), (8000, 1000, 100), (200, 10, 1)]
)
def test_drops_template_regardless_of_value_frequency(spark, size, users, boards):
    randrange = random.Random(0).randrange
    rows = [
        (
            n,
            f"Posted by {word(randrange(users))} in the {word(randrange(boards))} forum",
        )
        for n in range(size)
    ]
    assert [n for n, (text, _) in run_line_cleanup(spark, rows).items() if text] == [0]


def test_drops_rare_template_sharing_values_with_common_template(spark):
    rows = [
        (n, f"Posted by {word(n % 11)} in the {word(n % 7)} forum") for n in range(300)
    ]
    rows += [(300 + n, f"Posted by {word(n)} on a {word(n)} blog") for n in range(6)]
    rows += [
        (400 + n, f"Posted by {word(n)} in {generate_text(n, 3)}") for n in range(6)
    ]
    non_empty_ids = {
        n for n, (text, _) in run_line_cleanup(spark, rows).items() if text
    }
    assert non_empty_ids == {0, 300, *range(400, 406)}


def test_short_lines_require_exact_match_and_higher_document_frequency(spark):
    def make_lines(n: int) -> list[str]:
        return [
            "Home",
            f"Page {n}",
            " Log  in" if n % 2 else "Log in",
            " ",
            "Yes." if n else "No.",
        ]

    result = run_line_cleanup(spark, [(n, "\n".join(make_lines(n))) for n in range(20)])
    assert result.pop(0) == ("\n".join(make_lines(0)), [])
    assert result == {n: (f"Page {n}\n \nYes.", [0, 2]) for n in range(1, 20)}


def test_constant_fraction_of_long_line_is_measured_in_tokens(spark):
    def make_notice(seed: int, n: int, variable_positions) -> str:
        tokens = [
            word(n) if i in variable_positions else w
            for i, w in enumerate(generate_text(seed, 60).split())
        ]
        return " ".join(["Notice", word(seed), *tokens])

    dense_positions = [i for i in range(60) if i % 5 in (1, 3)]
    position_sets = [range(2, 60, 12), dense_positions, [0, *dense_positions]]
    rows = [
        (
            n,
            "\n".join(
                make_notice(seed, n, positions)
                for seed, positions in enumerate(position_sets)
            ),
        )
        for n in range(8)
    ]
    dropped = {
        n: indices
        for n, (_, indices) in run_line_cleanup(spark, rows + rows[:2]).items()
    }
    assert dropped == {0: []} | dict.fromkeys(range(1, 8), [0, 1])


def test_edge_case_rows_are_unchanged(spark):
    result = drop_recurring_lines(make_edge_case_documents(spark))
    texts = map(tuple, result.select("doc_id", "text").collect())
    assert sorted(texts, key=str) == sorted(
        (row[:2] for row in make_edge_case_rows()), key=str
    )
    assert_extra_columns_preserved(result, {"dropped_lines"})
