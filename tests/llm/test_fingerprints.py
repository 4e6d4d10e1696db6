"""Tests for Order MinHash: agreement with its definition and sensitivity to edits."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from latecast.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_similarity,
    order_minhash,
    with_fingerprint,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    table,
    replace_random_words,
)


def estimate_collision_probability(left: str, right: str, trials: int = 600) -> float:
    """Estimate the Order MinHash collision probability of two texts by simulation.

    A trial collides when a random ranking selects the same two occurrence-numbered bigrams from
    both texts, in the same text order.
    """

    def get_numbered_bigrams(text: str) -> list[tuple]:
        words, counts = text.split(), Counter()
        bigrams = zip(words, words[1:], strict=False)
        return [
            (bigram, counts.update([bigram]) or counts[bigram]) for bigram in bigrams
        ]

    sequences = [get_numbered_bigrams(left), get_numbered_bigrams(right)]
    rng = random.Random(0)
    collisions = 0
    for _ in range(trials):
        rank = {kmer: rng.random() for kmer in sequences[0] + sequences[1]}
        first, second = (
            sorted(sorted(seq, key=rank.get)[:2], key=seq.index) for seq in sequences
        )
        collisions += first == second
    return collisions / trials


def test_similarity_approximates_collision_probability(spark):
    head = generate_text(1, 500)
    tail = generate_text(2, 500)
    text = f"{head} {tail}"
    variants = [
        text.replace(" ", "\n"),
        replace_random_words(text, 20, 0),
        replace_random_words(text, 150, 0),
        f"{tail} {head}",
        f"{text} {text}",
        generate_text(3, 1000),
    ]
    fingerprints = (
        order_minhash(column, n_tuples=512) for column in (lit(text), col("text"))
    )
    result = (
        table(spark, enumerate(variants))
        .orderBy("doc_id")
        .select(fingerprint_similarity(*fingerprints))
    )
    scores = [value for (value,) in result.collect()]
    assert scores == pytest.approx(
        [estimate_collision_probability(text, variant) for variant in variants],
        abs=0.09,
    )
    assert (scores[0], scores[-1]) == (1.0, 0.0)
    # The reordered and repeated variants score low despite having nearly the same set of bigrams.
    assert scores[3] < 0.6 and scores[4] < 0.4


def test_tokenizes_by_character_only_in_scripts_without_spaces(spark):
    pairs = [
        ("ab中文cd", "ab 中 文 cd"),
        ("ไทย", "ไ ท ย"),
        ("дом", "д о м"),
        ("😀😀😀", "😀 😀 😀"),
    ]
    fingerprints_match = order_minhash(col("joined")) == order_minhash(col("spaced"))
    rows = (
        table(spark, pairs, "joined string, spaced string")
        .filter(fingerprints_match)
        .collect()
    )
    assert {row.joined for row in rows} == {"ab中文cd", "ไทย"}


def test_edge_case_fingerprints_depend_only_on_words(spark):
    result = with_fingerprint(make_edge_case_documents(spark))
    rows = result.select("text", fingerprint_to_hex(col("fingerprint"))).collect()
    pairs = {(tuple((text or "").split()), hex_digest) for text, hex_digest in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({hex_digest for _, hex_digest in pairs})
    )
    assert {len(hex_digest) for _, hex_digest in pairs} == {512}
    assert "Exchange" not in get_physical_plan(
        result
    ) and "Python" not in get_physical_plan(result)
    assert_extra_columns_preserved(result, {"fingerprint"})
