"""Tests for sequence packing: lossless token ID round trips and packing efficiency."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from latecast.llm.packing import assemble_sequences, pack_pieces, plan_sequences
from latecast.llm.tokens import ID_TYPE, tokenize_into_pieces
from tests.llm.corpus import (
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    table,
)

EDGE_CASE_TEXTS = [
    "It's  İstanbul'S é ́x ΣΑΣ a b\x1fc\x85d 12,5!?",
    "a<|endoftext|>b <|startoftext|> 😀👍🏽 中文\r\n\x0b\x0cend ",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_token_ids(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        " ",
        *(generate_text(n, n, "fr") for n in range(80)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(table(spark, enumerate(texts)), path, capacity=64), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored_ids = [[] for _ in texts]
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(restored_ids[piece.doc_id]) == 64 * piece.piece
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    tokenizer = Tokenizer.from_file(path)
    assert restored_ids == [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts
    ]
    total_tokens = sum(map(len, restored_ids))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) <= 64
    )
    assert len(sequences) <= 1.03 * total_tokens / 64


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9))
def test_each_sequence_maximizes_fill_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in plan_sequences(Counter(lengths), 30):
        for _ in range(repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = [
                longest + sum(c)
                for n in range(len(others) + 1)
                for c in combinations(others, n)
            ]
            assert pattern <= remaining
            assert sum(pattern.elements()) == max(
                total for total in subset_sums if total <= 30
            )
            remaining -= pattern
    assert not remaining


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(0)
    histogram = {
        n: int(1e8 * math.exp(-n / 700) * rng.uniform(0.5, 1)) for n in range(1, 2049)
    }
    plan = list(plan_sequences(histogram, 2048))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(plan) < 5000
    assert sum(repeats for _, repeats in plan) <= 1.001 * total_tokens / 2048


def test_packs_all_edge_case_rows_without_gaps(spark):
    pieces_df = tokenize_into_pieces(make_edge_case_documents(spark)).selectExpr(
        "*", "7 AS rank", "7 AS `offset`"
    )
    rows = pack_pieces(pieces_df).orderBy("sequence_id", "offset").collect()
    assert sum(row.piece == 0 for row in rows) == len(make_edge_case_rows())
    sequence_lengths = Counter()
    for row in rows:
        assert (row.offset, row.rank) == (sequence_lengths[row.sequence_id], 7)
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(table(spark, [(1, 0, 9)], "doc_id long, piece int, length long"), 8)
