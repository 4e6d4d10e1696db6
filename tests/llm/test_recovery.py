"""Tests that multi-stage operators return the same results after executor loss."""

import pytest

from latecast.llm import rows
from latecast.llm.line_templates import drop_recurring_lines
from latecast.llm.near_duplicates import near_duplicate_classes
from latecast.llm.packing import pack_pieces
from latecast.llm.sharding import assign_shards
from latecast.llm.tokens import tokenize_into_pieces
from latecast.session import checkpointed
from tests.llm.corpus import generate_text, table, replace_random_words
from tests.support import simulate_executor_loss

OPERATORS = {
    "line_dedup": drop_recurring_lines,
    "near_dedup": near_duplicate_classes,
    "sharding": lambda df: assign_shards(df, 4),
    "packing": lambda df: pack_pieces(tokenize_into_pieces(df)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_recovers_from_lost_shuffle_files_and_cached_blocks(spark, monkeypatch, name):
    texts = [
        replace_random_words(generate_text(n % 20, 150), n % 3, n) for n in range(60)
    ]
    documents_df = table(
        spark, enumerate(f"{text}\nAll rights reserved here" for text in texts)
    )
    expected = sorted(OPERATORS[name](documents_df).collect())

    def checkpoint_then_simulate_executor_loss(df):
        checkpointed_df = checkpointed(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(rows, "checkpointed", checkpoint_then_simulate_executor_loss)
    result_df = OPERATORS[name](documents_df)
    assert sorted(result_df.collect()) == expected
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected
