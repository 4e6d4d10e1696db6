"""Tests for shard assignment against a local prefix-sum reference implementation."""

from collections import Counter

import pytest

from latecast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
)


@pytest.mark.parametrize("n_shards", [1, 8])
def test_written_shards_are_contiguous_balanced_and_complete(spark, tmp_path, n_shards):
    rows = [(n * n - 500, generate_text(n, n % 50, "fr")) for n in range(700)]
    sizes = [len(text.encode()) + 1 for _, text in rows]
    expected = []
    rows_per_shard = Counter()
    bytes_per_shard = Counter()
    byte_offset = 0
    for (doc_id, text), size in zip(rows, sizes, strict=True):
        shard = int((byte_offset + size / 2) * n_shards / sum(sizes))
        expected.append((doc_id, text, size, rows_per_shard[shard], shard))
        rows_per_shard[shard] += 1
        bytes_per_shard[shard] += size
        byte_offset += size
    write_shards(table(spark, rows[::-1]), str(tmp_path / "shards"), n_shards)
    assert sorted(spark.read.parquet(str(tmp_path / "shards")).collect()) == expected
    assert all(
        abs(n_bytes - sum(sizes) / n_shards) <= max(sizes)
        for n_bytes in bytes_per_shard.values()
    )


def test_assigns_slots_to_edge_case_rows_in_one_shuffle_without_python_udfs(spark):
    sharded_df = assign_shards(make_edge_case_documents(spark))
    rows = sharded_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )
    plan = get_physical_plan(sharded_df.select("*"))
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert_extra_columns_preserved(sharded_df, {"size", "shard", "slot"})
