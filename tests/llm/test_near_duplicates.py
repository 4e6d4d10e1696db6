"""Tests for document and vector near-duplicate detection against brute-force baselines."""

import math
import re
from itertools import combinations

import numpy as np
import pytest

from latecast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from latecast.llm.vector_duplicates import vector_duplicate_classes
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    table,
    replace_random_words,
)
from tests.llm.test_components import compute_expected_components
from tests.support import setting

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def get_shingles(text: str | None, size: int) -> set:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowered)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def test_duplicate_clusters_match_brute_force(spark):
    original = generate_text(0, 200)
    passage = generate_text(1, 120)
    # Variants straddle the threshold, so comparing with centres resolves only part of the group.
    texts = [original] + [
        replace_random_words(original, 1 + n % 8, n) for n in range(90)
    ]
    texts.append(generate_text(2, 200))
    for step in range(12):
        texts.append(replace_random_words(texts[-1], 4, step))
    texts += [f"{passage} {generate_text(100 + n, 5 + 2 * n)}" for n in range(15)]
    texts += [
        original.upper(),
        original.replace(" ", "\t\n"),
        original,
        "one two",
        "ONE  two",
    ]
    texts += ["one", "É b c", "é b c", "a b", "", " ", None, None]
    # Jaccard boundary cases: 17 of 20 shared shingles is exactly 0.85, and 16 of 19 is just below.
    texts += [
        generate_text(3, 22),
        generate_text(3, 19),
        generate_text(4, 21),
        generate_text(4, 18),
    ]
    shingles = [get_shingles(text, 3) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    components = compute_expected_components(range(len(texts)), edges)
    config = SimilarityConfig(shingle_words=3, threshold=0.85, block_size=16)
    actual = near_duplicate_classes(table(spark, enumerate(texts)), config).collect()
    assert sorted(actual) == [
        (n, len(shingles[n]), min_id, n == min_id) for n, min_id in components.items()
    ]
    assert (
        components[len(texts) - 3] == len(texts) - 4
        and components[len(texts) - 1] == len(texts) - 1
    )


def test_group_exceeding_centre_replication_is_not_split(spark):
    rows = [(n, f"{generate_text(0, 100)} ending{n}") for n in range(700)] + [
        (700, generate_text(1, 100))
    ]
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        actual = near_duplicate_classes(table(spark, rows)).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        n: n // 700 * 700 for n, _ in rows
    }


def test_keeps_one_edge_case_row_per_cluster(spark):
    deduped_df = drop_near_duplicates(make_edge_case_documents(spark))
    ids = sorted(str(row.doc_id) for row in deduped_df.select("doc_id").collect())
    assert ids == [
        str(-(2**63)),
        "1",
        "2",
        "2",
        "3",
        "4",
        "5",
        "6",
        "7",
        "None",
        "None",
    ]
    assert deduped_df.columns == make_edge_case_documents(spark).columns
    assert_extra_columns_preserved(deduped_df, set())


def test_hot_key_is_partially_deduplicated_before_single_text_shuffle(spark):
    rows = [(0, generate_text(0, 30))] * 600 + [
        (n, generate_text(n, 30)) for n in range(1, 10)
    ]
    deduped_df = drop_near_duplicates(table(spark, rows))
    plan = get_physical_plan(deduped_df)
    # Expect one shuffle for the texts and one for the retained keys.
    assert plan.count("Exchange hashpartitioning") == 2
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert sorted(deduped_df.collect()) == sorted(set(rows))


def test_required_hash_collisions_depend_on_miss_rate():
    assert SimilarityConfig(threshold=1.0).matches() == 64
    assert (
        SimilarityConfig(miss_rate=1e-9).matches()
        < SimilarityConfig().matches()
        < 0.8 * 64
    )
    with pytest.raises(ValueError, match="more coordinates"):
        SimilarityConfig(threshold=0.05)


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.995), (24, 0.98)])
def test_vector_duplicates_match_brute_force(spark, dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(900, dimensions))
    vectors[:300] = vectors[0] + 0.14 * rng.normal(size=(300, dimensions))
    vectors[300:400] = 3 * (vectors[400:500] + 0.2 * rng.normal(size=(100, dimensions)))
    vectors[500:520] = vectors[1]
    labels = np.arange(900) % 2
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    components = compute_expected_components(
        range(900), np.argwhere(adjacency).tolist()
    )
    vectors_df = table(
        spark,
        zip(range(900), vectors.tolist(), labels.tolist(), strict=True),
        VECTORS_SCHEMA,
    )
    actual = vector_duplicate_classes(
        vectors_df, threshold, cell_size=16, block_size=24
    ).collect()
    assert sorted(actual) == [
        (n, adjacency[n].sum(), min_id, n == min_id) for n, min_id in components.items()
    ]


def test_invalid_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 0)]
    duplicates = [
        (30, [1.0, 0.0], 0),
        (30, [1.0, -0.0], 0),
        (None, [1e300, 1.0], 0),
        (31, [1e-300, 0.0], 0),
    ]
    vectors_df = table(spark, rows + duplicates, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS node", "1 AS digest", "1 AS kept"
    )
    expected = [(n, 0, n, True) for n, _, _ in rows] + [
        (n, 3, 30, n == 30) for n, _, _ in duplicates
    ]
    actual = map(tuple, vector_duplicate_classes(vectors_df).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)
