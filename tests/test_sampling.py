"""Split, fold and subsample assignments are balanced and depend only on the key and seed."""

import math
from collections import Counter

import pytest

from latecast.operators import sampling
from latecast.plans import preparation
from tests.support import collect_by_key, create_df


def _collect_draws(df, seed: int = sampling.SEED) -> dict:
    split_df = sampling.with_split(df, seed=seed)
    assigned_df = sampling.with_fold(
        sampling.with_subsample(split_df, 0.5, seed), seed=seed
    )
    return collect_by_key(assigned_df, "order_item_id")


@pytest.mark.parametrize(
    "query, column, shares",
    [
        (preparation.train_test_split, "split", {"train": 0.8, "test": 0.2}),
        (preparation.training_subsample, "sampled", {True: 0.4, False: 0.6}),
        (
            preparation.cv_fold_assignment,
            "fold",
            {None: 0.2} | dict.fromkeys(range(3), 0.8 / 3),
        ),
    ],
)
def test_proportions_hold_per_label_and_key_range(
    spark, generated_tables, query, column, shares
):
    rows = sorted(query(spark, generated_tables).collect())
    assert {row.label for row in rows} == {0, 1}
    midpoint = len(rows) // 2
    label_subsets = ([row for row in rows if row.label == label] for label in (0, 1))
    for subset in (rows, rows[:midpoint], rows[midpoint:], *label_subsets):
        counts = Counter(row[column] for row in subset)
        assert set(counts) == set(shares)
        for value, share in shares.items():
            assert abs(counts[value] - share * len(subset)) <= 2 * math.sqrt(
                len(subset)
            )


def test_assignments_depend_on_seed_but_not_partitioning_or_other_rows(spark):
    df = spark.range(-500, 500).toDF("order_item_id")
    all_assignments = _collect_draws(df)
    subset_assignments = _collect_draws(df.filter("order_item_id > 100").repartition(7))
    assert subset_assignments.items() < all_assignments.items()
    assert _collect_draws(df, seed=43) != all_assignments


def test_subsample_and_folds_exclude_test_split(spark):
    for row in _collect_draws(spark.range(500).toDF("order_item_id")).values():
        assert (row.fold is None) == (row.split == "test")
        assert not (row.sampled and row.split == "test")


@pytest.mark.parametrize(
    "labels, weights",
    [
        ([0, 0, 0, 1, None, -1], [1, 1, 1, 3, 1, 1]),
        ([1, 1], [0.5, 0.5]),
        ([0, 0], [1, 1]),
    ],
)
def test_class_weights(spark, labels, weights):
    df = create_df(spark, {"label": "int"}, [{"label": label} for label in labels])
    assert [row.weight for row in sampling.with_class_weight(df).collect()] == weights
