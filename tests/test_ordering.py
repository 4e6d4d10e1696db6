"""Compare order statistics with brute-force results for groups that span many partitions."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, desc, lit, nullif

from latecast.operators import ordering
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    simulate_executor_loss,
    compute_pairwise_auc,
)

SCHEMA = {"id": "int", "grp": "string", "value": "double", "label": "int"}


@pytest.fixture(autouse=True)
def many_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def groups() -> dict[str, list[dict]]:
    """Return a few small groups and one hot group in which a third of the rows share a value."""
    rng = random.Random(3)
    return {
        name: [
            {
                "id": i,
                "grp": name,
                "value": rng.choice([0.0, rng.randint(-20, 20) / 4, rng.random()]),
                "label": rng.randrange(2),
            }
            for i in range(size)
        ]
        for name, size in {"a": 1, "b": 2, "hot": 700, "y": 31, "z": 4}.items()
    }


@pytest.fixture
def values(spark, groups):
    return create_df(spark, SCHEMA, [row for rows in groups.values() for row in rows])


def test_ranks(values, groups):
    ranked_df = ordering.with_rank(values, ["grp"], [desc("value"), "id"], "rank", 1)
    expected = [
        (name, row["id"], rank)
        for name, rows in groups.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r["value"], r["id"])), 1
        )
    ]
    assert_same_rows(ranked_df.select("grp", "id", "rank").collect(), expected)


def test_running_totals_without_groups(values, groups):
    totals_df = ordering.with_running_total(
        values.groupBy("value").count(), [], ["value"], "count"
    )
    all_values = [row["value"] for rows in groups.values() for row in rows]
    expected = [
        (value, sum(other < value for other in all_values), len(all_values))
        for value in set(all_values)
    ]
    assert_same_rows(totals_df.drop("count").collect(), expected)


def test_lower_medians(values, groups):
    histogram_df = values.groupBy("grp", "value").count()
    medians_df = ordering.lower_medians(histogram_df, "grp", "value", "count")
    assert dict(medians_df.collect()) == {
        name: statistics.median_low(row["value"] for row in rows)
        for name, rows in groups.items()
    }


def test_roc_auc_matches_pairwise_auc(values, groups):
    auc_df = ordering.roc_auc(values, "value", "label", ["grp"])
    expected = [
        (name, compute_pairwise_auc((row["value"], row["label"]) for row in rows))
        for name, rows in groups.items()
    ]
    assert_same_rows(auc_df.select("grp", "auc").collect(), expected)


def test_roc_auc_is_scale_invariant(values):
    scaled_df = values.withColumn("value", col("value") * 1e-9)
    auc_rows = [
        ordering.roc_auc(df, "value", "label").first() for df in (values, scaled_df)
    ]
    assert auc_rows[0] == auc_rows[1]


@pytest.mark.parametrize("width", [1.0, 1e-3, 1e-9])
def test_estimated_roc_auc_stays_within_tolerance_for_narrow_score_ranges(
    values, groups, width
):
    scored_df = values.withColumns(
        {"grp": nullif("grp", lit("hot")), "value": (col("value") + 5) / 10 * width}
    )
    auc_df = ordering.estimated_roc_auc(
        scored_df, "value", "label", ["grp"], tolerance=0.001
    )
    expected = {
        None if name == "hot" else name: compute_pairwise_auc(
            (row["value"], row["label"]) for row in rows
        )
        for name, rows in groups.items()
    }
    actual = {name: row.auc for name, row in collect_by_key(auc_df, "grp").items()}
    assert actual == pytest.approx(expected, abs=0.001)


def test_results_are_deterministic_after_executor_loss(spark, values):
    ranked_df = ordering.with_rank(values, ["grp"], ["value", "id"], "rank", 1)
    for result_df in (ranked_df, ordering.roc_auc(values, "value", "label", ["grp"])):
        rows_before = result_df.collect()
        simulate_executor_loss(spark)
        assert_same_rows(result_df.collect(), rows_before)
