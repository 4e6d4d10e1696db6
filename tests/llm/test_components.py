"""Tests for connected components, tiling and salted group aggregation."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, count, spark_partition_id

from latecast.llm.components import find_local_roots, with_component_ids
from latecast.llm.rows import bounded_sample, with_group_totals
from latecast.llm.tiles import assign_tiles
from tests.llm.corpus import table


def compute_expected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_finds_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(80), 80)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, n) for n in range(100, 140)),
        (160, 160),
    ]
    nodes = table(spark, [(n, n) for n in range(170)], "node long, first_id long")
    result = with_component_ids(nodes, table(spark, edges, "node long, other long"))
    expected = compute_expected_components(range(170), edges)
    assert {row.node: row.component_id for row in result.collect()} == expected
    assert dict(enumerate(find_local_roots(170, *np.array(edges).T))) == expected


def test_tiles_are_bounded_and_cover_each_probe_target_pair_once(spark):
    rows = [("hot", n, n % 3 == 0, 1) for n in range(300)]
    rows += [
        ("no probe", 400, False, 1),
        ("no probe", 401, False, 1),
        ("lone", 402, True, 1),
    ]
    members = table(spark, rows, "group string, node long, probe boolean, weight int")
    tiles = {}
    for assignment in assign_tiles(members, 20).collect():
        tiles.setdefault(assignment.tile, []).append(assignment)
    pair_counts = Counter(
        (probe.node, target.node)
        for assignments in tiles.values()
        for probe in assignments
        for target in assignments
        if probe.is_probe and target.is_target
    )
    assert pair_counts == Counter(
        (probe, n) for probe in range(0, 300, 3) for n in range(300)
    )
    assert max(map(len, tiles.values())) < 80


def test_group_totals_spread_skewed_key_across_partitions(spark):
    df = (
        spark.range(6000)
        .selectExpr("id", "if(id < 4000, 0, id) AS group")
        .hint("merge")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = with_group_totals(df, ["group"], "id", col("n") > 1, n=count("*"))
        partition_counts = result.groupBy(spark_partition_id(), "n").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {row.n for row in partition_counts} == {4000}
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) < 1500


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n), 50, "id").collect() for n in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert 30 <= len(samples[0]) <= 50
