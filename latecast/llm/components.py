"""Connected components, computed by distributed star contraction or locally in a bounded tile."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from latecast.llm.rows import checkpoint_and_release, with_group_totals


def with_component_ids(nodes: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` has columns (node, first_id, ...) and ``raw_edges`` has (node, other). Large-star and
    small-star steps alternate until every component is a star rooted at its minimum node (Kiveris
    et al., 2014). In practice the number of iterations is logarithmic, even for long chains.
    """
    edges = raw_edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = checkpoint_and_release(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_release(_small_star(_large_star(edges)))
    with_roots = nodes.join(edges, "node", "left").withColumn(
        "root", coalesce("other", "node")
    )
    with_ids = with_group_totals(
        with_roots, ["root"], "node", component_id=F.min("first_id")
    )
    return with_ids.drop("root", "other")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    node_stats = neighbours.agg(count("*").alias("n"), F.min("other").alias("low"))
    return node_stats.filter((col("low") < col("node")) & (col("n") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), ["node"], "other", low=F.min("other")
    )
    larger_neighbours = neighbours.filter(col("other") > col("node"))
    return larger_neighbours.select(
        col("other").alias("node"), least("node", "low").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours = with_group_totals(edges, ["node"], "other", low=F.min("other"))
    source_node = when(col("other") == col("low"), col("node")).otherwise(col("other"))
    return neighbours.select(
        source_node.alias("node"), col("low").alias("other")
    ).distinct()


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component, given edges as (left, right) pairs."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
