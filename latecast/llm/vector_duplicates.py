"""Near-duplicate detection for embeddings using an exact metric range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance (the radius).
Each vector's home cell is the Voronoi cell of its nearest pivot. If two matching vectors are in
different cells, the segment between them crosses the boundary of those cells, so by the triangle
inequality one of them is within half the radius of it. Such vectors are replicated to the
neighboring cell, which allows each cell to be joined independently.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from latecast.llm.components import find_local_roots, with_component_ids
from latecast.llm.rows import bounded_sample, checkpoint_and_release
from latecast.llm.tiles import (
    Tile,
    combine_batches,
    gather_tiles,
    assign_tiles,
    read_tiles,
)

_MIN_PIVOTS = 8
_MATMUL_BATCH_SIZE = 512

# Widens the boundary margin so that rounding errors can add a replica but never drop one.
_ROUNDING_TOLERANCE = 1e-7


def vector_duplicate_classes(
    embeddings: DataFrame,
    threshold: float = 0.98,
    cell_size: int = 256,
    max_pivots: int = 4096,
    block_size: int = 1024,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row (vec_id, n_links, component_id, kept) per input row (vec_id, embedding, label).
    Other input columns are ignored.

    Two rows match if they have the same label and vector dimension and their cosine similarity, in
    double precision, is at least ``threshold``. Exact duplicates also match each other. Rows never
    match if the label is null, or the vector is null, empty, all zeros or has a null or non-finite
    element. ``component_id`` is the minimum ID in the component, and ``kept`` flags the rows with
    that ID. A component with only null IDs has a null ``component_id`` and is kept.

    One pivot is sampled per ``cell_size`` vectors in the largest label group, up to ``max_pivots``,
    and large cells are joined in blocks of ``block_size``. These three settings do not affect the
    result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1.")
    digest = struct(
        xxhash64("label", "embedding").alias("low"),
        xxhash64(size("embedding"), "embedding", "label").alias("high"),
    ).alias("digest")
    grouped = embeddings.filter(_is_comparable()).groupBy("label", "embedding")
    nodes = checkpoint_and_release(
        grouped.agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        ).select("*", digest, monotonically_increasing_id().alias("node"))
    )
    cells = _assign_cells(
        _sample_pivots(nodes, cell_size, max_pivots), math.sqrt(2 - 2 * threshold)
    )
    node_cells = checkpoint_and_release(
        nodes.select("node", "label", "copies", "embedding", cells.alias("cells"))
    )
    edges = checkpoint_and_release(_join_cells(node_cells, threshold, block_size))
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_ids(nodes.drop("label", "embedding"), edges)
    components = components.join(degrees, "node", "left")
    row_digests = embeddings.select(
        "vec_id", when(_is_comparable(), digest).alias("digest")
    )
    component_id = coalesce("component_id", "vec_id")
    return row_digests.join(components, "digest", "left").select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _sample_pivots(
    nodes: DataFrame, cell_size: int, max_pivots: int
) -> list[Sequence[float]]:
    max_label_count = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    n_pivots = min(max(max_label_count // cell_size, _MIN_PIVOTS), max_pivots)
    return [
        row.embedding for row in bounded_sample(nodes, n_pivots, "digest").collect()
    ]


def _assign_cells(pivots: list[Sequence[float]], radius: float) -> Column:
    """Return an array column of each vector's home cell followed by its replica cells.

    Vectors whose dimension matches no pivot are assigned to a single cell.
    """
    pivots_by_dim = {
        dim: _l2_normalize(np.array([pivot for pivot in pivots if len(pivot) == dim]))
        for dim in set(map(len, pivots))
    }

    def find_cells(vectors: np.ndarray, centers: np.ndarray) -> list[list[int]]:
        similarities = _l2_normalize(vectors) @ centers.T
        home_cells = similarities.argmax(axis=1)
        # A vector's distance to the boundary between its home pivot and another pivot is the
        # similarity gap divided by the distance between the two pivots.
        similarity_gaps = similarities.max(axis=1, keepdims=True) - similarities
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * centers[home_cells] @ centers.T, 0)
        )
        replica_mask = (
            similarity_gaps <= pivot_distances * radius / 2 + _ROUNDING_TOLERANCE
        )
        replica_mask[np.arange(len(home_cells)), home_cells] = False
        return [
            [home, *np.flatnonzero(row)]
            for home, row in zip(home_cells, replica_mask, strict=True)
        ]

    @arrow_udf("array<int>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        cells_by_row = {}
        dims = pc.list_value_length(vectors).to_numpy()
        for dim, centers in pivots_by_dim.items():
            row_indices = np.flatnonzero(dims == dim)
            for start in range(0, len(row_indices), _MATMUL_BATCH_SIZE):
                block_indices = row_indices[start : start + _MATMUL_BATCH_SIZE]
                block = (
                    vectors.take(block_indices).flatten().to_numpy().reshape(-1, dim)
                )
                cells_by_row.update(
                    zip(block_indices, find_cells(block, centers), strict=True)
                )
        return pa.array(
            [cells_by_row.get(row, [0]) for row in range(len(vectors))],
            pa.list_(pa.int32()),
        )

    return assign_cells_udf("embedding")


def _join_cells(node_cells: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Self-join each cell on similarity, returning one row per tile and matched node.

    Each row holds the node's match count and the root of its component within that tile.
    """
    members = node_cells.select("*", posexplode("cells").alias("place", "cell")).select(
        struct("label", size("embedding").alias("length"), "cell").alias("group"),
        "node",
        (col("place") == 0).alias("probe"),
        lit(1).alias("weight"),
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from combine_batches(
                _join_tile(tile, threshold) for tile in read_tiles(batch)
            )

    tiles = gather_tiles(assign_tiles(members, block_size), node_cells.drop("label"))
    return tiles.mapInArrow(join_partition, "node long, other long, n_links long")


def _join_tile(tile: Tile, threshold: float) -> pa.RecordBatch | None:
    """Compare a cell's own vectors with each other and with replicas, counting each pair once."""
    probes, targets = tile.probes, tile.targets
    nodes = tile.column("node")
    vectors = _l2_normalize(tile.matrix("embedding"))
    is_match = (vectors[probes] @ vectors[targets].T >= threshold) & (
        probes[:, None] != targets
    )
    if not is_match.any():
        return None
    cell = tile.name["group"]["cell"].as_py()
    cells = tile.members.field("cells")
    home_cells = pc.list_element(cells, 0).to_numpy()[targets]
    cell_ids = cells.flatten().to_numpy()
    in_cell = np.zeros((len(nodes), cell_ids.max() + 1), bool)
    in_cell[
        np.repeat(np.arange(len(nodes)), cells.value_lengths().to_numpy()), cell_ids
    ] = True
    # Deduplicate pairs. A pair appears twice if both vectors have the same home cell, or if each
    # is replicated to the other's home cell.
    is_match &= np.where(
        home_cells == cell,
        nodes[probes, None] < nodes[targets],
        (home_cells > cell) | ~in_cell[np.ix_(probes, home_cells)],
    )
    rows, columns = np.nonzero(is_match)
    left, right = probes[rows], targets[columns]
    copies = tile.column("copies")
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    roots = nodes[find_local_roots(len(nodes), left, right)]
    edges = pa.record_batch({"node": nodes, "other": roots, "n_links": n_links})
    return edges.filter(n_links > 0)
