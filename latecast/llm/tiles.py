"""Split pairwise comparisons within a group into bounded-size tiles, regardless of group size.

Some members of a group are *probes*, which must be compared with every member. Probes and members
are hash-partitioned into blocks, and each pair of blocks forms a tile that any task can process. A
small group fits in a single tile, and pairs are only materialized inside the task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from latecast.llm.rows import with_group_totals


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Map ``members`` (group, node, probe, weight) to assignments (tile, node, is_probe, is_target).

    Each block has a total weight of about ``block_weight``. Every probe is paired with every member
    of its group as a target in exactly one tile. Groups with no probes or only one member produce
    no tiles.
    """

    def count_blocks(weight: Column) -> Column:
        return ceil(F.sum(weight) / block_weight).cast("int")

    def make_tile_key(row: Column, column: Column) -> Column:
        return struct("group", row.alias("row"), column.alias("column"))

    def map_blocks(count_col: str, func) -> Column:
        return transform(sequence(lit(0), col(count_col) - 1), func)

    members_with_counts = with_group_totals(
        members,
        ["group"],
        "node",
        having=(col("n_rows") > 0) & (col("n_members") > 1),
        n_rows=count_blocks(when(col("probe"), col("weight"))),
        n_columns=count_blocks(col("weight")),
        n_members=count("*"),
    )
    row_block = pmod(F.hash("node", lit("row")), col("n_rows"))
    column_block = pmod(F.hash("node", lit("column")), col("n_columns"))
    target_tiles = map_blocks("n_rows", lambda row: make_tile_key(row, column_block))
    probe_tiles = map_blocks(
        "n_columns", lambda column: make_tile_key(row_block, column)
    )
    tiles = when(col("probe"), array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    return members_with_counts.withColumn("tile", explode(tiles)).select(
        "tile",
        "node",
        (col("probe") & (col("tile.row") == row_block)).alias("is_probe"),
        (col("tile.column") == column_block).alias("is_target"),
    )


def gather_tiles(assignments: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row (tile, members) per tile, with each member's assignment and node columns."""
    joined_df = assignments.join(nodes, "node")
    member = struct(*(name for name in joined_df.columns if name != "tile"))
    return joined_df.groupBy("tile").agg(collect_list(member).alias("members"))


class Tile:
    """Executor-side view of one row of ``gather_tiles`` output."""

    def __init__(self, name: pa.Scalar, members: pa.StructArray):
        self.name = name
        self.members = members
        self.probes = np.flatnonzero(self.column("is_probe"))
        self.targets = np.flatnonzero(self.column("is_target"))

    def column(self, name: str) -> np.ndarray:
        return self.members.field(name).to_numpy(zero_copy_only=False)

    def matrix(self, name: str) -> np.ndarray:
        """Return a column of equal-length arrays as a matrix with one row per member."""
        return (
            self.members.field(name).flatten().to_numpy().reshape(len(self.members), -1)
        )


def read_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    for name, members in zip(batch["tile"], batch["members"], strict=True):
        yield Tile(name, members.values)


def combine_batches(results: Iterable[pa.RecordBatch | None]) -> list[pa.RecordBatch]:
    """Concatenate per-tile results into a list of one batch, or an empty list if there are none."""
    batches = [batch for batch in results if batch is not None]
    return [pa.concat_batches(batches)] if batches else []
