"""Pack pieces into training sequences using minimum bin slack (Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has
at most ``capacity`` entries regardless of corpus size. The plan maps the n-th piece of each length
to a sequence and offset. Spark ranks the pieces within each length and joins them to the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from latecast.llm.arrays import literal_array
from latecast.llm.rows import get_parallel_group_count, checkpoint_and_release
from latecast.operators.frames import create_literal_df

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each of ``pieces`` (doc_id, piece, length, ...).

    Sequences are numbered from 0 and filled contiguously. Every row is assigned exactly once,
    including duplicates and rows with a null id; ties on id, piece and length are broken
    arbitrarily. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    row = struct("*").alias("row")
    rows = pieces.drop("sequence_id", "offset").select("doc_id", "piece", "length", row)
    rows = checkpoint_and_release(
        rows.withColumn("serial", monotonically_increasing_id())
    )
    histogram = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
    # Each pattern exhausts a length or halves its remaining count, so each length has few runs.
    runs = create_literal_df(
        pieces.sparkSession,
        _plan_runs(histogram, capacity),
        dict.fromkeys(_RUN_COLUMNS, "bigint"),
    )
    joined = _rank_within_length(rows, histogram).join(broadcast(runs), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) with the number of sequences using it.

    A pattern combines the longest remaining piece with the pieces that best fill the remaining
    capacity. It is repeated until its pieces run out, since it stays the best fit until then.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        available = remaining | {longest: remaining[longest] - 1}
        pattern = Counter([longest, *_solve_subset_sum(available, capacity - longest)])
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _solve_subset_sum(available: Mapping[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum that does not exceed ``capacity``.

    Bit s of the ``reachable`` bitset is set if sum s is reachable. Long pieces are tried first,
    which saves the short ones for gaps that nothing else can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    selected = []
    remaining_sum = reachable.bit_length() - 1
    for length, reachable_before in reversed(history):
        if not reachable_before >> remaining_sum & 1:
            selected.append(length)
            remaining_sum -= length
    return selected


def _plan_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement (``_RUN_COLUMNS``) for each pattern and length."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_length(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting lengths in proportion to row count."""
    rows_per_group = sum(histogram.values()) // get_parallel_group_count(rows) + 1
    lengths = range(max(histogram, default=0) + 1)
    salt_counts = literal_array(
        (histogram.get(length, 0) // rows_per_group + 1 for length in lengths), "long"
    )
    salt = pmod(xxhash64("doc_id", "piece"), salt_counts[col("length").cast("int")])
    salted = rows.withColumn("salt", salt)
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    # Small enough to broadcast: at most one row per length plus one per parallel group.
    rank_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("rank"))
    )
    window = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "serial")
    rank = col("rank") + row_number().over(window) - 1
    return salted.join(broadcast(rank_offsets), ["length", "salt"]).withColumn(
        "rank", rank
    )
