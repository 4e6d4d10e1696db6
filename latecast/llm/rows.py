"""Helpers for row keys, sampling, checkpointing and joins that tolerate data skew and retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from latecast.session import checkpointed

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# One bit per salt in a long bitmask. AQE further splits any salted partition that is still large.
_SALTS = 64

# Hash partitioning only balances well when each partition receives several groups.
_GROUPS_PER_PARTITION = 8


def document_key() -> Column:
    """Build a composite ``key`` from the ID and text hash, supporting null and duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_document_key(
    documents: DataFrame, metadata: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``documents`` to ``metadata``, which must have at most one row per document key.

    Uses a shuffle hash join with the narrow metadata as the build side, to avoid sorting or
    spilling the text.
    """
    key = unique_column_name(documents, "key")
    keyed_df = documents.withColumn(key, document_key()).drop(
        *set(metadata.columns) - {"key"}
    )
    return keyed_df.join(
        metadata.withColumnRenamed("key", key).hint("shuffle_hash"), key, how
    ).drop(key)


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        # Spark reads this setting when a DataFrame is created, hence the select.
        return checkpointed(df.select("*"))
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)


def get_parallel_group_count(df: DataFrame) -> int:
    """Return the number of groups needed to spread work evenly across the shuffle partitions."""
    return _GROUPS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def draw(seed: str, *values: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``seed`` and ``values``."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(2**53)


def bounded_sample(df: DataFrame, size: int, *by: Column | str) -> DataFrame:
    """Sample close to, but at most, ``size`` rows by hashing ``by``, regardless of partitioning."""
    sample_key = draw("sample", *by)
    return (
        df.filter(sample_key < size / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(size)
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: Column | None = None,
    **aggregations: Column,
) -> DataFrame:
    """Add group aggregates to ``rows``, keeping only the groups that satisfy ``having``.

    A window would send an entire group to one task. To avoid that skew, groups are aggregated
    before the shuffle, rows are salted by ``salt_by``, and each group's aggregates are replicated
    to the salts present in that group.
    """
    salted_df = rows.withColumn("salt", pmod(F.hash(salt_by), lit(_SALTS)))
    totals_df = salted_df.groupBy(*keys).agg(
        bit_or(expr("shiftleft(1L, salt)")).alias("salts"),
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
    )
    if having is not None:
        totals_df = totals_df.filter(having)
    used_salts = expr(
        f"filter(sequence(0, {_SALTS - 1}), bit -> getbit(salts, bit) = 1)"
    )
    replicated_df = totals_df.withColumn("salt", explode(used_salts)).drop("salts")
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")
