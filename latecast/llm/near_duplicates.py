"""Find near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is indexed under every (coordinate, value) of its signature. Similar nodes collide in
   at least ``matches`` posting lists, so they also collide outside their ``matches - 1`` longest
   ones. Only that prefix of short lists is merged (prefix filtering); the long lists, dominated by
   boilerplate, are skipped and checked through the signatures instead.
3. Each node is first compared with the most central node in its lists. This resolves a cluster of
   near duplicates with one comparison per member.
4. Collisions for the unresolved pairs are counted per posting list, in tiles of bounded size.

Pairs with enough collisions are verified on their full sets, so there are no false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from latecast.llm import shingles
from latecast.llm.components import find_local_roots, with_component_ids
from latecast.llm.rows import (
    document_key,
    get_parallel_group_count,
    checkpoint_and_release,
    unique_column_name,
    with_group_totals,
)
from latecast.llm.tiles import (
    Tile,
    combine_batches,
    gather_tiles,
    assign_tiles,
    read_tiles,
)

# When sizing tiles, a document gains one extra unit of weight per this many shingles.
_SHINGLES_PER_WEIGHT = 2000

_MEMBERS_PER_CENTRE_COPY = 32
_PROBE_BATCH_SIZE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingles is at least ``threshold``. The false negative probability is at most ``miss_rate`` at
    the threshold, and lower for more similar pairs. ``block_size`` only bounds per-task memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6
    block_size: int = 1024

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word."
            )
        if self.matches() < 1:
            raise ValueError("This threshold and miss rate need more coordinates.")

    def matches(self) -> int:
        """Return the highest collision count that can be required within ``miss_rate``."""
        n = self.coordinates
        p = self.threshold
        miss_probability = 0.0
        for count in range(n):
            miss_probability += math.comb(n, count) * p**count * (1 - p) ** (n - count)
            if miss_probability > self.miss_rate:
                return count
        return n

    def reached(self, intersection, union):
        """Return whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each input row.

    ``component_id`` is the lowest id in the document's connected component, and ``kept`` flags the
    rows with that id. Null or blank text matches nothing, and text is never truncated. Duplicate
    rows get identical results. Null ids are ignored when labelling a component; one with only null
    ids has a null ``component_id`` and is kept. Other columns are ignored.
    """
    clusters = _cluster_documents(documents, similarity)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows ``near_duplicate_classes`` keeps, with one arbitrary row per (id, text)."""
    clusters = _cluster_documents(documents, similarity)
    canonical_keys = checkpoint_and_release(
        clusters.filter("doc_id <=> component_id").select("key").distinct()
    )
    key_col = unique_column_name(documents, "key")
    row_number_col = unique_column_name(documents, "place")
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    # Each task drops duplicate rows before the shuffle, and the join reuses that partitioning.
    numbered = documents.withColumn(key_col, document_key()).withColumn(
        row_number_col, row_number
    )
    deduplicated = numbered.filter(col(row_number_col) == 1)
    return deduplicated.join(
        canonical_keys.toDF(key_col).hint("shuffle_hash"), key_col
    ).drop(key_col, row_number_col)


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = documents.select(document_key(), "text")
    signatures = checkpoint_and_release(_compute_signatures(texts, similarity))
    by_digest = signatures.filter(col("n_shingles") > 0).groupBy("digest")
    nodes = checkpoint_and_release(
        by_digest.agg(
            F.min("key").alias("key"),
            F.min("key.doc_id").alias("first_id"),
            first("n_shingles").alias("n_shingles"),
            first("signature").alias("signature"),
        ).withColumn("node", monotonically_increasing_id())
    )
    candidates = checkpoint_and_release(
        nodes.join(_select_prefixes(nodes, similarity.matches()), "node")
    )
    candidate_keys = candidates.select("key", "node").hint("shuffle_hash")
    candidate_texts = checkpoint_and_release(
        texts.join(candidate_keys, "key").select("node", "text").distinct()
    )
    centre_links = checkpoint_and_release(
        _find_centre_links(candidates, candidate_texts, similarity)
    )
    links = centre_links.unionByName(
        _find_remaining_links(candidates, candidate_texts, centre_links, similarity)
    )
    components = with_component_ids(nodes.select("node", "first_id", "digest"), links)
    return signatures.join(components, "digest", "left").select(
        "key",
        "key.doc_id",
        "n_shingles",
        coalesce("component_id", "key.doc_id").alias("component_id"),
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the size, digest and MinHash signature of each document's shingle set."""
    multipliers = shingles.permutations(similarity.coordinates)

    @arrow_udf("n_shingles long, digest binary, signature array<long>")
    def compute_minhash(batch: pa.Array) -> pa.Array:
        sizes, digests, signatures = [], [], []
        for shingle_set in shingles.shingle_sets(batch, similarity.shingle_words):
            sizes.append(len(shingle_set))
            digests.append(xxhash.xxh3_128_digest(shingle_set))
            signatures.append(shingles.signature(shingle_set, multipliers))
        columns = [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(signatures, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    return texts.select("key", compute_minhash("text").alias("set")).select(
        "key", "set.*"
    )


def _select_prefixes(nodes: DataFrame, min_collisions: int) -> DataFrame:
    """Return each candidate node's centrality and the coordinates of its shortest posting lists.

    All nodes use the same list ordering. Singleton lists sort first and contain no pairs, so they
    only shorten the prefix. Nodes with too few shared lists to have a match are dropped.
    """
    postings = nodes.select(
        "node", posexplode("signature").alias("coordinate", "value")
    )
    shared_postings = with_group_totals(
        postings,
        ["coordinate", "value"],
        "node",
        having=col("length") > 1,
        length=F.count("*"),
    )
    node_lists = shared_postings.groupBy("node").agg(
        sort_array(collect_list(struct("length", "coordinate"))).alias("lists"),
        F.sum("length").alias("centrality"),
    )
    prefix = F.slice("lists.coordinate", 1, F.size("lists") - min_collisions + 1)
    return node_lists.filter(F.size("lists") >= min_collisions).select(
        "node", "centrality", prefix.alias("prefix")
    )


def _prefix_postings(candidates: DataFrame) -> DataFrame:
    """Return one row per node and posting list in its prefix; ``group`` identifies the list."""
    value = col("signature")[col("coordinate")]
    return candidates.withColumn("coordinate", explode("prefix")).select(
        struct("coordinate", value.alias("value")).alias("group"),
        "node",
        struct("centrality", "node").alias("rank"),
        (1 + floor(col("n_shingles") / _SHINGLES_PER_WEIGHT)).alias("weight"),
    )


def _find_centre_links(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links (node, other) from each node to the most central node in its lists."""

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = [
            shingles.shingle_sets(side, similarity.shingle_words)
            for side in (left, right)
        ]
        sizes = [
            (
                len(np.intersect1d(left_set, right_set, assume_unique=True)),
                len(left_set) + len(right_set),
            )
            for left_set, right_set in zip(*sides, strict=True)
        ]
        intersection, total_size = np.array(sizes, np.int64).reshape(-1, 2).T
        return pa.array(similarity.reached(intersection, total_size - intersection))

    postings = with_group_totals(
        _prefix_postings(candidates), ["group"], "node", centre=F.max("rank")
    )
    pairs = postings.groupBy("node").agg(F.max("centre")["node"].alias("other"))
    node_data = candidates.join(texts, "node").select("node", "signature", "text")
    pairs = checkpoint_and_release(pairs.filter(col("node") != col("other")))
    # Salt each centre in proportion to its member count. A single task writes all its replicas, so
    # cap the number of salts at what is needed to fill the partitions evenly.
    n_salts = ceil(col("n_members") / _MEMBERS_PER_CENTRE_COPY)
    salt = pmod(F.hash("node"), least(n_salts, lit(get_parallel_group_count(pairs))))
    pairs_with_counts = with_group_totals(
        pairs, ["other"], "node", n_members=F.count("*")
    )
    salted = pairs_with_counts.select("node", "other", salt.alias("salt"))
    centres = salted.select("other", "salt").distinct()
    centres = centres.join(
        node_data.toDF("other", "other_signature", "other_text"), "other"
    )
    joined = salted.join(node_data, "node").join(centres, ["other", "salt"])
    collisions = F.size(array_intersect("signature", "other_signature"))
    candidate_pairs = joined.filter(collisions >= similarity.matches())
    return candidate_pairs.filter(is_similar("text", "other_text")).select(
        "node", "other"
    )


def _find_remaining_links(
    candidates: DataFrame,
    texts: DataFrame,
    centre_links: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return links (node, other) connecting all similar nodes that do not share a centre."""
    clustered = candidates.join(centre_links, "node", "left").withColumn(
        "star", coalesce("other", "node")
    )
    postings = _prefix_postings(candidates).join(
        clustered.select("node", "star"), "node"
    )
    unresolved_postings = with_group_totals(
        postings,
        ["group"],
        "node",
        having=col("mixed"),
        mixed=F.min("star") != F.max("star"),
        settled=max_by("star", "rank"),
    )
    is_probe = (col("star") != col("settled")).alias("probe")
    members = checkpoint_and_release(
        unresolved_postings.select("group", "node", "weight", is_probe)
    )
    sketch = transform("signature", lambda value: F.hash(value)).alias("sketch")
    all_coordinates = sequence(lit(0), lit(similarity.coordinates - 1))
    prefix_mask = transform(
        all_coordinates, lambda c: array_contains("prefix", c).cast("byte")
    )
    sketches = clustered.select(
        "node", "star", "n_shingles", sketch, prefix_mask.alias("posted")
    )
    min_collisions = similarity.matches()

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from combine_batches(
                _find_tile_candidates(t, min_collisions, similarity)
                for t in read_tiles(batch)
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from combine_batches(
                _verify_tile_candidates(tile, similarity) for tile in read_tiles(batch)
            )

    assignments = assign_tiles(members, similarity.block_size)
    tile_candidates = gather_tiles(assignments, sketches).mapInArrow(
        find_candidates, assignments.schema.toNullable()
    )
    return gather_tiles(tile_candidates, texts).mapInArrow(
        verify_candidates, "node long, other long"
    )


def _find_tile_candidates(
    tile: Tile, min_collisions: int, similarity: SimilarityConfig
) -> pa.RecordBatch | None:
    """Return tile assignments for nodes with enough collisions with a node in another star cluster.

    A pair that shares several prefix lists is handled only in the list with the lowest coordinate.
    """
    centre = tile.column("star")
    size = tile.column("n_shingles")
    targets = tile.targets
    sketch = tile.matrix("sketch")
    prefix_mask = tile.matrix("posted").astype(bool)
    prefix_mask[:, tile.name["group"]["coordinate"].as_py() :] = False

    def build_candidate_mask(probes: np.ndarray) -> np.ndarray:
        collisions = sketch[probes] == sketch[targets]
        mask = (centre[probes] != centre[targets]) & (
            np.count_nonzero(collisions, axis=2) >= min_collisions
        )
        if mask.any():
            sizes = size[probes], size[targets]
            mask &= similarity.reached(np.minimum(*sizes), np.maximum(*sizes))
            mask &= ~(collisions & prefix_mask[probes] & prefix_mask[targets]).any(
                axis=2
            )
        return mask

    starts = range(0, len(tile.probes), _PROBE_BATCH_SIZE)
    batch_masks = [
        build_candidate_mask(tile.probes[start : start + _PROBE_BATCH_SIZE, None])
        for start in starts
    ]
    if not any(batch_mask.any() for batch_mask in batch_masks):
        return None
    candidate_mask = np.vstack(batch_masks)
    is_probe, is_target = np.zeros((2, len(centre)), bool)
    is_probe[tile.probes], is_target[targets] = candidate_mask.any(
        axis=1
    ), candidate_mask.any(axis=0)
    is_candidate = is_probe | is_target
    return pa.record_batch(
        {
            "tile": pa.repeat(tile.name, is_candidate.sum()),
            "node": tile.column("node")[is_candidate],
            "is_probe": is_probe[is_candidate],
            "is_target": is_target[is_candidate],
        }
    )


def _verify_tile_candidates(tile: Tile, similarity: SimilarityConfig) -> pa.RecordBatch:
    """Compare probes and targets on their full shingle sets, returning at most one link per node."""
    sets = list(
        shingles.shingle_sets(tile.members.field("text"), similarity.shingle_words)
    )
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(shingle_ids, sizes.cumsum()[:-1])
    small_side, large_side = sorted((tile.probes, tile.targets), key=len)
    large_side_shingles = np.concatenate([sets[member] for member in large_side])
    starts = sizes[large_side].cumsum() - sizes[large_side]
    intersection = np.empty((len(small_side), len(large_side)), np.int64)
    for row, member in enumerate(small_side):
        indicator = np.zeros(len(vocabulary), np.int32)
        indicator[sets[member]] = 1
        intersection[row] = np.add.reduceat(
            indicator[large_side_shingles], starts, dtype=np.int32
        )
    left, right = np.nonzero(
        similarity.reached(
            intersection, sizes[small_side, None] + sizes[large_side] - intersection
        )
    )
    nodes = tile.column("node")
    roots = nodes[find_local_roots(len(nodes), small_side[left], large_side[right])]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )
