"""Order MinHash fingerprints, a locality-sensitive hash for edit distance (Marçais et al., 2019).

A text is split into word k-mers, each tagged with its occurrence index. For each permutation, the
smallest few k-mers are selected, sorted by text position and hashed. Two fingerprints match at a
position only if the texts share those k-mers, their occurrence indices and their order. Unlike with
plain MinHash, reordered or repeated passages therefore reduce similarity.

The permutations are rotations of a single hash ring, so one sort covers all of them. The smallest
k-mers of a rotation are those that follow its starting point on the ring.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from latecast.llm.arrays import count_below, let, literal_array

# Matches words, or single characters in scripts written without spaces (Thai, Lao and CJK).
# Java 17 matches this intersection many times faster than one negated class of several ranges.
_WORD = r"[\S&&[^\u0E00-\u0EFF]&&[^\u2E80-\u9FFF]]+|\S"

# Each k-mer is packed into a long for cheap sorting: hash in the high bits, position in the low.
_POSITION_BITS = 30


def with_fingerprint(
    documents: DataFrame, kmer_words: int = 2, tuple_size: int = 2, n_tuples: int = 64
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``; see ``order_minhash``."""
    fingerprint = order_minhash(col("text"), kmer_words, tuple_size, n_tuples)
    return documents.withColumn("fingerprint", fingerprint)


def order_minhash(
    text: Column, kmer_words: int = 2, tuple_size: int = 2, n_tuples: int = 64
) -> Column:
    """Return ``n_tuples`` integers, each the hash of ``tuple_size`` selected k-mers in text order.

    The result depends only on the words of the full text, so identical texts get identical
    fingerprints regardless of id. It is case-sensitive and ignores the type of whitespace. Null
    text is treated as empty, and a text with fewer than ``kmer_words`` words is a single k-mer.
    """
    if min(kmer_words, tuple_size, n_tuples) < 1:
        raise ValueError(
            "K-mers, tuples and fingerprints each need at least one element."
        )
    words = regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)
    kmers = let(words, lambda tokens: _hash_kmers(tokens, kmer_words))
    ring = sort_array(let(sort_array(kmers), _rehash_with_occurrence_index))
    starts = literal_array(
        (2**64 * i // n_tuples - 2**63 for i in range(n_tuples)), "long"
    )

    def hash_tuples(ring: Column) -> Column:
        start_indices = transform(starts, lambda start: count_below(ring, start))
        return transform(
            start_indices, lambda idx: _hash_ordered_tuple(ring, idx, tuple_size)
        )

    return let(ring, hash_tuples)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of positions at which two fingerprints match, from 0 to 1."""
    matches = array_remove(zip_with(left, right, lambda x, y: x == y), False)
    return F.size(matches) / F.size(left)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with eight digits per tuple."""
    unsigned = transform(fingerprint, lambda value: value.bitwiseAND(2**32 - 1))
    return lower(array_join(transform(unsigned, lambda v: lpad(F.hex(v), 8, "0")), ""))


def _kmer_content_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(lit(-(2**_POSITION_BITS)).cast("long"))


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(lit(2**_POSITION_BITS - 1).cast("long"))


def _hash_kmers(words: Column, size: int) -> Column:
    def hash_kmer(position: Column) -> Column:
        content_hash = xxhash64(
            *(get(words, position + offset) for offset in range(size))
        )
        return _kmer_content_hash(content_hash).bitwiseOR(position)

    return transform(
        sequence(lit(0), greatest(F.size(words) - size, lit(0))), hash_kmer
    )


def _rehash_with_occurrence_index(ordered: Column) -> Column:
    """Rehash each k-mer in a sorted array with its zero-based occurrence index."""

    def rehash(kmer: Column, index: Column) -> Column:
        is_repeat = _kmer_content_hash(get(ordered, index - 1)) == _kmer_content_hash(
            kmer
        )
        occurrence = when(
            is_repeat, index - count_below(ordered, _kmer_content_hash(kmer))
        ).otherwise(0)
        return _kmer_content_hash(
            xxhash64(_kmer_content_hash(kmer), occurrence)
        ).bitwiseOR(_kmer_position(kmer))

    return transform(ordered, rehash)


def _hash_ordered_tuple(ring: Column, start_idx: Column, size: int) -> Column:
    selected = array(
        *(get(ring, (start_idx + step) % F.size(ring)) for step in range(size))
    )
    by_position = transform(
        selected,
        lambda kmer: struct(
            _kmer_position(kmer).alias("place"),
            _kmer_content_hash(kmer).alias("content"),
        ),
    )
    return F.hash(sort_array(by_position)["content"])
