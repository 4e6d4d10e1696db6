"""Named queries that run each corpus operator on a full table, as functions of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from latecast.llm.domains import DomainClassifier, fit_domain_classifier
from latecast.llm.language import fit_language_model, with_language
from latecast.llm.license_rules import CORE_RULES, RULES
from latecast.llm.licenses import with_licenses
from latecast.llm.line_templates import drop_recurring_lines
from latecast.llm.mixing import with_mixing_rates
from latecast.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from latecast.llm.packing import pack_pieces
from latecast.llm.personal_data import fit_tagger, with_personal_data
from latecast.llm.pii_patterns import PATTERN_KINDS
from latecast.llm.sharding import assign_shards
from latecast.llm.tables import load
from latecast.llm.tokens import tokenize_into_pieces
from latecast.llm.vector_duplicates import vector_duplicate_classes

# Target token share per domain. Some low-quality text is kept so a model learns to recognize it.
DOMAIN_TARGETS = {"clean": 0.9, "low_quality": 0.07, "toxic": 0.03}


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of validated PII matches, and all spans as text, per document."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    documents = load(spark, data_dir, "documents")
    return with_personal_data(documents, fit_tagger(documents)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring lines from each document and report how many and which were dropped."""
    return drop_recurring_lines(load(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        size("dropped_lines").cast("long").alias("n_dropped"),
        array_join(col("dropped_lines").cast("array<string>"), ",").alias(
            "dropped_lines"
        ),
    )


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of document sizes, checksums and positions in eight byte-balanced shards.

    Adding a shard recomputes every byte-balanced shard boundary, so ``grown_shard`` is null.
    """
    return assign_shards(load(spark, data_dir, "documents"), 8).select(
        "doc_id",
        "size",
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def fit_quality_classifier(documents: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Fit a classifier for ``DOMAIN_TARGETS`` on the labeled documents; toxic takes precedence."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when(col("quality") == 1, "clean")
    )
    domain_labels = labels.select("doc_id", domain.alias("domain"))
    return fit_domain_classifier(documents, domain_labels, list(DOMAIN_TARGETS))


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens, posteriors, and sampling rate and copies for the target mix."""
    documents = load(spark, data_dir, "documents")
    classifier = fit_quality_classifier(documents, load(spark, data_dir, "labels"))
    posteriors = [
        zeroifnull(col("posteriors")[d]).alias(f"p_{d}") for d in DOMAIN_TARGETS
    ]
    rates_df = with_mixing_rates(documents, classifier, DOMAIN_TARGETS)
    return rates_df.select("doc_id", "tokens", *posteriors, "rate", "copies")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and count of same-label matches at cosine similarity >= 0.98."""
    return vector_duplicate_classes(load(spark, data_dir, "embeddings"), 0.98)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    documents = load(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = with_language(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicate_classes(load(spark, data_dir, "documents"), config)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of 2048-token sequences with each piece's range, checksum and position."""
    pieces = tokenize_into_pieces(load(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and positions of the three most common notices."""

    def serialize_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    core_rule_ids = [RULES.index(rule) for rule in CORE_RULES]
    core_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(core_rule_ids)
    )
    return with_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(core_matches).cast("long").alias("n_base"),
        array_min(core_matches["start"]).cast("long").alias("first_word"),
        array_max(core_matches["start"]).cast("long").alias("last_word"),
        serialize_labels(core_matches["label"]).alias("base_labels"),
        serialize_labels(concat(core_matches["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )
