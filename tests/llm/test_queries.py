"""Tests for the named corpus queries and pipeline on handcrafted, generated and empty tables."""

import hashlib
import re
import zlib

import duckdb
import pytest

import corpus_pipeline
from latecast.llm import queries, queries_sql
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    replace_random_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def write_tables(spark, data_dir, documents=(), labels=(), embeddings=()) -> str:
    rows = [(n, text, lang, "web", len(text or "")) for n, text, lang in documents]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, embeddings, EMBEDDINGS_SCHEMA).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="module")
def few_rows(spark, tmp_path_factory) -> str:
    # The email address and phone number are synthetic test data.
    texts = [
        "é bo@example.com +1 555 010 9999",
        "x CC BY-NC-SA, under the\nMIT license; cc_by_nc",
        None,
        *(generate_text(n, 5 + n) for n in range(40)),
    ]
    vectors = [
        [1.0, 0.0],
        [1.0, 0.15],
        [1.0, 0.3],
        [0.0, 1.0],
        None,
        [0.0, 0.0],
        [1.0, None],
    ]
    documents = [(n, text, "en") for n, text in enumerate(texts)]
    embeddings = [(n, vector, 1) for n, vector in enumerate(vectors)]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), documents, (), embeddings
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data,
        queries.line_dedup,
        queries.byte_shards,
        queries.domain_mix,
        queries.embedding_dedup,
        queries.language_id,
        queries.minhash_dedup,
        queries.sequence_packing,
        queries.license_scan,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


@pytest.mark.parametrize("query", [queries.byte_shards, queries.embedding_dedup])
def test_queries_match_reference_sql(spark, few_rows, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{few_rows}/{name}.parquet/*.parquet'"
        )
    expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
    result_df = query(spark, few_rows)
    assert result_df.columns == expected.columns
    assert sorted(result_df.collect()) == sorted(expected.fetchall())


def test_personal_data_returns_counts_and_span_hash(spark, few_rows):
    rows = queries.personal_data(spark, few_rows).orderBy("doc_id").collect()
    spans = "email:2:16,phone:17:32"
    assert rows[0] == (0, 1, 0, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert rows[2] == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_license_scan_counts_core_statements_nested_in_longer_matches(spark, few_rows):
    rows = queries.license_scan(spark, few_rows).orderBy("doc_id").collect()
    assert rows[1] == (1, 12, 3, 1, 9, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,mit", 0.9)
    assert rows[2] == (2, 0, 0, None, None, "", "", 0.0)


def test_language_id_is_accurate_on_held_out_documents(spark, generated_tables):
    documents_df = spark.read.parquet(f"{generated_tables}/documents.parquet")
    rows = (
        queries.language_id(spark, generated_tables)
        .join(documents_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == row.lang
        for row in rows
        if row.held_out and row.lang and row.text
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_pipeline_applies_filters_from_every_stage(spark, tmp_path):
    footer = "Follow us for more stories like this"
    clean = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(["en", "fr"] * 60)
    ]
    toxic = [
        (200 + n, f"{generate_text(200 + n, 120)} you clown idiot loser", "en")
        for n in range(60)
    ]
    low_quality = [
        (300 + n, f"{generate_text(300 + n, 120)} $$$ ### !!!", "en") for n in range(60)
    ]
    expected_dropped = [
        (400, "1234 5678", "en"),
        (401, footer, "en"),
        (402, clean[0][1], "en"),
        (403, replace_random_words(clean[2][1], 1, 0), "en"),
    ]
    documents = (
        [(n, f"{text}\n{footer}", lang) for n, text, lang in clean]
        + toxic
        + low_quality
        + expected_dropped
    )
    labels = [
        (n, int(n < 300), int(200 <= n < 300))
        for n, _, _ in clean + toxic + low_quality
        if n % 3
    ]
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents, labels)
    )
    retained_ids = {row.doc_id for row in packed_df.collect()}
    assert retained_ids >= set(range(120)) and max(retained_ids) < 400
    assert 5 <= len(retained_ids) - 120 <= 25


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_columns_of_edge_case_documents(spark, no_rows, name, stage):
    documents_df = make_edge_case_documents(spark)
    result_df = stage(spark, documents_df, no_rows)
    assert result_df.dtypes == documents_df.dtypes
    output_rows = set(result_df.collect())
    input_rows = set(documents_df.collect())
    assert {
        row
        for row in input_rows
        if row.lang and re.search(r"(\w+ ){9}", row.text or "")
    } <= output_rows
    assert output_rows <= input_rows
