"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All stages but the last preserve the columns
of ``docs``, whatever its schema, and every stage accepts an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from latecast.llm.language import fit_language_model, filter_by_language_score
from latecast.llm.line_templates import drop_recurring_lines
from latecast.llm.mixing import mix_documents
from latecast.llm.near_duplicates import drop_near_duplicates
from latecast.llm.packing import assemble_sequences, pack_pieces
from latecast.llm.queries import DOMAIN_TARGETS, fit_quality_classifier
from latecast.llm.rows import unique_column_name
from latecast.llm.tables import load
from latecast.llm.tokens import tokenize_into_pieces
from latecast.session import get_session, new_work_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, recompute ``n_chars``, and drop boilerplate-only documents."""
    renamed_df = docs.withColumnRenamed(
        "dropped_lines", unique_column_name(docs, "dropped_lines")
    )
    cleaned_df = drop_recurring_lines(renamed_df)
    is_unchanged = size("dropped_lines") == 0
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("n_chars")).otherwise(text_length)
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.drop("dropped_lines").toDF(*docs.columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80 percent of their five-word shingles, keeping the first."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target share, without repeating any document."""
    classifier = fit_quality_classifier(docs, load(spark, sf_dir, "labels"))
    return mix_documents(docs, classifier, DOMAIN_TARGETS, max_rate=1.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result to the shared directory."""
    work_dir = new_work_dir(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packed_df = run(get_session("corpus pipeline"), args.tables)
    assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
