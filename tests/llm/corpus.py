"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th he in er an ing wh ould ly ght",
    "de": "sch ein ung keit ch ü ber zu pf ä",
    "fr": "eau oi é que ment ç ier aux è elle",
    "es": "ción os ñ ado ll ue rr í ez ja",
}

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "key salt row part place node tokens words line lines size shard slot spans score lang_pred "
    "rate copies posteriors dropped_lines fingerprint scan language detections length ids kept"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, count: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), count):
        words[index] = generate_text(rng.getrandbits(32), 1, "de")
    return " ".join(words)


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), names), schema
    ).coalesce(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, duplicate rows and IDs."""
    return [
        (1, generate_text(1, 60), "en", "web", 0),
        (1, generate_text(1, 60), "en", "web", 0),
        (2, generate_text(2, 60, "fr"), "fr", None, None),
        (2, generate_text(3, 60, "de"), None, "web", 5),
        (3, None, "en", "web", None),
        (4, "", "en", "web", 0),
        (5, " \n\t\n", None, "", 4),
        (6, generate_text(6, 30_000), "en", "web", 1),
        (7, "😀 ½ \x00 中文 İK", "zh", "web", 1),
        (None, generate_text(8, 60), "en", "web", 1),
        (None, None, None, None, None),
        (-(2**63), "a", "en", "web", 1),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return the edge-case rows with extra columns whose names collide with operator columns."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    extra_columns = [
        f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, "with.dot")
    ]
    return table(spark, make_edge_case_rows(), schema).selectExpr("*", *extra_columns)


def assert_extra_columns_preserved(result: DataFrame, output_columns: set[str]) -> None:
    assert len(set(result.columns)) == len(result.columns)
    extra_columns = [
        f"`{name}`"
        for name in (*CONFLICTING_COLUMN_NAMES, "with.dot")
        if name not in output_columns
    ]
    assert {
        value for row in result.select(*extra_columns).collect() for value in row
    } == {"mine"}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
