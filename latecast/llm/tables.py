"""Load corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from latecast.sources.tables import require_table, get_table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its stored columns. The operators use the following:

    - ``documents``: doc_id, text, and lang where the language is known;
    - ``embeddings``: vec_id, embedding, label;
    - ``labels``: doc_id, quality and toxic (0 or 1) for annotated documents.
    """
    path = get_table_path(data_dir, name)
    require_table(spark, path)
    return spark.read.parquet(path)
