"""Single-pass Pearson correlations for many column pairs, using pairwise-complete rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, expr, get

from latecast.functions.numbers import number_array
from latecast.operators.frames import create_literal_df

_PAIRS_SCHEMA = {"pair": "int", "variable_a": "string", "variable_b": "string"}


def _explode_pair_values(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Explode each row into one ``(pair, x, y)`` row per pair index, dropping incomplete pairs."""
    columns = sorted({column for pair in pairs for column in pair})
    x_indices = number_array((columns.index(x_column) for x_column, _ in pairs), "int")
    y_indices = number_array((columns.index(y_column) for _, y_column in pairs), "int")
    values = array(*(col(column).cast("double") for column in columns))
    return (
        df.select(values.alias("values"))
        .withColumn("pair", explode(number_array(range(len(pairs)), "int")))
        .select(
            "pair",
            get("values", get(x_indices, "pair")).alias("x"),
            get("values", get(y_indices, "pair")).alias("y"),
        )
        .dropna()
    )


def correlation(x_column: str, y_column: str) -> str:
    """Build a SQL aggregate for the Pearson correlation over rows where both columns are non-null.

    The expression evaluates to null unless both columns vary over those rows.
    """
    x = f"nvl2({y_column}, {x_column}, NULL)"
    y = f"nvl2({x_column}, {y_column}, NULL)"
    # The built-in corr fails on a constant column in ANSI mode.
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    # Rounding errors can push a perfect correlation past 1 or give a constant nonzero variance.
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"if({both_vary}, {coefficient} / greatest(abs({coefficient}), 1D), NULL)"


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the complete-row count (``n_lines``) and ``correlation`` for each column pair.

    The correlation is null for fewer than two complete rows, or if either column is constant
    over them.

    Dozens of aggregate columns are too wide for code generation, so the pairs are exploded into
    rows and grouped by pair index. Each task still shuffles only one row per pair.
    """
    agg_exprs = (
        count("*").alias("n_lines"),
        expr(correlation("x", "y")).alias("correlation"),
    )
    pair_stats = _explode_pair_values(df, pairs).groupBy("pair").agg(*agg_exprs)
    pair_names = create_literal_df(
        df.sparkSession, [(i, *pair) for i, pair in enumerate(pairs)], _PAIRS_SCHEMA
    )
    return (
        pair_names.join(pair_stats, "pair", "left").drop("pair").fillna({"n_lines": 0})
    )
