"""Numeric column expressions that handle missing values and division by zero."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, lit, nanvl, split, try_divide


def nan_as_null(value: str | Column) -> Column:
    """Return a double with NaN replaced by null, since Spark compares NaN above every number."""
    return nanvl(value, expr("CAST(NULL AS DOUBLE)"))


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide, returning 0 for a zero denominator as is conventional for classification metrics."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: str | Column) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def number_array(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array of ``element_type`` from one literal instead of one per element."""
    values_csv = ",".join(map(str, values))
    return (split(lit(values_csv), ",") if values_csv else array()).cast(
        f"array<{element_type}>"
    )
