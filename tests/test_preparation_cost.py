"""Feature preparation optimizations must not change the fitted values."""

import pytest

from latecast.ml import preparation
from latecast.ml.preparation import FeatureSet
from latecast.operators.statistics import approximate_medians

TIED_MEDIAN_COLUMNS = {
    "weekday": "id % 7 + 1",
    "gappy": "CASE id % 4 WHEN 0 THEN id % 5 WHEN 1 THEN double('nan') END",
}
AMBIGUOUS_MEDIAN_COLUMNS = {
    "all_different": "id * 7919 % 60000",
    "even_halves": "id % 2",
    "narrow_majority": "if(id < 30010, 2, 1)",
    "low_at_first": "if(id < 25000, 1, 2)",
    "high_at_first": "if(id < 25000, 2, 1)",
    "absent_at_first": "if(id < 25000, NULL, 3)",
    "absent": "NULL",
}


def _create_lines_df(spark, n_lines):
    exprs = (
        f"double({sql}) AS {name}"
        for name, sql in (AMBIGUOUS_MEDIAN_COLUMNS | TIED_MEDIAN_COLUMNS).items()
    )
    return spark.range(n_lines, numPartitions=3).selectExpr(*exprs)


def _fit_medians(df) -> dict[str, float]:
    return preparation._compute_medians(df, FeatureSet((), tuple(df.columns)))


def test_only_medians_not_confirmed_by_counts_are_approximated(spark, monkeypatch):
    approximated_columns = []

    def spy_approximate_medians(df, columns):
        approximated_columns.extend(columns)
        return approximate_medians(df, columns)

    monkeypatch.setattr(preparation, "approximate_medians", spy_approximate_medians)
    _fit_medians(_create_lines_df(spark, 60_000))
    assert approximated_columns == list(AMBIGUOUS_MEDIAN_COLUMNS)


@pytest.mark.parametrize("n_lines", [2, 9, 60_000])
def test_count_based_medians_match_approximate_medians(spark, n_lines):
    df = _create_lines_df(spark, n_lines)
    medians_df = approximate_medians(df.replace(float("nan"), None), df.columns)
    medians = dict(medians_df.select("feature", "median").collect())
    assert list(_fit_medians(df).items()) == [
        (name, medians[name] or 0.0) for name in df.columns
    ]
