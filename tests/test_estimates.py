"""Approximate results stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from latecast.operators import encoding, statistics
from latecast.operators.correlation import correlations
from latecast.operators.features import select_safe_features
from latecast.operators.profiles import CARDINALITY_COLUMNS
from latecast.operators.validation import SEGMENT_AUC_TOLERANCE
from latecast.plans import monitoring, preparation, profiling, validation
from latecast.plans.shared_sql import EVENTS_CTE
from latecast.plans.validation_sql import EXACT_ROC_AUC_BY_SEGMENT
from latecast.schemas import NUMERIC_FEATURES
from latecast.sources.tables import load
from tests.support import (
    collect_by_key,
    run_duckdb_query,
    create_df,
    is_near_quantile,
    get_physical_plan,
)


@pytest.fixture(params=["generated_tables", "odd_tables", "empty_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_median_of_even_count_is_lower_middle_value(spark):
    df = create_df(spark, {"x": "int"}, [{"x": x} for x in (11, 1, None, 10, 2)])
    assert tuple(statistics.approximate_medians(df, ["x"]).first()) == ("x", 4, 1, 2.0)


def test_medians_stay_within_error_bound_across_many_partitions(spark):
    n = 400_000
    ids_df = spark.range(n, numPartitions=97)
    df = ids_df.selectExpr("id AS sorted", f"id * 7919 % {n} AS mixed")
    for row in statistics.approximate_medians(df, df.columns).collect():
        assert abs(row.median + 1 - n / 2) <= n / 1000


def test_medians_weight_merge_groups_by_size(spark, monkeypatch):
    monkeypatch.setattr(statistics, "SKETCHES_PER_MERGE", 3)
    n = 200_000
    df = spark.range(n, numPartitions=20).selectExpr(
        "if(id < 30000 OR id % 50 = 0, id, NULL) AS thinning",
        "if(id % 3 = 0, 7, id) AS hot",
        "if(id > 199996, id, NULL) AS few",
    )
    expected = {
        "thinning": [i for i in range(n) if i < 30_000 or i % 50 == 0],
        "hot": [i if i % 3 else 7 for i in range(n)],
        "few": range(199_997, n),
    }
    medians_df = statistics.approximate_medians(df, df.columns)
    assert "Coalesce" not in get_physical_plan(medians_df)
    actual = collect_by_key(medians_df, "feature")
    for name, non_null in expected.items():
        assert actual[name][1:3] == (len(non_null), n - len(non_null))
        assert is_near_quantile(actual[name].median, non_null, 0.5)


def test_tail_quantiles_stay_within_error_bound_across_many_merge_groups(spark):
    df = spark.range(150_000).selectExpr(
        "'all' AS key", "int(log2(id + 1)) AS part", "id"
    )
    summaries_df = df.groupBy("key", "part").agg(
        statistics.quantile_summary("id").alias("ids")
    )
    quantiles = {"p01": 0.01, "p95": 0.95, "p99": 0.99}
    row = statistics.merge_quantile_summaries(
        summaries_df.select("key", "ids.*"), "key", quantiles
    ).first()
    assert (row.n_values, row.n_missing, row.max_value) == (150_000, 0, 149_999)
    assert all(
        is_near_quantile(row[name], range(150_000), q) for name, q in quantiles.items()
    )


def test_medians_and_imputation(spark, data_dir):
    features = collect_by_key(
        select_safe_features(load(spark, data_dir, "order_lines")), "order_item_id"
    )
    medians = collect_by_key(preparation.feature_medians(spark, data_dir), "feature")
    imputed = collect_by_key(
        preparation.imputed_features(spark, data_dir), "order_item_id"
    )
    assert set(medians) == set(NUMERIC_FEATURES) and set(imputed) == set(features)
    for name in NUMERIC_FEATURES:
        non_null = {
            key: row[name] for key, row in features.items() if row[name] is not None
        }
        fill_values = {imputed[key][name] for key in features.keys() - non_null.keys()}
        assert medians[name][1:3] == (len(non_null), len(features) - len(non_null))
        assert all(imputed[key][name] == value for key, value in non_null.items())
        assert len(fill_values) <= 1
        for median in (medians[name].median, *fill_values):
            assert (
                is_near_quantile(median, non_null.values(), 0.5)
                if non_null
                else median is None
            )
    for key, row in features.items():
        assert imputed[key].n_missing == sum(
            row[name] is None for name in NUMERIC_FEATURES
        )


def test_imputation_preserves_column_types(spark, odd_tables):
    features_df = select_safe_features(load(spark, odd_tables, "order_lines"))
    assert set(encoding.impute_medians(features_df).dtypes) - set(
        features_df.dtypes
    ) == {("n_missing", "int")}


def test_cardinality_estimates_stay_within_tolerance(spark, data_dir):
    rows = load(spark, data_dir, "order_lines").select(*CARDINALITY_COLUMNS).collect()
    estimates = collect_by_key(
        profiling.approx_column_cardinality(spark, data_dir), "column_name"
    )
    for column in CARDINALITY_COLUMNS:
        values = [row[column] for row in rows]
        assert estimates[column].n_present == len(values) - values.count(None)
        assert estimates[column].approx_distinct == pytest.approx(
            len(set(values)), rel=0.03
        )


def test_high_cardinality_estimate_stays_within_tolerance(spark):
    estimate = statistics.estimate_cardinalities(spark.range(2_000_000), ["id"]).first()
    assert estimate.approx_distinct == pytest.approx(2_000_000, rel=0.03)


def test_cardinality_deduplicates_values_across_merge_groups(spark, monkeypatch):
    monkeypatch.setattr(statistics, "SKETCHES_PER_MERGE", 3)
    df = spark.range(200_000, numPartitions=20).selectExpr("nullif(id % 50000, 0) AS x")
    estimate = statistics.estimate_cardinalities(df, ["x"]).first()
    assert estimate.n_present == 199_996
    assert estimate.approx_distinct == pytest.approx(50_000, rel=0.03)


def test_arrival_lag_quantiles(spark, data_dir):
    lags = defaultdict(list)
    lag_result = run_duckdb_query(
        data_dir, f"WITH {EVENTS_CTE} SELECT market, lag FROM usable"
    )
    for market, lag in lag_result.fetchall():
        lags[market].append(lag)
    rows_by_market = collect_by_key(
        monitoring.arrival_lag_quantiles(spark, data_dir), "market"
    )
    assert set(rows_by_market) == set(lags)
    for market, row in rows_by_market.items():
        assert (row.n_messages, row.max_lag_seconds) == (
            len(lags[market]),
            max(lags[market]),
        )
        assert row.p50 <= row.p95 <= row.p99
        for value, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert is_near_quantile(value, lags[market], quantile)


def test_roc_auc_by_segment_stays_within_tolerance(spark, data_dir):
    exact = {
        row[:4]: row[4]
        for row in run_duckdb_query(data_dir, EXACT_ROC_AUC_BY_SEGMENT).fetchall()
    }
    rows = validation.roc_auc_by_segment_approx(spark, data_dir).collect()
    assert len(rows) == len(exact)
    assert {row[:4]: row.auc for row in rows} == pytest.approx(
        exact, abs=SEGMENT_AUC_TOLERANCE
    )


def test_correlation_is_numerically_stable_and_null_for_constant_columns(spark):
    df = spark.range(30_000, numPartitions=7).selectExpr(
        "1e9 + id % 2 AS far",
        "id % 4 AS near",
        "0.1D AS constant",
        "if(id % 2 = 0, id, NULL) AS gaps",
    )
    pairs = [("far", "near"), ("near", "constant"), ("far", "gaps")]
    actual = collect_by_key(correlations(df, pairs), "variable_b")
    assert actual["near"].correlation == pytest.approx(1 / math.sqrt(5), rel=1e-6)
    assert actual["constant"][2:] == (30_000, None)
    assert actual["gaps"][2:] == (15_000, None)
