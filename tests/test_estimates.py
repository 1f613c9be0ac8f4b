"""Tests that sketches stay within error bounds and models beat baselines on held-out orders."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.errors import UnstableModelError
from lakemart.models import segments
from lakemart.models.completion import CompletionModel
from lakemart.models.costs import CostModel, completed_profit
from lakemart.models.forecast import revenue_forecast
from lakemart.models.segments import cluster_clients
from lakemart.operators.sketches import column_cardinality, heavy_keys
from lakemart.queries import dashboards, predictions, quality
from lakemart.queries.inputs_sql import ORDER_MART, ORDERS
from lakemart.reports.clients import active_clients, monthly_client_sketches
from lakemart.reports.sales import processing_percentiles
from tests.samples import make_sale_row, transactions
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_schema,
    make_df,
    run_sql,
)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_column_cardinality(spark, odd_dir):
    profile = quality.approx_column_cardinality(spark, odd_dir).collect()
    assert len(profile) == 20
    for table, column, filled_rows, estimate in profile:
        counts_sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ((non_null_count, distinct_count),) = sql_rows(odd_dir, counts_sql)
        assert filled_rows == non_null_count and is_close_count(
            estimate, distinct_count
        )


def test_cardinality_handles_empty_strings_nulls_and_nested_types(spark):
    df = spark.sql("""VALUES ('', cast(NULL AS int), map(1, 2), array(1, NULL)),
                  (' ', NULL, map(1, 2), array(NULL, 1)) AS t(text, nothing, m, a)""")
    profile = column_cardinality(df)
    assert_rows(profile, ("text", 2, 2), ("nothing", 0, 0), ("m", 2, 1), ("a", 2, 2))


def test_active_clients(spark, odd_dir):
    sql = f"""SELECT period, date_trunc(period, transaction_date)::DATE, count(*),
                     count(DISTINCT client_id)
              FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period FROM {ORDERS})
              GROUP BY ALL"""
    estimates = sorted(dashboards.approx_active_clients(spark, odd_dir).collect())
    for actual, expected in zip(estimates, sorted(sql_rows(odd_dir, sql)), strict=True):
        assert actual[:3] == expected[:3] and is_close_count(actual[3], expected[3])


def test_processing_percentiles(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sql = f"""SELECT product_category, year, month, list(processing_time)
              FROM {ORDER_MART} WHERE processing_time IS NOT NULL GROUP BY ALL"""
    times_by_group = {row[:3]: np.array(row[3]) for row in sql_rows(data_dir, sql)}
    estimates = dashboards.approx_processing_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(times_by_group)
    for row in estimates:
        values = times_by_group[row[:3]]
        assert row.order_count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_active_clients_counts_distinct_clients_per_quarter_and_year(spark):
    client_dates = [
        (1, "2023-12-31"),
        (1, "2024-01-01"),
        (1, "2024-03-31"),
        (2, "2024-04-01"),
    ]
    orders = transactions(
        spark, *(make_sale_row(n, None, *row) for n, row in enumerate(client_dates))
    )
    estimates = active_clients(monthly_client_sketches(orders))
    assert_rows(
        estimates.filter("period <> 'month' AND year(period_start) = 2024"),
        ("quarter", "2024-01-01", 2, 1),
        ("quarter", "2024-04-01", 1, 1),
        ("year", "2024-01-01", 3, 2),
    )


def test_percentiles_skip_nulls_and_keep_sentinel_values(spark):
    rows = [(None, minutes) for minutes in (None, -1, 5, 99999)] + [("untimed", None)]
    schema = "product_category string, processing_time int, year int, month int"
    mart = make_df(spark, schema, *[(*row, 2024, 1) for row in rows])
    assert_rows(processing_percentiles(mart), (None, 2024, 1, 3, 5, 99999, 99999))


def test_heavy_keys_on_fact_table(spark, odd_dir):
    result = quality.approx_heavy_keys(spark, odd_dir).collect()
    for column in ("client_id", "product_id"):
        sql = f"SELECT {column}, count(*) FROM fact_transactions WHERE {column} NOT NULL GROUP BY 1"
        counts = dict(sql_rows(odd_dir, sql))
        non_null_count, actual = sum(counts.values()), [
            row for row in result if row.column_name == column
        ]
        assert {key for key in counts if counts[key] >= 0.01 * non_null_count} <= {
            row[1] for row in actual
        }
        for _, key, filled_rows, estimate in actual:
            assert (
                filled_rows == non_null_count and counts[key] >= 0.005 * non_null_count
            )
            assert abs(estimate - counts[key]) <= 0.005 * non_null_count


def test_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 210 = 1 THEN -2 ELSE id END AS key"
    )
    df = spark.range(300_000).selectExpr(key_expr, "cast(NULL AS bigint) AS nothing")
    assert_rows(heavy_keys(df, ["key", "nothing"]).select("key_value"), (-1,))


def test_forecast_counts_empty_months_and_ignores_orders_after_cutoff(spark):
    orders = transactions(
        spark,
        make_sale_row(1, 1, day="2024-09-30", revenue=10),
        make_sale_row(2, 2, day="2024-11-01", revenue=50),
        make_sale_row(3, 3, day="2024-12-01", revenue=999),
        make_sale_row(4, 4, client=2, day="2024-10-01"),
    )
    assert_rows(revenue_forecast(orders, date(2024, 11, 1)), (1, 3, 20.0, 60.0))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_cost_model_beats_global_cost_ratio_baseline(spark, data_root, size):
    data_dir = str(data_root / size)
    orders_with_revenue = f"{ORDERS} WHERE revenue > 0"
    result = predictions.missing_cost_estimates(spark, data_dir)
    expected_sql = (
        f"SELECT order_id, revenue, cost FROM {orders_with_revenue} AND year = 2024"
    )
    assert_matches_sql(result.drop("estimated_cost"), data_dir, expected_sql)

    baseline_sql = f"SELECT sum(cost) / sum(revenue) FROM {orders_with_revenue} AND year = 2023 AND cost NOT NULL"
    ((cost_ratio,),) = sql_rows(data_dir, baseline_sql)
    revenue, cost, estimate = np.array(result.drop("order_id").collect(), float).T
    assert np.isfinite(estimate).all() and (estimate >= 0).all()
    assert np.nansum(abs(estimate - cost)) <= 0.7 * np.nansum(
        abs(revenue * float(cost_ratio) - cost)
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_completion_model_beats_constant_probability_baseline(spark, data_root, size):
    data_dir = str(data_root / size)
    result = predictions.order_completion_model(spark, data_dir)
    expected_sql = f"SELECT order_id, is_completed FROM {ORDERS} WHERE year = 2024"
    assert_matches_sql(result.drop("completion_probability"), data_dir, expected_sql)

    ((base_rate,),) = sql_rows(
        data_dir, f"SELECT avg(is_completed) FROM {ORDERS} WHERE year = 2023"
    )
    outcome, probability = np.array(result.drop("order_id").collect(), float).T
    assert ((probability >= 0) & (probability <= 1)).all()
    assert np.mean((outcome - probability) ** 2) <= 0.92 * np.mean(
        (outcome - base_rate) ** 2
    )


def test_models_report_lower_error_than_baseline(spark, odd_dir):
    errors = predictions.model_errors(spark, odd_dir)
    comparison = errors.selectExpr("model", "model_error < baseline_error")
    assert_rows(comparison, ("cost", True), ("completion", True))


def test_completed_profit_imputes_only_missing_costs(spark):
    schema = (
        "month int, revenue decimal(18,2), cost decimal(18,2), estimated_cost double"
    )
    estimates = make_df(
        spark, schema, (1, 10, 4, 9.0), (1, 10, None, 7.5), (2, 10, None, 12.0)
    )
    expected = [(1, 2, 1, "6.00", "2.50"), (2, 1, 1, "0.00", "-2.00")]
    assert_rows(completed_profit(estimates, ["month"]), *expected)


def test_known_profit_matches_mart_profit(spark, odd_dir):
    expected_sql = f"""SELECT year, month, count(*) AS order_count,
                       count(*) - count(cost) AS uncosted_orders,
                       coalesce(sum(profit), 0) AS known_profit
                FROM {ORDERS} WHERE year = 2024 GROUP BY ALL"""
    result = predictions.estimated_monthly_profit(spark, odd_dir)
    assert_matches_sql(result.drop("estimated_extra_profit"), odd_dir, expected_sql)


def test_unseen_products_fall_back_to_category_then_global_ratio(spark, scratch):
    schema = "product_category string, product_id bigint, revenue double, cost double"
    train_df = make_df(
        spark, schema, *[("a", 1, 100, 20)] * 9, *[("b", 2, 100, 80)] * 19
    )
    unseen_df = make_df(spark, schema, ("a", 3, 100, None), (None, None, 100, None))
    estimates = CostModel.fit(train_df, scratch).estimate(unseen_df)
    assert_rows(estimates.select(F.round("estimated_cost")), (26.0,), (80.0,))
    untrained_estimates = CostModel.fit(train_df.limit(0), scratch).estimate(unseen_df)
    assert_rows(untrained_estimates.select("estimated_cost"), (0.0,), (0.0,))


@pytest.mark.parametrize("outcomes", [(), (1, 1), (1, 0, 1)])
def test_completion_model_scores_edge_cases_with_minimal_training_data(spark, outcomes):
    schema = (
        "client_segment string, client_region string, product_category string, "
        "processing_time int, revenue decimal(18,2), is_completed int"
    )
    categories = ("Large", "North", "Hardware")
    train_df = make_df(
        spark, schema, *[(*categories, 90 - 80 * label, 5, label) for label in outcomes]
    )
    edge_cases_df = make_df(
        spark,
        schema,
        (None,) * 6,
        ("new", "", "x", -1, -5, 0),
        (*categories, 2**31 - 1, 0, 0),
    )
    scores = CompletionModel.fit(train_df).score(edge_cases_df).collect()
    assert all(0 <= row.completion_probability <= 1 for row in scores)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_clusters_are_stable_and_compact(spark, data_root, size):
    data_dir = str(data_root / size)
    result = predictions.client_clusters(spark, data_dir)
    assert_schema(result, predictions.client_clusters)
    expected_sql = f"""SELECT client_id, count(*) AS order_count, sum(revenue) AS total_revenue,
                          DATE '2024-12-31' - max(transaction_date) AS recency_days
                   FROM {ORDERS} GROUP BY client_id"""
    assert_matches_sql(result.drop("cluster"), data_dir, expected_sql)

    rows = result.collect()
    features = np.array(
        [(math.log1p(r[1]), math.log1p(max(r[2], 0)), r[3]) for r in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (np.diff(centroids[:, 1]) > 0).all()
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert distances[np.arange(len(rows)), labels].sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize("kinds", [0, 1, 3, 5])
def test_assigns_one_cluster_per_distinct_profile_up_to_k(spark, kinds):
    profiles = [(1, -5, 7), (2, 10, 7), (2, 11, 7), (2, 12, 7), (9000, 10**9, 7)][
        :kinds
    ]
    schema = "order_count bigint, total_revenue decimal(28,2), recency_days int"
    activity = make_df(spark, schema, *profiles, *profiles[:1] * 200)
    assert {row.cluster for row in cluster_clients(activity).collect()} == set(
        range(kinds)
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    activity = spark.range(600, numPartitions=1).selectExpr(
        "pmod(hash(id), 50) AS order_count",
        "pmod(hash(id, 1), 9000) AS total_revenue",
        "pmod(hash(id, 2), 700) AS recency_days",
    )
    monkeypatch.setattr(segments, "_FIRST_ITERATIONS", 1)
    with pytest.raises(UnstableModelError):
        cluster_clients(activity, most_spread=1, starts=1)
    assert cluster_clients(activity).select("cluster").distinct().count() == 5
