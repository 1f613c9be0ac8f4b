"""Check built-in queries against their reference SQL in DuckDB and validate their plans."""

import pytest

from lakemart.queries import changes, dashboards, marts, monitoring, steps
from lakemart.queries.listing import all_queries, get_reference_sql
from lakemart.settings import ROWS_PER_BLOCK
from tests.support import (
    assert_matches_sql,
    assert_query_matches_sql,
    executed_plans,
    find_operators,
    get_physical_plan,
    session_settings,
)

EXACT_QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql(spark, odd_dir, name):
    query = EXACT_QUERIES[name]
    assert_query_matches_sql(spark, query, odd_dir, get_reference_sql(query))


def test_executed_plans_include_intermediate_writes(spark, scratch):
    with executed_plans(spark) as plans:
        scratch.store(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    assert find_operators(plans, ["BroadcastNestedLoopJoin"])


@pytest.mark.parametrize(
    "query",
    [
        marts.business_mart_refresh,
        marts.kpi_summary_mart,
        marts.mart_rejected_rows,
        changes.account_history,
        changes.missed_window_rows,
        dashboards.client_revenue_concentration,
        monitoring.out_of_order_loads,
    ],
)
def test_query_matches_sql_with_large_table_plans(spark, data_dir, as_if_large, query):
    conf = {"spark.sql.shuffle.partitions": "24", ROWS_PER_BLOCK.name: "3000"}
    with session_settings(spark, conf):
        assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))


def test_date_range_is_pushed_down_and_unused_columns_are_pruned(spark, data_dir):
    plan = get_physical_plan(dashboards.top_clients(spark, data_dir))
    assert "GreaterThanOrEqual(transaction_date,2023-01-01)" in plan
    assert "LessThanOrEqual(transaction_date,2024-12-31)" in plan
    assert "status" not in plan and "cost" not in plan


def test_change_window_filter_is_pushed_down(spark, data_dir):
    plan = get_physical_plan(steps.changes_between_snapshots(spark, data_dir))
    assert "LessThan(last_updated_date,2024-01-08T00:00)" in plan


def test_all_standard_reports_are_built_and_registered(spark, odd_dir):
    manifest = dashboards.gold_tables_per_report(spark, odd_dir).collect()
    assert len(manifest) == 35
    assert [
        row for row in manifest if row.status != "SUCCESS" or not row.row_count
    ] == []
    for table, query in {
        "client_kpis": marts.kpi_summary_mart,
        "top_clients": dashboards.top_clients,
        "account_history": changes.account_history,
    }.items():
        assert_matches_sql(
            spark.table(f"gold.{table}_gold"), odd_dir, get_reference_sql(query)
        )

    # Report revenue must reconcile with total order revenue, regardless of grouping.
    subset_reports = {"gold.top_clients_gold", "gold.namesake_clients_gold"}
    (revenue,) = spark.table("gold.orders_gold").agg({"revenue": "sum"}).first()
    for name in {
        row.table_name for row in manifest if "orders_gold" in row.inputs
    } - subset_reports:
        report = spark.table(name)
        if "total_revenue" in report.columns:
            level_totals = report.groupBy(*{"level"} & set(report.columns)).sum(
                "total_revenue"
            )
            assert {row[-1] for row in level_totals.collect()} == {revenue}, name
