"""Queries that build, refresh and audit the order mart and the KPI mart."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans import mart_refresh, star_mart, transaction_load
from lakemart.queries import inputs
from lakemart.queries.inputs import FEED_START, MART_PERIOD, create_temp_lake
from lakemart.reports import mart_audit
from lakemart.reports.clients import get_top_client_id
from lakemart.reports.orders import StarSchema, client_kpis, with_month_kpis
from lakemart.sources.datasets import read_dataset
from lakemart.sources.lake import Lake


def business_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the order mart, with one cleaned and enriched row per order."""
    star = inputs.read_star(spark, data_dir)
    return star_mart.build_order_mart(
        create_temp_lake(spark), star, MART_PERIOD.start, MART_PERIOD.end
    )


def kpi_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the KPI mart: revenue, margin and growth per client name and month."""
    facts = inputs.transactions(spark, data_dir)
    clients = inputs.clients(spark, data_dir)
    lake = create_temp_lake(spark)
    return star_mart.build_kpi_mart(
        lake, facts, clients, MART_PERIOD.start, MART_PERIOD.end
    )


def star_mart_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart job end to end and return row counts for each stage."""
    star = inputs.read_star(spark, data_dir)
    return star_mart.run_star_mart(
        create_temp_lake(spark), star, MART_PERIOD.start, MART_PERIOD.end
    )


def single_client_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs for the client with the most orders."""
    client_id = get_top_client_id(inputs.orders(spark, data_dir))
    facts = inputs.transactions(spark, data_dir)
    clients = inputs.clients(spark, data_dir)
    kpis = client_kpis(facts, clients, MART_PERIOD, client_id)
    return kpis.drop("quarter", "total_profit", "avg_margin_pct", "avg_processing_time")


def transaction_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the December feed into the fact table and return the updated table."""
    lake = create_temp_lake(spark)
    transaction_load.store_fact_table(lake, inputs.transactions(spark, data_dir))
    feed = inputs.read_transaction_feed(spark, data_dir)
    return transaction_load.load_transactions(lake, feed, FEED_START)


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_temp_lake(spark)
    star = inputs.read_star(spark, data_dir)
    mart_refresh.initialize_warehouse(lake, star, MART_PERIOD)
    feed = replace(star, transactions=inputs.read_transaction_feed(spark, data_dir))
    mart_refresh.refresh_marts(lake, feed, FEED_START, MART_PERIOD)
    return lake


def business_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the KPI mart with the December loads that pass the quality gate."""
    kpis = (
        _build_refreshed_warehouse(spark, data_dir).warehouse(star_mart.KPI_MART).read()
    )
    return kpis.select(
        "client_name",
        "year",
        "month",
        "total_revenue",
        "total_orders",
        "completed_orders",
        "prev_month_revenue",
    )


def refreshed_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the order mart with the December loads that pass the quality gate."""
    return (
        _build_refreshed_warehouse(spark, data_dir)
        .warehouse(star_mart.ORDER_MART)
        .read()
    )


def mart_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its monthly KPIs after a dimension-only refresh."""
    lake = create_temp_lake(spark)
    star = inputs.read_star(spark, data_dir)
    mart_refresh.initialize_warehouse(lake, star, MART_PERIOD)
    dimension_updates = StarSchema(
        star.transactions.limit(0),
        read_dataset(spark, data_dir, "dim_clients_next"),
        read_dataset(spark, data_dir, "dim_products_next"),
    )
    mart_refresh.refresh_marts(lake, dimension_updates, FEED_START, MART_PERIOD)
    orders = lake.warehouse(star_mart.ORDER_MART).read()
    kpis = lake.warehouse(star_mart.KPI_MART).read()
    return with_month_kpis(orders, kpis).select(
        "order_id",
        *star.clients.columns,
        *star.products.columns,
        "transaction_date",
        "revenue",
        "month_revenue",
        "prev_month_revenue",
    )


def mart_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows dropped by the mart job, with a rejection reason for each."""
    return mart_audit.rejected_rows(inputs.transactions(spark, data_dir), MART_PERIOD)


def conflicting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have multiple versions in the fact table."""
    return mart_audit.conflicting_orders(
        inputs.transactions(spark, data_dir), MART_PERIOD
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client and product IDs in the fact table that have no matching dimension row."""
    return mart_audit.orphan_keys(inputs.read_star(spark, data_dir))


def namesake_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that share a name and are therefore aggregated together in the KPI mart."""
    orders = inputs.orders(spark, data_dir)
    return mart_audit.namesake_clients(orders, inputs.clients(spark, data_dir))


def late_fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's revenue from late-arriving facts (loaded after month end)."""
    return mart_audit.late_arriving_facts(inputs.orders(spark, data_dir))
