"""Dashboard queries for clients, products and accounts."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans.gold_layer import build_gold_layer
from lakemart.plans.standard_reports import SILVER_TABLES, standard_reports
from lakemart.queries import inputs
from lakemart.queries.inputs import (
    FIRST_SNAPSHOT,
    LAST_LOADED_MONTH,
    MART_PERIOD,
    create_temp_lake,
)
from lakemart.reports import clients, sales
from lakemart.reports.orders import join_orders_with_dimension


def _read_orders_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    fact_df = inputs.transactions(spark, data_dir)
    products_df = inputs.products(spark, data_dir)
    return join_orders_with_dimension(fact_df, products_df, "product_id", MART_PERIOD)


def kpi_calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue per client, with MoM and YoY growth."""
    return clients.calendar_growth(inputs.orders(spark, data_dir))


def category_quarter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit, distinct clients and growth per product category and quarter."""
    orders_df = _read_orders_with_products(spark, data_dir)
    return sales.sales_trend(orders_df, ["product_category"], ["year", "quarter"])


def segment_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly KPIs by client segment and region, with subtotals."""
    orders_df = inputs.orders(spark, data_dir)
    return sales.segment_region_totals(orders_df, inputs.clients(spark, data_dir))


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by revenue for each region and month."""
    return clients.top_clients(
        inputs.orders(spark, data_dir), inputs.clients(spark, data_dir)
    )


def client_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by revenue and compute the cumulative revenue share."""
    return clients.revenue_concentration(inputs.orders(spark, data_dir))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client retention and revenue for each monthly cohort."""
    return clients.cohort_retention(inputs.orders(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue change by client movement, such as new, grown or lapsed."""
    return clients.revenue_bridge(inputs.orders(spark, data_dir), LAST_LOADED_MONTH)


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active clients per month, quarter and year from stored monthly sketches."""
    sketch_table = create_temp_lake(spark).gold("client_sketches")
    sketch_table.replace(
        clients.monthly_client_sketches(inputs.orders(spark, data_dir))
    )
    return clients.active_clients(sketch_table.read())


def approx_processing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail processing times per product category and month."""
    return sales.processing_percentiles(_read_orders_with_products(spark, data_dir))


def gold_tables_per_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sources to silver, build all standard report tables, and list them."""
    lake = inputs.create_lake_with_full_loads(spark, data_dir, SILVER_TABLES)
    return build_gold_layer(
        lake, standard_reports(MART_PERIOD, FIRST_SNAPSHOT, LAST_LOADED_MONTH)
    )
