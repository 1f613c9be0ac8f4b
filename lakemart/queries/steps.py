"""Queries that run individual pipeline steps on their input tables, for debugging results."""

from pyspark.sql import Column, DataFrame, SparkSession

from lakemart.functions import dates, labels, measures
from lakemart.operators import audit, dedup, filters, joins, periods
from lakemart.operators.merge import merge_upsert
from lakemart.parameters import INCREMENTAL
from lakemart.plans.layered_load import DEFAULT_SOURCE_SYSTEM
from lakemart.plans.retail import DATE_COLUMNS, LINE_KEY, REQUIRED_AMOUNTS
from lakemart.queries import inputs
from lakemart.queries.inputs import (
    FEED_START,
    FIRST_SNAPSHOT,
    MART_PERIOD,
    RETAIL_SORT_COLUMNS,
    SECOND_SNAPSHOT,
    TODAY,
)
from lakemart.reports import orders
from lakemart.reports.changes import CHANGE_TIME
from lakemart.reports.clients import client_months


def _select_with_derived_columns(
    df: DataFrame, *input_cols: str, **derived_cols: Column
) -> DataFrame:
    """Select ``row_seq`` and the input columns, then add the derived columns."""
    return df.select("row_seq", *input_cols).withColumns(derived_cols)


def transactions_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows dated within the mart period."""
    facts = inputs.transactions(spark, data_dir)
    return filters.filter_date_range(facts, "transaction_date", MART_PERIOD)


def feed_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that the next incremental load extracts."""
    return filters.filter_since(
        inputs.read_transaction_feed(spark, data_dir), "load_date", FEED_START
    )


def changes_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes from the first snapshot (inclusive) to the second (exclusive)."""
    changes = inputs.account_changes(spark, data_dir)
    return filters.filter_window(changes, CHANGE_TIME, FIRST_SNAPSHOT, SECOND_SNAPSHOT)


def complete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with non-null revenue, transaction date and client ID."""
    return filters.filter_not_null(
        inputs.transactions(spark, data_dir), orders.REQUIRED_COLUMNS
    )


def retail_lines_with_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw retail lines whose sales and profit are neither null nor NaN."""
    return filters.drop_missing(
        inputs.read_raw_retail_lines(spark, data_dir), REQUIRED_AMOUNTS
    )


def active_account_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change records in which the account is active."""
    return filters.filter_active(inputs.account_changes(spark, data_dir))


def first_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fact rows by order ID, keeping the first version received."""
    return dedup.dedup_by_key(
        inputs.transactions(spark, data_dir), ["order_id"], ["row_seq"]
    )


def first_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw retail lines by order and product, keeping the first."""
    return dedup.dedup_keep_first(
        inputs.read_raw_retail_lines(spark, data_dir), LINE_KEY, RETAIL_SORT_COLUMNS
    )


def distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct account changes with their occurrence counts."""
    return dedup.distinct_rows(inputs.account_changes(spark, data_dir))


def first_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five fact rows in arrival order."""
    return filters.preview(inputs.transactions(spark, data_dir), ["row_seq"])


def fact_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the fact table."""
    return audit.row_count(inputs.transactions(spark, data_dir))


def rows_removed_by_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows in the mart period that are dropped as duplicate or incomplete."""
    uncleaned = transactions_in_period(spark, data_dir)
    return audit.rows_removed(uncleaned, inputs.orders(spark, data_dir))


def transactions_with_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the fact table to the client dimension."""
    facts = inputs.transactions(spark, data_dir)
    clients = inputs.clients(spark, data_dir)
    return joins.join_dimension(facts, clients, "client_id")


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the fact table to the client and product dimensions."""
    star = inputs.read_star(spark, data_dir)
    return joins.join_star(star.transactions, star.dimensions)


def uncleaned_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all fact rows to the order mart schema without cleaning them."""
    return orders.project_mart(enriched_transactions(spark, data_dir))


def client_name_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI mart without the growth columns."""
    facts = inputs.transactions(spark, data_dir)
    clients = inputs.clients(spark, data_dir)
    return orders.monthly_kpis(
        orders.join_orders_with_dimension(facts, clients, "client_id", MART_PERIOD)
    )


def previous_client_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's monthly revenue alongside that of its previous month with orders."""
    monthly_totals = client_months(inputs.orders(spark, data_dir))
    return periods.previous_period(
        monthly_totals,
        "total_revenue",
        ["client_id"],
        ["month_start"],
        "prev_month_revenue",
    )


def client_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's revenue growth relative to its previous month with orders."""
    monthly_totals = previous_client_revenue(spark, data_dir)
    return periods.period_growth(
        monthly_totals, "total_revenue", *orders.GROWTH_COLUMNS
    )


def merged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the second snapshot into the first, keeping every account in its latest state."""
    target, source = (
        inputs.read_snapshot(spark, data_dir, day)
        for day in (FIRST_SNAPSHOT, SECOND_SNAPSHOT)
    )
    return merge_upsert(target, source, ["id"])


def stamped_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add audit columns to the feed, overwriting its original load date."""
    feed = inputs.read_transaction_feed(spark, data_dir)
    return audit.add_audit_columns(feed, TODAY, DEFAULT_SOURCE_SYSTEM, INCREMENTAL)


def unstamped_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all audit columns from the feed, as the gold layer does."""
    return audit.drop_audit_columns(stamped_feed(spark, data_dir))


def transaction_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and quarter from each transaction date."""
    facts = inputs.transactions(spark, data_dir)
    return _select_with_derived_columns(
        facts, "transaction_date", **dates.date_parts("transaction_date")
    )


def transaction_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit for each fact row."""
    facts = inputs.transactions(spark, data_dir)
    return _select_with_derived_columns(
        facts, "revenue", "cost", profit=measures.profit("revenue", "cost")
    )


def transaction_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit margin for each fact row."""
    margin = measures.profit_margin_pct("revenue", "cost")
    return _select_with_derived_columns(
        inputs.transactions(spark, data_dir), "revenue", "cost", margin_pct=margin
    )


def completion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the fact rows with a completed status."""
    facts = inputs.transactions(spark, data_dir)
    return _select_with_derived_columns(
        facts, "status", is_completed=labels.is_completed("status")
    )


def account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the full name for each account change."""
    name_cols = ("first_name", "last_name")
    changes = inputs.account_changes(spark, data_dir)
    return _select_with_derived_columns(
        changes, *name_cols, full_name=labels.full_name(*name_cols)
    )


def change_folder_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each change timestamp as the date used in its raw folder name."""
    changes = inputs.account_changes(spark, data_dir)
    return _select_with_derived_columns(
        changes, CHANGE_TIME, folder_date=dates.format_load_date(CHANGE_TIME)
    )


def retail_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw order dates, returning null for unparseable values."""
    lines = inputs.read_raw_retail_lines(spark, data_dir)
    return _select_with_derived_columns(
        lines, "order_date", ordered_at=dates.parse_date("order_date")
    )


def retail_month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month name from each retail line's order date."""
    lines = inputs.retail_lines(spark, data_dir)
    return _select_with_derived_columns(
        lines, "order_date", month_name=dates.month_name("order_date")
    )


def retail_shipping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from order to shipment for each retail line."""
    lines = inputs.retail_lines(spark, data_dir)
    return _select_with_derived_columns(
        lines, *DATE_COLUMNS, shipping_days=dates.shipping_days(*DATE_COLUMNS)
    )


def retail_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit margin for each retail line."""
    margin = measures.retail_margin_pct("profit", "sales")
    return _select_with_derived_columns(
        inputs.retail_lines(spark, data_dir), "sales", "profit", margin_pct=margin
    )


def retail_discounted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue after discount for each retail line."""
    net_revenue = measures.revenue_after_discount("sales", "discount")
    lines = inputs.retail_lines(spark, data_dir)
    return _select_with_derived_columns(
        lines, "sales", "discount", revenue_after_discount=net_revenue
    )


def retail_enterprise_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the raw retail lines sold to enterprise customers."""
    lines = inputs.read_raw_retail_lines(spark, data_dir)
    return _select_with_derived_columns(
        lines, "segment", is_enterprise=labels.is_enterprise("segment")
    )
