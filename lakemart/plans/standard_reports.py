"""The standard report tables of the gold layer. Add an entry here to define a new report."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakemart.models.forecast import revenue_forecast
from lakemart.operators.sketches import heavy_keys
from lakemart.parameters import DateRange
from lakemart.plans.gold_layer import GoldReport
from lakemart.plans.star_mart import CLIENT_TABLE, FACT_TABLE, STAR_TABLES
from lakemart.reports import accounts, changes, clients, mart_audit, orders, sales

SNAPSHOT_TABLE = "account_snapshots"
CHANGE_TABLE = "account_changes"
SILVER_TABLES = (*STAR_TABLES, SNAPSHOT_TABLE, CHANGE_TABLE)

_MONTH_COLUMNS = ("year", "month")
_QUARTER_COLUMNS = ("year", "quarter")


def standard_reports(
    period: DateRange, first_window: date, last_loaded_month: date
) -> list[list[GoldReport]]:
    """Return the reports in two stages: those built from silver, then those that depend on them."""
    return [
        _define_silver_reports(period, first_window),
        [*_define_order_reports(period, last_loaded_month), *_define_account_reports()],
    ]


def _define_silver_reports(period: DateRange, first_window: date) -> list[GoldReport]:
    def build_order_mart(
        facts_df: DataFrame, clients_df: DataFrame, products_df: DataFrame
    ) -> DataFrame:
        # A sort-merge join clusters orders by client, so the many client-level reports
        # benefit from partial aggregation before their shuffles.
        return orders.order_mart(
            orders.StarSchema(facts_df, clients_df.hint("merge"), products_df), period
        )

    def find_orphan_keys(*tables: DataFrame) -> DataFrame:
        return mart_audit.orphan_keys(orders.StarSchema(*tables))

    fact_reports = {
        "rejected_rows": partial(mart_audit.rejected_rows, period=period),
        "conflicting_orders": partial(mart_audit.conflicting_orders, period=period),
        "heavy_keys": partial(heavy_keys, names=["client_id", "product_id"]),
    }
    change_reports = {
        "account_history": changes.account_history,
        "missed_changes": partial(
            changes.missed_window_rows, first_window=first_window
        ),
        "arrival_delays": changes.arrival_delays,
    }
    return [
        GoldReport("orders", build_order_mart, silver=STAR_TABLES),
        GoldReport("orphan_keys", find_orphan_keys, silver=STAR_TABLES),
        GoldReport(
            "active_accounts",
            _get_current_accounts,
            silver=(SNAPSHOT_TABLE, CHANGE_TABLE),
        ),
        *(
            GoldReport(name, builder, silver=(FACT_TABLE,))
            for name, builder in fact_reports.items()
        ),
        *(
            GoldReport(name, builder, silver=(CHANGE_TABLE,))
            for name, builder in change_reports.items()
        ),
    ]


def _get_current_accounts(snapshots_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply subsequent changes to the latest snapshot and return the active accounts."""
    latest_snapshot_date = snapshots_df.agg(F.max("snapshot_date")).scalar()
    snapshot_df = snapshots_df.filter(col("snapshot_date") == latest_snapshot_date)
    changes_df = feed.filter(col(changes.CHANGE_TIME) >= latest_snapshot_date)
    return accounts.active_accounts(changes.apply_changes(snapshot_df, changes_df))


def _define_order_reports(
    period: DateRange, last_loaded_month: date
) -> list[GoldReport]:
    def make_trend_builder(
        series: tuple[str, ...], periods: tuple[str, ...]
    ) -> partial:
        return partial(sales.sales_trend, series=series, periods=periods)

    order_reports = {
        "client_kpis": orders.kpi_mart,
        "segment_kpis": partial(orders.kpi_mart, series=["client_segment"]),
        "region_kpis": partial(orders.kpi_mart, series=["client_region"]),
        "daily_sales": make_trend_builder((), ("transaction_date",)),
        "monthly_sales": make_trend_builder((), _MONTH_COLUMNS),
        "quarterly_sales": make_trend_builder((), _QUARTER_COLUMNS),
        "category_months": make_trend_builder(("product_category",), _MONTH_COLUMNS),
        "category_quarters": make_trend_builder(
            ("product_category",), _QUARTER_COLUMNS
        ),
        "product_quarters": make_trend_builder(
            ("product_id", "product_name"), _QUARTER_COLUMNS
        ),
        "region_categories": make_trend_builder(
            ("client_region", "product_category"), ("year",)
        ),
        "segment_categories": make_trend_builder(
            ("client_segment", "product_category"), ("year",)
        ),
        "status_months": partial(sales.sales_by, groups=["status", *_MONTH_COLUMNS]),
        "processing_percentiles": sales.processing_percentiles,
        "client_activity": partial(clients.client_activity, as_of=period.end),
        "client_growth": clients.calendar_growth,
        "client_concentration": clients.revenue_concentration,
        "client_cohorts": clients.cohort_retention,
        "client_sketches": clients.monthly_client_sketches,
        "client_forecast": partial(revenue_forecast, last_month=last_loaded_month),
        "revenue_bridge": partial(clients.revenue_bridge, last_month=last_loaded_month),
    }
    client_dimension_reports = {
        "top_clients": clients.top_clients,
        "segment_regions": sales.segment_region_totals,
        "namesake_clients": mart_audit.namesake_clients,
    }
    gold_inputs = ("orders",)
    return [
        *(
            GoldReport(name, builder, gold_inputs)
            for name, builder in order_reports.items()
        ),
        *(
            GoldReport(name, builder, gold_inputs, (CLIENT_TABLE,))
            for name, builder in client_dimension_reports.items()
        ),
    ]


def _define_account_reports() -> list[GoldReport]:
    report_grains = {
        "account_months": _MONTH_COLUMNS,
        "account_quarters": _QUARTER_COLUMNS,
        "account_years": ("year",),
    }
    return [
        GoldReport(
            name,
            partial(accounts.account_summary, groups=group_columns),
            ("active_accounts",),
        )
        for name, group_columns in report_grains.items()
    ]
