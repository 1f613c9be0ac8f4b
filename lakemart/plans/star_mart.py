"""The mart job: clean and enrich the fact table, then overwrite the order and KPI marts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lakemart.concurrency import run_all
from lakemart.functions.measures import total, zero_if_null
from lakemart.operators.audit import row_count_subquery
from lakemart.operators.filters import filter_date_range
from lakemart.parameters import DateRange
from lakemart.reports.orders import (
    StarSchema,
    kpi_mart,
    order_mart,
    join_orders_with_dimension,
)
from lakemart.sources.database import Database, Focus
from lakemart.sources.lake import Lake
from lakemart.sources.parquet import Partitioning
from lakemart.sources.scratch import Scratch

# Warehouse table names, used in both the lake and the database.
FACT_TABLE = "fact_transactions"
CLIENT_TABLE = "dim_clients"
PRODUCT_TABLE = "dim_products"
ORDER_MART = "mart_business_performance"
KPI_MART = "mart_kpi_summary"
STAR_TABLES = (FACT_TABLE, CLIENT_TABLE, PRODUCT_TABLE)

# Partition marts by month so that filters on year and month get partition pruning.
MART_PARTITIONING = Partitioning(
    "order_month", "make_date(year, month, 1)", ("year", "month"), coarse=True
)


def build_order_mart(
    lake: Lake,
    star: StarSchema,
    start: date | str,
    end: date | str,
    client_id: int | None = None,
) -> DataFrame:
    """Overwrite the whole order mart with the orders in a date range, and return it as stored."""
    orders_df = order_mart(star, DateRange.of(start, end), client_id)
    table = lake.warehouse(ORDER_MART)
    table.replace(orders_df, MART_PARTITIONING)
    return table.read()


def build_kpi_mart(
    lake: Lake,
    transactions_df: DataFrame,
    clients_df: DataFrame,
    start: date | str,
    end: date | str,
    client_id: int | None = None,
) -> DataFrame:
    """Rebuild only the KPI mart, directly from the fact table, and return it as stored."""
    orders_df = join_orders_with_dimension(
        transactions_df, clients_df, "client_id", DateRange.of(start, end), client_id
    )
    table = lake.warehouse(KPI_MART)
    table.replace(kpi_mart(orders_df))
    return table.read()


def run_star_mart(
    lake: Lake,
    star: StarSchema,
    start: date | str,
    end: date | str,
    client_id: int | None = None,
) -> DataFrame:
    """Overwrite both marts, and return one audit row of per-stage row counts and revenue totals.

    The KPI mart is computed from the stored order mart, so the two stay consistent and the fact
    table is cleaned only once.
    """
    orders_df = build_order_mart(lake, star, start, end, client_id)
    kpi_table = lake.warehouse(KPI_MART)
    kpi_row_count = kpi_table.replace(kpi_mart(orders_df))

    transactions_df = filter_date_range(
        star.transactions, "transaction_date", DateRange.of(start, end)
    )
    return transactions_df.agg(count("*").alias("transactions_loaded")).withColumns(
        {
            "clients_loaded": row_count_subquery(star.clients),
            "products_loaded": row_count_subquery(star.products),
            "rows_removed": col("transactions_loaded") - row_count_subquery(orders_df),
            "mart_rows": row_count_subquery(orders_df),
            "kpi_rows": lit(kpi_row_count).cast("bigint"),
            "mart_revenue": zero_if_null(orders_df.agg(total("revenue")).scalar()),
            "kpi_revenue": zero_if_null(
                kpi_table.read().agg(total("total_revenue")).scalar()
            ),
        }
    )


def run_database_mart(
    database: Database, start: date | str, end: date | str, client_id: int | None = None
) -> None:
    """Run the mart job against a warehouse database, overwriting both marts there together.

    Each input is staged once in scratch storage. This avoids repeated database reads and gives
    Spark size statistics for the dimensions, which JDBC does not provide.
    """
    period = DateRange.of(start, end)

    def extract_table(table_name: str) -> DataFrame:
        if table_name != FACT_TABLE:
            return database.read(table_name)
        facts_df = database.read(
            table_name, focus=Focus("transaction_date", period.start, period.end)
        )
        return filter_date_range(facts_df, "transaction_date", period)

    with Scratch(database.spark) as scratch:
        staged_tables = run_all(
            database.spark, STAR_TABLES, lambda name: scratch.store(extract_table(name))
        )
        orders_df = scratch.store(
            order_mart(StarSchema(*staged_tables.values()), period, client_id)
        )
        kpis_df = scratch.store(kpi_mart(orders_df))
        database.replace_tables({ORDER_MART: orders_df, KPI_MART: kpis_df})


def compute_control_totals(orders_df: DataFrame, kpis_df: DataFrame) -> DataFrame:
    """Return monthly row counts for both marts, with the order mart's revenue and profit totals."""
    month_columns = ["year", "month"]
    order_totals_df = orders_df.groupBy(*month_columns).agg(
        count("*").alias("mart_rows"),
        total("revenue").alias("total_revenue"),
        total("profit").alias("total_profit"),
    )
    kpi_totals_df = kpis_df.groupBy(*month_columns).agg(count("*").alias("kpi_rows"))
    return order_totals_df.join(kpi_totals_df, month_columns, "left").fillna(
        0, ["kpi_rows"]
    )
