"""DuckDB SQL equivalents of the individual pipeline steps."""

from lakemart.queries.inputs_sql import (
    HAS_AMOUNTS,
    IN_PERIOD,
    IS_COMPLETED,
    ORDERS,
    date_parts,
    order_mart,
    percent,
    parse_retail_date,
    retail_gold,
    snapshot,
)
from lakemart.queries.layers_sql import audit_columns, merged
from lakemart.queries.marts_sql import KPI_SUMMARY_MART

TRANSACTIONS_IN_PERIOD = f"SELECT * FROM fact_transactions WHERE {IN_PERIOD}"

FEED_SINCE_START = (
    "SELECT * FROM source_transactions WHERE load_date >= DATE '2024-12-01'"
)

CHANGES_BETWEEN_SNAPSHOTS = """
    SELECT * FROM account_changes
    WHERE last_updated_date::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-01-07'"""

COMPLETE_TRANSACTIONS = """
    SELECT * FROM fact_transactions
    WHERE revenue IS NOT NULL AND transaction_date IS NOT NULL AND client_id IS NOT NULL"""

RETAIL_LINES_WITH_AMOUNTS = f"SELECT * FROM retail_orders WHERE {HAS_AMOUNTS}"

ACTIVE_ACCOUNT_STATES = "SELECT * FROM account_changes WHERE is_active"

FIRST_ORDER_VERSIONS = """
    SELECT * FROM fact_transactions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_seq) = 1"""

FIRST_RETAIL_LINES = """
    SELECT * FROM retail_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY row_seq) = 1"""

DISTINCT_CHANGES = "SELECT *, count(*) AS copies FROM account_changes GROUP BY ALL"

FIRST_TRANSACTIONS = "SELECT * FROM fact_transactions ORDER BY row_seq LIMIT 5"

FACT_TABLE_SIZE = (
    "SELECT count(*) AS row_count, 10 AS column_count FROM fact_transactions"
)

ROWS_REMOVED_BY_CLEANING = f"""
    SELECT *, rows_before - rows_after AS rows_removed
    FROM (SELECT count(*) AS rows_before, (SELECT count(*) FROM {ORDERS}) AS rows_after
          FROM fact_transactions WHERE {IN_PERIOD})"""

TRANSACTIONS_WITH_CLIENTS = (
    "SELECT * FROM fact_transactions LEFT JOIN dim_clients USING (client_id)"
)

ENRICHED_TRANSACTIONS = (
    f"{TRANSACTIONS_WITH_CLIENTS} LEFT JOIN dim_products USING (product_id)"
)

_MARGIN = percent("revenue - cost", "revenue")
_FACTS_WITH_METRICS = f"""(
    SELECT *, {date_parts("transaction_date")}, revenue - cost AS profit,
           {_MARGIN} AS profit_margin_pct, {IS_COMPLETED} AS is_completed
    FROM fact_transactions)"""

UNCLEANED_MART = f"SELECT * FROM {order_mart(_FACTS_WITH_METRICS)}"

CLIENT_NAME_MONTHS = f"""
    SELECT * EXCLUDE (prev_month_revenue, revenue_growth_pct) FROM ({KPI_SUMMARY_MART})"""

PREVIOUS_CLIENT_REVENUE = f"""
    SELECT *, lag(total_revenue) OVER (PARTITION BY client_id ORDER BY month_start)
                  AS prev_month_revenue
    FROM (SELECT client_id, date_trunc('month', transaction_date)::DATE AS month_start,
                 sum(revenue) AS total_revenue, count(*) AS order_count
          FROM {ORDERS} GROUP BY ALL)"""

CLIENT_REVENUE_GROWTH = f"""
    SELECT *, {percent("total_revenue - prev_month_revenue", "prev_month_revenue")}
                  AS revenue_growth_pct
    FROM ({PREVIOUS_CLIENT_REVENUE})"""

MERGED_SNAPSHOTS = (
    f"SELECT * FROM {merged(snapshot('2024-01-01'), snapshot('2024-01-08'))}"
)

STAMPED_FEED = f"""
    SELECT order_id, client_id, product_id, transaction_date, revenue, cost, processing_time,
           status, load_date, row_seq, load_timestamp, source_system, load_type
    FROM (SELECT * EXCLUDE (load_date), {audit_columns("2024-12-31", "incremental")}
          FROM source_transactions)"""

UNSTAMPED_FEED = "SELECT * EXCLUDE (load_date) FROM source_transactions"

TRANSACTION_DATE_PARTS = f"""
    SELECT row_seq, transaction_date, year, month, quarter FROM {_FACTS_WITH_METRICS}"""

TRANSACTION_PROFITS = (
    f"SELECT row_seq, revenue, cost, profit FROM {_FACTS_WITH_METRICS}"
)

TRANSACTION_MARGINS = f"""
    SELECT row_seq, revenue, cost, profit_margin_pct AS margin_pct FROM {_FACTS_WITH_METRICS}"""

COMPLETION_FLAGS = f"SELECT row_seq, status, is_completed FROM {_FACTS_WITH_METRICS}"

ACCOUNT_NAMES = """
    SELECT row_seq, first_name, last_name, concat_ws(' ', first_name, last_name) AS full_name
    FROM account_changes"""

CHANGE_FOLDER_DATES = """
    SELECT row_seq, last_updated_date, strftime(last_updated_date, '%Y-%m-%d') AS folder_date
    FROM account_changes"""

RETAIL_ORDER_DATES = f"""
    SELECT row_seq, order_date, {parse_retail_date("order_date")} AS ordered_at FROM retail_orders"""

RETAIL_MONTH_NAMES = f"SELECT row_seq, order_date, month_name FROM {retail_gold()}"

RETAIL_SHIPPING_DAYS = (
    f"SELECT row_seq, order_date, ship_date, shipping_days FROM {retail_gold()}"
)

RETAIL_MARGINS = f"""
    SELECT row_seq, sales, profit, profit_margin_pct AS margin_pct FROM {retail_gold()}"""

RETAIL_DISCOUNTED_REVENUE = f"""
    SELECT row_seq, sales, discount, revenue_after_discount FROM {retail_gold()}"""

RETAIL_ENTERPRISE_FLAGS = """
    SELECT row_seq, segment, coalesce(segment = 'Corporate', false) AS is_enterprise
    FROM retail_orders"""
