"""DuckDB SQL equivalents of the mart queries."""

from lakemart.queries.inputs_sql import (
    IN_PERIOD,
    ORDER_MART,
    ORDERS,
    mean,
    order_mart,
    orders,
    percent,
    count_if,
)


def kpi_mart(mart: str, series: str = "client_name") -> str:
    """Build a subquery for monthly KPIs and revenue growth, grouped by the `series` columns."""
    growth = percent("total_revenue - prev_month_revenue", "prev_month_revenue")
    return f"""(
        SELECT *, {growth} AS revenue_growth_pct
        FROM (SELECT {series}, year, month, quarter, sum(revenue) AS total_revenue,
                     sum(profit) AS total_profit, {mean("profit_margin_pct")} AS avg_margin_pct,
                     count(order_id) AS total_orders,
                     {mean("processing_time")} AS avg_processing_time,
                     sum(is_completed)::BIGINT AS completed_orders,
                     lag(sum(revenue)) OVER (PARTITION BY {series} ORDER BY year, month)
                         AS prev_month_revenue
              FROM {mart} GROUP BY {series}, year, month, quarter))"""


def upserted_facts(extract: str) -> str:
    """Build a subquery for the fact table after upserting `extract`, flagging upserted rows."""
    return f"""(
        WITH latest AS (
            SELECT * FROM {extract} WHERE order_id IS NOT NULL AND client_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY order_id, client_id ORDER BY row_seq DESC) = 1)
        SELECT *, false AS is_change
        FROM fact_transactions ANTI JOIN latest USING (order_id, client_id)
        UNION ALL
        SELECT latest.*, true FROM latest LEFT JOIN fact_transactions USING (order_id, client_id)
        UNION ALL
        SELECT *, true FROM {extract} WHERE order_id IS NULL OR client_id IS NULL)"""


_DECEMBER_FEED = (
    "(SELECT * FROM source_transactions WHERE load_date >= DATE '2024-12-01')"
)

_VALID_DECEMBER_FEED = f"""(
    SELECT * FROM {_DECEMBER_FEED}
    WHERE load_date NOT IN (
        SELECT load_date FROM (SELECT *, count(*) AS copies FROM {_DECEMBER_FEED} GROUP BY ALL)
        WHERE copies > 1 OR revenue < 0))"""

_REFRESHED_MART = order_mart(
    orders(upserted_facts(_VALID_DECEMBER_FEED), first_by="row_seq, is_change DESC")
)

BUSINESS_PERFORMANCE_MART = f"SELECT * FROM {ORDER_MART}"

KPI_SUMMARY_MART = f"SELECT * FROM {kpi_mart(ORDER_MART)}"

STAR_MART_RUN = f"""
    SELECT (SELECT count(*) FROM fact_transactions WHERE {IN_PERIOD}) AS transactions_loaded,
           (SELECT count(*) FROM dim_clients) AS clients_loaded,
           (SELECT count(*) FROM dim_products) AS products_loaded,
           (SELECT count(*) FROM fact_transactions WHERE {IN_PERIOD}) - count(*) AS rows_removed,
           count(*) AS mart_rows, count(DISTINCT (client_name, year, month)) AS kpi_rows,
           coalesce(sum(revenue), 0) AS mart_revenue, coalesce(sum(revenue), 0) AS kpi_revenue
    FROM {ORDER_MART}"""

_TOP_CLIENT_ORDERS = f"""(
    SELECT * FROM {ORDER_MART}
    WHERE client_id = (SELECT client_id FROM {ORDERS}
                       GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1))"""

SINGLE_CLIENT_KPIS = f"""
    SELECT client_id, client_name, year, month, total_revenue, total_orders, completed_orders,
           prev_month_revenue, revenue_growth_pct
    FROM {kpi_mart(_TOP_CLIENT_ORDERS, "client_id, client_name")}"""

TRANSACTION_UPSERT_LOAD = (
    f"SELECT * EXCLUDE (is_change) FROM {upserted_facts(_DECEMBER_FEED)}"
)

BUSINESS_MART_REFRESH = f"""
    SELECT client_name, year, month, total_revenue, total_orders, completed_orders,
           prev_month_revenue
    FROM {kpi_mart(_REFRESHED_MART)}"""

REFRESHED_ORDER_MART = f"SELECT * FROM {_REFRESHED_MART}"

MART_REJECTED_ROWS = f"""
    SELECT row_seq, order_id, client_id, transaction_date, revenue,
           CASE WHEN transaction_date IS NULL THEN 'no_date'
                WHEN NOT {IN_PERIOD} THEN 'out_of_range'
                WHEN row_number() OVER (PARTITION BY order_id, {IN_PERIOD} ORDER BY row_seq) > 1
                    THEN 'duplicate'
                WHEN revenue IS NULL THEN 'no_revenue'
                WHEN client_id IS NULL THEN 'no_client' END AS reason
    FROM fact_transactions QUALIFY reason IS NOT NULL"""

CONFLICTING_ORDERS = f"""
    SELECT order_id, count(*) AS versions, count(DISTINCT client_id) AS client_count,
           count(DISTINCT date_trunc('month', transaction_date)) AS month_count,
           first(revenue ORDER BY row_seq) AS first_revenue,
           last(revenue ORDER BY row_seq) AS last_revenue,
           NOT first(complete ORDER BY row_seq) AND bool_or(complete) AS is_lost
    FROM (SELECT DISTINCT *, revenue IS NOT NULL AND client_id IS NOT NULL AS complete
          FROM fact_transactions WHERE order_id IS NOT NULL AND {IN_PERIOD})
    GROUP BY order_id HAVING count(*) > 1"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name}_id AS missing_id, count(*) AS fact_rows,
               sum(revenue) AS total_revenue, min(transaction_date) AS first_date,
               max(transaction_date) AS last_date
        FROM fact_transactions ANTI JOIN dim_{name}s USING ({name}_id)
        WHERE {name}_id IS NOT NULL GROUP BY {name}_id"""
    for name in ("client", "product")
)

NAMESAKE_CLIENTS = f"""
    SELECT client_id, client_name, count(*) OVER same_name AS clients_with_name,
           count(revenue) AS order_count, coalesce(sum(revenue), 0) AS total_revenue,
           coalesce(sum(sum(revenue)) OVER same_name, 0) AS name_revenue
    FROM dim_clients LEFT JOIN {ORDERS} USING (client_id)
    WHERE client_name IS NOT NULL GROUP BY client_id, client_name
    WINDOW same_name AS (PARTITION BY client_name) QUALIFY clients_with_name > 1"""

_LOADED_LATE = "load_date > last_day(transaction_date)"

LATE_FACT_RESTATEMENT = f"""
    SELECT year, month, count(*) AS order_count, sum(revenue) AS total_revenue,
           {count_if(_LOADED_LATE)} AS late_orders,
           coalesce(sum(revenue) FILTER (WHERE {_LOADED_LATE}), 0) AS late_revenue,
           max(load_date - transaction_date) AS max_lag_days
    FROM {ORDERS} GROUP BY year, month"""

MART_DIMENSION_REFRESH = f"""
    WITH mart AS {order_mart(ORDERS, "dim_clients_next", "dim_products_next")}
    SELECT order_id, client_id, mart.client_name, client_segment, client_region, product_id,
           product_name, product_category, transaction_date, revenue,
           total_revenue AS month_revenue, prev_month_revenue
    FROM mart JOIN {kpi_mart("mart")} kpis
      ON mart.client_name IS NOT DISTINCT FROM kpis.client_name
     AND mart.year = kpis.year AND mart.month = kpis.month"""
