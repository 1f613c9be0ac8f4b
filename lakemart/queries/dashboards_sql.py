"""DuckDB reference SQL for the dashboard queries that have exact results."""

from lakemart.queries.inputs_sql import ORDER_MART, ORDERS, percent

CLIENT_MONTHS = f"""(
    SELECT client_id, date_trunc('month', transaction_date)::DATE AS month_start,
           sum(revenue) AS revenue
    FROM {ORDERS} GROUP BY ALL)"""


def gap_filled_months(last_month: str) -> str:
    """Build SQL for each client's months, first to ``last_month``, with null revenue in gaps."""
    return f"""(
        SELECT * FROM (
            SELECT client_id, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))
                       ::DATE AS month_start
            FROM (SELECT client_id, min(month_start) AS first_month, {last_month} AS last_month
                  FROM {CLIENT_MONTHS} GROUP BY client_id))
        LEFT JOIN {CLIENT_MONTHS} USING (client_id, month_start))"""


KPI_CALENDAR_GROWTH = f"""
    WITH series AS (
        SELECT client_id, month_start, coalesce(revenue, 0) AS revenue
        FROM {gap_filled_months("max(month_start)")})
    SELECT s.client_id, s.month_start, s.revenue AS total_revenue,
           sum(s.revenue) OVER (PARTITION BY s.client_id, year(s.month_start)
                                ORDER BY s.month_start) AS ytd_revenue,
           {percent("s.revenue - m.revenue", "m.revenue")} AS mom_growth_pct,
           {percent("s.revenue - y.revenue", "y.revenue")} AS yoy_growth_pct
    FROM series s
    LEFT JOIN series m
        ON m.client_id = s.client_id AND m.month_start = s.month_start - INTERVAL 1 MONTH
    LEFT JOIN series y
        ON y.client_id = s.client_id AND y.month_start = s.month_start - INTERVAL 1 YEAR"""

CATEGORY_QUARTER_KPIS = f"""
    SELECT * EXCLUDE (costed, base), {percent("total_profit", "costed")} AS margin_pct,
           {percent("total_revenue - base", "base")} AS revenue_growth_pct
    FROM (SELECT product_category, year, quarter, count(*) AS order_count,
                 count(DISTINCT client_id) AS client_count, sum(revenue) AS total_revenue,
                 sum(profit) AS total_profit,
                 sum(revenue) FILTER (WHERE cost IS NOT NULL) AS costed,
                 lag(sum(revenue)) OVER (PARTITION BY product_category ORDER BY year, quarter)
                     AS base
          FROM {ORDER_MART} GROUP BY product_category, year, quarter)"""

SEGMENT_REGION_TOTALS = " UNION ALL ".join(
    f"""SELECT year, '{level}' AS level, {segment} AS client_segment, {region} AS client_region,
               count(*) AS order_count, count(DISTINCT client_id) AS client_count,
               sum(is_completed)::BIGINT AS completed_orders, sum(revenue) AS total_revenue,
               sum(profit) AS total_profit
        FROM {ORDER_MART} GROUP BY 1, 2, 3, 4"""
    for level, segment, region in (
        ("segment_region", "client_segment", "client_region"),
        ("segment", "client_segment", "NULL"),
        ("region", "NULL", "client_region"),
        ("total", "NULL", "NULL"),
    )
)

TOP_CLIENTS = f"""
    SELECT client_region, year, month,
           row_number() OVER (PARTITION BY client_region, year, month
                              ORDER BY sum(revenue) DESC, client_id) AS "position",
           client_id, client_name, sum(revenue) AS total_revenue, count(*) AS order_count
    FROM {ORDER_MART} GROUP BY client_region, year, month, client_id, client_name
    QUALIFY "position" <= 10"""

CLIENT_REVENUE_CONCENTRATION = f"""
    SELECT * EXCLUDE (all_revenue),
           {percent("cumulative_revenue", "all_revenue")} AS cumulative_share_pct
    FROM (SELECT client_id, row_number() OVER ranking AS "position", total_revenue,
                 sum(total_revenue) OVER ranking AS cumulative_revenue,
                 sum(total_revenue) OVER () AS all_revenue
          FROM (SELECT client_id, sum(revenue) AS total_revenue FROM {ORDERS} GROUP BY client_id)
          WINDOW ranking AS (ORDER BY total_revenue DESC, client_id))"""

CLIENT_COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT client_id, min(month_start) AS cohort_month,
               count(*) OVER (PARTITION BY min(month_start)) AS cohort_clients
        FROM {CLIENT_MONTHS} GROUP BY client_id)
    SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_since,
           cohort_clients, count(*) AS active_clients, sum(revenue) AS total_revenue
    FROM {CLIENT_MONTHS} JOIN cohorts USING (client_id) GROUP BY ALL"""

MONTHLY_REVENUE_BRIDGE = f"""
    SELECT month_start,
           CASE WHEN revenue IS NULL THEN 'lapsed' WHEN is_first THEN 'new'
                WHEN earlier IS NULL THEN 'returned' WHEN revenue > earlier THEN 'grown'
                WHEN revenue < earlier THEN 'shrunk' ELSE 'steady' END AS movement,
           count(*) AS client_count,
           sum(coalesce(revenue, 0) - coalesce(earlier, 0)) AS revenue_change
    FROM (SELECT *, lag(revenue) OVER series AS earlier, row_number() OVER series = 1 AS is_first
          FROM {gap_filled_months("max(month_start) + INTERVAL 1 MONTH")}
          WINDOW series AS (PARTITION BY client_id ORDER BY month_start))
    WHERE (revenue IS NOT NULL OR earlier IS NOT NULL) AND month_start <= DATE '2024-11-01'
    GROUP BY ALL"""
