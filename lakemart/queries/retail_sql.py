"""DuckDB SQL equivalents of the retail queries."""

from lakemart.queries.inputs_sql import (
    HAS_VALID_DATES,
    retail_gold,
    retail_lines,
    count_if,
)

RETAIL_SILVER = f"""
    SELECT *, DATE '2024-12-31' AS load_date, now() AS load_timestamp,
           'Superstore_CSV' AS source_system, 'full_load' AS load_type
    FROM {retail_lines()}"""

RETAIL_GOLD = f"SELECT * FROM {retail_gold()}"

RETAIL_CLEANING_COUNTS = f"""
    SELECT raw_rows, 10 AS raw_columns, raw_rows - readable AS bad_date_rows,
           readable - pairs AS duplicates_removed, pairs - silver_rows AS incomplete_removed,
           silver_rows
    FROM (SELECT (SELECT count(*) FROM retail_orders) AS raw_rows, count(*) AS readable,
                 count(DISTINCT (order_id, product_id)) AS pairs,
                 (SELECT count(*) FROM {retail_lines()}) AS silver_rows
          FROM retail_orders WHERE {HAS_VALID_DATES})"""

RETAIL_PREVIEW = "SELECT * FROM retail_orders ORDER BY row_seq LIMIT 5"

RETAIL_SEGMENT_MONTHS = f"""
    SELECT segment, year, month, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
           sum(sales) AS total_sales, sum(profit) AS total_profit,
           {count_if("profit < 0")} AS loss_lines
    FROM {retail_gold()} GROUP BY ALL"""

RETAIL_DISCOUNT_PROFITABILITY = f"""
    SELECT CASE WHEN NOT isnan(discount) THEN discount END AS discount, count(*) AS line_count,
           {count_if("profit < 0")} AS loss_lines, sum(sales) AS total_sales,
           sum(profit) AS total_profit, sum(revenue_after_discount) AS total_after_discount
    FROM {retail_gold()} GROUP BY 1"""

RETAIL_SHIPPING_TIMES = f"""
    SELECT * EXCLUDE (timed), list_avg(timed) AS avg_days,
           timed[(len(timed) + 1) // 2] AS median_days,
           timed[(9 * len(timed) + 9) // 10] AS p90_days
    FROM (SELECT is_enterprise, year, quarter, count(*) AS line_count,
                 {count_if("ship_date IS NULL")} AS unshipped_lines,
                 {count_if("shipping_days < 0")} AS negative_lines,
                 list_sort(list(shipping_days) FILTER (WHERE shipping_days >= 0)) AS timed
          FROM {retail_gold()} WHERE order_date IS NOT NULL GROUP BY ALL)"""

RETAIL_STAR_SCHEMA = f"""
    SELECT row_seq, order_id, dense_rank() OVER (ORDER BY product_id NULLS FIRST) AS product_key,
           product_id,
           arg_max(product_name, row_seq) OVER (PARTITION BY product_id) AS product_name,
           coalesce(strftime(order_date, '%Y%m%d')::INT, 0) AS order_date_key,
           order_date::DATE AS order_date,
           coalesce(strftime(ship_date, '%Y%m%d')::INT, 0) AS ship_date_key,
           ship_date::DATE AS ship_date, segment, sales, profit
    FROM {retail_lines()}"""
