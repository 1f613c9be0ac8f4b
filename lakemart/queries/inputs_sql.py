"""DuckDB SQL for the shared inputs and expressions."""

ACCOUNT_COLUMNS = "id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date"
IN_PERIOD = "transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"
IS_LATE = "arrived_at::DATE > last_updated_date::DATE"
LATEST_PER_ID = (
    "QUALIFY row_number() OVER "
    "(PARTITION BY id ORDER BY last_updated_date DESC NULLS LAST, row_seq DESC) = 1"
)
IS_COMPLETED = "coalesce(status = 'completed', false)::INT"


def percent(part: str, whole: str) -> str:
    """Build SQL for ``part * 100 / whole``, computed in integer cents.

    The result is rounded to two decimal places, half away from zero.
    """
    numerator = f"(({part})::DECIMAL(30,2) * 100)::HUGEINT"
    denominator = f"nullif((({whole})::DECIMAL(30,2) * 100)::HUGEINT, 0)"
    basis_points = (
        f"(abs({numerator}) * 20000 + abs({denominator})) // (2 * abs({denominator}))"
    )
    return f"((sign({numerator}) * sign({denominator}) * ({basis_points}))::DECIMAL(28,0) * 0.01)"


def count_if(condition: str) -> str:
    """Build an aggregate expression that counts the rows matching ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


def mean(expr: str) -> str:
    """Build an aggregate expression for the mean of ``expr`` as a double."""
    return f"sum({expr})::DOUBLE / nullif(count({expr}), 0)"


def date_parts(column: str) -> str:
    """Build SQL that extracts the year, month and quarter from a date column."""
    return f"year({column}) AS year, month({column}) AS month, quarter({column}) AS quarter"


def snapshot(day: str) -> str:
    """Build a subquery for the account snapshot taken on ``day``."""
    return f"(SELECT {ACCOUNT_COLUMNS} FROM account_snapshots WHERE snapshot_date = DATE '{day}')"


def changes_for_day(day: str) -> str:
    """Build a subquery for the account changes made on ``day``."""
    return (
        f"(SELECT * FROM account_changes WHERE last_updated_date::DATE = DATE '{day}')"
    )


def orders(
    fact_table: str = "fact_transactions",
    condition: str = IN_PERIOD,
    first_by: str = "row_seq",
) -> str:
    """Build a subquery for cleaned, deduplicated orders with derived measures."""
    return f"""(
        SELECT *, {date_parts("transaction_date")}, revenue - cost AS profit,
               {percent("revenue - cost", "revenue")} AS profit_margin_pct,
               {IS_COMPLETED} AS is_completed
        FROM (SELECT * FROM {fact_table} WHERE {condition}
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {first_by}) = 1)
        WHERE revenue IS NOT NULL AND client_id IS NOT NULL)"""


def order_mart(
    source: str, clients: str = "dim_clients", products: str = "dim_products"
) -> str:
    """Build a subquery that left-joins cleaned orders to the client and product dimensions."""
    return f"""(
        SELECT order_id, client_id, client_name, client_segment, client_region, product_id,
               product_name, product_category, transaction_date, year, month, quarter, revenue,
               cost, profit, profit_margin_pct, processing_time, status, is_completed
        FROM {source}
        LEFT JOIN {clients} USING (client_id) LEFT JOIN {products} USING (product_id))"""


def parse_retail_date(column: str) -> str:
    """Build SQL that parses a month/day/year string to a midnight timestamp, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                     AND {column} NOT LIKE '%/0000' THEN try_strptime({column}, '%m/%d/%Y') END"""


def round_half_even(expr: str) -> str:
    """Build SQL that rounds a double to two decimal places, half to even, by scaling by 100."""
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


HAS_VALID_DATES = f"""(order_date IS NULL OR {parse_retail_date("order_date")} IS NOT NULL)
                 AND (ship_date IS NULL OR {parse_retail_date("ship_date")} IS NOT NULL)"""
HAS_AMOUNTS = "coalesce(NOT isnan(sales) AND NOT isnan(profit), false)"


def retail_lines(raw_table: str = "retail_orders") -> str:
    """Build a subquery for cleaned, deduplicated retail order lines."""
    return f"""(
        SELECT * REPLACE ({parse_retail_date("order_date")} AS order_date,
                          {parse_retail_date("ship_date")} AS ship_date)
        FROM (SELECT * FROM {raw_table} WHERE {HAS_VALID_DATES}
              QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY row_seq) = 1)
        WHERE {HAS_AMOUNTS})"""


def retail_gold(raw_table: str = "retail_orders") -> str:
    """Build a subquery that adds reporting columns to the cleaned retail order lines."""
    return f"""(
        SELECT *, {date_parts("order_date")}, monthname(order_date) AS month_name,
               {round_half_even("profit / nullif(sales, 0) * 100")} AS profit_margin_pct,
               CASE WHEN NOT isnan(discount) THEN {round_half_even("sales * (1 - discount)")} END
                   AS revenue_after_discount,
               date_diff('day', order_date, ship_date) AS shipping_days,
               coalesce(segment = 'Corporate', false) AS is_enterprise
        FROM {retail_lines(raw_table)})"""


ORDERS = orders()
ORDER_MART = order_mart(ORDERS)
