"""DuckDB SQL for the expected results of the storage round-trip queries."""

from lakemart.queries.inputs_sql import (
    IS_COMPLETED,
    date_parts,
    percent,
    retail_lines,
    snapshot,
)
from lakemart.queries.layers_sql import account_gold, merged
from lakemart.queries.marts_sql import upserted_facts
from lakemart.queries.steps_sql import FEED_SINCE_START

RETAIL_LINES_AS_FOUND = "SELECT * FROM retail_orders"

EXPORTED_RETAIL_LINES = f"SELECT * FROM {retail_lines()}"

LANDED_SNAPSHOTS = """
    SELECT * RENAME (snapshot_date AS load_date) FROM account_snapshots
    WHERE snapshot_date IN (DATE '2024-01-01', DATE '2024-01-08')"""

ONE_LANDED_SNAPSHOT = f"SELECT * FROM {snapshot('2024-01-01')}"

STORED_FACTS = "SELECT * FROM fact_transactions"

TABLE_REPLACED_FROM_ITSELF = f"SELECT * FROM {account_gold(snapshot('2024-01-01'))}"

TABLE_CREATED_BY_UPSERT = "SELECT * FROM source_transactions"

REGISTERED_CLIENTS_BY_REGION = (
    "SELECT client_region, count(*) AS clients FROM dim_clients GROUP BY ALL"
)

SILVER_TRANSACTIONS = f"""
    SELECT * EXCLUDE (is_change)
             REPLACE (if(is_change, DATE '2024-12-31', DATE '2024-12-01') AS load_date),
           'Oracle' AS source_system, if(is_change, 'incremental', 'full_load') AS load_type
    FROM {upserted_facts(f"({FEED_SINCE_START})")}"""

GOLD_FEED = f"""
    SELECT * EXCLUDE (load_date), {date_parts("transaction_date")}, revenue - cost AS profit,
           {percent("revenue - cost", "revenue")} AS profit_margin_pct,
           {IS_COMPLETED} AS is_completed
    FROM source_transactions"""

GOLD_AFTER_WEEKLY_MERGE = f"""
    SELECT * FROM {account_gold(merged(snapshot("2024-01-01"), snapshot("2024-01-08")))}"""

WEEKLY_LOAD_LOG = """
    SELECT 'weekly_accounts' AS table_name, load_date, status, 'full_load' AS load_type
    FROM (VALUES (DATE '2024-01-01', 'SUCCESS'), (DATE '2024-01-08', 'SUCCESS'),
                 (DATE '2024-12-31', 'FAILED')) attempts(load_date, status)"""

CHANGES_IN_INTRADAY_WINDOWS = """
    SELECT *, time_bucket(INTERVAL 4 HOUR, last_updated_date) AS window_start,
           window_start + INTERVAL 4 HOUR AS window_end
    FROM account_changes
    WHERE last_updated_date::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-01-14'"""
