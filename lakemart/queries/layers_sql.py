"""DuckDB reference SQL for the layered load queries."""

from lakemart.queries.inputs_sql import (
    ACCOUNT_COLUMNS,
    IS_LATE,
    LATEST_PER_ID,
    changes_for_day,
    date_parts,
    mean,
    percent,
    count_if,
    snapshot,
)
from lakemart.queries.quality_sql import SCHEMA_CONFORM_ACCOUNTS


def audit_columns(day: str, load_type: str) -> str:
    """Build SQL for the four audit columns added by a load."""
    return f"""DATE '{day}' AS load_date, now() AS load_timestamp, 'Oracle' AS source_system,
               '{load_type}' AS load_type"""


def account_gold(silver: str) -> str:
    """Build a subquery for the active accounts in ``silver``, with derived gold columns."""
    return f"""(
        SELECT *, concat_ws(' ', first_name, last_name) AS full_name,
               {date_parts("transaction_date")}, revenue - cost AS profit,
               {percent("revenue - cost", "revenue")} AS profit_margin_pct
        FROM {silver} WHERE is_active)"""


def is_ambiguous(silver: str, batch: str) -> str:
    """Build a predicate that is true if multiple batch rows match the same silver row."""
    return f"""EXISTS (SELECT id FROM {batch} WHERE id IN (SELECT id FROM {silver})
                       GROUP BY id HAVING count(*) > 1)"""


def merged(silver: str, batch: str) -> str:
    """Build a subquery for silver after an upsert; an ambiguous batch is treated as empty."""
    return f"""(
        WITH accepted AS (SELECT * FROM {batch} WHERE NOT {is_ambiguous(silver, batch)})
        SELECT * FROM {silver} ANTI JOIN accepted USING (id)
        UNION ALL SELECT accepted.* FROM accepted LEFT JOIN {silver} USING (id))"""


def latest_state(snapshot_date: str, condition: str) -> str:
    """Build a subquery for the latest matching change per id, falling back to the snapshot row."""
    return f"""(
        WITH latest AS (
            SELECT {ACCOUNT_COLUMNS}, last_updated_date::DATE AS load_date,
                   'incremental' AS load_type
            FROM account_changes WHERE id IS NOT NULL AND {condition} {LATEST_PER_ID})
        SELECT * FROM latest
        UNION ALL
        SELECT *, 'full_load' FROM account_snapshots ANTI JOIN latest USING (id)
        WHERE snapshot_date = {snapshot_date})"""


WINDOW_EXTRACT = (
    f"SELECT *, DATE '2024-01-08' AS load_date FROM {changes_for_day('2024-01-08')}"
)

DAILY_WINDOW_BACKFILL = """
    SELECT opens::DATE AS load_date, opens AS window_start, opens + INTERVAL 1 DAY AS window_end,
           count(row_seq) AS row_count, count(DISTINCT id) AS distinct_ids,
           coalesce(sum(revenue), 0) AS total_revenue
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-15', INTERVAL 1 DAY) w(opens)
    LEFT JOIN account_changes ON last_updated_date::DATE = opens::DATE GROUP BY opens"""

SILVER_FULL_LOAD = f"""
    SELECT *, {audit_columns("2024-01-08", "full_load")} FROM {snapshot("2024-01-08")}"""

SILVER_INCREMENTAL_LOAD = f"""
    WITH silver AS (
        SELECT *, {audit_columns("2024-01-01", "full_load")} FROM {snapshot("2024-01-01")}),
    batch AS (
        SELECT {ACCOUNT_COLUMNS}, {audit_columns("2024-01-01", "incremental")}
        FROM {changes_for_day("2024-01-01")})
    SELECT * FROM {merged("silver", "batch")}"""

SILVER_FIRST_LOAD = f"""
    SELECT *, {audit_columns("2024-01-04", "incremental")} FROM {changes_for_day("2024-01-04")}"""

GOLD_ACCOUNTS = f"SELECT * FROM {account_gold(snapshot('2024-01-08'))}"

GOLD_SQL_SUMMARY = f"""
    SELECT year, quarter, count(*) AS account_count, sum(revenue) AS total_revenue,
           sum(profit) AS total_profit, {count_if("profit < 0")} AS loss_accounts,
           {mean("profit_margin_pct")} AS avg_margin_pct
    FROM ({GOLD_ACCOUNTS}) GROUP BY ALL"""


def _run_log_row(
    day: str, load_type: str, failure_condition: str, batch: str, silver: str
) -> str:
    return f"""
        SELECT 'accounts' AS table_name, DATE '{day}' AS load_date,
               CASE WHEN {failure_condition} THEN 'FAILED' ELSE 'SUCCESS' END AS status,
               now() AS processed_at, '{load_type}' AS load_type,
               (SELECT count(*) FROM {batch}) AS raw_rows, count(*) AS silver_rows,
               {count_if("is_active")} AS gold_rows
        FROM {silver}"""


def _daily_run_log(num_days: int) -> str:
    ctes = [
        f"silver_0 AS MATERIALIZED (SELECT id, is_active FROM {snapshot('2024-01-01')})"
    ]
    runs = [_run_log_row("2024-01-01", "full_load", "false", "silver_0", "silver_0")]
    for n in range(1, num_days + 1):
        day, batch = f"2024-01-{n:02}", f"batch_{n}"
        before, after = f"silver_{n - 1}", f"silver_{n}"
        ctes.append(
            f"{batch} AS MATERIALIZED (SELECT id, is_active FROM {changes_for_day(day)})"
        )
        ctes.append(f"{after} AS MATERIALIZED {merged(before, batch)}")
        runs.append(
            _run_log_row(day, "incremental", is_ambiguous(before, batch), batch, after)
        )
    return f"WITH {', '.join(ctes)} {' UNION ALL '.join(runs)}"


LAYERED_LOAD_RUN = _daily_run_log(14)

_RESTARTED_SILVER = f"""(
    SELECT {ACCOUNT_COLUMNS}
    FROM {latest_state("DATE '2024-01-08'", "last_updated_date::DATE = DATE '2024-01-08'")}
    UNION ALL SELECT {ACCOUNT_COLUMNS} FROM {changes_for_day("2024-01-08")} WHERE id IS NULL)"""

LAYERED_LOAD_RESTART = f"""
    SELECT id, full_name, transaction_date, revenue, profit, last_updated_date
    FROM {account_gold(_RESTARTED_SILVER)}"""

_FIRST_DAY = "DATE '2024-01-01'"
_IN_TWO_WEEKS = f"last_updated_date::DATE BETWEEN {_FIRST_DAY} AND DATE '2024-01-14'"

SILVER_CATCH_UP = f"SELECT * FROM {latest_state(_FIRST_DAY, _IN_TWO_WEEKS)}"

_BASE_SNAPSHOT_DATE = """(SELECT max(snapshot_date) FROM account_snapshots
                WHERE snapshot_date <= DATE '2024-01-12')"""
_SINCE_BASE_SNAPSHOT = f"""last_updated_date::DATE <= DATE '2024-01-12'
                  AND coalesce(last_updated_date::DATE >= {_BASE_SNAPSHOT_DATE}, true)"""

SILVER_REBUILD_FROM_RAW = (
    f"SELECT * FROM {latest_state(_BASE_SNAPSHOT_DATE, _SINCE_BASE_SNAPSHOT)}"
)

_ON_TIME = f"last_updated_date >= {_FIRST_DAY} AND NOT {IS_LATE}"

LATE_WINDOW_REPAIR = f"""
    SELECT latest.* EXCLUDE (arrived_at, row_seq), latest.last_updated_date::DATE AS load_date,
           CASE WHEN silver.id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           silver.revenue AS old_revenue
    FROM (SELECT * FROM account_changes WHERE id IS NOT NULL AND last_updated_date >= {_FIRST_DAY}
          {LATEST_PER_ID} AND {IS_LATE}) latest
    LEFT JOIN {latest_state(_FIRST_DAY, _ON_TIME)} silver ON silver.id = latest.id"""

MULTI_TABLE_FULL_LOAD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS source_rows, count(*) AS raw_rows,
               count(*) AS silver_rows, {column_count} AS silver_columns, {gold_rows} AS gold_rows,
               '{status}' AS status
        FROM {table}"""
    for table, column_count, gold_rows, status in (
        ("fact_transactions", 13, "NULL", "SUCCESS"),
        ("source_transactions", 13, "NULL", "SUCCESS"),
        ("dim_clients", 8, "NULL", "SUCCESS"),
        ("dim_products", 7, "NULL", "FAILED"),
        ("account_changes", 14, count_if("is_active"), "SUCCESS"),
        ("retail_orders", 14, "NULL", "SUCCESS"),
    )
)

LAYER_CHECKSUMS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS source_rows, true AS raw_matches,
               true AS silver_matches
        FROM {table}"""
    for table in ("fact_transactions", "dim_clients", "dim_products")
)

_SECOND_SNAPSHOT = snapshot("2024-01-08")
_CHANGES_AFTER_SECOND_SNAPSHOT = (
    f"(SELECT {ACCOUNT_COLUMNS} FROM {changes_for_day('2024-01-08')})"
)
_IS_MERGE_REJECTED = is_ambiguous(_SECOND_SNAPSHOT, _CHANGES_AFTER_SECOND_SNAPSHOT)

MULTI_TABLE_INCREMENTAL_LOAD = f"""
    WITH feed AS (
        SELECT * EXCLUDE (row_seq) FROM source_transactions WHERE load_date >= DATE '2024-12-01'),
    latest AS (
        SELECT DISTINCT * FROM feed WHERE order_id IS NOT NULL AND client_id IS NOT NULL
        QUALIFY load_date = max(load_date) OVER (PARTITION BY order_id, client_id)),
    settled AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY order_id, client_id) = 1),
    transactions AS (
        SELECT status, revenue, false AS loaded
        FROM fact_transactions ANTI JOIN settled USING (order_id, client_id)
        UNION ALL
        SELECT s.status, s.revenue, true
        FROM settled s LEFT JOIN fact_transactions USING (order_id, client_id)
        UNION ALL
        SELECT status, revenue, true FROM feed WHERE order_id IS NULL OR client_id IS NULL)
    SELECT 'clients' AS table_name, 'SUCCESS' AS status, count(n.client_id) AS raw_rows,
           count(*) AS silver_rows, count(n.client_id) AS loaded_rows, NULL::BIGINT AS gold_rows,
           NULL::DECIMAL(28,2) AS gold_revenue
    FROM dim_clients c FULL JOIN dim_clients_next n ON c.client_id = n.client_id
    UNION ALL
    SELECT 'accounts', if({_IS_MERGE_REJECTED}, 'FAILED', 'SUCCESS'),
           (SELECT count(*) FROM {_CHANGES_AFTER_SECOND_SNAPSHOT}), count(*),
           (SELECT count(*) FROM {_CHANGES_AFTER_SECOND_SNAPSHOT} WHERE NOT {_IS_MERGE_REJECTED}),
           {count_if("is_active")}, sum(revenue) FILTER (WHERE is_active)
    FROM {merged(_SECOND_SNAPSHOT, _CHANGES_AFTER_SECOND_SNAPSHOT)}
    UNION ALL
    SELECT 'transactions', 'SUCCESS', (SELECT count(*) FROM feed), count(*), {count_if("loaded")},
           {count_if("status = 'completed'")}, sum(revenue) FILTER (WHERE status = 'completed')
    FROM transactions"""

VALIDATED_LAYERED_LOAD = f"""
    WITH typed AS (SELECT {ACCOUNT_COLUMNS} FROM ({SCHEMA_CONFORM_ACCOUNTS})),
    findings AS (
        SELECT 1 AS attempt, count(*) - count(DISTINCT typed) AS duplicate_count,
               {count_if("revenue < 0")} AS negative_revenue,
               duplicate_count + negative_revenue = 0 AS passed
        FROM typed
        UNION ALL SELECT 2, 0, 0, true),
    silver AS (
        SELECT 1 AS attempt, * FROM typed WHERE (SELECT bool_and(passed) FROM findings)
        UNION ALL
        SELECT 1, * FROM {_SECOND_SNAPSHOT} WHERE NOT (SELECT bool_and(passed) FROM findings)
        UNION ALL SELECT DISTINCT 2, * FROM typed WHERE revenue IS NULL OR revenue >= 0)
    SELECT f.attempt, if(passed, 'SUCCESS', 'FAILED') AS status,
           (SELECT count(*) FROM account_staging) - (SELECT count(*) FROM typed) AS invalid_rows,
           duplicate_count, negative_revenue, count(s.attempt) AS silver_rows,
           {count_if("is_active")} AS gold_rows,
           sum(revenue) FILTER (WHERE is_active) AS gold_revenue
    FROM findings f LEFT JOIN silver s ON f.attempt = s.attempt
    GROUP BY f.attempt, passed, duplicate_count, negative_revenue"""
