"""The change-feed queries in DuckDB SQL."""

from lakemart.queries.inputs_sql import IS_LATE, percent, count_if, snapshot
from lakemart.queries.layers_sql import latest_state

_ATTRIBUTES = (
    "first_name",
    "last_name",
    "is_active",
    "transaction_date",
    "revenue",
    "cost",
)
_ATTRIBUTES_SQL = ", ".join(_ATTRIBUTES)

_CHANGED_COLUMNS = "concat_ws(',', {})".format(
    ", ".join(
        f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
        for name in (*_ATTRIBUTES, "last_updated_date")
    )
)
_IS_MISMATCH = f"a.id IS NULL OR b.id IS NULL OR {_CHANGED_COLUMNS} <> ''"

MISSED_WINDOW_ROWS = f"""
    WITH judged AS (
        SELECT DISTINCT row_seq, id, last_updated_date, arrived_at,
               CASE WHEN last_updated_date IS NULL THEN 'no_time'
                    WHEN last_updated_date < TIMESTAMP '2024-01-01' THEN 'before_start'
                    WHEN {IS_LATE} THEN 'late' END AS reason
        FROM account_changes)
    SELECT *, EXISTS (SELECT 1 FROM judged later
                      WHERE later.reason IS NULL AND later.id = missed.id
                        AND later.last_updated_date > missed.last_updated_date) AS superseded
    FROM judged missed WHERE reason IS NOT NULL"""

CHANGE_ARRIVAL_DELAYS = f"""
    SELECT * EXCLUDE (all_rows), {percent("caught_rows", "all_rows")} AS caught_pct
    FROM (SELECT *, (sum(change_rows) OVER (ORDER BY delay_days))::BIGINT AS caught_rows,
                 sum(change_rows) OVER () AS all_rows
          FROM (SELECT greatest(arrived_at::DATE - last_updated_date::DATE, 0) AS delay_days,
                       count(*) AS change_rows
                FROM account_changes WHERE last_updated_date IS NOT NULL GROUP BY 1))"""

MERGE_BATCH_METRICS = f"""
    WITH batches AS (
        SELECT id, last_updated_date::DATE AS load_date, count(*) AS n
        FROM account_changes WHERE last_updated_date >= TIMESTAMP '2024-01-01' GROUP BY ALL),
    judged AS (
        SELECT *, EXISTS (SELECT 1 FROM {snapshot("2024-01-01")} s WHERE s.id = b.id)
                  OR EXISTS (SELECT 1 FROM batches e
                             WHERE e.id = b.id AND e.load_date < b.load_date) AS known
        FROM batches b)
    SELECT *, ((SELECT count(*) FROM {snapshot("2024-01-01")})
               + sum(inserted_ids) OVER (ORDER BY load_date))::BIGINT AS silver_ids
    FROM (SELECT load_date, sum(n)::BIGINT AS batch_rows,
                 coalesce(sum(n) FILTER (WHERE id IS NULL), 0)::BIGINT AS null_id_rows,
                 {count_if("known")} AS updated_ids,
                 {count_if("NOT known AND id IS NOT NULL")} AS inserted_ids,
                 {count_if("known AND n > 1")} AS ambiguous_ids
          FROM judged GROUP BY load_date)"""

SNAPSHOT_CHANGES = f"""
    SELECT coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'inserted' WHEN b.id IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_type,
           CASE WHEN a.id = b.id THEN {_CHANGED_COLUMNS} END AS changed_columns,
           a.revenue AS old_revenue, b.revenue AS new_revenue
    FROM {snapshot("2024-01-01")} a FULL JOIN {snapshot("2024-01-08")} b ON a.id = b.id
    WHERE {_IS_MISMATCH}"""

_DELIVERED_IN_FIRST_WEEK = f"last_updated_date::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-01-07' AND NOT {IS_LATE}"

SILVER_RECONCILIATION = f"""
    SELECT coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'only_in_source' WHEN b.id IS NULL THEN 'only_in_silver'
                ELSE 'different' END AS finding,
           a.last_updated_date AS silver_updated, b.last_updated_date AS source_updated,
           a.revenue AS silver_revenue, b.revenue AS source_revenue
    FROM {latest_state("DATE '2024-01-01'", _DELIVERED_IN_FIRST_WEEK)} a
    FULL JOIN {snapshot("2024-01-08")} b ON a.id = b.id
    WHERE {_IS_MISMATCH}"""

ACCOUNT_HISTORY = f"""
    WITH states AS (
        SELECT * FROM account_changes WHERE id IS NOT NULL AND last_updated_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id, last_updated_date ORDER BY row_seq DESC) = 1),
    versions AS (
        SELECT * FROM states
        QUALIFY ({_ATTRIBUTES_SQL}) IS DISTINCT FROM
                lag(({_ATTRIBUTES_SQL})) OVER (PARTITION BY id ORDER BY last_updated_date))
    SELECT id, row_number() OVER in_time AS version, {_ATTRIBUTES_SQL}, last_updated_date AS valid_from,
           lead(last_updated_date) OVER in_time AS valid_to
    FROM versions WINDOW in_time AS (PARTITION BY id ORDER BY last_updated_date)"""

DAILY_ACTIVE_ACCOUNTS = f"""
    WITH changes AS (
        SELECT * FROM account_changes
        WHERE id IS NOT NULL AND last_updated_date >= TIMESTAMP '2024-01-01'),
    states AS (
        SELECT id, is_active, revenue, last_updated_date, row_seq FROM changes
        UNION ALL
        SELECT id, is_active, revenue, TIMESTAMP '2023-12-31', 0 FROM {snapshot("2024-01-01")})
    SELECT day, {count_if("is_active")} AS active_accounts,
           coalesce(sum(revenue) FILTER (WHERE is_active), 0) AS total_revenue
    FROM (SELECT * FROM (SELECT DATE '2024-01-01' + range::INT AS day FROM range(14))
          JOIN states ON last_updated_date::DATE <= day
          QUALIFY row_number() OVER (PARTITION BY day, id
                                     ORDER BY last_updated_date DESC, row_seq DESC) = 1)
    GROUP BY day"""
