"""DuckDB SQL equivalents of the monitoring queries."""

from lakemart.queries.inputs_sql import count_if

_ATTEMPTS = "(SELECT DISTINCT * FROM run_log)"
_SUCCESSES = f"(SELECT * FROM {_ATTEMPTS} WHERE status = 'SUCCESS')"
_FAILURE_COUNT = count_if("status = 'FAILED'")
_SUCCESS_COUNT = count_if("status = 'SUCCESS'")

PENDING_LOADS = f"""
    SELECT table_name, load_type, load_date, first_landed_at, {_FAILURE_COUNT} AS failed_attempts,
           row_number() OVER (PARTITION BY table_name ORDER BY load_date, load_type) AS apply_order
    FROM (SELECT table_name, load_type, load_date, min(landed_at) AS first_landed_at
          FROM landed_batches GROUP BY ALL)
    LEFT JOIN {_ATTEMPTS} USING (table_name, load_type, load_date)
    GROUP BY table_name, load_type, load_date, first_landed_at HAVING {_SUCCESS_COUNT} = 0"""

LOAD_GAPS = """
    WITH expected AS (
        SELECT table_name,
               unnest(generate_series(first_day, DATE '2024-02-29', INTERVAL 1 DAY))::DATE
                   AS load_date
        FROM (SELECT table_name, min(load_date) AS first_day FROM landed_batches GROUP BY ALL)),
    missing AS (
        SELECT *, load_date - (row_number() OVER (PARTITION BY table_name ORDER BY load_date))::INT
                      AS run
        FROM expected ANTI JOIN landed_batches USING (table_name, load_date))
    SELECT table_name, min(load_date) AS gap_start, max(load_date) AS gap_end,
           count(*) AS missing_days
    FROM missing GROUP BY table_name, run"""

TABLE_FRESHNESS = """
    SELECT table_name, latest_landed, latest_loaded,
           DATE '2024-02-29' - latest_loaded AS days_behind, last_attempt_at, last_status
    FROM (SELECT table_name, max(load_date) AS latest_landed FROM landed_batches GROUP BY ALL)
    FULL JOIN (SELECT table_name, max(load_date) FILTER (WHERE status = 'SUCCESS') AS latest_loaded,
                      max(processed_at) AS last_attempt_at,
                      first(status ORDER BY processed_at DESC, status) AS last_status
               FROM run_log GROUP BY ALL) USING (table_name)"""

LOAD_RETRY_SUMMARY = f"""
    SELECT table_name, load_type, load_date, count(*) AS failures,
           min(processed_at) AS first_failed_at, recovered_at,
           (epoch_us(recovered_at) - epoch_us(min(processed_at))) // 1000000 AS recovery_seconds,
           count(*) >= 4 AS retries_exhausted
    FROM (SELECT *, min(processed_at) FILTER (WHERE status = 'SUCCESS')
                        OVER (PARTITION BY table_name, load_type, load_date) AS recovered_at
          FROM {_ATTEMPTS})
    WHERE status = 'FAILED' AND (recovered_at IS NULL OR processed_at < recovered_at)
    GROUP BY table_name, load_type, load_date, recovered_at"""

OUT_OF_ORDER_LOADS = f"""
    SELECT s.table_name, s.load_type, s.load_date, s.processed_at,
           max(earlier.load_date) AS newest_applied,
           max(earlier.load_date) - s.load_date AS days_stale
    FROM {_SUCCESSES} s JOIN {_SUCCESSES} earlier
        ON earlier.table_name = s.table_name AND earlier.processed_at < s.processed_at
       AND earlier.load_date > s.load_date
    GROUP BY s.table_name, s.load_type, s.load_date, s.processed_at"""

LOAD_VOLUME_ANOMALIES = """
    WITH batches AS (
        SELECT * FROM landed_batches
        QUALIFY row_count IS NOT NULL AND row_number() OVER (
            PARTITION BY table_name, load_type, load_date
            ORDER BY landed_at DESC, landing_id DESC) = 1)
    SELECT *, CASE WHEN row_count > 2 * usual_rows THEN 'high' ELSE 'low' END AS direction
    FROM (SELECT b.table_name, b.load_type, b.load_date, b.row_count, count(*) AS history_batches,
                 median(h.row_count::DOUBLE) AS usual_rows
          FROM batches b JOIN batches h
              ON h.table_name = b.table_name AND h.load_type = b.load_type
             AND h.load_date BETWEEN b.load_date - 7 AND b.load_date - 1
          GROUP BY ALL)
    WHERE history_batches >= 3 AND (row_count > 2 * usual_rows OR row_count < usual_rows / 2)"""

OVERDUE_LOADS = f"""
    SELECT landing_id, l.table_name, l.load_type, l.load_date, landed_at,
           landed_at + INTERVAL 1 HOUR AS due_at, {_FAILURE_COUNT} AS failed_attempts
    FROM landed_batches l LEFT JOIN {_ATTEMPTS} a
        ON a.table_name = l.table_name AND a.load_type = l.load_type AND a.load_date = l.load_date
       AND processed_at BETWEEN landed_at AND landed_at + INTERVAL 1 HOUR
    GROUP BY ALL HAVING {_SUCCESS_COUNT} = 0"""
