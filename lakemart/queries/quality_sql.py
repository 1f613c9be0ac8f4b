"""DuckDB SQL equivalents of the data quality queries, excluding the approximate ones."""

from lakemart.queries.inputs_sql import count_if

_NEGATIVE_REVENUE_COUNT = count_if("revenue < 0")
_FUTURE_DATE_COUNT = count_if("transaction_date > DATE '2024-12-31'")


def _quality_report(table: str, has_amounts: bool, has_load_date: bool) -> str:
    negative_count, future_count = (
        (_NEGATIVE_REVENUE_COUNT, _FUTURE_DATE_COUNT)
        if has_amounts
        else ("NULL::BIGINT", "NULL::BIGINT")
    )
    date_expr = "transaction_date" if has_amounts else "NULL::DATE"
    load_date_expr = "t.load_date" if has_load_date else "NULL::DATE"
    return f"""
        SELECT '{table}' AS table_name, DATE '2024-12-31' AS load_date, count(*) AS total_rows,
               count(*) - count(DISTINCT t) AS duplicate_count, {negative_count} AS negative_revenue,
               {future_count} AS future_dates, min({date_expr}) AS min_date, max({date_expr}) AS max_date,
               max({load_date_expr}) AS latest_load, now() AS checked_at,
               duplicate_count = 0 AND coalesce(negative_revenue, 0) = 0 AS passed
        FROM {table} t"""


QUALITY_GATE = " UNION ALL ".join(
    [
        _quality_report("fact_transactions", has_amounts=True, has_load_date=True),
        _quality_report("source_transactions", has_amounts=True, has_load_date=True),
        _quality_report("account_snapshots", has_amounts=True, has_load_date=False),
        _quality_report("dim_clients", has_amounts=False, has_load_date=False),
        _quality_report("dim_products", has_amounts=False, has_load_date=False),
    ]
)

CHANGE_FEED_REPORT = f"""
    SELECT * EXCLUDE (checked_at)
    FROM ({_quality_report("account_changes", has_amounts=True, has_load_date=False)})"""

GATED_TRANSACTION_LOAD = f"""
    SELECT load_date, count(*) AS total_rows, count(*) - count(DISTINCT t) AS duplicate_count,
           {_NEGATIVE_REVENUE_COUNT} AS negative_revenue,
           {count_if("transaction_date > load_date")} AS future_dates,
           duplicate_count = 0 AND negative_revenue = 0 AS passed,
           CASE WHEN passed THEN total_rows ELSE 0 END AS published_rows
    FROM source_transactions t GROUP BY load_date"""

COLUMN_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, total_rows, total_rows - filled AS null_count
        FROM (UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM {table})
              ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled)"""
    for table in (
        "fact_transactions",
        "dim_clients",
        "account_changes",
        "retail_orders",
    )
)

DISTINCT_TRANSACTIONS = (
    "SELECT *, count(*) AS copies FROM fact_transactions GROUP BY ALL"
)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"

# Validation regex and target SQL type for each staged column that is cast to a non-string type.
_COLUMN_FORMATS = {
    "id": ("-?[0-9]{1,18}", "BIGINT"),
    "is_active": ("(?i)true|t|yes|y|1|false|f|no|n|0", "BOOLEAN"),
    "transaction_date": (_DATE_PATTERN, "DATE"),
    "revenue": (_AMOUNT_PATTERN, "DECIMAL(18,2)"),
    "cost": (_AMOUNT_PATTERN, "DECIMAL(18,2)"),
    "last_updated_date": (
        _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
        "TIMESTAMP",
    ),
}


def _cast_value(column: str) -> str:
    pattern, sql_type = _COLUMN_FORMATS[column]
    trimmed = f"trim(s.{column}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {sql_type}) END"


def _is_missing(column: str) -> str:
    return f"(coalesce(trim(s.{column}, ' '), '') = '')"


def _is_invalid(column: str) -> str:
    return f"(NOT {_is_missing(column)} AND {_cast_value(column)} IS NULL)"


_FAILED_COLUMNS = "concat_ws(',', {})".format(
    ", ".join(
        f"CASE WHEN {_is_invalid(column)} THEN '{column}' END"
        for column in _COLUMN_FORMATS
    )
)

SCHEMA_CONFORM_ACCOUNTS = f"""
    SELECT * REPLACE ({", ".join(f"{_cast_value(column)} AS {column}" for column in _COLUMN_FORMATS)})
    FROM account_staging s WHERE {_FAILED_COLUMNS} = ''"""

SCHEMA_REJECTED_ACCOUNTS = f"""
    SELECT *, {_FAILED_COLUMNS} AS failed_columns
    FROM account_staging s WHERE failed_columns <> ''"""

SCHEMA_FAILURE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count({_cast_value(column)}) AS valid_count,
               {count_if(_is_missing(column))} AS missing_count,
               {count_if(_is_invalid(column))} AS failed_count,
               min(row_seq) FILTER (WHERE {_is_invalid(column)}) AS first_failed_row,
               arg_min({column}, row_seq) FILTER (WHERE {_is_invalid(column)}) AS first_failed_text
        FROM account_staging s""" for column in _COLUMN_FORMATS
)

FACT_NULL_COUNTS = "SELECT count(*) - count(COLUMNS(*)) FROM fact_transactions"

FACT_DUPLICATE_COUNT = """
    SELECT count(*) AS total_rows, count(*) - count(DISTINCT t) AS duplicate_count
    FROM fact_transactions t"""

FACT_NEGATIVE_COUNT = (
    f"SELECT {_NEGATIVE_REVENUE_COUNT} AS negative_revenue FROM fact_transactions"
)

FACT_DATE_BOUNDS = """
    SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date
    FROM fact_transactions"""

FACT_FUTURE_DATES = (
    f"SELECT {_FUTURE_DATE_COUNT} AS future_dates FROM fact_transactions"
)

FACT_FRESHNESS = "SELECT max(load_date) AS latest_load FROM fact_transactions"
