"""Audit columns for load lineage and row counts for load reconciliation."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, current_timestamp, lit

AUDIT_COLUMNS = ("load_date", "load_timestamp", "source_system", "load_type")


def add_audit_columns(
    df: DataFrame,
    load_date: date | Column,
    source_system: str,
    load_type: str,
    now: datetime | None = None,
) -> DataFrame:
    """Add or overwrite the audit columns. ``now`` defaults to the current timestamp."""
    load_timestamp = current_timestamp() if now is None else lit(now)
    audit_values = (lit(load_date), load_timestamp, lit(source_system), lit(load_type))
    return df.withColumns(dict(zip(AUDIT_COLUMNS, audit_values, strict=True)))


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop any audit columns present in ``df``."""
    return df.drop(*AUDIT_COLUMNS)


def row_count(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, so that many counts can run as one query."""
    return df.agg(count("*")).scalar()


def rows_removed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with a cleaning step's ``rows_before``, ``rows_after`` and ``rows_removed``."""
    counts = before.agg(count("*").alias("rows_before")).withColumn(
        "rows_after", row_count_subquery(after)
    )
    return counts.withColumn("rows_removed", col("rows_before") - col("rows_after"))
