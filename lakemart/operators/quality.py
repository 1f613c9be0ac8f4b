"""Data quality checks for any table.

Revenue and date checks are enabled by column name. If the column is missing, the result is null
rather than 0, so that a skipped check is not mistaken for a passing one. String amounts and dates
are cast first, and values that cannot be parsed are ignored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_date,
    current_timestamp,
    explode,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from lakemart.functions.columns import all_not_null, column
from lakemart.operators.dedup import distinct_rows

COPIES_COL = "_copies"

_DATE_TYPES = (DateType, TimestampType, TimestampNTZType)


class QualityChecks:
    """Quality checks as aliased aggregate expressions, so any subset can run in a single pass.

    ``df`` contains either the original rows, or distinct rows with their counts in ``COPIES_COL``.
    """

    def __init__(self, df: DataFrame) -> None:
        self.columns = [col_name for col_name in df.columns if col_name != COPIES_COL]
        self._types = {field.name.lower(): field.dataType for field in df.schema}
        self._weight = col(COPIES_COL) if COPIES_COL in df.columns else lit(1)

    def count_where(self, condition: Column) -> Column:
        """Count the rows matching ``condition``, including duplicates."""
        return coalesce(F.sum(when(condition, self._weight)), lit(0))

    def total_rows(self) -> Column:
        """Count all rows."""
        return self.count_where(lit(True)).alias("total_rows")

    def null_counts(self) -> Column:
        """Map each column name to its null count. NaN and empty strings do not count as null."""
        counts = [
            self.count_where(column(col_name).isNull()) for col_name in self.columns
        ]
        return map_from_arrays(lit(self.columns), array(*counts)).alias("null_counts")

    def duplicate_count(self) -> Column:
        """Count duplicates beyond the first occurrence. Needs distinct rows with ``COPIES_COL``."""
        return coalesce(F.sum(col(COPIES_COL) - 1), lit(0)).alias("duplicate_count")

    def negative_count(self, col_name: str = "revenue") -> Column:
        """Count the rows with a negative amount."""
        count = self.count_where(self._typed(col_name, NumericType, "double") < 0)
        return self._if_present(col_name, count, "bigint").alias(f"negative_{col_name}")

    def incomplete_rows(self, required_cols: Sequence[str]) -> Column:
        """Count the rows with a null in any of ``required_cols``."""
        return self.count_where(~all_not_null(required_cols)).alias("incomplete_rows")

    def future_dates(
        self, today: date | Column | None, col_name: str = "transaction_date"
    ) -> Column:
        """Count the rows dated after ``today``, which defaults to the current date."""
        count = self.count_where(
            self._day(col_name) > (current_date() if today is None else today)
        )
        return self._if_present(col_name, count, "bigint").alias("future_dates")

    def date_bounds(self, col_name: str = "transaction_date") -> list[Column]:
        """Return the minimum and maximum date."""
        return [
            self._if_present(col_name, F.min(self._day(col_name)), "date").alias(
                "min_date"
            ),
            self._if_present(col_name, F.max(self._day(col_name)), "date").alias(
                "max_date"
            ),
        ]

    def latest_load(self, col_name: str = "load_date") -> Column:
        """Return the most recent load date."""
        return self._if_present(col_name, F.max(self._day(col_name)), "date").alias(
            "latest_load"
        )

    def _day(self, col_name: str) -> Column:
        return self._typed(col_name, _DATE_TYPES, "date")

    def _typed(
        self, col_name: str, valid_types: type | tuple[type, ...], cast_type: str
    ) -> Column:
        if isinstance(self._types.get(col_name.lower()), valid_types):
            return column(col_name)
        return column(col_name).cast("string").try_cast(cast_type)

    def _if_present(self, col_name: str, check: Column, result_type: str) -> Column:
        return (check if col_name.lower() in self._types else lit(None)).try_cast(
            result_type
        )


def with_verdict(metrics_df: DataFrame) -> DataFrame:
    """Add a ``passed`` column. Only duplicates and negative revenue fail; other checks warn."""
    negatives = coalesce("negative_revenue", lit(0))
    return metrics_df.withColumn(
        "passed", (col("duplicate_count") == 0) & (negatives == 0)
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row with each column's null count, keeping the original column names."""
    return df.agg(
        *(
            count_if(column(col_name).isNull()).alias(col_name)
            for col_name in df.columns
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column, with ``column_name``, ``total_rows`` and ``null_count``."""
    checks = QualityChecks(df)
    counts_df = df.agg(checks.total_rows(), checks.null_counts())
    exploded_df = counts_df.select(
        "*", explode("null_counts").alias("column_name", "null_count")
    )
    return exploded_df.select("column_name", "total_rows", "null_count")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return one row with ``total_rows`` and ``duplicate_count`` (full-row duplicates only)."""
    distinct_df = distinct_rows(df, COPIES_COL)
    checks = QualityChecks(distinct_df)
    return distinct_df.agg(checks.total_rows(), checks.duplicate_count())


def negative_count(df: DataFrame, col_name: str = "revenue") -> DataFrame:
    """Return one row with the count of negative amounts."""
    return df.agg(QualityChecks(df).negative_count(col_name))


def date_bounds(df: DataFrame, col_name: str = "transaction_date") -> DataFrame:
    """Return one row with ``min_date`` and ``max_date``."""
    return df.agg(*QualityChecks(df).date_bounds(col_name))


def future_date_count(
    df: DataFrame, today: date | None = None, col_name: str = "transaction_date"
) -> DataFrame:
    """Return one row with the ``future_dates`` count."""
    return df.agg(QualityChecks(df).future_dates(today, col_name))


def freshness(df: DataFrame, col_name: str = "load_date") -> DataFrame:
    """Return one row with the ``latest_load`` date."""
    return df.agg(QualityChecks(df).latest_load(col_name))


def quality_report(
    df: DataFrame, table_name: str, load_date: date, today: date | None = None
) -> DataFrame:
    """Compute all metrics and ``passed`` in one full scan. ``load_date`` only labels the report."""
    distinct_df = distinct_rows(df, COPIES_COL)
    checks = QualityChecks(distinct_df)
    metrics_df = distinct_df.agg(
        checks.total_rows(),
        checks.duplicate_count(),
        checks.negative_count(),
        checks.future_dates(today),
        *checks.date_bounds(),
        checks.latest_load(),
        checks.null_counts(),
    )
    report_df = metrics_df.select(
        lit(table_name).alias("table_name"),
        lit(load_date).alias("load_date"),
        "*",
        current_timestamp().alias("checked_at"),
    )
    return with_verdict(report_df)


def batch_verdicts(
    df: DataFrame, batch_cols: Sequence[str], today: date | Column | None
) -> DataFrame:
    """Compute the quality gate metrics and ``passed`` independently for each batch of a table."""
    distinct_df = distinct_rows(df, COPIES_COL)
    checks = QualityChecks(distinct_df)
    counts = [checks.total_rows(), checks.duplicate_count(), checks.negative_count()]
    return with_verdict(
        distinct_df.groupBy(*batch_cols).agg(*counts, checks.future_dates(today))
    )
