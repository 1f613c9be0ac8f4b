"""Row filters. Bare columns are compared with typed literals to allow predicate pushdown."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakemart.errors import ParameterError
from lakemart.functions.columns import all_not_null, column, quoted
from lakemart.functions.dates import timestamp_ntz_literal
from lakemart.parameters import DateRange, as_date, as_datetime

_EPOCH = datetime(1970, 1, 1)


def in_date_range(name: str, period: DateRange) -> Column:
    """Build an inclusive range predicate. For timestamps, it ends at 00:00 on the end date."""
    return column(name).between(period.start, period.end)


def filter_date_range(df: DataFrame, name: str, period: DateRange) -> DataFrame:
    """Return rows dated within ``period``."""
    return df.filter(in_date_range(name, period))


def filter_window(
    df: DataFrame, name: str, start: datetime | date | str, end: datetime | date | str
) -> DataFrame:
    """Return rows with ``start <= time < end``, so that adjacent windows do not overlap."""
    start, end = as_datetime(start), as_datetime(end)
    if end <= start:
        raise ParameterError(f"the window must end after it starts, not at {end}")
    return df.filter(
        (column(name) >= timestamp_ntz_literal(start))
        & (column(name) < timestamp_ntz_literal(end))
    )


def tumbling_windows(
    df: DataFrame,
    name: str,
    start: datetime | date | str,
    end: datetime | date | str,
    duration: timedelta = timedelta(days=1),
) -> DataFrame:
    """Filter rows to ``[start, end)`` and add the bounds of each row's tumbling window.

    Windows are contiguous and have the given duration. The first begins at ``start``.
    """
    if duration <= timedelta(0):
        raise ParameterError(f"a window cannot last {duration}")
    offset = (as_datetime(start) - _EPOCH) % duration
    window = F.window(
        column(name), _format_interval(duration), startTime=_format_interval(offset)
    )
    windowed = filter_window(df, name, start, end).withColumn("_window", window)
    bounds = {"window_start": col("_window.start"), "window_end": col("_window.end")}
    return windowed.withColumns(bounds).drop("_window")


def _format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"


def filter_since(df: DataFrame, name: str, start: date | str) -> DataFrame:
    """Return rows dated on or after ``start``."""
    return df.filter(column(name) >= as_date(start))


def filter_not_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return rows where all named columns are non-null. NaN is not treated as null."""
    return df.filter(all_not_null(names))


def drop_missing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows where any named column is null or NaN."""
    return df.na.drop(subset=[quoted(name) for name in names])


def filter_active(df: DataFrame, name: str = "is_active") -> DataFrame:
    """Return rows whose flag is true or, for a numeric flag, nonzero."""
    return df.filter(column(name).cast("boolean"))


def preview(
    df: DataFrame, order_by: Sequence[str] = (), num_rows: int = 5
) -> DataFrame:
    """Return the first rows in the given order, using a per-task top-N instead of a full sort."""
    return (df.orderBy(*map(column, order_by)) if order_by else df).limit(num_rows)
