"""Intraday load: land changes in the raw layer by time window, then merge them into silver."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from lakemart.functions.dates import to_calendar_date, timestamp_ntz_literal
from lakemart.functions.measures import total, zero_if_null
from lakemart.operators.filters import tumbling_windows
from lakemart.parameters import INCREMENTAL, Batch, Windows
from lakemart.plans.extracts import extract_windows
from lakemart.plans.layered_load import TableLoadSpec
from lakemart.plans.recovery import catch_up
from lakemart.reports.changes import CHANGE_TIME
from lakemart.sources.lake import Lake


def run_intraday_load(
    lake: Lake,
    spec: TableLoadSpec,
    source_df: DataFrame,
    start: datetime | date | str,
    end: datetime | date | str,
    window_length: timedelta,
) -> list[Batch]:
    """Land the windows in ``[start, end)``, then load and return all pending batches.

    A day is pending if any of its windows has landed since the day was last loaded. This includes
    windows landed by an earlier run that stopped before loading them.
    """
    extract_windows(source_df, spec.name, lake.raw, start, end, window_length)
    return catch_up(lake, spec)


def window_totals(lake: Lake, table_name: str, windows: Windows) -> DataFrame:
    """Return the raw and silver row counts and revenue per window, including empty windows."""
    load_dates = {window_start.date() for window_start, _ in windows.bounds()}
    batches = [
        batch
        for batch in lake.raw.batches(table_name)
        if batch.load_type == INCREMENTAL and batch.load_date in load_dates
    ]
    silver_df = tumbling_windows(
        lake.silver(table_name).read(),
        CHANGE_TIME,
        windows.start,
        windows.end,
        windows.length,
    )
    layers = {
        "raw": lake.raw.read_windows(batches) if batches else silver_df.limit(0),
        "silver": silver_df,
    }

    window_start = timestamp_ntz_literal(windows.start) + lit(windows.length) * col(
        "id"
    )
    summary_df = lake.spark.range(len(windows.bounds())).select(
        to_calendar_date(window_start).alias("load_date"),
        window_start.alias("window_start"),
    )
    for layer, layer_df in layers.items():
        totals_df = layer_df.groupBy("window_start").agg(
            count("*").alias("rows"), total("revenue").alias("revenue")
        )
        summary_df = summary_df.join(totals_df, "window_start", "left").select(
            *summary_df.columns,
            coalesce("rows", lit(0)).alias(f"{layer}_rows"),
            zero_if_null("revenue").alias(f"{layer}_revenue"),
        )
    return summary_df
