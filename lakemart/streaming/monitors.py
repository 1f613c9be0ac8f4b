"""Streaming jobs that monitor data quality and load SLAs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from lakemart.operators.filters import filter_not_null
from lakemart.operators.quality import COPIES_COL, QualityChecks, with_verdict
from lakemart.reports.loads import BATCH_KEY, LOAD_DEADLINE, overdue_loads
from lakemart.reports.orders import REQUIRED_COLUMNS
from lakemart.sources.lake import Lake
from lakemart.sources.parquet import partition_by_day
from lakemart.sources.scratch import Scratch
from lakemart.sources.table import Table
from lakemart.streaming.runner import start_job
from lakemart.streaming.state import batch_tag

DAILY_QUALITY = "daily_quality"
OVERDUE_LOADS = "overdue_loads"

_LOAD_DAY_PARTITIONING = partition_by_day("load_day", "load_date")
_LANDING_COLUMNS = ("landing_id", *BATCH_KEY, "landed_at")
_ATTEMPT_COLUMNS = (*BATCH_KEY, "status", "processed_at")


def get_monitor_table(lake: Lake, name: str) -> Table:
    """Return the output table of a monitor."""
    return lake.table("monitoring", name)


def stream_quality_monitor(
    lake: Lake,
    transactions_df: DataFrame,
    today: date | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a data quality report per load date. Failed checks do not stop the stream.

    Spark's state store retains every distinct row, so duplicates are detected however far apart
    they arrive. Each micro-batch looks up only its own rows and adds its counts to the report, so
    its cost does not grow with the age of the stream.
    """
    table = get_monitor_table(lake, DAILY_QUALITY)
    # Emit every row with weight 1, and each distinct row's first occurrence again with weight 0.
    weighted_df = transactions_df.withColumn(COPIES_COL, lit(1)).unionByName(
        transactions_df.dropDuplicates().withColumn(COPIES_COL, lit(0))
    )

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        checks = QualityChecks(batch_df)
        counts_df = batch_df.groupBy("load_date").agg(
            checks.total_rows(),
            F.sum(2 * col(COPIES_COL) - 1).alias("duplicate_count"),
            checks.negative_count(),
            checks.incomplete_rows(REQUIRED_COLUMNS),
            checks.future_dates(today),
        )
        with Scratch(lake.spark) as scratch:
            # Materialize even a replayed batch: the state store only advances on evaluation.
            counts_df = scratch.store(counts_df)
            if table.exists():
                if table.edition().tag == batch_tag(batch_id):
                    return
                counts_df = counts_df.unionByName(table.read().drop("passed"))
            sums = (
                F.sum(name).alias(name) for name in counts_df.drop("load_date").columns
            )
            report_df = with_verdict(counts_df.groupBy("load_date").agg(*sums))
            table.replace(report_df, tag=batch_tag(batch_id))

    return start_job(lake, DAILY_QUALITY, weighted_df, update_report, trigger_interval)


def stream_overdue_loads(
    lake: Lake,
    landings_df: DataFrame,
    run_log_df: DataFrame,
    deadline: timedelta = LOAD_DEADLINE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of landings that have no successful load by their ``due_at``.

    A landing is added on arrival and permanently removed once an on-time successful load is seen,
    regardless of arrival order across the two streams. Alerts should wait until ``due_at`` has
    passed. The only other state is the deduplicated load attempts, retained because a matching
    landing may arrive later. Both tables are partitioned by load date, and each micro-batch reads
    only the affected partitions.
    """
    overdue_table = get_monitor_table(lake, OVERDUE_LOADS)
    attempts_table = lake.table("state", OVERDUE_LOADS)

    def merge_with_existing(table: Table, df: DataFrame, days: set[str]) -> DataFrame:
        if table.exists():
            df = df.unionByName(table.read(days).select(*df.columns))
        return df.distinct()

    def overwrite_partitions(table: Table, df: DataFrame, days: set[str]) -> None:
        if table.exists():
            table.replace_partitions(df, days)
        else:
            table.replace(df, _LOAD_DAY_PARTITIONING)

    def update_overdue_loads(batch_df: DataFrame, batch_id: int) -> None:
        days = _LOAD_DAY_PARTITIONING.partitions_of(batch_df)
        is_landing = isnotnull("landing_id")
        attempts_df = batch_df.filter(~is_landing).select(*_ATTEMPT_COLUMNS)
        overwrite_partitions(
            attempts_table, merge_with_existing(attempts_table, attempts_df, days), days
        )
        pending_df = merge_with_existing(
            overdue_table, batch_df.filter(is_landing).select(*_LANDING_COLUMNS), days
        )
        with Scratch(lake.spark) as scratch:
            overdue_df = overdue_loads(
                pending_df, attempts_table.read(days), deadline, scratch
            )
            overwrite_partitions(overdue_table, overdue_df, days)

    events_df = landings_df.unionByName(
        filter_not_null(run_log_df, ["load_date"]), allowMissingColumns=True
    )
    return start_job(
        lake, OVERDUE_LOADS, events_df, update_overdue_loads, trigger_interval
    )
