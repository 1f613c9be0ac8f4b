"""Streaming jobs over a change data capture (CDC) feed in which each row is a full after-image."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from lakemart.errors import ParameterError
from lakemart.functions.columns import all_not_null
from lakemart.functions.dates import date_parts, to_calendar_date
from lakemart.functions.measures import TOTAL_TYPE, profit, zero_if_null
from lakemart.operators.audit import add_audit_columns
from lakemart.operators.dedup import newest_first
from lakemart.operators.filters import filter_active, filter_not_null
from lakemart.parameters import INCREMENTAL
from lakemart.plans.layered_load import TableLoadSpec, load_to_gold
from lakemart.reports.changes import CHANGE_ORDER, CHANGE_TIME, is_late_arriving
from lakemart.sources.catalog import register_table
from lakemart.sources.lake import Lake
from lakemart.sources.scratch import Scratch
from lakemart.streaming.runner import start_job
from lakemart.streaming.state import AppendLog, KeyedState, RunningTotals


def get_quarantine_log(lake: Lake, reason: str, table_name: str) -> AppendLog:
    """Return the quarantine log for a table's rejected streaming rows."""
    return AppendLog(
        lake.spark, lake.quarantine(reason).table_folder(table_name, "stream")
    )


def stream_to_raw(
    lake: Lake,
    table_name: str,
    changes_df: DataFrame,
    first_window: date,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each change to the raw batch for its event date, however late it arrives.

    A loaded batch that receives new rows becomes pending again. Rows with a null timestamp or dated
    before ``first_window`` are quarantined.
    """
    has_window = (to_calendar_date(CHANGE_TIME) >= first_window).eqNullSafe(True)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.raw.append_days(
            batch_df.filter(has_window), table_name, CHANGE_TIME, batch_id
        )
        get_quarantine_log(lake, "no_window", table_name).append(
            batch_df.filter(~has_window), batch_id
        )

    return start_job(
        lake, f"{table_name}_to_raw", changes_df, append_batch, trigger_interval
    )


def describe_landing(lake: Lake, table_name: str, schema: StructType) -> DataFrame:
    """Return daily control totals for :func:`stream_to_raw`. Quarantined rows have a null date."""
    quarantined_df = get_quarantine_log(lake, "no_window", table_name).read(schema)
    ingested_df = quarantined_df.withColumn("load_date", lit(None).cast("date"))
    batches = [
        batch
        for batch in lake.raw.batches(table_name)
        if batch.load_type == INCREMENTAL
    ]
    if batches:
        ingested_df = ingested_df.unionByName(lake.raw.read_dated(batches))
    return ingested_df.groupBy("load_date").agg(
        count("*").alias("row_count"),
        count_if(is_late_arriving()).alias("late_rows"),
        zero_if_null(F.sum("revenue")).alias("total_revenue"),
    )


def stream_to_silver(
    lake: Lake,
    spec: TableLoadSpec,
    changes_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest change per key into silver, and rebuild the gold table if there is one.

    Rows with a null in any key column are quarantined. Screening and conflict checks require
    complete batches, so tables that use them must be streamed to raw and loaded from there.
    """
    if spec.screening or spec.quarantine_conflicts:
        raise ParameterError(
            f"{spec.name} is checked batch by batch; stream it to raw instead"
        )
    silver = lake.silver(spec.name)
    ordering = newest_first(spec.latest_by or [CHANGE_TIME])
    state = KeyedState(silver, spec.keys, ordering)
    has_key = all_not_null(spec.keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_quarantine_log(lake, "null_key", spec.name).append(
            batch_df.filter(~has_key), batch_id
        )
        audited_df = add_audit_columns(
            batch_df, to_calendar_date(CHANGE_TIME), spec.source_system, INCREMENTAL
        )
        with Scratch(lake.spark) as scratch:
            state.commit(state.revise(audited_df.filter(has_key), scratch))
        register_table(silver, "silver", spec.name)
        load_to_gold(lake, spec)

    return start_job(
        lake, f"{spec.name}_to_silver", changes_df, upsert_batch, trigger_interval
    )


def _active_amounts(accounts: DataFrame) -> DataFrame:
    derived_cols = {
        **date_parts("transaction_date"),
        "profit": profit("revenue", "cost"),
    }
    return filter_active(accounts).withColumns(derived_cols)


def account_month_totals(lake: Lake) -> RunningTotals:
    """Return the gold aggregate of active account count, revenue and profit per month."""
    return RunningTotals(
        lake.gold("account_month_totals"),
        counted=_active_amounts,
        groups=["year", "month"],
        count_name="account_count",
        sums={
            "total_revenue": ("revenue", TOTAL_TYPE),
            "total_profit": ("profit", TOTAL_TYPE),
        },
    )


def stream_account_totals(
    lake: Lake, changes_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain :func:`account_month_totals`, retracting the old values of updated accounts."""
    state_table = lake.table("state", "account_month_totals")
    state = KeyedState(state_table, ["id"], newest_first(CHANGE_ORDER))
    totals = account_month_totals(lake)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(lake.spark) as scratch:
            state_update = state.revise(batch_df, scratch)
            totals.apply(state_update, batch_id, scratch)
            state.commit(state_update)

    required_cols = [
        "id",
        *CHANGE_ORDER,
        "is_active",
        "transaction_date",
        "revenue",
        "cost",
    ]
    valid_df = filter_not_null(changes_df, ["id"]).select(*required_cols)
    return start_job(
        lake, "account_month_totals", valid_df, update_totals, trigger_interval
    )
