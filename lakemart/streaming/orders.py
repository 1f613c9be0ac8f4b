"""Structured Streaming jobs that process transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions.measures import TOTAL_TYPE
from lakemart.operators.filters import filter_not_null
from lakemart.operators.joins import join_dimension, join_star
from lakemart.plans.transaction_load import TRANSACTION_KEYS
from lakemart.reports.orders import (
    REQUIRED_COLUMNS,
    StarSchema,
    project_mart,
    with_order_measures,
)
from lakemart.sources.lake import Lake
from lakemart.sources.parquet import Partitioning
from lakemart.sources.scratch import Scratch
from lakemart.streaming.runner import start_job
from lakemart.streaming.state import KeyedState, RunningTotals, replace_keys

LIVE_ORDER_MART = "live_order_mart"
LIVE_KPIS = "live_monthly_kpis"

# Cycle months through 24 partitions so that outlier dates cannot create extra partitions.
_MONTH_SLOT_PARTITIONING = Partitioning("month_slot", "pmod(year * 12 + month, 24)")


def stream_order_mart(
    lake: Lake, source: StarSchema, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the order mart from a transaction stream and two static dimensions.

    As in the batch job, each order's earliest version is used, even if it arrives last. The state
    stores only that version's sequence number. It does so even if the version is missing required
    values, in which case the order is excluded from the mart.
    """
    state_table = lake.table("state", LIVE_ORDER_MART)
    state = KeyedState(
        state_table, ["order_id"], [asc("row_seq")], ["order_id", "row_seq"]
    )
    mart = lake.warehouse(LIVE_ORDER_MART)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(lake.spark) as scratch:
            changes = state.revise(batch_df, scratch)
            if changes.is_empty:
                return
            valid_df = filter_not_null(changes.after, REQUIRED_COLUMNS)
            orders_df = project_mart(join_star(valid_df, source.dimensions))
            # Write the mart first: until the state is committed, a replay yields the same changes.
            replace_keys(mart, state.keys, changes.after, orders_df)
            state.commit(changes)

    transactions_df = filter_not_null(source.transactions, ["transaction_date"])
    return start_job(
        lake, LIVE_ORDER_MART, transactions_df, process_batch, trigger_interval
    )


def live_monthly_kpis(lake: Lake) -> RunningTotals:
    """Return the running totals of orders, revenue and profit by client name and month."""
    return RunningTotals(
        lake.warehouse(LIVE_KPIS),
        counted=lambda df: with_order_measures(filter_not_null(df, REQUIRED_COLUMNS)),
        groups=["client_name", "year", "month"],
        count_name="total_orders",
        sums={
            "completed_orders": ("is_completed", "bigint"),
            "total_revenue": ("revenue", TOTAL_TYPE),
            "total_profit": ("profit", TOTAL_TYPE),
        },
        partitioning=_MONTH_SLOT_PARTITIONING,
    )


def stream_monthly_kpis(
    lake: Lake,
    transactions_df: DataFrame,
    clients_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update :func:`live_monthly_kpis` from a stream of transaction upserts.

    The state stores the client name each row was aggregated under, so a correction retracts the
    old amounts from the right group even if the client has since been renamed.
    """
    state_table = lake.table("state", LIVE_KPIS)
    state = KeyedState(state_table, TRANSACTION_KEYS, [desc("row_seq")])
    totals = live_monthly_kpis(lake)
    client_names_df = clients_df.select("client_id", "client_name")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(lake.spark) as scratch:
            changes = state.revise(
                join_dimension(batch_df, client_names_df, "client_id"), scratch
            )
            totals.apply(changes, batch_id, scratch)
            state.commit(changes)

    input_columns = [
        *TRANSACTION_KEYS,
        "row_seq",
        "transaction_date",
        "revenue",
        "cost",
        "status",
    ]
    valid_df = filter_not_null(transactions_df, TRANSACTION_KEYS).select(*input_columns)
    return start_job(lake, LIVE_KPIS, valid_df, process_batch, trigger_interval)
