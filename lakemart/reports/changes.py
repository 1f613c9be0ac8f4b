"""Reports on the account change feed and its daily incremental extracts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from lakemart.functions.dates import to_calendar_date
from lakemart.functions.measures import TOTAL_TYPE, percent_of, zero_if_null
from lakemart.operators.compare import compare_tables
from lakemart.operators.dedup import dedup_keep_latest
from lakemart.operators.filters import (
    filter_not_null,
    filter_since,
    filter_window,
    tumbling_windows,
)
from lakemart.operators.joins import lookup_join
from lakemart.operators.ordered import OrderedGroups, next_value, position, previous
from lakemart.parameters import DateRange, Windows

CHANGE_TIME = "last_updated_date"

# The latest change to an account takes precedence; ties go to the row that arrived last.
CHANGE_ORDER = (CHANGE_TIME, "row_seq")

ATTRIBUTES = (
    "first_name",
    "last_name",
    "is_active",
    "transaction_date",
    "revenue",
    "cost",
)
ACCOUNT_COLUMNS = ("id", *ATTRIBUTES, CHANGE_TIME)


def is_late_arriving() -> Column:
    """Return whether a change arrived after its daily window was extracted."""
    return to_calendar_date("arrived_at") > to_calendar_date(CHANGE_TIME)


def filter_on_time_changes(changes: DataFrame, windows: Windows) -> DataFrame:
    """Return the changes that arrived before the end of their extraction window."""
    windowed = tumbling_windows(
        changes, CHANGE_TIME, windows.start, windows.end, windows.length
    )
    return windowed.filter(col("arrived_at") < col("window_end")).select(
        *changes.columns
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each account's latest change into the snapshot using a single shuffle."""
    updates = filter_not_null(changes, ["id"]).withColumn("is_change", lit(True))
    states = updates.unionByName(snapshot, allowMissingColumns=True)
    return dedup_keep_latest(states, ["id"], ["is_change", *CHANGE_ORDER]).select(
        *ACCOUNT_COLUMNS
    )


def missed_window_rows(changes: DataFrame, first_window: date) -> DataFrame:
    """Return changes missed by daily extracts, flagging those superseded by an extracted change."""
    reason = (
        when(isnull(CHANGE_TIME), "no_time")
        .when(to_calendar_date(CHANGE_TIME) < first_window, "before_start")
        .when(is_late_arriving(), "late")
    )
    classified = changes.select(
        "row_seq", "id", CHANGE_TIME, "arrived_at", reason.alias("reason")
    )
    missed = filter_not_null(classified, ["reason"])
    extracted = classified.filter(isnull("reason"))
    latest_extracted = extracted.groupBy("id").agg(
        F.max(CHANGE_TIME).alias("newest_delivered")
    )
    is_superseded = (col("newest_delivered") > col(CHANGE_TIME)).eqNullSafe(True)
    joined = lookup_join(missed.distinct(), latest_extracted, ["id"], profile=missed)
    return joined.select(*missed.columns, is_superseded.alias("superseded"))


def arrival_delays(changes: DataFrame) -> DataFrame:
    """Compute the cumulative distribution of changes by arrival delay in days."""
    delay = greatest(
        datediff(to_calendar_date("arrived_at"), to_calendar_date(CHANGE_TIME)), lit(0)
    )
    valid_changes = filter_not_null(changes, [CHANGE_TIME])
    delay_counts = valid_changes.groupBy(delay.alias("delay_days")).agg(
        count("*").alias("change_rows")
    )
    # Unpartitioned windows are safe here because there is only one row per delay value.
    cumulative_rows = F.sum("change_rows").over(Window.orderBy("delay_days"))
    total_rows = F.sum("change_rows").over(Window.partitionBy())
    return delay_counts.withColumns(
        {
            "caught_rows": cumulative_rows,
            "caught_pct": percent_of(cumulative_rows, total_rows),
        }
    )


def merge_batch_metrics(
    snapshot: DataFrame, changes: DataFrame, first_window: date
) -> DataFrame:
    """Compute metrics for successive daily merges into ``snapshot`` without running them.

    An ID counts as an insert on the first day it appears and as an update on later days. The IDs
    in ``snapshot`` are treated as a batch loaded the day before the first window.
    """
    snapshot_date = lit(first_window - timedelta(days=1))
    batches = filter_since(changes, CHANGE_TIME, first_window)
    batch_keys = batches.select(
        "id", to_calendar_date(CHANGE_TIME).alias("load_date")
    ).unionByName(snapshot.select("id", snapshot_date.alias("load_date")))
    key_counts = batch_keys.groupBy("id", "load_date").agg(count("*").alias("rows"))
    first_load_date = F.min("load_date").over(Window.partitionBy("id"))
    is_update = when(isnotnull("id"), first_load_date < col("load_date"))
    daily_metrics = (
        key_counts.withColumn("known", is_update)
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("batch_rows"),
            F.sum(when(isnull("id"), col("rows")).otherwise(0)).alias("null_id_rows"),
            count_if("known").alias("updated_ids"),
            count_if(~col("known")).alias("inserted_ids"),
            count_if(col("known") & (col("rows") > 1)).alias("ambiguous_ids"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    totals = daily_metrics.withColumn(
        "silver_ids", F.sum("inserted_ids").over(Window.orderBy("load_date"))
    )
    return filter_since(totals, "load_date", first_window)


def snapshot_changes(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the accounts inserted, deleted or updated between two snapshots."""
    return compare_tables(
        old_snapshot, new_snapshot, ["id"], [*ATTRIBUTES, CHANGE_TIME]
    ).select(
        "id",
        "change_type",
        array_join("changed_columns", ",").alias("changed_columns"),
        col("old.revenue").alias("old_revenue"),
        col("new.revenue").alias("new_revenue"),
    )


def reconcile(silver: DataFrame, source: DataFrame) -> DataFrame:
    """Return the accounts that differ between silver and a full snapshot of the source.

    Incremental loads miss deletes and late-arriving rows, so silver drifts until the next full load.
    """
    change_type = col("change_type")
    mismatch_type = (
        when(change_type == "inserted", "only_in_source")
        .when(change_type == "deleted", "only_in_silver")
        .otherwise("different")
    )
    return compare_tables(silver, source, ["id"], [*ATTRIBUTES, CHANGE_TIME]).select(
        "id",
        mismatch_type.alias("finding"),
        col("old")[CHANGE_TIME].alias("silver_updated"),
        col("new")[CHANGE_TIME].alias("source_updated"),
        col("old.revenue").alias("silver_revenue"),
        col("new.revenue").alias("source_revenue"),
    )


def account_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 account history with version numbers and half-open validity intervals.

    A change that only updates the timestamp does not create a version. Changes can be heavily
    skewed toward one account, so its history is scanned in slices rather than in one window.
    """
    valid_changes = filter_not_null(changes, ["id", CHANGE_TIME])
    states = dedup_keep_latest(valid_changes, ["id", CHANGE_TIME], ["row_seq"]).select(
        *ACCOUNT_COLUMNS
    )
    state = struct(*ATTRIBUTES)
    versions = (
        OrderedGroups.of(states, ["id"], [CHANGE_TIME], profile=valid_changes)
        .scan(earlier_state=previous(state))
        .filter(~col("earlier_state").eqNullSafe(state))
        .scan(version=position(), valid_to=next_value(col(CHANGE_TIME)))
    )
    valid_from = col(CHANGE_TIME).alias("valid_from")
    return versions.rows().select("id", "version", *ATTRIBUTES, valid_from, "valid_to")


def daily_active_accounts(
    snapshot: DataFrame, changes: DataFrame, period: DateRange
) -> DataFrame:
    """Compute the end-of-day active account count and revenue for each day in ``period``.

    Gold holds only the current state. To avoid rebuilding it for every day, this computes each
    account's daily delta from its previous state and takes a running sum of the deltas.
    ``snapshot`` holds the account states at the start of the period.
    """
    first_window = period.start
    one_day = timedelta(days=1)
    valid_changes = filter_not_null(changes, ["id"])
    period_changes = filter_window(
        valid_changes, CHANGE_TIME, first_window, period.end + one_day
    )
    states = period_changes.withColumn(
        "day", to_calendar_date(CHANGE_TIME)
    ).unionByName(
        snapshot.withColumn("day", lit(first_window - one_day)),
        allowMissingColumns=True,
    )
    is_active = col("is_active")
    metrics = {
        "active_accounts": when(is_active, 1).otherwise(0),
        "total_revenue": zero_if_null(when(is_active, col("revenue"))),
    }
    account_window = Window.partitionBy("id").orderBy("day")
    deltas = dedup_keep_latest(states, ["id", "day"], CHANGE_ORDER).withColumns(
        {
            name: value - lag(value, 1, 0).over(account_window)
            for name, value in metrics.items()
        }
    )
    period_dates = explode(sequence(lit(period.start), lit(period.end))).alias("day")
    date_spine = snapshot.sparkSession.range(1).select(
        period_dates, *(lit(0).alias(name) for name in metrics)
    )
    # An unpartitioned window is safe here because the aggregation leaves only one row per day.
    cumulative_window = Window.orderBy("day")
    by_day = deltas.select(*date_spine.columns).unionByName(date_spine).groupBy("day")
    totals = by_day.agg(
        F.sum(F.sum("active_accounts"))
        .over(cumulative_window)
        .alias("active_accounts"),
        F.sum(F.sum("total_revenue"))
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("total_revenue"),
    )
    return filter_since(totals, "day", first_window)
