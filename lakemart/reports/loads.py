"""Extract and load monitoring reports, built from the landing records and the run log.

Landings and attempts are reduced to one row per batch before any window function is applied. A
table has a bounded number of batches per day, so the date range bounds each window partition.
Where individual attempts must be ordered, they are scanned in slices.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    get,
    isnull,
    lead,
    lit,
    row_number,
    shiftright,
    sort_array,
    stack,
    struct,
    unix_date,
    when,
)

from lakemart.functions.dates import elapsed_seconds
from lakemart.operators.dedup import dedup_keep_first, dedup_keep_latest
from lakemart.operators.filters import filter_not_null
from lakemart.operators.joins import lookup_join
from lakemart.operators.ordered import OrderedGroups, running_max, running_sum
from lakemart.sources.run_log import FAILED, SUCCESS
from lakemart.sources.scratch import Scratch

BATCH_KEY = ["table_name", "load_type", "load_date"]

# How many times the scheduler retries a failed load, and how soon after landing a load is due.
MAX_RETRIES = 3
LOAD_DEADLINE = timedelta(hours=1)


def _is_success() -> Column:
    return col("status") == SUCCESS


def _is_failure() -> Column:
    return col("status") == FAILED


def pending_loads(landings: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return landed batches with no successful load, numbered in the order to apply them."""
    batches = landings.groupBy(*BATCH_KEY).agg(
        F.min("landed_at").alias("first_landed_at")
    )
    outcomes = run_log.groupBy(*BATCH_KEY).agg(
        bool_or(_is_success()).alias("loaded"),
        count_distinct(when(_is_failure(), col("processed_at"))).alias(
            "failed_attempts"
        ),
    )
    pending = batches.join(outcomes, BATCH_KEY, "left").filter(
        ~col("loaded").eqNullSafe(True)
    )
    apply_window = Window.partitionBy("table_name").orderBy("load_date", "load_type")
    return pending.select(
        *batches.columns,
        coalesce("failed_attempts", lit(0)).alias("failed_attempts"),
        row_number().over(apply_window).alias("apply_order"),
    )


def load_gaps(landings: DataFrame, end_date: date) -> DataFrame:
    """Return date ranges with no landings, from each table's first batch through ``end_date``."""
    load_dates = landings.filter(col("load_date") <= end_date).select(
        "table_name", "load_date"
    )
    next_load_date = lead("load_date").over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    gaps = load_dates.distinct().select(
        "table_name",
        date_add("load_date", 1).alias("gap_start"),
        coalesce(date_sub(next_load_date, 1), lit(end_date)).alias("gap_end"),
    )
    gaps_with_length = gaps.withColumn(
        "missing_days", datediff("gap_end", "gap_start") + 1
    )
    return gaps_with_length.filter(col("missing_days") > 0)


def table_freshness(landings: DataFrame, run_log: DataFrame, today: date) -> DataFrame:
    """Return each table's latest landed and loaded dates, and the status of its last attempt."""
    landed = landings.groupBy("table_name").agg(
        F.max("load_date").alias("latest_landed")
    )
    successes = run_log.filter(_is_success())
    loaded = successes.groupBy("table_name").agg(
        F.max("load_date").alias("latest_loaded")
    )
    last_attempts = dedup_keep_first(
        run_log, ["table_name"], [desc("processed_at"), "status"]
    )
    load_status = last_attempts.join(loaded, "table_name", "left")
    return landed.join(load_status, "table_name", "full").select(
        "table_name",
        "latest_landed",
        "latest_loaded",
        datediff(lit(today), "latest_loaded").alias("days_behind"),
        col("processed_at").alias("last_attempt_at"),
        col("status").alias("last_status"),
    )


def retry_summary(run_log: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Summarize each load's failures before its first success, and the time to recovery."""
    # A struct join key matches even when the load date is null.
    attempts = run_log.select(
        struct(*BATCH_KEY).alias("load"), "status", "processed_at"
    )
    successes = attempts.filter(_is_success())
    failures = attempts.filter(_is_failure())
    recoveries = successes.groupBy("load").agg(
        F.min("processed_at").alias("recovered_at")
    )
    before_recovery = isnull("recovered_at") | (
        col("processed_at") < col("recovered_at")
    )
    loads = (
        lookup_join(failures.distinct(), recoveries, ["load"], profile=failures)
        .filter(before_recovery)
        .groupBy("load", "recovered_at")
        .agg(
            count("*").alias("failures"), F.min("processed_at").alias("first_failed_at")
        )
    )
    return loads.select(
        "load.*",
        "failures",
        "first_failed_at",
        "recovered_at",
        elapsed_seconds("first_failed_at", "recovered_at").alias("recovery_seconds"),
        (col("failures") > max_retries).alias("retries_exhausted"),
    )


def out_of_order_loads(run_log: DataFrame) -> DataFrame:
    """Return loads that succeeded after a newer batch of their table and may have left stale data.

    Ties on ``processed_at`` are ordered by load date, so simultaneous loads never flag each other.
    """
    dated = filter_not_null(run_log.filter(_is_success()), ["load_date"])
    successes = dated.select(*BATCH_KEY, "processed_at").distinct()
    order_by = ["processed_at", "load_date", "load_type"]
    history = OrderedGroups.of(successes, ["table_name"], order_by, profile=dated)
    with_latest = history.scan(newest_applied=running_max(col("load_date"))).rows()
    with_staleness = with_latest.withColumn(
        "days_stale", datediff("newest_applied", "load_date")
    )
    return with_staleness.filter(col("days_stale") > 0)


def volume_anomalies(
    landings: DataFrame,
    lookback_days: int = 7,
    min_batches: int = 3,
    factor: float = 2.0,
) -> DataFrame:
    """Return batches whose row count is not within a ``factor`` ratio of the trailing median."""
    latest = dedup_keep_latest(landings, BATCH_KEY, ["landed_at", "landing_id"])
    lookback_window = (
        Window.partitionBy("table_name", "load_type")
        .orderBy(unix_date("load_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_row_count = filter_not_null(latest, ["row_count"])
    batches = with_row_count.withColumn(
        "history",
        sort_array(collect_list(col("row_count").cast("double")).over(lookback_window)),
    )
    size = F.size("history")
    lower, upper = (get("history", shiftright(index, 1)) for index in (size - 1, size))
    row_count = col("row_count")
    median = (lower + upper) / 2
    direction = when(row_count > median * factor, "high").when(
        row_count < median / factor, "low"
    )
    classified = batches.filter(size >= min_batches).select(
        *BATCH_KEY,
        row_count,
        size.alias("history_batches"),
        median.alias("usual_rows"),
        direction.alias("direction"),
    )
    return filter_not_null(classified, ["direction"])


def overdue_loads(
    landings: DataFrame,
    run_log: DataFrame,
    deadline: timedelta = LOAD_DEADLINE,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return landings with no successful load between ``landed_at`` and ``due_at``, inclusive.

    Joining landings to attempts would be many-to-many within a batch. Instead, both are unioned
    into one timeline per batch, and a landing's attempt counts are the difference between the
    running counts at the end and at the start of its period.
    """
    start_event, attempt_event, end_event = -1, 0, 1
    attempts = run_log.select(
        *BATCH_KEY, "status", col("processed_at").alias("at")
    ).distinct()
    deadlines = landings.select(
        "landing_id",
        *BATCH_KEY,
        "landed_at",
        (col("landed_at") + deadline).alias("due_at"),
    )
    boundaries = stack(lit(2), lit(start_event), "landed_at", lit(end_event), "due_at")
    timeline = deadlines.select("*", boundaries.alias("event", "at")).unionByName(
        attempts.withColumn("event", lit(attempt_event)), allowMissingColumns=True
    )
    batch_keys = landings.select(*BATCH_KEY).unionByName(run_log.select(*BATCH_KEY))
    order_by = ["at", "event", "landing_id"]
    running_counts = OrderedGroups.of(
        timeline, BATCH_KEY, order_by, batch_keys, scratch
    ).scan(
        successes=running_sum(_is_success().cast("int")),
        failures=running_sum(_is_failure().cast("int")),
    )
    boundary_counts = running_counts.rows().filter(col("event") != attempt_event)
    period_counts = boundary_counts.groupBy(*deadlines.columns).agg(
        F.sum(col("event") * col("successes")).alias("successes"),
        F.sum(col("event") * col("failures")).alias("failed_attempts"),
    )
    return period_counts.filter(col("successes") == 0).drop("successes")
