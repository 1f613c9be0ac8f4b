"""Client reports built from cleaned orders.

Orders are aggregated per client, or per client and month, before any window or join, so
high-volume clients do not cause data skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from lakemart.functions.dates import month_index, month_start
from lakemart.functions.measures import (
    TOTAL_TYPE,
    growth_pct,
    percent_of,
    total,
    zero_if_null,
)
from lakemart.operators.ordered import OrderedGroups, position, running_sum
from lakemart.operators.sketches import distinct_sketch

PERIODS = ("month", "quarter", "year")


def client_months(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and order count by client and month, omitting months without orders."""
    return orders.groupBy(
        "client_id", month_start("transaction_date").alias("month_start")
    ).agg(total("revenue").alias("total_revenue"), count("*").alias("order_count"))


def client_activity(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each client's order count, total revenue and days since the last order."""
    return orders.groupBy("client_id").agg(
        count("*").alias("order_count"),
        total("revenue").alias("total_revenue"),
        datediff(lit(as_of), F.max("transaction_date")).alias("recency_days"),
    )


def get_top_client_id(orders: DataFrame) -> int | None:
    """Return the client ID with the most orders (lowest ID on ties), or ``None`` for empty input."""
    top_client = (
        orders.groupBy("client_id").count().orderBy(desc("count"), "client_id").first()
    )
    return None if top_client is None else top_client.client_id


def calendar_growth(orders: DataFrame) -> DataFrame:
    """Compute MoM growth, YoY growth and YTD revenue over each client's gap-filled monthly series.

    The KPI mart compares each month with the previous month that had orders. Here, missing months
    are filled with 0, so lags of 1 and 12 rows correspond to one calendar month and one year.
    """
    client_window = Window.partitionBy("client_id").orderBy("month_start")
    fill_end_month = add_months(lead("month_start").over(client_window), -1)
    monthly_totals = client_months(orders).withColumn(
        "until", coalesce(fill_end_month, "month_start")
    )
    months = explode(sequence("month_start", "until", expr("interval 1 month")))
    observed_revenue = when(col("month") == col("month_start"), col("total_revenue"))
    gap_filled = monthly_totals.withColumn("month", months).select(
        "client_id",
        col("month").alias("month_start"),
        zero_if_null(observed_revenue).alias("total_revenue"),
    )
    ytd_window = Window.partitionBy("client_id", year("month_start")).orderBy(
        "month_start"
    )
    return gap_filled.withColumns(
        {
            "ytd_revenue": F.sum("total_revenue").over(ytd_window).cast(TOTAL_TYPE),
            "mom_growth_pct": growth_pct(
                "total_revenue", lag("total_revenue", 1).over(client_window)
            ),
            "yoy_growth_pct": growth_pct(
                "total_revenue", lag("total_revenue", 12).over(client_window)
            ),
        }
    )


def revenue_bridge(orders: DataFrame, last_month: date) -> DataFrame:
    """Break down the month-over-month revenue change by client movement type.

    A client is classified as ``new``, ``returned`` (after a gap), ``grown``, ``shrunk``, ``steady``
    or ``lapsed`` (no orders). A month's changes sum to its revenue minus the previous month's.
    The bridge ends at ``last_month``, the last fully loaded month, because missing orders after
    that do not mean a client has lapsed.
    """
    client_window = Window.partitionBy("client_id").orderBy("month_start")
    month = col("month_start")
    revenue = col("total_revenue")
    prev_active_month = lag(month).over(client_window)
    next_month = add_months(month, 1)
    prev_revenue = when(
        prev_active_month == add_months(month, -1), lag(revenue).over(client_window)
    )
    movement = (
        when(prev_active_month.isNull(), "new")
        .when(prev_revenue.isNull(), "returned")
        .when(revenue > prev_revenue, "grown")
        .when(revenue < prev_revenue, "shrunk")
        .otherwise("steady")
    )

    def build_movement(
        movement_month: Column, movement_type: Column, revenue_change: Column
    ) -> Column:
        return struct(
            movement_month.alias("month_start"),
            movement_type.alias("movement"),
            revenue_change.alias("change"),
        )

    active_movement = build_movement(
        month, movement, (revenue - zero_if_null(prev_revenue)).cast(TOTAL_TYPE)
    )
    lapses_next_month = ~lead(month).over(client_window).eqNullSafe(next_month)
    lapsed_movement = when(
        lapses_next_month, build_movement(next_month, lit("lapsed"), -revenue)
    )
    movements = client_months(orders).select(
        array_compact(array(active_movement, lapsed_movement)).alias("moves")
    )
    period_movements = movements.select(inline("moves")).filter(month <= last_month)
    by_movement = period_movements.groupBy("month_start", "movement")
    return by_movement.agg(
        count("*").alias("client_count"), total("change").alias("revenue_change")
    )


def top_clients(orders: DataFrame, clients: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` clients by revenue for each region and month.

    Each task keeps only its local top N before the shuffle, so large regions do not cause skew.
    """
    rank_window = Window.partitionBy("client_region", "month_start").orderBy(
        desc("total_revenue"), "client_id"
    )
    enriched = client_months(orders).join(clients, "client_id", "left")
    ranked = enriched.withColumn("position", row_number().over(rank_window))
    return ranked.filter(col("position") <= top_n).select(
        "client_region",
        year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "position",
        "client_id",
        "client_name",
        "total_revenue",
        "order_count",
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank all clients by descending revenue and compute their cumulative revenue share."""
    totals = orders.groupBy("client_id").agg(total("revenue").alias("total_revenue"))
    ordered_totals = OrderedGroups.of(
        totals.withColumn("falling", -col("total_revenue")),
        [],
        ["falling", "client_id"],
    )
    grand_total = ordered_totals.rows().agg(F.sum("total_revenue")).scalar()
    ranked = ordered_totals.scan(
        position=position(), cumulative=running_sum(col("total_revenue"))
    )
    return ranked.rows().select(
        "client_id",
        "position",
        "total_revenue",
        col("cumulative").cast(TOTAL_TYPE).alias("cumulative_revenue"),
        percent_of("cumulative", grand_total).alias("cumulative_share_pct"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active clients and revenue per cohort, defined by first order month."""
    cohort_month = F.min("month_start").over(Window.partitionBy("client_id"))
    cohort_age = month_index("month_start") - month_index("cohort_month")
    activity = (
        client_months(orders)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(
            count("*").alias("active_clients"),
            total("total_revenue").alias("total_revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return activity.select(
        "cohort_month",
        "months_since",
        first("active_clients").over(cohort_window).alias("cohort_clients"),
        "active_clients",
        "total_revenue",
    )


def monthly_client_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and an HLL sketch of client IDs (at most 16 kB) for each month."""
    return orders.groupBy(month_start("transaction_date").alias("month_start")).agg(
        count("*").alias("order_count"),
        distinct_sketch(col("client_id")).alias("clients"),
    )


def active_clients(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct active clients per month, quarter and year by merging monthly sketches."""
    periods = [
        struct(
            lit(period).alias("period"),
            trunc("month_start", period).alias("period_start"),
        )
        for period in PERIODS
    ]
    return (
        monthly_sketches.select("*", inline(array(*periods)))
        .groupBy("period", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("active_clients"),
        )
    )
