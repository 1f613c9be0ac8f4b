"""Dashboard tables built from the order mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    lit,
    percentile_approx,
    when,
)

from lakemart.functions.measures import percent_of, total
from lakemart.operators.filters import filter_not_null
from lakemart.operators.periods import period_growth, previous_period

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The rank error of an approximate percentile is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 1000


def sales_by(mart: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Aggregate orders, distinct clients, revenue, profit and margin by ``groups``.

    Orders without a cost have no profit, so their revenue is excluded from the margin as well.

    Distinct clients are counted separately from the sums. In a single aggregation, Spark would
    shuffle all partial sums once per client in every group.
    """
    revenue_with_cost = F.sum(when(col("profit").isNotNull(), col("revenue")))
    totals = mart.groupBy(*groups).agg(
        count("*").alias("order_count"),
        total("revenue").alias("total_revenue"),
        total("profit").alias("total_profit"),
        percent_of(F.sum("profit"), revenue_with_cost).alias("margin_pct"),
    )
    client_counts = mart.groupBy(*groups).agg(
        count_distinct("client_id").alias("client_count")
    )
    measures = (
        "order_count",
        "client_count",
        "total_revenue",
        "total_profit",
        "margin_pct",
    )
    combined = totals.unionByName(client_counts, allowMissingColumns=True)
    return combined.groupBy(*groups).agg(
        *(F.max(name).alias(name) for name in measures)
    )


def sales_trend(
    mart: DataFrame, series: Sequence[str], periods: Sequence[str]
) -> DataFrame:
    """Run :func:`sales_by` per series and period, with growth over the prior period with orders."""
    sales = sales_by(mart, [*series, *periods])
    with_previous = previous_period(sales, "total_revenue", series, periods, "base")
    return period_growth(
        with_previous, "total_revenue", "base", "revenue_growth_pct"
    ).drop("base")


def segment_region_totals(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate yearly KPIs by segment and region, with subtotals for each and an overall total.

    Each client has one segment and one region. After pre-aggregating orders per client and year,
    the row count equals the client count at every level, so no distinct count is needed.
    """
    client_years = orders.groupBy("client_id", "year").agg(
        count("*").alias("orders"),
        F.sum("is_completed").alias("completed"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    year = "year"
    segment = "client_segment"
    region = "client_region"
    levels = {
        "segment_region": [year, segment, region],
        "segment": [year, segment],
        "region": [year, region],
        "total": [year],
    }
    # The levels are listed in the order of their grouping ids.
    level = get(lit(list(levels)), grouping_id().cast("int"))
    totals = (
        client_years.join(clients, "client_id", "left")
        .groupingSets(list(levels.values()), year, segment, region)
        .agg(
            level.alias("level"),
            F.sum("orders").alias("order_count"),
            count("*").alias("client_count"),
            F.sum("completed").alias("completed_orders"),
            total("revenue").alias("total_revenue"),
            total("profit").alias("total_profit"),
        )
    )
    return totals.select(year, "level", *totals.drop(year, "level").columns)


def processing_percentiles(mart: DataFrame) -> DataFrame:
    """Estimate processing time percentiles per category and month, using one sketch per group."""
    estimates = percentile_approx(
        "processing_time", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    with_processing_time = filter_not_null(mart, ["processing_time"])
    return with_processing_time.groupBy("product_category", "year", "month").agg(
        count("*").alias("order_count"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )
