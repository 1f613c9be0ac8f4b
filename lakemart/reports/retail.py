"""The retail gold table and the reports built on it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from lakemart.functions.dates import date_parts, month_name, shipping_days
from lakemart.functions.labels import is_enterprise
from lakemart.functions.measures import (
    nan_to_null,
    retail_margin_pct,
    revenue_after_discount,
)
from lakemart.operators.filters import filter_not_null


def with_reporting_columns(order_lines: DataFrame) -> DataFrame:
    """Add the gold table's eight derived columns to cleaned order lines."""
    return order_lines.withColumns(
        {
            **date_parts("order_date"),
            "month_name": month_name("order_date"),
            "profit_margin_pct": retail_margin_pct("profit", "sales"),
            "revenue_after_discount": revenue_after_discount("sales", "discount"),
            "shipping_days": shipping_days("order_date", "ship_date"),
            "is_enterprise": is_enterprise("segment"),
        }
    )


def segment_months(gold: DataFrame) -> DataFrame:
    """Aggregate lines, orders, sales, profit and loss-making lines per segment and month."""
    return gold.groupBy("segment", "year", "month").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        count_if(col("profit") < 0).alias("loss_lines"),
    )


def discount_profitability(gold: DataFrame) -> DataFrame:
    """Aggregate sales and profit per discount level. NaN discounts are grouped with nulls."""
    return gold.groupBy(nan_to_null("discount").alias("discount")).agg(
        count("*").alias("line_count"),
        count_if(col("profit") < 0).alias("loss_lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.sum("revenue_after_discount").alias("total_after_discount"),
    )


def shipping_times(gold: DataFrame) -> DataFrame:
    """Compute mean, exact median and exact p90 shipping days per customer type and quarter.

    Lines that are unshipped, or shipped before the order date, are counted but excluded from these
    statistics. Percentiles come from a histogram of shipping days, which avoids sorting the lines.
    """
    group_cols = ["is_enterprise", "year", "quarter"]
    days = col("shipping_days")
    line_count = col("count")
    histogram = filter_not_null(gold, ["order_date"]).groupBy(*group_cols, days).count()

    valid_count = when(days >= 0, line_count)
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "up_to_here": F.sum(valid_count).over(window.orderBy(days)),
            "all": F.sum(valid_count).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to_here") * 100 >= col("all") * percent, days))

    return cumulative.groupBy(*group_cols).agg(
        F.sum(line_count).alias("line_count"),
        F.sum(when(days.isNull(), line_count).otherwise(0)).alias("unshipped_lines"),
        F.sum(when(days < 0, line_count).otherwise(0)).alias("negative_lines"),
        (F.sum(valid_count * days) / F.sum(valid_count)).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
