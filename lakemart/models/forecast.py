"""Per-client revenue forecasts from a least-squares linear trend."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakemart.functions.dates import month_index


def revenue_forecast(
    orders: DataFrame, last_month: date, min_months: int = 3
) -> DataFrame:
    """Fit a linear trend to each client's monthly revenue and forecast one month ahead.

    Each series runs from the client's first month with orders through ``last_month``; months
    without orders count as 0. They add nothing to the least-squares sums, so no gap filling is
    needed and all clients are fitted in one aggregation.
    """
    months_ago = month_index(lit(last_month)) - month_index("transaction_date")
    client_totals = (
        orders.filter(months_ago >= 0)
        .groupBy("client_id")
        .agg(
            (F.max(months_ago) + 1).alias("month_count"),
            F.sum("revenue").alias("total"),
            F.sum(col("revenue") * months_ago).alias("aged_total"),
        )
    )
    months = col("month_count").cast("double")
    # 2 * sum(revenue * (month - mean month)), computed in exact decimal arithmetic.
    centered_sum = (col("month_count") - 1) * col("total") - 2 * col("aged_total")
    slope = 6 * centered_sum.cast("double") / (months * (months * months - 1))
    mean = col("total").cast("double") / months
    return client_totals.filter(col("month_count") >= max(min_months, 2)).select(
        "client_id",
        "month_count",
        slope.alias("monthly_slope"),
        (mean + slope * (months + 1) / 2).alias("forecast_revenue"),
    )
