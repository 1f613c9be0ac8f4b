"""Gold-layer transform and summary reports for accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from lakemart.functions.dates import date_parts
from lakemart.functions.labels import full_name
from lakemart.functions.measures import exact_mean, profit, profit_margin_pct, total
from lakemart.operators.filters import filter_active


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Build the gold table of active accounts, adding full name, date parts, profit and margin."""
    return filter_active(accounts).withColumns(
        {
            "full_name": full_name("first_name", "last_name"),
            **date_parts("transaction_date"),
            "profit": profit("revenue", "cost"),
            "profit_margin_pct": profit_margin_pct("revenue", "cost"),
        }
    )


def account_summary(
    gold: DataFrame, groups: Sequence[str] = ("year", "quarter")
) -> DataFrame:
    """Aggregate active account counts, revenue, profit and average margin per period."""
    return gold.groupBy(*groups).agg(
        count("*").alias("account_count"),
        total("revenue").alias("total_revenue"),
        total("profit").alias("total_profit"),
        count_if(col("profit") < 0).alias("loss_accounts"),
        exact_mean("profit_margin_pct").alias("avg_margin_pct"),
    )
