"""Reconciliation reports that explain why the marts differ from the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    last_day,
    lit,
    max_by,
    min_by,
    when,
)

from lakemart.functions.columns import all_not_null
from lakemart.functions.dates import month_start
from lakemart.functions.measures import total, zero_if_null
from lakemart.operators.dedup import mark_first
from lakemart.operators.filters import filter_date_range, filter_not_null, in_date_range
from lakemart.operators.joins import lookup_join
from lakemart.parameters import DateRange
from lakemart.reports.orders import REQUIRED_COLUMNS, OrderSet, StarSchema
from lakemart.sources.scratch import Scratch


def rejected_rows(transactions: DataFrame, period: DateRange) -> DataFrame:
    """Return every fact row excluded from the mart, with the first matching rejection reason."""
    facts = transactions.select(
        "row_seq", "order_id", "client_id", "transaction_date", "revenue"
    )
    is_undated = isnull("transaction_date")
    in_period = in_date_range("transaction_date", period)
    date_rejects = facts.filter(is_undated | ~in_period).withColumn(
        "reason", when(is_undated, "no_date").otherwise("out_of_range")
    )
    reason = (
        when(~col("is_first"), "duplicate")
        .when(isnull("revenue"), "no_revenue")
        .when(isnull("client_id"), "no_client")
    )
    marked = mark_first(facts.filter(in_period), ["order_id"], ["row_seq"], "is_first")
    classified = marked.select(*facts.columns, reason.alias("reason"))
    return date_rejects.unionByName(filter_not_null(classified, ["reason"]))


def conflicting_orders(transactions: DataFrame, period: DateRange) -> DataFrame:
    """Return orders with multiple versions and summarize how the versions differ.

    ``is_lost`` flags orders whose first version is incomplete although another is complete. A cheap
    aggregation finds the few conflicting orders first, so distinct counts run only on their rows.
    """
    in_period = filter_date_range(transactions, "transaction_date", period)
    facts = filter_not_null(in_period, ["order_id"])
    conflict_flags = facts.groupBy("order_id").agg(
        (F.min("row_seq") < F.max("row_seq")).alias("differ")
    )
    conflicting_ids = OrderSet.of(
        conflict_flags.filter("differ"), Scratch(transactions.sparkSession)
    )
    is_complete = all_not_null(REQUIRED_COLUMNS)
    return (
        conflicting_ids.keep(facts)
        .groupBy("order_id")
        .agg(
            count_distinct("row_seq").alias("versions"),
            count_distinct("client_id").alias("client_count"),
            count_distinct(month_start("transaction_date")).alias("month_count"),
            min_by("revenue", "row_seq").alias("first_revenue"),
            max_by("revenue", "row_seq").alias("last_revenue"),
            (~min_by(is_complete, "row_seq") & bool_or(is_complete)).alias("is_lost"),
        )
    )


def orphan_keys(star: StarSchema) -> DataFrame:
    """Return foreign keys missing from their dimension. Facts are aggregated before the join."""

    def find_orphans(label: str, dimension: DataFrame, key: str) -> DataFrame:
        facts_by_key = filter_not_null(star.transactions, [key]).groupBy(key)
        key_stats = facts_by_key.agg(
            count("*").alias("fact_rows"),
            total("revenue").alias("total_revenue"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        unmatched = key_stats.join(dimension, key, "left_anti").withColumnRenamed(
            key, "missing_id"
        )
        return unmatched.select(lit(label).alias("dimension"), "*")

    return find_orphans("client", star.clients, "client_id").unionByName(
        find_orphans("product", star.products, "product_id")
    )


def namesake_clients(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Return clients that the KPI mart merges because they share a name, with per-client totals."""
    named = filter_not_null(clients, ["client_name"]).select("client_id", "client_name")
    totals = orders.groupBy("client_id").agg(
        count("*").alias("order_count"), total("revenue").alias("total_revenue")
    )
    per_client = named.join(totals, "client_id", "left")
    per_name = per_client.groupBy("client_name").agg(
        count("*").alias("clients_with_name"),
        F.sum("total_revenue").alias("name_revenue"),
    )
    duplicate_names = per_name.filter(col("clients_with_name") > 1)
    return lookup_join(
        per_client, duplicate_names, ["client_name"], "inner", profile=named
    ).select(
        "client_id",
        "client_name",
        "clients_with_name",
        coalesce("order_count", lit(0)).alias("order_count"),
        zero_if_null("total_revenue").alias("total_revenue"),
        zero_if_null("name_revenue").alias("name_revenue"),
    )


def late_arriving_facts(orders: DataFrame) -> DataFrame:
    """Summarize each month's orders loaded after month end, to size the refresh lookback window."""
    is_late = col("load_date") > last_day("transaction_date")
    return orders.groupBy("year", "month").agg(
        count("*").alias("order_count"),
        total("revenue").alias("total_revenue"),
        count_if(is_late).alias("late_orders"),
        zero_if_null(F.sum(when(is_late, col("revenue")))).alias("late_revenue"),
        F.max(datediff("load_date", "transaction_date")).alias("max_lag_days"),
    )
