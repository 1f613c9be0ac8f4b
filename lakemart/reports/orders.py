"""The order mart (one row per order) and the KPI mart (one row per client name and month)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct
from pyspark.sql.types import AtomicType

from lakemart.functions.columns import column
from lakemart.functions.dates import date_parts
from lakemart.functions.labels import is_completed
from lakemart.functions.measures import exact_mean, profit, profit_margin_pct, total
from lakemart.operators.dedup import dedup_by_key
from lakemart.operators.filters import filter_date_range, filter_not_null
from lakemart.operators.joins import join_dimension, join_star, lookup_join
from lakemart.operators.periods import period_growth, previous_period
from lakemart.operators.sieve import Sieve, split_by_bloom_filters
from lakemart.operators.skew import fits_broadcast
from lakemart.parameters import DateRange
from lakemart.sources.scratch import Scratch

# An order with a null in any of these columns cannot be reported.
REQUIRED_COLUMNS = ("revenue", "transaction_date", "client_id")

# Distinguishes upserted rows from initial-load rows in a stored fact table.
IS_CHANGE = "is_change"

# The columns of the order mart, in the order that dashboards expect.
MART_COLUMNS = (
    "order_id",
    "client_id",
    "client_name",
    "client_segment",
    "client_region",
    "product_id",
    "product_name",
    "product_category",
    "transaction_date",
    "year",
    "month",
    "quarter",
    "revenue",
    "cost",
    "profit",
    "profit_margin_pct",
    "processing_time",
    "status",
    "is_completed",
)

GROWTH_COLUMNS = ("prev_month_revenue", "revenue_growth_pct")

_ORDER_KEY = "_order"
_KPI_KEY = "_kpi"


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its two dimensions."""

    transactions: DataFrame
    clients: DataFrame
    products: DataFrame

    @property
    def dimensions(self) -> list[tuple[DataFrame, str]]:
        """Each dimension table paired with its join key."""
        return [(self.clients, "client_id"), (self.products, "product_id")]


@dataclass(frozen=True)
class OrderSet:
    """A set of order ids for null-safe semi and anti joins.

    The ids are materialized so that Spark knows their size and can broadcast a small set. For a
    large set, Bloom filters keep nearly all non-matching rows out of the shuffle.
    """

    ids: DataFrame
    sieve: Sieve | None = None

    @classmethod
    def of(cls, df: DataFrame, scratch: Scratch) -> "OrderSet":
        """Build the set from the distinct order ids in ``df``."""
        ids = scratch.store(_with_order_key(df).select(_ORDER_KEY).distinct())
        return cls(ids, None if fits_broadcast(ids) else Sieve.of(ids, scratch))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose order id is in this set."""
        return self._join(df, "left_semi")

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose order id is not in this set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keyed = _with_order_key(df)
        if self.sieve is None:
            return lookup_join(keyed, self.ids, [_ORDER_KEY], how).drop(_ORDER_KEY)
        candidates, unmatched = split_by_bloom_filters(keyed, self.sieve)
        joined = lookup_join(candidates, self.ids, [_ORDER_KEY], how)
        return (joined.unionByName(unmatched) if how == "left_anti" else joined).drop(
            _ORDER_KEY
        )


def _with_order_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key by wrapping ``order_id`` in a struct."""
    return df.withColumn(_ORDER_KEY, struct("order_id"))


def get_arrival_order_columns(transactions: DataFrame) -> list[str]:
    """Return the columns that sort rows in arrival order.

    Uses ``row_seq`` if present. Otherwise falls back to ``load_date`` and then the other atomic
    data columns, so that deduplication is deterministic.
    """
    fields = transactions.schema
    atomic_cols = [
        field.name.lower() for field in fields if isinstance(field.dataType, AtomicType)
    ]
    if "row_seq" in atomic_cols:
        return ["row_seq"]
    return sorted(
        set(atomic_cols) - {IS_CHANGE}, key=lambda name: (name != "load_date", name)
    )


def _version_order(transactions: DataFrame) -> list[Column]:
    """Return sort expressions for arrival order, breaking ties in favor of upserted rows."""
    changes_first = [desc(IS_CHANGE)] if IS_CHANGE in transactions.columns else []
    return [*map(column, get_arrival_order_columns(transactions)), *changes_first]


def _get_order_versions_for_client(
    transactions: DataFrame, client_id: int
) -> DataFrame:
    """Return all versions of the orders that have at least one version with ``client_id``.

    For all but the largest clients, this drops the other rows during the scan, before any shuffle.
    """
    client_rows = transactions.filter(col("client_id") == client_id)
    return OrderSet.of(client_rows, Scratch(transactions.sparkSession)).keep(
        transactions
    )


def clean_orders(
    transactions: DataFrame, period: DateRange, client_id: int | None = None
) -> DataFrame:
    """Deduplicate orders in ``period`` to their first version, then drop incomplete ones.

    Deduplication runs before the null and client filters, so an order never falls back to a later
    version, and a single-client result is a subset of the result for all clients.
    """
    in_period = filter_date_range(transactions, "transaction_date", period)
    if client_id is not None:
        in_period = _get_order_versions_for_client(in_period, client_id)
    first_versions = dedup_by_key(in_period, ["order_id"], _version_order(transactions))
    return _filter_by_client(
        filter_not_null(first_versions, REQUIRED_COLUMNS), client_id
    )


def _filter_by_client(df: DataFrame, client_id: int | None) -> DataFrame:
    return df if client_id is None else df.filter(col("client_id") == client_id)


def completed_transactions(transactions: DataFrame) -> DataFrame:
    """Return the rows whose status is exactly ``completed``."""
    return transactions.filter(is_completed("status") == 1)


def with_order_measures(orders: DataFrame) -> DataFrame:
    """Add date parts, profit, margin and the completion flag."""
    return orders.withColumns(
        {
            **date_parts("transaction_date"),
            "profit": profit("revenue", "cost"),
            "profit_margin_pct": profit_margin_pct("revenue", "cost"),
            "is_completed": is_completed("status"),
        }
    )


def project_mart(enriched: DataFrame) -> DataFrame:
    """Add measures to orders already joined to both dimensions, and select the mart columns."""
    return with_order_measures(enriched).select(*MART_COLUMNS)


def order_mart(
    star: StarSchema, period: DateRange, client_id: int | None = None
) -> DataFrame:
    """Return cleaned orders with their measures and their client and product attributes."""
    orders = clean_orders(star.transactions, period, client_id)
    in_period = filter_date_range(star.transactions, "transaction_date", period)
    return project_mart(
        join_star(orders, star.dimensions, _filter_by_client(in_period, client_id))
    )


def join_orders_with_dimension(
    transactions: DataFrame,
    dimension: DataFrame,
    join_key: str,
    period: DateRange,
    client_id: int | None = None,
) -> DataFrame:
    """Join cleaned orders to a single dimension and add the order measures."""
    orders = clean_orders(transactions, period, client_id)
    profile = _filter_by_client(
        filter_date_range(transactions, "transaction_date", period), client_id
    )
    return with_order_measures(join_dimension(orders, dimension, join_key, profile))


def monthly_kpis(
    mart: DataFrame, series: Sequence[str] = ("client_name",)
) -> DataFrame:
    """Aggregate KPIs per series and month.

    Grouping by name merges clients that share a name and puts unknown clients in the null group.
    ``avg_margin_pct`` is a simple mean over orders, not weighted by revenue.
    """
    return mart.groupBy(*series, "year", "month", "quarter").agg(
        total("revenue").alias("total_revenue"),
        total("profit").alias("total_profit"),
        exact_mean("profit_margin_pct").alias("avg_margin_pct"),
        count("order_id").alias("total_orders"),
        exact_mean("processing_time").alias("avg_processing_time"),
        F.sum("is_completed").alias("completed_orders"),
    )


def with_growth(kpis: DataFrame, series: Sequence[str] = ("client_name",)) -> DataFrame:
    """Add the revenue of the series' previous month with orders, and the growth since then."""
    previous_col, growth_col = GROWTH_COLUMNS
    with_previous = previous_period(
        kpis, "total_revenue", series, ["year", "month"], previous_col
    )
    return period_growth(with_previous, "total_revenue", previous_col, growth_col)


def kpi_mart(mart: DataFrame, series: Sequence[str] = ("client_name",)) -> DataFrame:
    """Return monthly KPIs with revenue growth."""
    return with_growth(monthly_kpis(mart, series), series)


def with_month_kpis(orders: DataFrame, kpis: DataFrame) -> DataFrame:
    """Add ``month_revenue`` and ``prev_month_revenue`` to each order, by client name and month."""
    key = struct("client_name", "year", "month").alias(_KPI_KEY)
    revenues = kpis.select(
        key, col("total_revenue").alias("month_revenue"), "prev_month_revenue"
    )
    return lookup_join(orders.select("*", key), revenues, [_KPI_KEY]).drop(_KPI_KEY)


def client_kpis(
    transactions: DataFrame,
    clients: DataFrame,
    period: DateRange,
    client_id: int | None,
) -> DataFrame:
    """Build the KPI mart for one or all clients, grouped by id so duplicate names do not merge."""
    orders = with_order_measures(clean_orders(transactions, period, client_id))
    kpis = kpi_mart(orders, ["client_id"])
    enriched = kpis.join(clients, "client_id", "left")
    return enriched.select("client_id", "client_name", *kpis.drop("client_id").columns)
