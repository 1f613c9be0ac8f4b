"""Daily incremental refresh: extract, apply the quality gate, upsert, and update both marts.

Only the orders in the extract are cleaned again, and only the month partitions containing those
orders or changed clients and products are rewritten. The result matches a full rebuild. A run
interrupted at any point can be completed by rerunning it.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from lakemart.operators.compare import compare_tables
from lakemart.operators.dedup import dedup_keep_latest
from lakemart.operators.filters import filter_date_range, filter_since
from lakemart.operators.joins import join_star, lookup_join
from lakemart.operators.sieve import Sieve, split_by_bloom_filters
from lakemart.operators.skew import fits_broadcast
from lakemart.parameters import Batch, DateRange
from lakemart.plans.quality_gate import validate_load_dates
from lakemart.plans.star_mart import (
    CLIENT_TABLE,
    FACT_TABLE,
    KPI_MART,
    MART_PARTITIONING,
    ORDER_MART,
    PRODUCT_TABLE,
)
from lakemart.plans.transaction_load import (
    FEED_TABLE,
    store_fact_table,
    upsert_transactions,
)
from lakemart.reports.orders import (
    GROWTH_COLUMNS,
    MART_COLUMNS,
    OrderSet,
    StarSchema,
    kpi_mart,
    monthly_kpis,
    order_mart,
    with_growth,
    with_order_measures,
)
from lakemart.sources.lake import Lake
from lakemart.sources.scratch import Scratch
from lakemart.sources.storage import AtomicJsonRecord

# Maps each dimension's join key to its snapshot table in the warehouse.
_DIMENSION_TABLES = {"client_id": CLIENT_TABLE, "product_id": PRODUCT_TABLE}

# Tags an order mart as consistent with those snapshots. Marts written by other jobs are untagged.
_STORED_DIMENSIONS_MARKER = "stored dimensions"


def initialize_warehouse(lake: Lake, star: StarSchema, period: DateRange) -> None:
    """Write the fact table and build both marts from it as the baseline for daily refreshes."""
    store_fact_table(lake, star.transactions)
    rebuild_marts(lake, star.clients, star.products, period)


def rebuild_marts(
    lake: Lake, clients_df: DataFrame, products_df: DataFrame, period: DateRange
) -> None:
    """Fully rebuild both marts from the stored fact table. Required when ``period`` changes."""
    fact_df = lake.warehouse(FACT_TABLE).read()
    _write_dimensions(
        lake, StarSchema(fact_df, clients_df, products_df), _DIMENSION_TABLES
    )
    star = StarSchema(
        fact_df, *(lake.warehouse(name).read() for name in _DIMENSION_TABLES.values())
    )
    mart = lake.warehouse(ORDER_MART)
    mart.replace(order_mart(star, period), MART_PARTITIONING, _STORED_DIMENSIONS_MARKER)
    lake.warehouse(KPI_MART).replace(kpi_mart(mart.read()), MART_PARTITIONING)


def refresh_marts(
    lake: Lake, feed: StarSchema, start: date | str, period: DateRange
) -> set[str]:
    """Apply the feed's rows loaded on or after ``start``, and return the months rewritten.

    Args:
        feed: The upstream transactions and current dimensions. Dimension changes since the last
            run are detected by comparing against the warehouse snapshots.
        period: The date range that the marts cover.
    """
    batch = Batch.of(ORDER_MART, start)
    fact_table = lake.warehouse(FACT_TABLE)
    mart = lake.warehouse(ORDER_MART)
    checkpoint = AtomicJsonRecord(lake.spark, lake.table("state", "mart_refresh").path)
    with lake.run_log.attempt(batch), Scratch(lake.spark) as scratch:
        extract_df = scratch.store(
            filter_since(feed.transactions, "load_date", batch.load_date)
        )
        validated = validate_load_dates(lake, extract_df, FEED_TABLE)
        lake.quarantine("failed_gate").land(
            validated.held_back, replace(batch, table_name=FEED_TABLE)
        )
        # Snapshot the dimensions so that the run has a consistent view even if the source changes.
        star = StarSchema(
            validated.passed, scratch.store(feed.clients), scratch.store(feed.products)
        )
        affected_orders = OrderSet.of(validated.passed, scratch)
        fact_partitions = fact_table.partitions_of(validated.passed)

        def read_order_versions() -> DataFrame:
            return affected_orders.keep(
                filter_date_range(
                    fact_table.read(fact_partitions), "transaction_date", period
                )
            )

        # Checkpoint first: the upsert overwrites the only record of the orders' previous months.
        pending_months = set((checkpoint.read() or {}).get("months", ()))
        changed_ids, stale_months = _detect_dimension_changes(lake, star, scratch)
        months = (
            MART_PARTITIONING.partitions_of(with_order_measures(read_order_versions()))
            | stale_months
            | pending_months
        )
        checkpoint.publish({"months": sorted(months)})
        upsert_transactions(lake, validated.passed)

        updated_star = replace(star, transactions=scratch.store(read_order_versions()))
        rebuilt_df = scratch.store(order_mart(updated_star, period))
        months |= MART_PARTITIONING.partitions_of(rebuilt_df)
        retained_df = affected_orders.remove(mart.read(months))
        # Another job or an interrupted run may have used dimensions that have no stored snapshot.
        if pending_months or mart.edition().tag != _STORED_DIMENSIONS_MARKER:
            retained_df = _with_current_attributes(
                retained_df, star, profile=mart.read(months)
            )
        elif stale_months:
            retained_df = _with_changed_attributes(
                retained_df, star, changed_ids, scratch
            )
        mart.replace_partitions(retained_df.unionByName(rebuilt_df), months)
        _refresh_kpis(lake, months)
        _write_dimensions(lake, star, changed_ids)
        mart.set_tag(_STORED_DIMENSIONS_MARKER)
        checkpoint.publish({"months": []})
    return months


def _write_dimensions(lake: Lake, star: StarSchema, keys: Collection[str]) -> None:
    for dim_df, key in star.dimensions:
        if key in keys:
            lake.warehouse(_DIMENSION_TABLES[key]).replace(dim_df)


def _get_attribute_columns(dim_df: DataFrame, key: str) -> list[str]:
    """Return the mart columns that come from this dimension, excluding its join key."""
    dim_cols = {name.lower() for name in dim_df.columns}
    return [name for name in MART_COLUMNS if name in dim_cols and name != key]


def _detect_dimension_changes(
    lake: Lake, star: StarSchema, scratch: Scratch
) -> tuple[dict[str, DataFrame], set[str]]:
    """Return the changed IDs per dimension key, and the month partitions they affect."""
    mart = lake.warehouse(ORDER_MART)
    if mart.edition().tag != _STORED_DIMENSIONS_MARKER:
        all_ids = {key: dim_df.select(key) for dim_df, key in star.dimensions}
        return all_ids, set(mart.edition().sides)
    changed_ids, months = {}, set()
    for dim_df, key in star.dimensions:
        snapshot_df = lake.warehouse(_DIMENSION_TABLES[key]).read()
        diff_df = compare_tables(
            snapshot_df, dim_df, [key], _get_attribute_columns(dim_df, key)
        )
        ids_df, count = scratch.store_counted(diff_df.select(key))
        if count:
            changed_ids[key] = ids_df
            months |= MART_PARTITIONING.partitions_of(
                lookup_join(mart.read(), ids_df, [key], "left_semi")
            )
    return changed_ids, months


def _with_changed_attributes(
    orders_df: DataFrame,
    star: StarSchema,
    changed_ids: Mapping[str, DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Refresh dimension attributes, limiting shuffle joins to orders that may have a changed ID."""
    if all(fits_broadcast(dim_df) for dim_df, _ in star.dimensions):
        return _with_current_attributes(orders_df, star, profile=orders_df)
    candidates_df, unchanged_df = split_by_bloom_filters(
        orders_df, *(Sieve.of(ids_df, scratch) for ids_df in changed_ids.values())
    )
    return _with_current_attributes(
        candidates_df, star, profile=candidates_df
    ).unionByName(unchanged_df)


def _with_current_attributes(
    orders_df: DataFrame, star: StarSchema, profile: DataFrame
) -> DataFrame:
    fact_df = orders_df.drop(
        *(name for dim in star.dimensions for name in _get_attribute_columns(*dim))
    )
    return join_star(fact_df, star.dimensions, profile).select(*MART_COLUMNS)


def _refresh_kpis(lake: Lake, months: set[str]) -> None:
    """Re-aggregate ``months`` from the order mart, and recompute growth from the earliest onward.

    Earlier months are not rewritten; they only supply the latest revenue for each client name.
    """
    if not months:
        return
    kpi_table = lake.warehouse(KPI_MART)
    if kpi_table.edition().partitioning is None:
        kpi_table.replace(kpi_table.read(), MART_PARTITIONING)
    stored_months = kpi_table.edition().sides.keys()
    earlier_months = {month for month in stored_months if month < min(months)}
    later_months = stored_months - earlier_months - months
    history_df = kpi_table.read(earlier_months).select(
        "client_name", "year", "month", "total_revenue"
    )
    monthly_df = (
        monthly_kpis(lake.warehouse(ORDER_MART).read(months))
        .unionByName(kpi_table.read(later_months).drop(*GROWTH_COLUMNS))
        .unionByName(
            dedup_keep_latest(history_df, ["client_name"], ["year", "month"]), True
        )
    )
    target_months = months | later_months
    kpi_table.replace_partitions(
        with_growth(monthly_df).filter(MART_PARTITIONING.holds(target_months)),
        target_months,
    )
