"""Tests that jobs on large tables shuffle only the rows and columns they need (synthetic data)."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from lakemart.operators.sieve import Sieve, split_by_bloom_filters
from lakemart.plans.mart_refresh import refresh_marts, initialize_warehouse
from lakemart.plans.standard_reports import standard_reports
from lakemart.plans.star_mart import CLIENT_TABLE, FACT_TABLE, KPI_MART, ORDER_MART
from lakemart.reports.mart_audit import conflicting_orders
from lakemart.reports.orders import StarSchema, with_order_measures
from lakemart.reports.sales import sales_by
from lakemart.settings import ROWS_PER_BLOCK
from tests.support import executed_plans, rows_of, session_settings, shuffled_bytes
from tests.test_marts import PERIOD, assert_matches_full_rebuild

NUM_ORDERS = 40_000


@pytest.fixture
def star(spark, scratch):
    """Yield a large star schema with 100 clients while automatic broadcast joins are disabled."""
    facts = spark.range(NUM_ORDERS, numPartitions=2).selectExpr(
        "id AS order_id",
        "pmod(xxhash64(id, 1), 100) AS client_id",
        "pmod(xxhash64(id, 2), 100) AS product_id",
        "date_add(DATE '2024-01-01', pmod(hash(id), 120)) AS transaction_date",
        "cast(pmod(hash(id, 3), 900000) / 100 AS decimal(18,2)) AS revenue",
        "cast(pmod(hash(id, 4), 700000) / 100 AS decimal(18,2)) AS cost",
        "pmod(hash(id, 5), 90) AS processing_time",
        "'completed' AS status",
        "DATE '2024-05-01' AS load_date",
        "id AS row_seq",
    )
    ids = spark.range(100, numPartitions=1)
    clients = ids.selectExpr(
        "id AS client_id",
        "'c' || id AS client_name",
        "'s' client_segment",
        "'r' client_region",
    )
    products = ids.selectExpr(
        "id AS product_id", "'p' || id product_name", "'k' product_category"
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_BLOCK.name: "10000",
    }
    with session_settings(spark, large_table_conf):
        yield StarSchema(scratch.store(facts), clients, products)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, scratch):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    keys = df.filter("id IS NULL OR id % 10 = 0")
    candidates, unmatched = map(
        rows_of, split_by_bloom_filters(df, Sieve.of(keys, scratch))
    )
    assert candidates + unmatched == rows_of(df)
    assert rows_of(keys) <= candidates and candidates.total() < 2_000 + 0.04 * 18_000


@pytest.mark.parametrize(
    "key, value",
    [
        ("int(id)", "id"),
        ("collate('a' || id, 'UTF8_LCASE')", "collate('A' || id, 'UTF8_LCASE')"),
    ],
)
def test_bloom_filter_matches_equal_keys_that_hash_differently(
    spark, scratch, key, value
):
    keys, df = (spark.range(50).selectExpr(f"{expr} AS id") for expr in (key, value))
    candidates, unmatched = split_by_bloom_filters(df, Sieve.of(keys, scratch))
    assert (candidates.count(), unmatched.count()) == (50, 0)


def test_incremental_refresh_does_not_shuffle_unchanged_orders(spark, lake, star):
    initialize_warehouse(lake, star, PERIOD)
    updates = star.transactions.filter("order_id % 200 = 0").withColumns(
        {"status": lit("returned"), "load_date": lit("2024-06-01").cast("date")}
    )
    with shuffled_bytes(spark) as bytes_written:
        refresh_marts(lake, replace(star, transactions=updates), "2024-06-01", PERIOD)
    assert 0 < bytes_written[0] < 15 * NUM_ORDERS
    status_counts = rows_of(lake.warehouse(FACT_TABLE).read(), "status")
    assert status_counts == {("returned",): 200, ("completed",): NUM_ORDERS - 200}
    assert_matches_full_rebuild(lake, star)


def test_large_tables_are_written_with_zstd_and_without_rebalance(spark, lake, star):
    with executed_plans(spark) as plans:
        initialize_warehouse(lake, star, PERIOD)
    assert not any("REBALANCE" in plan for plan in plans)
    for table_name in (FACT_TABLE, CLIENT_TABLE, ORDER_MART, KPI_MART):
        files = lake.warehouse(table_name).read().inputFiles()
        assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_table_writes_use_session_compression_codec(spark, lake):
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        lake.silver("t").replace(spark.range(1, numPartitions=1))
    (file,) = lake.silver("t").read().inputFiles()
    assert file.endswith(".snappy.parquet")


def test_dimension_changes_shuffle_only_affected_orders(spark, lake, star):
    initialize_warehouse(
        lake, replace(star, clients=star.clients.filter("client_id <> 1")), PERIOD
    )
    updated_clients = star.clients.replace("c2", "c3").filter("client_id <> 4")
    updated_star = StarSchema(
        star.transactions.limit(0), updated_clients, star.products.replace("p5", "new")
    )
    with shuffled_bytes(spark) as bytes_written:
        refresh_marts(lake, updated_star, "2024-06-01", PERIOD)
    assert 0 < bytes_written[0] < 15 * NUM_ORDERS
    assert_matches_full_rebuild(lake, updated_star)


def test_sales_aggregation_does_not_shuffle_measures_per_client(spark, star):
    orders = with_order_measures(star.transactions).withColumn(
        "client_id", col("order_id")
    )
    with shuffled_bytes(spark) as bytes_written:
        (sales,) = sales_by(orders.replace("completed", None), ["status"]).collect()
    assert 0 < bytes_written[0] < 12 * NUM_ORDERS
    assert sales[:4] == (
        None,
        NUM_ORDERS,
        NUM_ORDERS,
        orders.agg(F.sum("revenue")).first()[0],
    )


def test_conflict_audit_shuffles_value_columns_only_for_duplicate_orders(spark, star):
    duplicate = star.transactions.filter("order_id = 7").withColumn(
        "row_seq", lit(NUM_ORDERS)
    )
    with shuffled_bytes(spark) as bytes_written:
        (conflict,) = conflicting_orders(
            star.transactions.union(duplicate), PERIOD
        ).collect()
    assert 0 < bytes_written[0] < 20 * NUM_ORDERS
    assert (conflict.order_id, conflict.versions) == (7, 2)


def test_gold_orders_are_partitioned_by_client_even_with_broadcast_joins(spark, star):
    first_stage, _ = standard_reports(PERIOD, PERIOD.start, PERIOD.start)
    (orders_report,) = (report for report in first_stage if report.name == "orders")
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, broadcast_conf):
        orders = orders_report.transform(star.transactions, star.clients, star.products)
        assert (
            orders.select("client_id", spark_partition_id()).distinct().count() == 100
        )
