"""Tests for the mart job, the transaction load and the daily refresh."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from lakemart.errors import ParameterError
from lakemart.parameters import DateRange
from lakemart.plans.mart_refresh import refresh_marts, initialize_warehouse
from lakemart.plans.star_mart import FACT_TABLE, KPI_MART, ORDER_MART, run_star_mart
from lakemart.reports import mart_audit
from lakemart.reports.orders import MART_COLUMNS, clean_orders, kpi_mart, order_mart
from lakemart.sources.table import Table
from tests.samples import SALES, make_sale_row, make_star_schema, transactions
from tests.support import (
    assert_rows,
    executed_plans,
    get_physical_plan,
    rows_of,
    find_file_scans,
)

PERIOD = DateRange.of("2024-01-01", "2024-04-30")


def test_job_overwrites_both_marts_and_reconciles_row_counts(spark, lake):
    run_star_mart(lake, make_star_schema(spark), "2024-05-01", "2024-05-31")
    counts = run_star_mart(lake, make_star_schema(spark), PERIOD.start, PERIOD.end)
    assert_rows(counts, (9, 2, 1, 4, 5, 4, "930.00", "930.00"))
    orders = lake.warehouse(ORDER_MART).read()
    assert tuple(orders.columns) == MART_COLUMNS
    assert_rows(orders.select("order_id"), (1,), (2,), (3,), (4,), (5,))
    assert_rows(
        lake.warehouse(KPI_MART).read(),
        ("Acme", 2024, 1, 1, "900.00", "41.00", 20.065, 2, 3.0, 1, None, None),
        ("Acme", 2024, 3, 1, "0.00", "-5.00", None, 1, None, 0, "900.00", "-100.00"),
        ("Acme", 2024, 4, 2, "50.00", None, None, 1, 1.0, 1, "0.00", None),
        (None, 2024, 2, 1, "-20.00", "-30.00", 150.0, 1, 3.0, 0, None, None),
    )


def test_fact_scans_push_down_date_filter_and_mart_reads_prune_partitions(
    spark, lake, scratch, as_if_large
):
    star = make_star_schema(spark, scratch.store(transactions(spark, *SALES)))
    with executed_plans(spark) as plans:
        run_star_mart(lake, star, PERIOD.start, PERIOD.end).collect()
    scans = find_file_scans(plans, scratch.path)
    assert len(scans) == 3
    assert all(
        "GreaterThanOrEqual(transaction_date,2024-01-01)" in scan for scan in scans
    )
    march_df = lake.warehouse(ORDER_MART).read().filter("year = 2024 AND month = 3")
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ = 3", get_physical_plan(march_df)
    )
    assert_rows(march_df.select("order_id"), (3,))


def test_date_range_without_orders_produces_empty_marts(spark, lake):
    counts = run_star_mart(lake, make_star_schema(spark), "2020-01-01", "2020-12-31")
    assert_rows(counts, (0, 2, 1, 0, 0, 0, "0.00", "0.00"))


def test_rejects_invalid_dates_before_writing(spark, lake):
    with pytest.raises(ParameterError):
        run_star_mart(lake, make_star_schema(spark), "", "2024-04-30")
    assert not Path(lake.root).exists()


def test_client_filter_applies_after_deduplication(spark):
    facts = transactions(
        spark,
        make_sale_row(1, order=1, client=2),
        make_sale_row(2, order=1),
        make_sale_row(3, order=2),
    )
    assert_rows(clean_orders(facts, PERIOD, client_id=1).select("order_id"), (2,))


def test_deduplicates_orders_without_row_seq(spark):
    facts = transactions(
        spark, make_sale_row(1, order=1), make_sale_row(2, order=1)
    ).drop("row_seq")
    assert clean_orders(facts, PERIOD).count() == 1


def test_audit_reports_rejected_rows_and_conflicting_orders(spark, at_any_size):
    facts = transactions(
        spark, *SALES, SALES[0], SALES[0], make_sale_row(11, order=1, day=None)
    )
    assert_rows(
        mart_audit.rejected_rows(facts, PERIOD).select("row_seq", "reason"),
        *[(seq, "duplicate") for seq in (1, 1, 2, 8)],
        (7, "no_revenue"),
        (9, "no_client"),
        (10, "out_of_range"),
        (11, "no_date"),
    )
    conflicts = mart_audit.conflicting_orders(facts, PERIOD)
    assert_rows(
        conflicts.select("order_id", "versions", "is_lost"), (1, 2, False), (6, 2, True)
    )


def assert_matches_full_rebuild(lake, feed):
    rebuilt_df = order_mart(
        replace(feed, transactions=lake.warehouse(FACT_TABLE).read()), PERIOD
    )
    assert rows_of(lake.warehouse(ORDER_MART).read()) == rows_of(rebuilt_df)
    assert rows_of(lake.warehouse(KPI_MART).read()) == rows_of(kpi_mart(rebuilt_df))


def test_refresh_updates_marts_built_by_mart_job(spark, lake):
    star = make_star_schema(spark)
    initialize_warehouse(lake, star, PERIOD)
    run_star_mart(
        lake, replace(star, clients=star.clients.limit(0)), PERIOD.start, PERIOD.end
    )
    empty_feed = replace(star, transactions=transactions(spark))
    refresh_marts(lake, empty_feed, "2024-06-01", PERIOD)
    assert_matches_full_rebuild(lake, star)
    assert refresh_marts(lake, empty_feed, "2024-06-01", PERIOD) == set()


class TestRefresh:
    FEED = (
        make_sale_row(20, order=3, day="2024-02-10", revenue=30),
        make_sale_row(21, order=9, client=2, day="2024-02-11"),
        make_sale_row(22, order=None, day="2024-02-12"),
        make_sale_row(5, order=4, client=1, day="2024-04-01", revenue=77),
        make_sale_row(23, order=10, revenue=-1, loaded="2024-06-02"),
        make_sale_row(24, order=11, loaded="2024-06-02"),
    )

    @pytest.fixture
    def feed(self, spark, lake, at_any_size):
        initialize_warehouse(lake, make_star_schema(spark), PERIOD)
        return make_star_schema(spark, transactions(spark, *self.FEED))

    def test_rewrites_only_affected_month_partitions(self, lake, feed):
        mart = lake.warehouse(ORDER_MART)
        january_files = {
            file for file in mart.read().inputFiles() if "2024-01-01" in file
        }
        january_kpi_files = set(
            lake.warehouse(KPI_MART).read({"2024-01-01"}).inputFiles()
        )
        with executed_plans(lake.spark) as plans:
            refreshed_months = refresh_marts(lake, feed, "2024-06-01", PERIOD)
        scans = find_file_scans(plans, mart.path)
        assert scans and all(
            "IN (2024-02-01," in s and "2024-01-01" not in s for s in scans
        )
        assert january_kpi_files <= set(lake.warehouse(KPI_MART).read().inputFiles())
        assert refreshed_months == {"2024-02-01", "2024-03-01", "2024-04-01"}
        assert january_files <= set(mart.read().inputFiles())
        assert_rows(
            mart.read(refreshed_months).select("order_id", "month", "revenue"),
            (3, 2, "30.00"),
            (4, 4, "77.00"),
            (5, 2, "-20.00"),
            (9, 2, "100.00"),
            (None, 2, "100.00"),
        )
        assert_matches_full_rebuild(lake, feed)
        quarantine = lake.quarantine("failed_gate")
        (quarantined_batch,) = quarantine.batches("source_transactions")
        assert_rows(quarantine.read(quarantined_batch).select("order_id"), (10,), (11,))

    def test_dimension_changes_refresh_months_without_new_transactions(
        self, spark, lake, feed
    ):
        empty_feed = replace(feed, transactions=transactions(spark))
        renamed_clients = feed.clients.withColumn(
            "client_name", when(col("client_id") == 1, "Acme")
        )
        new_client = feed.clients.filter("client_id = 1").withColumn(
            "client_id", lit(7)
        )
        updated_feed = replace(empty_feed, clients=renamed_clients.union(new_client))
        assert refresh_marts(lake, updated_feed, "2024-06-01", PERIOD) == {
            "2024-02-01",
            "2024-04-01",
        }
        assert_matches_full_rebuild(lake, updated_feed)
        assert refresh_marts(lake, updated_feed, "2024-06-01", PERIOD) == set()

    @pytest.mark.parametrize("stop_at", [ORDER_MART, KPI_MART])
    def test_rerun_completes_interrupted_refresh(
        self, lake, feed, monkeypatch, stop_at
    ):
        original_replace_partitions = Table.replace_partitions

        def fail_on_mart_write(table, df, partitions):
            if table.path.endswith(stop_at):
                raise InterruptedError
            original_replace_partitions(table, df, partitions)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "replace_partitions", fail_on_mart_write)
            refresh_marts(lake, feed, "2024-06-01", PERIOD)
        refresh_marts(lake, feed, "2024-06-01", PERIOD)
        assert_matches_full_rebuild(lake, feed)
        assert lake.warehouse(FACT_TABLE).read().count() == len(SALES) + 3
        assert_rows(lake.run_log.read().select("status"), ("FAILED",), ("SUCCESS",))
