"""Tests for report edge cases: ties, gaps, nulls and boundaries."""

from datetime import date

from lakemart.parameters import DateRange
from lakemart.reports import changes as change_reports
from lakemart.reports import clients, loads, retail, sales
from lakemart.reports.orders import with_order_measures
from lakemart.sources.datasets import SCHEMAS
from tests.samples import (
    change,
    make_changes_df,
    make_sale_row,
    make_star_schema,
    make_snapshot_df,
    transactions,
)
from tests.support import assert_rows, make_df, rows_of

NEW_YEAR = date(2024, 1, 1)


def make_landings_df(spark, *days_and_counts):
    rows = [
        (seq, "t", "incremental", f"2024-01-{day:02}", count, "2024-02-01")
        for seq, (day, count) in enumerate(days_and_counts)
    ]
    return make_df(spark, SCHEMAS["landed_batches"], *rows)


def run_log(spark, *attempts):
    rows = [
        ("t", day and f"2024-01-{day:02}", status, f"2024-02-01 {time}", "incremental")
        for day, status, time in attempts
    ]
    return make_df(spark, SCHEMAS["run_log"], *rows)


def test_calendar_growth_fills_empty_months(spark):
    orders = transactions(
        spark,
        make_sale_row(1, 1, day="2023-01-31", revenue=-50),
        make_sale_row(2, 2, day="2024-01-01", revenue=25),
    )
    series = clients.calendar_growth(orders).drop("client_id")
    assert series.count() == 13
    assert_rows(
        series.filter("month(month_start) <= 2"),
        ("2023-01-01", "-50.00", "-50.00", None, None),
        ("2023-02-01", "0.00", "-50.00", "-100.00", None),
        ("2024-01-01", "25.00", "25.00", None, "-150.00"),
    )


def test_null_segment_is_distinct_from_subtotal(spark):
    orders = with_order_measures(
        transactions(
            spark,
            make_sale_row(1, 1),
            make_sale_row(2, 2),
            make_sale_row(3, 3, client=9),
        )
    )
    totals = sales.segment_region_totals(orders, make_star_schema(spark).clients)
    null_groups = totals.filter("client_segment IS NULL AND client_region IS NULL")
    assert_rows(
        null_groups.select("level", "order_count", "client_count"),
        *[(level, 1, 1) for level in ("segment_region", "segment", "region")],
        ("total", 3, 2),
    )


def test_shares_are_null_when_total_revenue_is_zero(spark):
    orders = transactions(
        spark,
        make_sale_row(1, 1, 2),
        make_sale_row(2, 2, 1),
        make_sale_row(3, 3, 3, revenue=-200),
    )
    ranking = clients.revenue_concentration(orders).drop("total_revenue")
    assert_rows(
        ranking, (1, 1, "100.00", None), (2, 2, "200.00", None), (3, 3, "0.00", None)
    )


def test_shipping_percentiles_are_exact_and_exclude_invalid_durations(spark):
    schema = "is_enterprise boolean, year int, quarter int, order_date date, shipping_days bigint"
    durations = [(True, n) for n in (None, -1, *range(1, 11))] + [
        (False, None),
        (False, -3),
    ]
    gold = make_df(
        spark,
        schema,
        *[(is_enterprise, 2024, 1, NEW_YEAR, n) for is_enterprise, n in durations],
    )
    assert_rows(
        retail.shipping_times(gold).drop("year", "quarter"),
        (True, 12, 1, 1, 5.5, 5, 9),
        (False, 2, 1, 1, None, None, None),
    )


def test_account_history_adds_version_only_when_values_change(spark, at_any_size):
    feed = make_changes_df(
        spark,
        change(1, 1, "2024-01-01", None),
        change(2, 1, "2024-01-02", None),
        change(4, 1, "2024-01-03", 4),
        change(3, 1, "2024-01-03", 3),
        change(5, 1, "2024-01-04", None),
        change(6, 1, None),
        change(7, None, "2024-01-04"),
    )
    history = change_reports.account_history(feed)
    assert_rows(
        history.selectExpr("version", "revenue", "day(valid_from)", "day(valid_to)"),
        (1, None, 1, 3),
        (2, "4.00", 3, 4),
        (3, None, 4, None),
    )


def test_duplicate_id_is_ambiguous_only_when_already_in_target(spark):
    duplicates = [change(day, 5, f"2024-01-0{day}") for day in (1, 1, 2, 2)]
    feed = make_changes_df(
        spark, *duplicates, change(3, None, "2024-01-02"), change(4, 6, "2023-12-31")
    )
    assert_rows(
        change_reports.merge_batch_metrics(make_snapshot_df(spark, 1), feed, NEW_YEAR),
        ("2024-01-01", 2, 0, 0, 1, 0, 2),
        ("2024-01-02", 3, 1, 1, 0, 1, 2),
    )


def test_load_gaps_include_ongoing_gap(spark):
    landed = make_landings_df(spark, (2, 1), (2, 1), (3, 0), (6, None), (20, 1))
    assert_rows(
        loads.load_gaps(landed, date(2024, 1, 7)),
        ("t", "2024-01-04", "2024-01-05", 2),
        ("t", "2024-01-07", "2024-01-07", 1),
    )


def test_volume_anomalies_use_latest_landing_and_require_minimum_history(spark):
    landed = make_landings_df(
        spark, (1, 10), (2, 10), (3, 30), (4, 20), (5, 31), (6, 999), (6, None)
    )
    flagged = loads.volume_anomalies(landed).drop("table_name", "load_type")
    assert_rows(flagged, ("2024-01-05", 31, 4, 15.0, "high"))


def test_retry_summary_counts_only_distinct_failures_before_first_success(
    spark, at_any_size
):
    failures = [
        (None, "FAILED", time)
        for time in ("01:00:00.5", "01:00:00.5", "01:05", "01:10")
    ]
    log = run_log(spark, *failures, (None, "SUCCESS", "01:10"), (1, "SUCCESS", "01:00"))
    summary = loads.retry_summary(log)
    assert rows_of(summary, "load_date", "failures", "recovery_seconds") == {
        (None, 2, 599): 1
    }


def test_loads_with_same_timestamp_are_not_out_of_order(spark, at_any_size):
    runs = [
        (5, "01:00"),
        (3, "01:00"),
        (4, "02:00"),
        (4, "02:00"),
        (9, "02:00"),
        (None, "03:00"),
    ]
    log = run_log(spark, *[(day, "SUCCESS", time) for day, time in runs])
    flagged = loads.out_of_order_loads(log).select(
        "load_date", "newest_applied", "days_stale"
    )
    assert_rows(flagged, ("2024-01-04", "2024-01-05", 1))


def test_revenue_bridge_has_no_lapsed_clients_after_last_loaded_month(spark):
    later_sales = [
        make_sale_row(3, 3, day="2024-02-09"),
        make_sale_row(4, 4, client=3, day="2024-03-01"),
    ]
    orders = transactions(
        spark, make_sale_row(1, 1), make_sale_row(2, 2, client=2), *later_sales
    )
    assert_rows(
        clients.revenue_bridge(orders, last_month=date(2024, 2, 1)),
        ("2024-01-01", "new", 2, "200.00"),
        ("2024-02-01", "steady", 1, "0.00"),
        ("2024-02-01", "lapsed", 1, "-100.00"),
    )


def test_daily_totals_are_forward_filled_on_days_without_changes(spark):
    feed = make_changes_df(
        spark, change(1, 1, "2024-01-02", active=False), change(2, 7, "2024-01-09")
    )
    period = DateRange(NEW_YEAR, date(2024, 1, 3))
    assert_rows(
        change_reports.daily_active_accounts(
            make_snapshot_df(spark, 1, 2), feed, period
        ),
        ("2024-01-01", 2, "2.00"),
        ("2024-01-02", 1, "1.00"),
        ("2024-01-03", 1, "1.00"),
    )
