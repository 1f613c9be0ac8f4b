"""Tests for loads through the raw, silver and gold layers, including failure recovery."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit

from lakemart.errors import AmbiguousMergeError, MissingDataError, QualityGateError
from lakemart.operators.audit import AUDIT_COLUMNS
from lakemart.parameters import FULL_LOAD, Batch, DateRange
from lakemart.plans import recovery
from lakemart.plans.gold_layer import GoldReport, build_gold_layer
from lakemart.plans.layered_load import (
    TableLoadSpec,
    load_tables,
    run_layered_load,
    verify_full_load,
)
from lakemart.plans.screening import BAD_VALUE, CLEANED, BatchValidator
from lakemart.reports.accounts import active_accounts
from lakemart.reports.changes import CHANGE_ORDER, CHANGE_TIME, is_late_arriving
from lakemart.sources.datasets import ACCOUNT_SCHEMA
from tests.samples import (
    change,
    make_changes_df,
    make_sale_row,
    make_snapshot_df,
    transactions,
)
from tests.support import assert_rows, failing, rows_of

STRICT_SPEC = TableLoadSpec("people", gold=active_accounts)
KEEP_LATEST_SPEC = TableLoadSpec(
    "people", latest_by=CHANGE_ORDER, quarantine_null_keys=True
)
UNCHANGED_ROWS = ((3, 1), (4, 1))
JANUARY = DateRange.of("2024-01-01", "2024-01-31")


def read_revenues(table):
    return table.read().select("id", col("revenue").cast("int"))


def land(lake, *rows):
    lake.raw.land_days(make_changes_df(lake.spark, *rows), "people", CHANGE_TIME)


def load_snapshot(lake, spec=STRICT_SPEC):
    lake.raw.land(
        make_snapshot_df(lake.spark, 1, 2, 3, 4),
        Batch.of("people", "2024-01-01", FULL_LOAD),
    )
    run_layered_load(lake, spec, "2024-01-01", FULL_LOAD)


def read_load_statuses(lake):
    return [row.status for row in lake.run_log.read().orderBy("processed_at").collect()]


def test_load_adds_audit_columns_to_silver_and_registers_both_layers(spark, lake):
    load_snapshot(lake)
    land(lake, change(1, 1, "2024-01-02", active=False), change(2, 5, "2024-01-02"))
    run_layered_load(lake, STRICT_SPEC, "2024-01-02")
    audit_values = rows_of(
        spark.table("silver.people"), "load_date", "source_system", "load_type"
    )
    assert audit_values == {
        ("2024-01-01", "Oracle", "full_load"): 3,
        ("2024-01-02", "Oracle", "incremental"): 2,
    }
    gold_df = spark.table("gold.people_gold")
    assert not set(AUDIT_COLUMNS) & set(gold_df.columns)
    assert_rows(gold_df.select("id"), (2,), (3,), (4,), (5,))


def test_failed_load_logs_raises_and_leaves_silver_unchanged(lake):
    load_snapshot(lake)
    land(lake, change(1, 1, "2024-01-02"), change(1, 1, "2024-01-02"))
    with pytest.raises(AmbiguousMergeError):
        run_layered_load(lake, STRICT_SPEC, "2024-01-02")
    with pytest.raises(MissingDataError):
        run_layered_load(lake, STRICT_SPEC, "2024-01-03")
    assert read_load_statuses(lake) == ["SUCCESS", "FAILED", "FAILED"]
    assert_rows(read_revenues(lake.silver("people")), (1, 1), (2, 1), *UNCHANGED_ROWS)


def test_retry_after_failure_is_idempotent(lake, at_any_size):
    load_snapshot(lake)
    account_ids = [1, 9, 9, None, None]
    land(
        lake,
        *(
            change(seq, account_id, "2024-01-02")
            for seq, account_id in enumerate(account_ids)
        )
    )
    with pytest.raises(Exception, match="made to fail"):
        run_layered_load(lake, replace(STRICT_SPEC, gold=failing), "2024-01-02")
    assert lake.gold("people").read().count() == 4

    assert run_layered_load(lake, STRICT_SPEC, "2024-01-02")
    assert not run_layered_load(lake, STRICT_SPEC, "2024-01-02")
    assert read_load_statuses(lake) == ["SUCCESS", "FAILED", "SUCCESS"]
    upserted_rows = [(account_id, 10) for account_id in account_ids]
    assert_rows(
        read_revenues(lake.gold("people")), (2, 1), *UNCHANGED_ROWS, *upserted_rows
    )


def test_initial_load_with_duplicate_keys_can_be_retried(lake):
    land(lake, change(1, 9, "2024-01-02"), change(2, 9, "2024-01-02"))
    with pytest.raises(Exception, match="made to fail"):
        run_layered_load(lake, replace(STRICT_SPEC, gold=failing), "2024-01-02")
    run_layered_load(lake, STRICT_SPEC, "2024-01-02")
    assert_rows(read_revenues(lake.gold("people")), (9, 10), (9, 10))


def test_force_reloads_relanded_batch(lake):
    land(lake, change(1, 1, "2024-01-02"), change(2, None, "2024-01-02"))
    run_layered_load(lake, STRICT_SPEC, "2024-01-02")
    land(lake, change(1, 1, "2024-01-02", 11), change(2, None, "2024-01-02", 11))
    run_layered_load(lake, STRICT_SPEC, "2024-01-02", force=True)
    assert_rows(read_revenues(lake.gold("people")), (1, 11), (None, 11))


def test_forced_reload_rejects_ambiguous_merge(lake, at_any_size):
    load_snapshot(lake)
    duplicate_inserts = [change(2, 9, "2024-01-02")] * 2
    land(lake, change(1, 1, "2024-01-02"), *duplicate_inserts)
    run_layered_load(lake, STRICT_SPEC, "2024-01-02")
    land(
        lake,
        change(1, 1, "2024-01-02", 11),
        change(3, 1, "2024-01-02", 12),
        *duplicate_inserts
    )
    with pytest.raises(AmbiguousMergeError, match=r"\[\(1,\)\]"):
        run_layered_load(lake, STRICT_SPEC, "2024-01-02", force=True)
    assert_rows(
        read_revenues(lake.silver("people")),
        (1, 10),
        (2, 1),
        *UNCHANGED_ROWS,
        (9, 10),
        (9, 10)
    )


def test_catch_up_loads_retried_and_relanded_extracts(spark, lake):
    jan_2_batch, jan_3_batch = (
        Batch.of("people", day) for day in ("2024-01-02", "2024-01-03")
    )
    with pytest.raises(Exception, match="made to fail"):
        lake.raw.land(failing(spark.range(9)), jan_2_batch)
    land(lake, change(3, 1, "2024-01-03", 13))
    assert recovery.catch_up(lake, KEEP_LATEST_SPEC) == [jan_3_batch]

    for revenue in (22, 23):
        land(lake, change(1, 1, "2024-01-02", 12), change(2, 2, "2024-01-02", revenue))
        assert recovery.catch_up(lake, KEEP_LATEST_SPEC) == [jan_2_batch]
        assert_rows(read_revenues(lake.silver("people")), (1, 13), (2, revenue))
    assert recovery.catch_up(lake, KEEP_LATEST_SPEC) == []


def test_batch_relanded_during_load_stays_pending(lake):
    def reland_during_load(silver_df):
        land(lake, change(2, 1, "2024-01-02", 12))
        return silver_df

    land(lake, change(1, 1, "2024-01-02", 11))
    run_layered_load(
        lake, replace(KEEP_LATEST_SPEC, gold=reland_during_load), "2024-01-02"
    )
    assert run_layered_load(lake, KEEP_LATEST_SPEC, "2024-01-02")
    assert_rows(read_revenues(lake.silver("people")), (1, 12))


def test_quality_gate_blocks_batch_until_cleaned(spark, lake):
    load_snapshot(lake)
    # Inject synthetic malformed and negative amounts.
    revenue = expr("CASE id WHEN 5 THEN 'much' WHEN 6 THEN '-1' ELSE ' 7 ' END")
    batch = Batch.of("people", "2024-01-02")
    validator = BatchValidator(ACCOUNT_SCHEMA, gate=True)
    lake.raw.land(
        make_snapshot_df(spark, 1, 1, 1, 5, 6, 6).withColumn("revenue", revenue), batch
    )
    with pytest.raises(QualityGateError, match="3 duplicate rows and 2 rows"):
        run_layered_load(
            lake, replace(STRICT_SPEC, screening=validator), batch.load_date
        )
    for layer in (lake.silver("people"), lake.gold("people")):
        assert_rows(read_revenues(layer), (1, 1), (2, 1), *UNCHANGED_ROWS)

    cleaning_validator = replace(
        validator, drop={"negative": "revenue < 0"}, distinct=True
    )
    assert recovery.catch_up(
        lake, replace(STRICT_SPEC, screening=cleaning_validator)
    ) == [batch]
    assert read_load_statuses(lake) == ["SUCCESS", "FAILED", "SUCCESS"]
    assert_rows(read_revenues(lake.gold("people")), (1, 7), (2, 1), *UNCHANGED_ROWS)
    invalid_df = lake.quarantine(BAD_VALUE).read(batch).select("id", "failed_columns")
    assert_rows(invalid_df, (5, ("revenue",)))
    dropped_df = lake.quarantine(CLEANED).read(batch).select("id", "reason", "copies")
    assert_rows(dropped_df, (1, "duplicate", 2), (6, "negative", 2))


def test_quarantines_conflicting_latest_records(spark, lake, at_any_size):
    spec = TableLoadSpec(
        "sales", ("order_id", "client_id"), ("load_date",), quarantine_conflicts=True
    )
    older_rows = [
        make_sale_row(0, 1 + n % 2, revenue=n, loaded="2024-05-01") for n in range(4)
    ]
    latest_rows = [
        make_sale_row(0, 1),
        make_sale_row(0, 1),
        make_sale_row(0, 2),
        make_sale_row(0, 2, revenue=None),
        *[make_sale_row(0, None)] * 2,
    ]
    batch = Batch.of("sales", "2024-07-01")
    lake.raw.land(transactions(spark, *older_rows, *latest_rows).drop("row_seq"), batch)
    run_layered_load(lake, spec, batch.load_date)
    silver_df = lake.silver("sales").read().select("order_id", "revenue")
    assert_rows(silver_df, (1, "100.00"), (None, "100.00"), (None, "100.00"))
    conflicts = lake.quarantine("conflict").read(batch).select("order_id", "revenue")
    assert_rows(conflicts, (2, "100.00"), (2, None))


def test_full_load_propagates_schema_change_to_both_layers(spark, lake):
    load_snapshot(lake)
    new_schema_df = (
        make_snapshot_df(spark, 7).drop(CHANGE_TIME).withColumn("is_active", lit(1))
    )
    lake.raw.land(new_schema_df, Batch.of("people", "2024-01-08", FULL_LOAD))
    run_layered_load(lake, STRICT_SPEC, "2024-01-08", FULL_LOAD)
    for table_name in ("silver.people", "gold.people_gold"):
        assert spark.table(table_name).dtypes[:7] == new_schema_df.dtypes
        assert_rows(spark.table(table_name).select("id"), (7,))


def test_checksums_detect_null_in_swapped_column_and_duplicate_row(spark, lake):
    load_snapshot(lake)
    batch = Batch.of("people", "2024-01-01", FULL_LOAD)
    source_df = make_snapshot_df(spark, 4, 3, 2, 1)
    swapped_df = source_df.withColumns(
        {"first_name": source_df.last_name, "last_name": source_df.first_name}
    )
    assert_rows(verify_full_load(lake, source_df, batch), ("people", 4, True, True))
    for modified_df in (swapped_df, make_snapshot_df(spark, 1, 2, 3, 3)):
        assert_rows(
            verify_full_load(lake, modified_df, batch), ("people", 4, False, False)
        )


def test_load_tables_isolates_failures_per_table(spark, lake):
    for name in ("good", "bad"):
        lake.raw.land(make_snapshot_df(spark, 1), Batch.of(name, "2024-01-01"))
    specs = [
        TableLoadSpec("absent"),
        TableLoadSpec("bad", gold=failing),
        TableLoadSpec("good"),
    ]
    results = load_tables(lake, specs, "2024-01-01")
    assert [name for name, result in results.items() if result.error] == [
        "absent",
        "bad",
    ]
    assert lake.silver("good").exists() and lake.silver("bad").exists()
    assert lake.run_log.read().count() == 3


def test_catch_up_resumes_after_interruption(lake, at_any_size, monkeypatch):
    load_snapshot(lake, KEEP_LATEST_SPEC)
    land(
        lake,
        change(9, 1, "2024-01-01 08:00", 11),
        change(2, 1, "2024-01-02 08:00", 12),
        change(3, None, "2024-01-02 08:00"),
        change(5, 2, "2024-01-03 08:00", 22),
        change(4, 2, "2024-01-03 08:00", 21),
    )
    original_merge = recovery.merge_increments

    def fail_on_third_day(lake, spec, batches, **options):
        if batches[0].load_date.day == 3:
            raise InterruptedError
        original_merge(lake, spec, batches, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(recovery, "merge_increments", fail_on_third_day)
        recovery.catch_up(lake, KEEP_LATEST_SPEC, days_per_merge=2)
    assert recovery.catch_up(lake, KEEP_LATEST_SPEC) == [
        Batch.of("people", "2024-01-03")
    ]
    assert recovery.catch_up(lake, KEEP_LATEST_SPEC) == []
    assert_rows(read_revenues(lake.silver("people")), (1, 12), (2, 22), *UNCHANGED_ROWS)
    quarantined_df = lake.quarantine("null_key").read(Batch.of("people", "2024-01-02"))
    assert_rows(quarantined_df.select("row_seq"), (3,))


def test_backfilling_skipped_day_does_not_overwrite_newer_data(lake):
    load_snapshot(lake, KEEP_LATEST_SPEC)
    land(
        lake,
        *(change(n, n, "2024-01-02", 2) for n in (1, 2)),
        change(3, 1, "2024-01-03", 3)
    )
    run_layered_load(lake, KEEP_LATEST_SPEC, "2024-01-03")
    recovery.catch_up(lake, KEEP_LATEST_SPEC)
    assert_rows(read_revenues(lake.silver("people")), (1, 3), (2, 2), *UNCHANGED_ROWS)


def test_full_load_supersedes_earlier_batches(spark, lake):
    load_snapshot(lake, KEEP_LATEST_SPEC)
    land(lake, change(1, 8, "2024-01-02"), change(2, 9, "2024-01-06"))
    run_layered_load(lake, KEEP_LATEST_SPEC, "2024-01-06")
    lake.raw.land(
        make_snapshot_df(spark, 1), Batch.of("people", "2024-01-05", FULL_LOAD)
    )
    recovery.catch_up(lake, KEEP_LATEST_SPEC)
    assert_rows(read_revenues(lake.silver("people")), (1, 1), (9, 10))

    rebuilt_df = recovery.rebuild_silver(lake, KEEP_LATEST_SPEC, "2024-01-04")
    assert_rows(rebuilt_df.select("id"), (1,), (2,), (3,), (4,), (8,))
    assert lake.silver("people").read().count() == 2


def test_increments_overwritten_by_late_full_load_become_pending(lake):
    land(lake, change(1, 9, "2024-01-06"))
    run_layered_load(lake, KEEP_LATEST_SPEC, "2024-01-06")
    load_snapshot(lake, KEEP_LATEST_SPEC)
    assert recovery.get_pending_batches(lake, "people") == [
        Batch.of("people", "2024-01-06")
    ]


def test_rebuild_silver_without_full_load(lake):
    land(lake, change(1, 1, "2023-05-01", 1), change(2, 1, "2023-06-01", 2))
    rebuilt_df = recovery.rebuild_silver(lake, KEEP_LATEST_SPEC, "2023-05-31")
    assert_rows(rebuilt_df.select("revenue", "load_date"), ("1.00", "2023-05-01"))


def test_repair_applies_late_arriving_changes_unless_superseded(
    spark, lake, at_any_size
):
    source_df = make_changes_df(
        spark,
        change(1, 1, "2024-01-02 08:00", 11),
        change(2, 1, "2024-01-02 09:00", 12, arrived="2024-01-04"),
        change(3, 2, "2024-01-02 09:00", 21, arrived="2024-01-04"),
        change(4, 2, "2024-01-03 09:00", 22),
        change(5, 9, "2024-01-05 09:00", 91, arrived="2024-01-06"),
    )
    load_snapshot(lake, KEEP_LATEST_SPEC)
    lake.raw.land_days(source_df.filter(~is_late_arriving()), "people", CHANGE_TIME)
    recovery.catch_up(lake, KEEP_LATEST_SPEC)
    complete_batch = Batch.of("people", "2024-01-03")
    files_before = lake.raw.read(complete_batch).inputFiles()

    repairs = recovery.repair_late_windows(lake, KEEP_LATEST_SPEC, source_df, JANUARY)
    applied_changes = repairs.select("id", "action", "previous.revenue")
    assert_rows(applied_changes, (1, "updated", "11.00"), (9, "inserted", None))
    assert lake.raw.read(complete_batch).inputFiles() == files_before
    assert lake.raw.read(Batch.of("people", "2024-01-02")).count() == 3

    assert_rows(
        recovery.repair_late_windows(lake, KEEP_LATEST_SPEC, source_df, JANUARY)
    )
    assert_rows(
        read_revenues(lake.silver("people")), (1, 12), (2, 22), (9, 91), *UNCHANGED_ROWS
    )


def test_repair_detects_late_row_when_window_row_count_is_unchanged(spark, lake):
    land(lake, change(1, 1, "2024-01-02"))
    recovery.catch_up(lake, KEEP_LATEST_SPEC)
    source_df = make_changes_df(
        spark, change(2, 2, "2024-01-02"), change(3, 1, "2024-02-09")
    )
    repairs = recovery.repair_late_windows(lake, KEEP_LATEST_SPEC, source_df, JANUARY)
    assert_rows(repairs.select("id", "action"), (2, "inserted"))


def test_failed_report_blocks_only_downstream_reports(spark, lake):
    load_snapshot(lake, KEEP_LATEST_SPEC)
    stages = [
        [
            GoldReport("sound", active_accounts, silver=("people",)),
            GoldReport("broken", failing, silver=("people",)),
        ],
        [
            GoldReport("on_sound", lambda df: df.groupBy().count(), gold=("sound",)),
            GoldReport("on_broken", lambda df: df, gold=("broken",)),
        ],
    ]
    assert_rows(
        build_gold_layer(lake, stages).drop("inputs"),
        ("gold.sound_gold", "SUCCESS", 4),
        ("gold.broken_gold", "FAILED", None),
        ("gold.on_sound_gold", "SUCCESS", 1),
        ("gold.on_broken_gold", "FAILED", None),
    )
    assert_rows(spark.table("gold.on_sound_gold"), (4,))
