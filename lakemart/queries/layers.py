"""Queries for extracts, loads and failure recovery across the raw, silver and gold layers."""

import logging
from contextlib import suppress
from dataclasses import asdict, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from lakemart.concurrency import run_all
from lakemart.errors import AmbiguousMergeError, QualityGateError
from lakemart.functions.measures import TOTAL_TYPE, total
from lakemart.operators.audit import row_count_subquery
from lakemart.operators.filters import filter_since, filter_window
from lakemart.parameters import FULL_LOAD, INCREMENTAL, Batch, DateRange
from lakemart.plans import extracts, recovery
from lakemart.plans.layered_load import (
    TableLoadSpec,
    load_tables,
    load_to_gold,
    load_to_silver,
    run_layered_load,
    verify_full_load,
)
from lakemart.plans.quality_gate import get_report_table
from lakemart.plans.screening import BAD_VALUE, BatchValidator
from lakemart.plans.star_mart import STAR_TABLES
from lakemart.plans.transaction_load import TRANSACTION_KEYS
from lakemart.queries import inputs
from lakemart.queries.inputs import (
    CHANGE_DAYS,
    FIRST_SNAPSHOT,
    SECOND_SNAPSHOT,
    TODAY,
    create_temp_lake,
)
from lakemart.reports.accounts import account_summary, active_accounts
from lakemart.reports.changes import (
    ACCOUNT_COLUMNS,
    CHANGE_ORDER,
    CHANGE_TIME,
    is_late_arriving,
)
from lakemart.reports.orders import completed_transactions
from lakemart.sources.datasets import ACCOUNT_SCHEMA, read_dataset
from lakemart.sources.frames import create_literal_df
from lakemart.sources.lake import Lake
from lakemart.sources.scratch import Scratch

log = logging.getLogger(__name__)

ACCOUNTS = "accounts"

# Rejects a batch in which multiple rows match the same existing account.
STRICT_ACCOUNTS = TableLoadSpec(ACCOUNTS, gold=active_accounts)

# Keeps the latest change per account and quarantines rows with a null id; has no gold table.
LATEST_ACCOUNTS = TableLoadSpec(
    ACCOUNTS, latest_by=CHANGE_ORDER, quarantine_null_keys=True
)

_ONE_DAY = timedelta(days=1)


def _land_snapshot(lake: Lake, data_dir: str, day: date) -> Batch:
    batch = Batch(ACCOUNTS, day, FULL_LOAD)
    lake.raw.land(inputs.read_snapshot(lake.spark, data_dir, day), batch)
    return batch


def _land_changes(lake: Lake, data_dir: str, day: date) -> Batch:
    changes_df = inputs.account_changes(lake.spark, data_dir)
    return extracts.extract_window(changes_df, ACCOUNTS, lake.raw, day, day + _ONE_DAY)


def _backfill_changes(lake: Lake, data_dir: str, period: DateRange) -> list[Batch]:
    changes_df = inputs.account_changes(lake.spark, data_dir)
    return extracts.backfill_windows(changes_df, ACCOUNTS, lake.raw, period)


def _create_lake_with_silver(
    spark: SparkSession, data_dir: str, snapshot_date: date
) -> Lake:
    lake = create_temp_lake(spark)
    load_to_silver(lake, STRICT_ACCOUNTS, _land_snapshot(lake, data_dir, snapshot_date))
    return lake


def window_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one day of account changes in the raw layer and read them back."""
    lake = create_temp_lake(spark)
    return lake.raw.read_dated([_land_changes(lake, data_dir, SECOND_SNAPSHOT)])


def daily_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill fifteen daily windows in one job and summarize each raw partition."""
    lake = create_temp_lake(spark)
    period = DateRange(CHANGE_DAYS.start, CHANGE_DAYS.end + _ONE_DAY)
    return extracts.describe_windows(
        lake.raw, _backfill_changes(lake, data_dir, period)
    )


def silver_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after a second full load overwrites the first."""
    lake = _create_lake_with_silver(spark, data_dir, FIRST_SNAPSHOT)
    load_to_silver(
        lake, STRICT_ACCOUNTS, _land_snapshot(lake, data_dir, SECOND_SNAPSHOT)
    )
    return lake.silver(ACCOUNTS).read()


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one day of changes into silver, leaving it unchanged if the merge is ambiguous."""
    lake = _create_lake_with_silver(spark, data_dir, FIRST_SNAPSHOT)
    try:
        load_to_silver(
            lake, STRICT_ACCOUNTS, _land_changes(lake, data_dir, FIRST_SNAPSHOT)
        )
    except AmbiguousMergeError as exc:
        log.error("silver was left as it is: %s", exc)
    return lake.silver(ACCOUNTS).read()


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the silver table from an incremental load when it does not exist yet."""
    lake = create_temp_lake(spark)
    load_to_silver(
        lake, STRICT_ACCOUNTS, _land_changes(lake, data_dir, date(2024, 1, 4))
    )
    return lake.silver(ACCOUNTS).read()


def gold_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold accounts table from the stored silver table."""
    lake = _create_lake_with_silver(spark, data_dir, SECOND_SNAPSHOT)
    load_to_gold(lake, STRICT_ACCOUNTS)
    return lake.gold(ACCOUNTS).read()


def gold_sql_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active accounts, revenue and margin per quarter from the gold catalog table."""
    load_to_gold(
        _create_lake_with_silver(spark, data_dir, SECOND_SNAPSHOT), STRICT_ACCOUNTS
    )
    return account_summary(spark.table(f"gold.{ACCOUNTS}_gold"))


def layered_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log and per-layer row counts for a full load and 14 strict daily loads."""
    lake = create_temp_lake(spark)
    full_load = _land_snapshot(lake, data_dir, FIRST_SNAPSHOT)
    batches = [full_load, *_backfill_changes(lake, data_dir, CHANGE_DAYS)]
    raw_counts = lake.raw.count(batches)
    counts = []
    for batch in batches:
        try:
            run_layered_load(lake, STRICT_ACCOUNTS, batch.load_date, batch.load_type)
        except AmbiguousMergeError as exc:
            log.error("the %s failed: %s", batch, exc)
        counts.append(
            {
                **asdict(batch),
                "raw_rows": raw_counts[batch],
                "silver_rows": lake.silver(ACCOUNTS).count(),
                "gold_rows": lake.gold(ACCOUNTS).count(),
            }
        )
    schema = "load_date date, load_type string, raw_rows long, silver_rows long, gold_rows long"
    runs_df = lake.run_log.read()
    joined_df = runs_df.join(
        create_literal_df(spark, counts, schema), ["load_date", "load_type"]
    )
    return joined_df.select(*runs_df.columns, "raw_rows", "silver_rows", "gold_rows")


def _fail_before_gold(silver: DataFrame) -> DataFrame:
    raise InterruptedError("the restart drill stops this load between silver and gold")


def layered_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after a simulated mid-load failure, a retry and a redundant rerun."""
    lake = create_temp_lake(spark)
    spec = replace(STRICT_ACCOUNTS, latest_by=CHANGE_ORDER)
    _land_snapshot(lake, data_dir, SECOND_SNAPSHOT)
    _land_changes(lake, data_dir, SECOND_SNAPSHOT)
    run_layered_load(lake, spec, SECOND_SNAPSHOT, FULL_LOAD)

    with suppress(InterruptedError):
        run_layered_load(lake, replace(spec, gold=_fail_before_gold), SECOND_SNAPSHOT)
    run_layered_load(lake, spec, SECOND_SNAPSHOT)
    run_layered_load(lake, spec, SECOND_SNAPSHOT)
    gold_df = lake.gold(ACCOUNTS).read()
    return gold_df.select(
        "id", "full_name", "transaction_date", "revenue", "profit", CHANGE_TIME
    )


def silver_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after loading a two-week backlog of raw batches."""
    lake = create_temp_lake(spark)
    _land_snapshot(lake, data_dir, FIRST_SNAPSHOT)
    run_layered_load(lake, LATEST_ACCOUNTS, FIRST_SNAPSHOT, FULL_LOAD)
    _backfill_changes(lake, data_dir, CHANGE_DAYS)
    recovery.catch_up(lake, LATEST_ACCOUNTS)
    return (
        lake.silver(ACCOUNTS).read().select(*ACCOUNT_COLUMNS, "load_date", "load_type")
    )


def silver_rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver as of January 12 from the full and daily extracts in the raw layer."""
    lake = create_temp_lake(spark)
    as_of = date(2024, 1, 12)
    snapshots_df = read_dataset(spark, data_dir, "account_snapshots")
    full_loads_df = snapshots_df.withColumnRenamed("snapshot_date", "load_date")
    lake.raw.land_days(full_loads_df, ACCOUNTS, "load_date", load_type=FULL_LOAD)
    prior_changes_df = inputs.account_changes(spark, data_dir).filter(
        col(CHANGE_TIME) < as_of
    )
    lake.raw.land_days(prior_changes_df, ACCOUNTS, CHANGE_TIME)
    _land_changes(lake, data_dir, as_of)
    rebuilt_df = recovery.rebuild_silver(lake, LATEST_ACCOUNTS, as_of)
    return rebuilt_df.select(*ACCOUNT_COLUMNS, "load_date", "load_type")


def late_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair silver with late-arriving rows the daily extracts missed and return the changes."""
    lake = create_temp_lake(spark)
    changes_df = inputs.account_changes(spark, data_dir)
    _land_snapshot(lake, data_dir, FIRST_SNAPSHOT)
    lake.raw.land_days(changes_df.filter(~is_late_arriving()), ACCOUNTS, CHANGE_TIME)
    recovery.catch_up(lake, LATEST_ACCOUNTS)
    all_windows = DateRange(FIRST_SNAPSHOT, date.max)
    repairs_df = recovery.repair_late_windows(
        lake, LATEST_ACCOUNTS, changes_df, all_windows
    )
    old_revenue = col("previous.revenue").alias("old_revenue")
    return repairs_df.select(*ACCOUNT_COLUMNS, "load_date", "action", old_revenue)


def multi_table_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of six tables in one job and compare row counts across layers.

    ``dim_products`` deliberately uses an invalid gold transform to show that a failure in one
    table does not affect the others.
    """
    lake = create_temp_lake(spark)
    specs = [
        TableLoadSpec("fact_transactions"),
        TableLoadSpec("source_transactions"),
        TableLoadSpec("dim_clients"),
        TableLoadSpec("dim_products", gold=active_accounts),
        TableLoadSpec("account_changes", gold=active_accounts),
        TableLoadSpec("retail_orders"),
    ]
    sources = {spec.name: read_dataset(spark, data_dir, spec.name) for spec in specs}
    batches = {name: Batch(name, TODAY, FULL_LOAD) for name in sources}
    run_all(spark, sources, lambda name: lake.raw.land(sources[name], batches[name]))
    load_tables(lake, specs, TODAY, FULL_LOAD)

    def get_layer_metrics(name: str) -> DataFrame:
        silver = lake.silver(name).read()
        gold = lake.gold(name)
        gold_rows = (
            row_count_subquery(gold.read())
            if gold.exists()
            else lit(None).cast("bigint")
        )
        return lake.run_log.read(name).select(
            "table_name",
            row_count_subquery(sources[name]).alias("source_rows"),
            row_count_subquery(lake.raw.read(batches[name])).alias("raw_rows"),
            row_count_subquery(silver).alias("silver_rows"),
            lit(len(silver.columns)).alias("silver_columns"),
            gold_rows.alias("gold_rows"),
            "status",
        )

    return reduce(DataFrame.unionByName, map(get_layer_metrics, sources))


def _seed_silver_and_gold(lake: Lake, spec: TableLoadSpec, rows: DataFrame) -> None:
    """Seed silver and gold to simulate a full load that predates the run log."""
    batch = Batch(spec.name, SECOND_SNAPSHOT, FULL_LOAD)
    lake.raw.land(rows, batch)
    load_to_silver(lake, spec, batch)
    load_to_gold(lake, spec)


def _get_gold_metrics(lake: Lake, name: str) -> list[Column]:
    count = revenue = lit(None)
    if lake.gold(name).exists():
        gold_df = lake.gold(name).read()
        count = row_count_subquery(gold_df)
        revenue = gold_df.agg(total("revenue")).scalar()
    return [
        count.cast("bigint").alias("gold_rows"),
        revenue.cast(TOTAL_TYPE).alias("gold_revenue"),
    ]


def multi_table_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load three tables, each with its own spec, and return per-layer metrics."""
    lake = create_temp_lake(spark)
    changes = inputs.account_changes(spark, data_dir)
    feed = inputs.read_transaction_feed(spark, data_dir).drop("row_seq")
    specs = {
        "clients": TableLoadSpec("clients", keys=("client_id",)),
        ACCOUNTS: STRICT_ACCOUNTS,
        "transactions": TableLoadSpec(
            "transactions",
            keys=TRANSACTION_KEYS,
            latest_by=("load_date",),
            quarantine_conflicts=True,
            gold=completed_transactions,
        ),
    }
    seed_data = {
        "clients": inputs.clients(spark, data_dir),
        ACCOUNTS: inputs.read_snapshot(spark, data_dir, SECOND_SNAPSHOT),
        "transactions": inputs.transactions(spark, data_dir).drop("row_seq"),
    }
    incremental_data = {
        "clients": read_dataset(spark, data_dir, "dim_clients_next"),
        ACCOUNTS: filter_window(
            changes, CHANGE_TIME, SECOND_SNAPSHOT, SECOND_SNAPSHOT + _ONE_DAY
        ),
        "transactions": filter_since(feed, "load_date", inputs.FEED_START),
    }
    run_all(
        spark,
        specs,
        lambda name: _seed_silver_and_gold(lake, specs[name], seed_data[name]),
    )
    run_all(
        spark,
        specs,
        lambda name: lake.raw.land(incremental_data[name], Batch(name, TODAY)),
    )
    load_tables(lake, specs.values(), TODAY)

    def get_layer_metrics(name: str) -> DataFrame:
        silver = lake.silver(name).read()
        return lake.run_log.read(name).select(
            "table_name",
            "status",
            row_count_subquery(lake.raw.read(Batch(name, TODAY))).alias("raw_rows"),
            row_count_subquery(silver).alias("silver_rows"),
            row_count_subquery(silver.filter(col("load_type") == INCREMENTAL)).alias(
                "loaded_rows"
            ),
            *_get_gold_metrics(lake, name),
        )

    return reduce(DataFrame.unionByName, map(get_layer_metrics, specs))


def validated_layered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a string-typed batch with validation and a quality gate, before and after cleaning."""
    lake = create_temp_lake(spark)
    batch = Batch(ACCOUNTS, TODAY, FULL_LOAD)
    scratch = Scratch(spark)
    _seed_silver_and_gold(
        lake, STRICT_ACCOUNTS, inputs.read_snapshot(spark, data_dir, SECOND_SNAPSHOT)
    )
    lake.raw.land(
        read_dataset(spark, data_dir, "account_staging").drop("row_seq"), batch
    )
    base_validator = BatchValidator(ACCOUNT_SCHEMA, gate=True)
    cleaning_validator = replace(
        base_validator, drop={"negative_revenue": "revenue < 0"}, distinct=True
    )

    def attempt_load(attempt_number: int, validator: BatchValidator) -> DataFrame:
        spec = replace(STRICT_ACCOUNTS, screening=validator)
        try:
            run_layered_load(lake, spec, TODAY, FULL_LOAD, force=True)
        except QualityGateError as exc:
            log.error("the %s failed: %s", batch, exc)
        last_status_df = lake.run_log.read(ACCOUNTS).agg(
            max_by("status", "processed_at")
        )
        metrics_df = (
            get_report_table(lake, ACCOUNTS)
            .read()
            .select(
                lit(attempt_number).alias("attempt"),
                last_status_df.scalar().alias("status"),
                row_count_subquery(lake.quarantine(BAD_VALUE).read(batch)).alias(
                    "invalid_rows"
                ),
                "duplicate_count",
                "negative_revenue",
                row_count_subquery(lake.silver(ACCOUNTS).read()).alias("silver_rows"),
                *_get_gold_metrics(lake, ACCOUNTS),
            )
        )
        return scratch.store(metrics_df)

    return attempt_load(1, base_validator).unionByName(
        attempt_load(2, cleaning_validator)
    )


def layer_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully load the star schema tables and verify each layer against the source by checksum."""
    lake = inputs.create_lake_with_full_loads(spark, data_dir, STAR_TABLES)
    checks = (
        verify_full_load(
            lake, read_dataset(spark, data_dir, name), Batch(name, TODAY, FULL_LOAD)
        )
        for name in STAR_TABLES
    )
    return reduce(DataFrame.unionByName, checks)
