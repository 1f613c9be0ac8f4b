"""Storage round-trip queries: each exercises one write path and reads the result back."""

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakemart.errors import MissingDataError
from lakemart.operators.filters import filter_since
from lakemart.operators.merge import upsert_table
from lakemart.parameters import FULL_LOAD, Batch
from lakemart.plans.extracts import extract_windows
from lakemart.plans.layered_load import (
    TableLoadSpec,
    load_to_gold,
    load_to_silver,
    run_layered_load,
)
from lakemart.plans.transaction_load import TRANSACTION_KEYS
from lakemart.queries import inputs
from lakemart.queries.inputs import (
    FEED_START,
    FIRST_SNAPSHOT,
    SECOND_SNAPSHOT,
    TODAY,
    create_temp_lake,
)
from lakemart.reports.accounts import active_accounts
from lakemart.reports.orders import with_order_measures
from lakemart.sources.catalog import register_table
from lakemart.sources.datasets import dataset_path
from lakemart.sources.lake import Lake
from lakemart.sources.parquet import partition_by_month, scan_parquet, write_parquet

WEEKLY_ACCOUNTS = TableLoadSpec("weekly_accounts", gold=active_accounts)
TRANSACTIONS = TableLoadSpec(
    "transactions",
    keys=TRANSACTION_KEYS,
    latest_by=("row_seq",),
    gold=with_order_measures,
)


def _create_lake_with_snapshots(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_temp_lake(spark)
    for load_date in (FIRST_SNAPSHOT, SECOND_SNAPSHOT):
        batch = Batch(WEEKLY_ACCOUNTS.name, load_date, FULL_LOAD)
        lake.raw.land(inputs.read_snapshot(spark, data_dir, load_date), batch)
    return lake


def _land_and_load(lake: Lake, rows: DataFrame, batch: Batch) -> None:
    lake.raw.land(rows, batch)
    load_to_silver(lake, TRANSACTIONS, batch)


def retail_lines_as_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retail table using the schema stored in its Parquet files."""
    return scan_parquet(spark, dataset_path(data_dir, "retail_orders"))


def exported_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned retail lines as a plain Parquet dataset and read them back."""
    path = f"{create_temp_lake(spark).root}/exports/retail_lines"
    write_parquet(inputs.retail_lines(spark, data_dir), path)
    return scan_parquet(spark, path)


def landed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both snapshots in the raw layer by load date and read them back."""
    raw = _create_lake_with_snapshots(spark, data_dir).raw
    return raw.read_dated(raw.batches(WEEKLY_ACCOUNTS.name))


def one_landed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both snapshots and read back only the first."""
    raw = _create_lake_with_snapshots(spark, data_dir).raw
    return raw.read(Batch(WEEKLY_ACCOUNTS.name, FIRST_SNAPSHOT, FULL_LOAD))


def changes_in_intraday_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the changes in four-hour windows and read them back with their window bounds."""
    raw = create_temp_lake(spark).raw
    changes = inputs.account_changes(spark, data_dir)
    start = inputs.CHANGE_DAYS.start
    end = inputs.CHANGE_DAYS.end + timedelta(days=1)
    batches = extract_windows(changes, "accounts", raw, start, end, timedelta(hours=4))
    return raw.read_windows(batches)


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by load month and read it back."""
    table = create_temp_lake(spark).warehouse("facts")
    table.replace(
        inputs.transactions(spark, data_dir),
        partition_by_month("load_month", "load_date"),
    )
    return table.read()


def table_replaced_from_itself(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an account table with its own active rows plus derived columns and read it back."""
    table = create_temp_lake(spark).silver("active_accounts")
    table.replace(inputs.read_snapshot(spark, data_dir, FIRST_SNAPSHOT))
    table.replace(active_accounts(table.read()))
    return table.read()


def table_created_by_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a table that does not exist yet and read it back."""
    table = create_temp_lake(spark).silver("feed")
    feed = inputs.read_transaction_feed(spark, data_dir)
    upsert_table(table, feed, TRANSACTION_KEYS)
    return table.read()


def registered_clients_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the client table in the catalog and count clients per region with Spark SQL."""
    table = create_temp_lake(spark).silver("clients")
    table.replace(inputs.clients(spark, data_dir))
    table_name = register_table(table, "silver", "clients")
    return spark.sql(
        f"SELECT client_region, count(*) AS clients FROM {table_name} GROUP BY ALL"
    )


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all facts into silver, then upsert December's feed on a two-column composite key."""
    lake = create_temp_lake(spark)
    december_feed = filter_since(
        inputs.read_transaction_feed(spark, data_dir), "load_date", FEED_START
    )
    facts = inputs.transactions(spark, data_dir)
    _land_and_load(lake, facts, Batch(TRANSACTIONS.name, FEED_START, FULL_LOAD))
    _land_and_load(lake, december_feed, Batch(TRANSACTIONS.name, TODAY))
    return lake.silver(TRANSACTIONS.name).read().drop("load_timestamp")


def gold_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into gold with a custom transform that adds profit, margin and date parts."""
    lake = create_temp_lake(spark)
    feed = inputs.read_transaction_feed(spark, data_dir)
    _land_and_load(lake, feed, Batch(TRANSACTIONS.name, TODAY, FULL_LOAD))
    load_to_gold(lake, TRANSACTIONS)
    return lake.gold(TRANSACTIONS.name).read()


def gold_after_weekly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after a full load of the first snapshot and an upsert (no deletes) of the second."""
    lake = create_temp_lake(spark)
    table_name = WEEKLY_ACCOUNTS.name
    for batch in (
        Batch(table_name, FIRST_SNAPSHOT, FULL_LOAD),
        Batch(table_name, SECOND_SNAPSHOT),
    ):
        lake.raw.land(inputs.read_snapshot(spark, data_dir, batch.load_date), batch)
        run_layered_load(lake, WEEKLY_ACCOUNTS, batch.load_date, batch.load_type)
    return lake.gold(table_name).read()


def weekly_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log after two successful snapshot loads and a failed load of a missing batch."""
    lake = _create_lake_with_snapshots(spark, data_dir)
    for load_date in (FIRST_SNAPSHOT, SECOND_SNAPSHOT, TODAY):
        with suppress(MissingDataError):
            run_layered_load(lake, WEEKLY_ACCOUNTS, load_date, FULL_LOAD)
    return lake.run_log.read().drop("processed_at")
