"""Shared parameters and input readers for the built-in queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakemart.concurrency import run_all
from lakemart.parameters import FULL_LOAD, Batch, DateRange
from lakemart.plans.layered_load import TableLoadSpec, run_layered_load
from lakemart.plans.retail import clean_lines
from lakemart.plans.star_mart import STAR_TABLES
from lakemart.reports.orders import StarSchema, clean_orders, with_order_measures
from lakemart.sources.datasets import read_dataset
from lakemart.sources.lake import Lake
from lakemart.sources.scratch import Scratch

TODAY = date(2024, 12, 31)

# The marts cover two years. The fact table is loaded through November; December is in the feed.
MART_PERIOD = DateRange(date(2023, 1, 1), TODAY)
LAST_LOADED_MONTH = date(2024, 11, 1)
FEED_START = date(2024, 12, 1)

# Accounts have weekly full snapshots and daily incremental extracts.
FIRST_SNAPSHOT = date(2024, 1, 1)
SECOND_SNAPSHOT = date(2024, 1, 8)
CHANGE_DAYS = DateRange(FIRST_SNAPSHOT, date(2024, 1, 14))

# The last day for which the monitored extracts should have landed.
LAST_EXTRACT_DAY = date(2024, 2, 29)

# Columns that define the source row order of the retail table.
RETAIL_SORT_COLUMNS = ("row_seq",)


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty temporary lake scoped to the Spark application."""
    return Lake(spark, Scratch(spark).path)


def create_lake_with_full_loads(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> Lake:
    """Create a lake with a full load of each named table in raw and silver, dated ``TODAY``."""
    lake = create_temp_lake(spark)

    def load_table(name: str) -> None:
        lake.raw.land(
            read_dataset(spark, data_dir, name), Batch(name, TODAY, FULL_LOAD)
        )
        run_layered_load(lake, TableLoadSpec(name), TODAY, FULL_LOAD)

    run_all(spark, names, load_table)
    return lake


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the fact and dimension tables of the star schema."""
    return StarSchema(*(read_dataset(spark, data_dir, name) for name in STAR_TABLES))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions fact table."""
    return read_dataset(spark, data_dir, "fact_transactions")


def read_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upstream feed of new and corrected transactions."""
    return read_dataset(spark, data_dir, "source_transactions")


def clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the client dimension."""
    return read_dataset(spark, data_dir, "dim_clients")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product dimension."""
    return read_dataset(spark, data_dir, "dim_products")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders for the mart period, with derived measures."""
    return with_order_measures(clean_orders(transactions(spark, data_dir), MART_PERIOD))


def read_snapshot(spark: SparkSession, data_dir: str, snapshot_date: date) -> DataFrame:
    """Read the account snapshot taken at the start of ``snapshot_date``."""
    snapshots_df = read_dataset(spark, data_dir, "account_snapshots")
    return snapshots_df.filter(col("snapshot_date") == snapshot_date).drop(
        "snapshot_date"
    )


def account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account change feed."""
    return read_dataset(spark, data_dir, "account_changes")


def read_raw_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export of retail order lines."""
    return read_dataset(spark, data_dir, "retail_orders")


def retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned retail order lines."""
    return clean_lines(read_raw_retail_lines(spark, data_dir), RETAIL_SORT_COLUMNS)
