"""Data quality checks, schema validation and profiling for the source tables."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from lakemart.operators import quality, sketches
from lakemart.operators.conform import failure_counts, validate_schema
from lakemart.operators.dedup import distinct_rows
from lakemart.parameters import Batch
from lakemart.plans.quality_gate import check_tables, conform_batch, run_gated_load
from lakemart.queries import inputs
from lakemart.queries.inputs import TODAY, create_temp_lake
from lakemart.sources.datasets import ACCOUNT_SCHEMA, read_dataset

GATED_TABLES = (
    "fact_transactions",
    "source_transactions",
    "account_snapshots",
    "dim_clients",
    "dim_products",
)


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    profile: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    profiles = (
        profile(read_dataset(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in names
    )
    return reduce(DataFrame.unionByName, profiles)


def _read_staged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "account_staging")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quality report and pass/fail status for each warehouse table."""
    read = partial(read_dataset, spark, data_dir)
    return check_tables(create_temp_lake(spark), GATED_TABLES, read, TODAY, TODAY).drop(
        "null_counts"
    )


def gated_transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result and published row count for each daily transaction load."""
    return run_gated_load(
        create_temp_lake(spark),
        inputs.read_transaction_feed(spark, data_dir),
        "transactions",
    )


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in four source tables."""
    table_names = (
        "fact_transactions",
        "dim_clients",
        "account_changes",
        "retail_orders",
    )
    return _profile_tables(spark, data_dir, table_names, quality.null_profile)


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct fact rows with their occurrence counts."""
    return distinct_rows(inputs.transactions(spark, data_dir))


def schema_conform_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid staged account rows to the schema and land them for the silver load."""
    lake = create_temp_lake(spark)
    batch = Batch("staged_accounts", TODAY)
    conform_batch(
        lake, _read_staged_accounts(spark, data_dir), batch, ACCOUNT_SCHEMA, ["row_seq"]
    )
    return lake.raw.read(batch)


def schema_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and invalid values per column of the staged account batch."""
    return failure_counts(
        _read_staged_accounts(spark, data_dir), ACCOUNT_SCHEMA, "row_seq"
    )


def schema_rejected_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged account rows that fail validation, with raw values and failed column names."""
    rejected = validate_schema(
        _read_staged_accounts(spark, data_dir), ACCOUNT_SCHEMA
    ).rejected
    return rejected.withColumn("failed_columns", array_join("failed_columns", ","))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column in the fact table and the account change feed."""
    table_names = ("fact_transactions", "account_changes")
    return _profile_tables(spark, data_dir, table_names, sketches.column_cardinality)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters: client and product IDs found in roughly 1% or more of fact rows."""
    return sketches.heavy_keys(
        inputs.transactions(spark, data_dir), ["client_id", "product_id"]
    )


def fact_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the null count for each fact table column."""
    return quality.null_counts(inputs.transactions(spark, data_dir))


def fact_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate fact rows, excluding the first occurrence of each."""
    return quality.duplicate_count(inputs.transactions(spark, data_dir))


def fact_negative_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of fact rows with negative revenue."""
    return quality.negative_count(inputs.transactions(spark, data_dir))


def fact_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest transaction dates."""
    return quality.date_bounds(inputs.transactions(spark, data_dir))


def fact_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with a transaction date after `TODAY`."""
    return quality.future_date_count(inputs.transactions(spark, data_dir), TODAY)


def fact_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's latest load date."""
    return quality.freshness(inputs.transactions(spark, data_dir))


def change_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account change feed's quality report without writing it or enforcing the gate."""
    changes = inputs.account_changes(spark, data_dir)
    report = quality.quality_report(changes, "account_changes", TODAY, TODAY)
    return report.drop("null_counts", "checked_at")
