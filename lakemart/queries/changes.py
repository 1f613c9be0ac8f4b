"""Queries that analyze the account change feed and reconcile silver with the source."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators.filters import filter_window
from lakemart.queries import inputs
from lakemart.queries.inputs import CHANGE_DAYS, FIRST_SNAPSHOT, SECOND_SNAPSHOT
from lakemart.reports import changes


def missed_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes missed by the daily window extracts."""
    return changes.missed_window_rows(
        inputs.account_changes(spark, data_dir), FIRST_SNAPSHOT
    )


def change_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays in days, to size an extract's lag or lookback."""
    return changes.arrival_delays(inputs.account_changes(spark, data_dir))


def merge_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and ambiguous IDs in each daily batch."""
    snapshot_df = inputs.read_snapshot(spark, data_dir, FIRST_SNAPSHOT)
    changes_df = inputs.account_changes(spark, data_dir)
    return changes.merge_batch_metrics(snapshot_df, changes_df, FIRST_SNAPSHOT)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that differ between the two snapshots."""
    old_df, new_df = (
        inputs.read_snapshot(spark, data_dir, day)
        for day in (FIRST_SNAPSHOT, SECOND_SNAPSHOT)
    )
    return changes.snapshot_changes(old_df, new_df)


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between silver after a week of incremental loads and the next snapshot."""
    old_df, new_df = (
        inputs.read_snapshot(spark, data_dir, day)
        for day in (FIRST_SNAPSHOT, SECOND_SNAPSHOT)
    )
    changes_df = inputs.account_changes(spark, data_dir)
    first_week_df = filter_window(
        changes_df, changes.CHANGE_TIME, FIRST_SNAPSHOT, SECOND_SNAPSHOT
    )
    return changes.reconcile(
        changes.apply_changes(
            old_df, first_week_df.filter(~changes.is_late_arriving())
        ),
        new_df,
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's versions with their validity periods (SCD Type 2)."""
    return changes.account_history(inputs.account_changes(spark, data_dir))


def daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active accounts and their total revenue as of the end of each day."""
    snapshot_df = inputs.read_snapshot(spark, data_dir, FIRST_SNAPSHOT)
    changes_df = inputs.account_changes(spark, data_dir)
    return changes.daily_active_accounts(snapshot_df, changes_df, CHANGE_DAYS)
