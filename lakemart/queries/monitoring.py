"""Monitoring queries for extract and load status."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.queries.inputs import LAST_EXTRACT_DAY
from lakemart.reports import loads
from lakemart.sources.datasets import read_dataset


def _read_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "landed_batches")


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "run_log")


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed batches with no successful load, and the order in which to apply them."""
    return loads.pending_loads(
        _read_landed_batches(spark, data_dir), _read_run_log(spark, data_dir)
    )


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's ranges of consecutive days with no landed extract."""
    return loads.load_gaps(_read_landed_batches(spark, data_dir), LAST_EXTRACT_DAY)


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest extract date, latest load date and last attempt status."""
    landed_batches = _read_landed_batches(spark, data_dir)
    run_log = _read_run_log(spark, data_dir)
    return loads.table_freshness(landed_batches, run_log, LAST_EXTRACT_DAY)


def load_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed loads, including recovery time and whether retries were exhausted."""
    return loads.retry_summary(_read_run_log(spark, data_dir))


def out_of_order_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads that were applied after a newer batch of the same table."""
    return loads.out_of_order_loads(_read_run_log(spark, data_dir))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extracts whose row count is far above or below the trailing seven-day median."""
    return loads.volume_anomalies(_read_landed_batches(spark, data_dir))


def overdue_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches that were not loaded within an hour of landing."""
    return loads.overdue_loads(
        _read_landed_batches(spark, data_dir), _read_run_log(spark, data_dir)
    )
