"""Cleaning and reporting queries for retail order lines."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.operators.filters import preview
from lakemart.plans.retail import RetailJob, compute_cleaning_counts
from lakemart.plans.retail_star import build_retail_star
from lakemart.queries import inputs
from lakemart.queries.inputs import RETAIL_SORT_COLUMNS, TODAY, create_temp_lake
from lakemart.reports import retail


def _create_job_with_silver(spark: SparkSession, data_dir: str) -> RetailJob:
    job = RetailJob(create_temp_lake(spark), TODAY)
    job.land(inputs.read_raw_retail_lines(spark, data_dir))
    job.load_silver(RETAIL_SORT_COLUMNS)
    return job


def _build_gold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.with_reporting_columns(inputs.retail_lines(spark, data_dir))


def retail_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver table: parsed, deduplicated and complete order lines with audit columns."""
    return _create_job_with_silver(spark, data_dir).silver.read()


def retail_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold table: silver order lines enriched with reporting columns."""
    job = _create_job_with_silver(spark, data_dir)
    job.load_gold()
    return job.gold.read()


def retail_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return sales facts joined to the product and date dimensions."""
    job = _create_job_with_silver(spark, data_dir)
    star = build_retail_star(job.lake, job.silver.read(), RETAIL_SORT_COLUMNS)
    return star.joined().select(
        "row_seq",
        "order_id",
        "product_key",
        "product_id",
        "product_name",
        "order_date_key",
        "order_date",
        "ship_date_key",
        "ship_date",
        "segment",
        "sales",
        "profit",
    )


def retail_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw order lines dropped by each cleaning step and those remaining."""
    return compute_cleaning_counts(
        inputs.read_raw_retail_lines(spark, data_dir), RETAIL_SORT_COLUMNS
    )


def retail_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw order lines in file order."""
    return preview(inputs.read_raw_retail_lines(spark, data_dir), RETAIL_SORT_COLUMNS)


def retail_segment_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, profit and order counts per customer segment."""
    return retail.segment_months(_build_gold_lines(spark, data_dir))


def retail_discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and loss-making line counts per discount level."""
    return retail.discount_profitability(_build_gold_lines(spark, data_dir))


def retail_shipping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly shipping time statistics for enterprise and non-enterprise customers."""
    return retail.shipping_times(_build_gold_lines(spark, data_dir))
