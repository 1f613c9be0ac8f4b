"""Source tables for the built-in queries, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.sources.parquet import scan_parquet

TRANSACTION_SCHEMA = (
    "order_id bigint, client_id bigint, product_id bigint, transaction_date date, "
    "revenue decimal(18,2), cost decimal(18,2), processing_time int, status string, "
    "load_date date, row_seq bigint"
)
ACCOUNT_SCHEMA = (
    "id bigint, first_name string, last_name string, is_active boolean, transaction_date date, "
    "revenue decimal(18,2), cost decimal(18,2), last_updated_date timestamp_ntz"
)
RETAIL_SCHEMA = (
    "order_id string, product_id string, product_name string, segment string, "
    "order_date string, ship_date string, sales double, profit double, discount double"
)
_CLIENT_SCHEMA = (
    "client_id bigint, client_name string, client_segment string, client_region string"
)
_PRODUCT_SCHEMA = "product_id bigint, product_name string, product_category string"
_RECORD_SCHEMA = "record_id bigint, file_name string, content binary"

SCHEMAS = {
    "fact_transactions": TRANSACTION_SCHEMA,
    "source_transactions": TRANSACTION_SCHEMA,
    "dim_clients": _CLIENT_SCHEMA,
    "dim_clients_next": _CLIENT_SCHEMA,
    "dim_products": _PRODUCT_SCHEMA,
    "dim_products_next": _PRODUCT_SCHEMA,
    "account_snapshots": f"{ACCOUNT_SCHEMA}, snapshot_date date",
    "account_changes": f"{ACCOUNT_SCHEMA}, arrived_at timestamp_ntz, row_seq bigint",
    "account_staging": (
        "row_seq bigint, id string, first_name string, last_name string, is_active string, "
        "transaction_date string, revenue string, cost string, last_updated_date string"
    ),
    "retail_orders": f"row_seq bigint, {RETAIL_SCHEMA}",
    "retail_csv_records": _RECORD_SCHEMA,
    "retail_mixed_records": _RECORD_SCHEMA,
    "landed_batches": (
        "landing_id bigint, table_name string, load_type string, load_date date, "
        "row_count bigint, landed_at timestamp_ntz"
    ),
    "run_log": (
        "table_name string, load_date date, status string, processed_at timestamp_ntz, "
        "load_type string"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the source table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table, with its declared schema if it has one."""
    return scan_parquet(spark, dataset_path(data_dir, name), SCHEMAS.get(name))
