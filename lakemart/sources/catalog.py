"""Catalog registration for stored tables, so analysts and dashboards can query them with SQL."""

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, StructType

from lakemart.errors import ParameterError
from lakemart.functions.columns import quoted
from lakemart.parameters import validate_identifier
from lakemart.sources import storage
from lakemart.sources.parquet import NULL_PARTITION
from lakemart.sources.table import SLOT_COLUMN, TableVersion, Table

_EXTERNAL = "EXTERNAL"
_VIEW = "VIEW"

# Identifies the views created by this module.
_VIEW_COMMENT = "The live partitions of a lakemart table"


def register_table(table: Table, database: str, name: str) -> str:
    """Point ``database.name`` at the table's current version in one step, and return that name.

    Idempotent. The catalog never owns or deletes the files: an unpartitioned table is registered as
    an external table, and a partitioned one as a view over its live partitions. An external table
    keeps the schema it was created with, so it is dropped and recreated when the schema changes.
    """
    spark = table.spark
    full_name = f"`{validate_identifier(database)}`.`{validate_identifier(name)}`"
    version = table.edition()
    existing_type = _get_replaceable_table_type(spark, full_name)
    location = storage.qualify_path(spark, version.location)
    target_type = _VIEW if version.partitioning else _EXTERNAL

    if existing_type == target_type == _VIEW:
        spark.sql(f"ALTER VIEW {full_name} AS {_live_rows_sql(version, location)}")
    elif existing_type == target_type and _columns(
        spark.table(full_name).schema
    ) == _columns(version.schema):
        spark.sql(
            f"ALTER TABLE {full_name} SET LOCATION {_sql_string_literal(location)}"
        )
    else:
        if existing_type:
            spark.sql(
                f"DROP {'VIEW' if existing_type == _VIEW else 'TABLE'} {full_name}"
            )
        layer_dir = storage.qualify_path(spark, table.path).rpartition("/")[0]
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_string_literal(layer_dir)}"
        )
        if target_type == _VIEW:
            query = _live_rows_sql(version, location)
            spark.sql(
                f"CREATE VIEW {full_name} COMMENT {_sql_string_literal(_VIEW_COMMENT)} AS {query}"
            )
        else:
            spark.catalog.createTable(full_name, location, "parquet", version.schema)
    return f"{database}.{name}"


def _get_replaceable_table_type(spark: SparkSession, full_name: str) -> str | None:
    """Return the catalog entry's table type, or None if absent. Raise if it cannot be replaced."""
    if not spark.catalog.tableExists(full_name):
        return None
    entry = spark.catalog.getTable(full_name)
    is_lakemart_view = entry.tableType == _VIEW and entry.description == _VIEW_COMMENT
    if entry.tableType != _EXTERNAL and not is_lakemart_view:
        raise ParameterError(f"{full_name} exists and is not an external table")
    return entry.tableType


def _live_rows_sql(version: TableVersion, location: str) -> str:
    if not version.sides:
        empty_array = (
            f"from_json('[]', {_sql_string_literal(ArrayType(version.schema).json())})"
        )
        return f"SELECT * FROM inline({empty_array})"
    partition_value = (
        f"coalesce(string({version.partitioning.name}), '{NULL_PARTITION}')"
    )
    live_slots = ", ".join(
        _sql_string_literal(f"{name}/{slot}")
        for name, slot in sorted(version.sides.items())
    )
    return (
        f"SELECT {', '.join(map(quoted, version.schema.names))} FROM parquet.{quoted(location)} "
        f"WHERE concat({partition_value}, '/', {SLOT_COLUMN}) IN ({live_slots})"
    )


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
