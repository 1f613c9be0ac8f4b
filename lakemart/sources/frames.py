"""Helpers for schemas, size estimates, and small DataFrames that need no Python workers."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_broadcastable_inputs(df: DataFrame) -> bool:
    """Return whether every table that ``df`` reads is within the session's broadcast threshold.

    The estimate for ``df`` itself would multiply the sizes of joined tables.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    inputs = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    )
    return all(int(str(size)) <= threshold for size in sizes)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return create_literal_df(spark, [], schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows of job metadata. Missing fields are null."""
    rows_json = json.dumps(list(rows), default=str)
    parsed = from_json(lit(rows_json), ArrayType(as_schema(schema)))
    return spark.range(1, numPartitions=1).select(inline(parsed))
