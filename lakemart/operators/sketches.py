"""Single-scan data profiling with fixed-size sketches. Only the sketches are shuffled.

Each input task builds its own sketches. They are merged in a two-stage aggregation, so that no
single task has to read every partial sketch.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_entries,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from lakemart.functions.columns import column

# 2**14 registers give a standard error of 0.8%, and counts are nearly exact up to about 1,500.
_REGISTER_BITS = 14

_MERGE_GROUPS = 512


def _by_merge_group(df: DataFrame, *key_cols: str) -> GroupedData:
    group_id = pmod(spark_partition_id(), _MERGE_GROUPS)
    return df.withColumn("_merge_group", group_id).groupBy("_merge_group", *key_cols)


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch that can be stored and merged.

    Values are hashed first to support any type and to count empty strings, which the sketch skips.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def _to_hashable(field: StructField) -> Column:
    """Serialize nested values to JSON: Spark's hash rejects maps and skips array and struct nulls."""
    value = column(field.name)
    if isinstance(field.dataType, MapType):
        return array_sort(transform(map_entries(value), lambda entry: to_json(entry)))
    return (
        to_json(value) if isinstance(field.dataType, (ArrayType, StructType)) else value
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return one row per column: exact non-null count (``filled_rows``) and ``distinct_estimate``."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count(column(field.name)).alias("filled_rows"),
            distinct_sketch(_to_hashable(field)).alias("sketch"),
        )
        for field in df.schema
    ]
    # Add an all-null row so that an empty table still lists its columns. It affects no counts.
    padded_df = df.union(
        df.sparkSession.range(1).select(*[lit(None)] * len(df.columns))
    )
    partial_df = (
        _by_merge_group(padded_df)
        .agg(array(*column_stats).alias("all"))
        .select(inline("all"))
    )
    return partial_df.groupBy("column_name").agg(
        F.sum("filled_rows").alias("filled_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def frequent_values(
    df: DataFrame, exprs: Mapping[str, Column], share: float
) -> DataFrame:
    """Find the values that account for at least ``share`` of each expression's non-null rows.

    All expressions must have the same type. A frequent-items sketch with m counters has an error of
    at most 3.5/m of the row count. It is sized to keep that error below 25% of ``share``, and the
    reporting threshold is 75% of ``share``. Every value that reaches ``share`` is therefore
    reported, and no value below half of it is.
    """
    top_k = lit(math.ceil(2 / share))
    num_counters = lit(math.ceil(16 / share))
    values_df = df.select(*(expr.alias(name) for name, expr in exprs.items()))
    unpivoted_df = values_df.unpivot([], None, "column_name", "value").filter(
        isnotnull("value")
    )
    partial_df = _by_merge_group(unpivoted_df, "column_name").agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", col("value"), num_counters).alias(
            "sketch"
        ),
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.sum("rows").alias("filled_rows"),
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
    )
    estimates = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    candidates_df = merged_df.select("*", estimates.alias("key_value", "row_estimate"))
    frequent_df = candidates_df.filter(
        col("row_estimate") >= col("filled_rows") * (0.75 * share)
    )
    return frequent_df.select("column_name", "key_value", "filled_rows", "row_estimate")


def heavy_keys(df: DataFrame, names: Sequence[str], share: float = 0.01) -> DataFrame:
    """Find the heavy hitters in each of the named columns; see :func:`frequent_values`."""
    return frequent_values(df, {name: column(name) for name in names}, share)
