"""Helpers for unique row keys, passthrough columns and bounded sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from lakemart.functions.columns import quoted
from lakemart.sources.scratch import Scratch


def pack_document_columns(docs: DataFrame) -> list[Column]:
    """Return ``text`` and a ``rest`` struct that nests all other columns to avoid name clashes."""
    passthrough_cols = [quoted(name) for name in docs.columns if name != "text"]
    return [col("text").cast("string"), struct(*passthrough_cols).alias("rest")]


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Return the documents as a ``key`` column plus the :func:`pack_document_columns` columns.

    The key is unique and increases with ``doc_id``. If the ids are distinct integers, they are used
    directly. Otherwise, surrogate keys are generated and the rows are materialized once, so that
    each row with a null or duplicate id is treated as a separate document.
    """
    packed_cols = pack_document_columns(docs)
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        row_count, distinct_id_count = docs.agg(
            count("*"), count_distinct("doc_id")
        ).first()
        if row_count == distinct_id_count:
            # A non-nullable key lets inner and outer joins reuse the same shuffle of the text.
            key = coalesce(col("doc_id").cast("long"), lit(0))
            return docs.select(key.alias("key"), *packed_cols)
    sorted_df = docs.select(*packed_cols).orderBy(
        col("rest.doc_id").asc_nulls_last(),
        xxhash64("text", col("rest").cast("string")),
    )
    keyed_df = sorted_df.select(monotonically_increasing_id().alias("key"), "*")
    return Scratch(docs.sparkSession).store(keyed_df)


def from_keyed_documents(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the original document ``columns`` from ``text`` and the ``rest`` struct."""
    return df.select(
        *(
            "text" if name == "text" else col("rest")[name].alias(name)
            for name in columns
        )
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` of the ``total_rows`` rows in ``df`` by hashing ``key``.

    A pre-filter reduces the input to about twice the sample size, so that the final sort handles a
    bounded number of rows regardless of the number of tasks.
    """
    key_hash = xxhash64(lit(seed), key)
    candidates_df = df.filter(
        pmod(key_hash, lit(max(total_rows, 1))) < max(2 * max_rows, 100)
    )
    return candidates_df.orderBy(key_hash).limit(max_rows)


def compute_num_tasks(spark: SparkSession, total_size: float, max_per_task: int) -> int:
    """Return the task count for ``max_per_task``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(total_size / max_per_task / cores))
