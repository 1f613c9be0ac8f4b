"""Detect skewed keys and salt them to distribute their rows across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lakemart.functions.columns import column, quoted
from lakemart.settings import HOT_KEY_ROWS
from lakemart.sources.frames import estimate_size_bytes

# Expected number of sampled rows for the smallest key that can qualify as hot.
_SAMPLED_ROWS = 100

# Hot key threshold as a fraction of an average task's rows; below 1 to allow for sampling error.
_SHARE_OF_TASK = 0.75


@dataclass(frozen=True)
class HotKeys:
    """Salting expressions for a DataFrame's hot keys. All other keys get salt 0."""

    is_hot: Column
    salts: int

    def salt(self) -> Column:
        """Return each row's salt, derived from its partition ID to be stable across task retries."""
        return when(self.is_hot, pmod(spark_partition_id(), self.salts)).otherwise(0)

    def every_salt(self) -> Column:
        """Explode each row into one row per possible salt of its key."""
        max_salt = when(self.is_hot, self.salts - 1).otherwise(0)
        return explode(sequence(lit(0), max_salt))


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys | None:
    """Find the keys, including null, with enough rows to fill an average shuffle partition."""
    return find_hot_keys_multi(df, [key_cols])[0]


def find_hot_keys_multi(
    df: DataFrame, key_lists: Sequence[Sequence[str]]
) -> list[HotKeys | None]:
    """Like :func:`find_hot_keys`, but for several lists of key columns in one pass.

    The threshold is based on the rows per task, however small a fraction of the table that is, so
    the number of hot keys is roughly bounded by the number of tasks. Counts come from a sample,
    which affects only partitioning, never query results.
    """
    if not key_lists:
        return []
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_rows = HOT_KEY_ROWS.of(df.sparkSession)
    hashes = [_key_hash(df, key_cols) for key_cols in key_lists]
    # The literal adds a group whose count is the total sample size.
    entries = posexplode(array(*hashes, lit(0))).alias("choice", "hash")
    counts_df = df.sample(min(1.0, _SAMPLED_ROWS / min_rows), seed=0).select(entries)
    counts_df = counts_df.groupBy("choice", "hash").agg(count("*").alias("rows"))
    candidates_df = counts_df.filter(col("rows") >= min(min_rows, _SAMPLED_ROWS))
    top_keys = candidates_df.orderBy(desc("rows")).take(
        2 * num_partitions * len(key_lists) + 1
    )
    hot_keys = [
        row
        for row in top_keys
        if row.rows >= _SHARE_OF_TASK * top_keys[0].rows / num_partitions
    ]
    hot_hashes = [
        [row.hash for row in hot_keys if row.choice == i] for i in range(len(hashes))
    ]
    return [
        HotKeys(key_hash.isin(values), num_partitions) if values else None
        for key_hash, values in zip(hashes, hot_hashes, strict=True)
    ]


def _key_hash(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Hash the keys, cast to their types in ``df`` so both join sides agree even if types differ."""
    fields = df.select(*map(quoted, key_cols)).schema
    return xxhash64(*(column(field.name).try_cast(field.dataType) for field in fields))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
