"""Deduplication by key. All functions treat null keys as equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number, when

from lakemart.functions.columns import column, unique_column_name
from lakemart.operators.skew import find_hot_keys

_POSITION_COL = "_position"
_SALT_COL = "_salt"


def _position(keys: Sequence[str | Column], order_by: Sequence[str | Column]) -> Column:
    return row_number().over(
        Window.partitionBy(*map(column, keys)).orderBy(*map(column, order_by))
    )


def newest_first(names: Sequence[str]) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [column(name).desc_nulls_last() for name in names]


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans this filter as a partial ``WindowGroupLimit`` below the shuffle: every input task
    emits at most one row per key, so hot keys do not cause skew.
    """
    ranked = df.withColumn(_POSITION_COL, _position(keys, order_by))
    return ranked.filter(col(_POSITION_COL) == 1).drop(_POSITION_COL)


def dedup_keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    return dedup_keep_first(df, keys, newest_first(order_by))


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Keep one row per key: the first by ``order_by``, or an arbitrary row if no order is given."""
    return (
        dedup_keep_first(df, keys, order_by)
        if order_by
        else df.dropDuplicates(list(keys))
    )


def distinct_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the distinct rows, with their occurrence counts in ``count_col``.

    If that column name is already taken, the new column gets a trailing underscore.
    """
    return df.groupBy(*map(column, df.columns)).agg(
        count("*").alias(unique_column_name(df, count_col))
    )


def mark_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows and set ``flag_col`` on exactly one first row per key, even among duplicates.

    No rows can be dropped before the shuffle here, so hot keys are ranked in two stages: first
    within each salt bucket, then across the first rows of those buckets.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn(flag_col, _position(keys, order_by) == 1)
    salted = df.withColumn(_SALT_COL, hot_keys.salt())
    flagged = salted.withColumn(flag_col, _position([*keys, _SALT_COL], order_by) == 1)
    non_candidate_salt = when(~col(flag_col), col(_SALT_COL))
    is_first = _position([*keys, non_candidate_salt], order_by) == 1
    return flagged.withColumn(flag_col, col(flag_col) & is_first).drop(_SALT_COL)
