"""Comparison of table snapshots using a row-level diff or a cheap checksum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from lakemart.functions.columns import column


def compare_tables(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Diff two tables with unique keys, returning one row per changed key.

    ``change_type`` is ``inserted``, ``deleted`` or ``updated``. For updates, ``changed_columns``
    lists the columns that differ under null-safe equality. ``old`` and ``new`` are structs of the
    compared columns, null on the side that lacks the key.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *map(column, keys), struct(*map(column, compare_cols)).alias(name)
        )

    before, after = col("old"), col("new")
    changed_cols = array_compact(
        array(
            *(
                when(~before[name].eqNullSafe(after[name]), name)
                for name in compare_cols
            )
        )
    )
    change_type = when(before.isNull(), "inserted").when(after.isNull(), "deleted")
    joined = pack_values(old, "old").join(pack_values(new, "new"), list(keys), "full")
    return joined.filter(~before.eqNullSafe(after)).withColumns(
        {
            "change_type": change_type.otherwise("updated"),
            "changed_columns": when(change_type.isNull(), changed_cols),
        }
    )


def fingerprint(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count`` and a ``checksum`` of the named columns.

    The result is independent of row order and partitioning, and the rows are not shuffled. Row
    hashes are summed rather than XORed so that duplicates do not cancel out. Spark's hash skips
    nulls, so each value is hashed together with a null indicator.
    """
    hash_inputs = [
        expr for name in names for expr in (column(name), column(name).isNull())
    ]
    checksum = F.sum(xxhash64(*hash_inputs).cast("decimal(28,0)"))
    return df.agg(
        count("*").alias("row_count"), coalesce(checksum, lit(0)).alias("checksum")
    )
