"""Sharding by weighted rendezvous hashing.

Each record's key is hashed to a score for every shard, and the record goes to the shard with the
lowest score. For a given seed, the score depends only on the key, the shard id and the shard weight.
Adding a shard therefore moves records only into that shard, removing one moves only its own records,
and each shard's expected share is proportional to its weight (Schindelhauer and Schomaker, "Weighted
distributed hash tables", 2005).
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from lakemart.errors import ParameterError
from lakemart.functions.columns import column, quoted
from lakemart.operators.ordered import OrderedGroups, position

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
Shards = int | Mapping[int, float]


def shard_of(key: str | Column, shards: Shards, seed: int = 0) -> Column:
    """Return a key's shard id. Keys are hashed as strings, so type widening moves no records.

    Equal keys map to the same shard, as do all null keys. Ties go to the lowest shard id.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ParameterError(
            "there must be at least one shard, and weights must be positive"
        )
    entries = (
        f"struct({int(n)} as shard, {float(w)!r}D as weight)"
        for n, w in weights.items()
    )
    shard_array = expr(f"array({', '.join(entries)})")

    def score_shard(entry: Column) -> Column:
        hash_value = xxhash64(lit(seed), column(key).cast("string"), entry["shard"])
        uniform = (shiftrightunsigned(hash_value, 12) + 0.5) / float(1 << 52)
        # Each exponential variate is the minimum with probability proportional to its rate.
        score = -log(uniform) / entry["weight"]
        return struct(score.alias("wait"), entry["shard"].alias("shard"))

    return array_min(transform(shard_array, score_shard))["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    shards: Shards,
    seed: int = 0,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by ``order_by``, then the key (nulls first), then a hash of the whole row.
    Duplicate rows get consecutive slots. Each shard's rows are numbered in slices, so no shard has
    to fit in one task. Existing ``shard`` and ``slot`` columns are replaced, and empty input
    returns an empty result.
    """
    data_cols = [
        name for name in records.columns if name.lower() not in ("shard", "slot")
    ]
    record = struct(*map(quoted, data_cols))
    # The input partition id is the final tiebreaker, so even duplicate rows can span slices.
    sort_keys = [*map(column, [*order_by, key]), xxhash64(record.cast("string"))]
    sort_keys = {
        f"order_{n}": value
        for n, value in enumerate([*sort_keys, spark_partition_id()])
    }
    sharded_df = records.select(
        record.alias("record"),
        shard_of(key, shards, seed).alias("shard"),
        *(value.alias(name) for name, value in sort_keys.items()),
    )
    numbered_df = (
        OrderedGroups.of_few(sharded_df, ["shard"], list(sort_keys))
        .scan(place=position())
        .rows()
    )
    return numbered_df.select("record.*", "shard", (col("place") - 1).alias("slot"))


def moved_records(
    records: DataFrame, key: str, old_shards: Shards, new_shards: Shards, seed: int = 0
) -> DataFrame:
    """Return the rows reassigned by resharding, with ``from_shard`` and ``to_shard`` columns."""
    shard_cols = {
        "from_shard": shard_of(key, old_shards, seed),
        "to_shard": shard_of(key, new_shards, seed),
    }
    return records.withColumns(shard_cols).filter(col("from_shard") != col("to_shard"))


def write_shards(
    records: DataFrame, key: str, shards: Shards, path: str, seed: int = 0
) -> None:
    """Write the records as Parquet to a new directory ``path``, partitioned by ``shard``.

    The rebalance hint lets multiple tasks write a large shard.
    """
    sharded_df = records.withColumn("shard", shard_of(key, shards, seed))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
