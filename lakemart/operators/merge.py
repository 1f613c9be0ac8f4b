"""Keyed upserts with SQL ``MERGE`` semantics: a key containing a null never matches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnull, struct, when
from pyspark.sql.types import StructType

from lakemart.errors import AmbiguousMergeError
from lakemart.functions.columns import all_not_null, column, quoted, require_columns
from lakemart.operators.dedup import dedup_keep_latest
from lakemart.operators.filters import filter_not_null
from lakemart.operators.joins import lookup_join, salted_join
from lakemart.operators.skew import find_hot_keys, fits_broadcast
from lakemart.sources.key_blocks import overwrite_keyed_table, rewrite_blocks
from lakemart.sources.scratch import Scratch
from lakemart.sources.table import Table

_NEW_COL = "_new"
_DUPLICATE_FLAG_COL = "_repeated"
_MAX_KEYS_IN_ERROR = 5


@dataclass(frozen=True)
class ReplayGuard:
    """Identifies writes from earlier attempts at the same batch, so that replays are idempotent.

    Attributes:
        wrote: Predicate matching the target rows that earlier attempts inserted or updated.
        inserted_repeats: Table where an attempt records the duplicate keys it inserts.
    """

    wrote: Column
    inserted_repeats: Table


def get_latest_changes(
    source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate a batch to the latest row per key, keeping all rows with a null key column."""
    has_key = all_not_null(keys)
    latest = dedup_keep_latest(source.filter(has_key), keys, order_by)
    return latest.unionByName(source.filter(~has_key))


def split_conflicting_changes(
    source: DataFrame, keys: Sequence[str], order_by: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate like :func:`get_latest_changes`, but split out tied latest rows that differ.

    Returns the deduplicated batch, excluding keys with conflicts, and the conflicting rows.
    """
    has_key = all_not_null(keys)
    row = struct(*map(quoted, source.columns))
    version = struct(*map(quoted, [*keys, *order_by]))
    changes = source.filter(has_key).select(struct(*map(quoted, keys)), version, row)
    changes = changes.toDF("key", "version", "row")
    versions = changes.groupBy("key", "version").agg(
        F.min("row").alias("row"), (F.min("row") == F.max("row")).alias("is_settled")
    )
    latest = scratch.store(dedup_keep_latest(versions, ["key"], ["version"]))
    conflicting_versions = latest.filter(~col("is_settled")).select("version")
    return (
        latest.filter("is_settled")
        .select("row.*")
        .unionByName(source.filter(~has_key)),
        lookup_join(changes, conflicting_versions, ["version"], "left_semi").select(
            "row.*"
        ),
    )


def align_to_schema(source: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``source`` to ``schema``, dropping extra columns and raising on missing ones."""
    require_columns(source, schema.names)
    aligned = source.select(*map(quoted, schema.names))
    casts = {
        expected.name: column(expected.name).cast(expected.dataType)
        for expected, actual in zip(schema, aligned.schema, strict=True)
        if expected.dataType != actual.dataType
    }
    return aligned.withColumns(casts) if casts else aligned


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    unless_older: str | None = None,
) -> DataFrame:
    """Return ``target`` upserted with ``source``, which must have at most one row per non-null key.

    Matched target rows are overwritten with all source values, including nulls. All unmatched
    source rows are inserted. With ``unless_older``, a target row is kept if its value in that
    column is greater than the source row's.

    A batch within the broadcast threshold is merged without shuffling the target. A larger one
    uses a single full outer join, unless the target has hot keys, as that join cannot be salted.
    """
    source = align_to_schema(source, target.schema)
    key_names = [quoted(key) for key in keys]
    updates = filter_not_null(source, keys).select(
        *key_names, struct("*").alias(_NEW_COL)
    )
    can_broadcast = fits_broadcast(updates)
    hot_keys = None if can_broadcast else find_hot_keys(target, keys)
    inserts = source.filter(~all_not_null(keys))
    if can_broadcast or hot_keys:
        joined = salted_join(target, updates, keys, hot_keys)
        matched_keys = (
            target.select(*key_names).distinct().join(updates, list(keys), "left_semi")
        )
        unmatched = filter_not_null(source, keys).join(
            matched_keys, list(keys), "left_anti"
        )
        inserts = inserts.unionByName(unmatched)
    else:
        joined = target.join(updates, list(keys), "full")

    if unless_older is not None:
        is_stale = (col(_NEW_COL)[unless_older] < column(unless_older)).eqNullSafe(True)
        joined = joined.withColumn(_NEW_COL, when(~is_stale, col(_NEW_COL)))
    merged = joined.selectExpr(
        *(
            f"if({_NEW_COL} IS NULL, {c}, {_NEW_COL}.{c}) AS {c}"
            for c in map(quoted, target.columns)
        )
    )
    return merged.unionByName(inserts)


def _flag_duplicate_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, flagging those that contain no nulls and occur more than once."""
    is_duplicate = (count("*") > 1) & all_not_null(keys)
    return source.groupBy(*map(quoted, keys)).agg(
        is_duplicate.alias(_DUPLICATE_FLAG_COL)
    )


def require_unambiguous_merge(
    target: DataFrame, duplicate_keys: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if any of the batch's duplicate keys exist in ``target``."""
    matched = (
        target.select(*map(quoted, keys))
        .distinct()
        .join(duplicate_keys, list(keys), "left_semi")
    )
    examples = [tuple(row) for row in matched.take(_MAX_KEYS_IN_ERROR)]
    if examples:
        raise AmbiguousMergeError(
            f"several batch rows match one target row on {tuple(keys)}, for example {examples}"
        )


def upsert_table(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    *,
    unique_keys: bool = False,
    unless_older: str | None = None,
    earlier: ReplayGuard | None = None,
) -> None:
    """Upsert ``source`` into a stored table, creating the table if it does not exist.

    Large tables are partitioned into blocks by their first key column, and only the blocks affected
    by the batch are read and rewritten. If a key is duplicated in the batch and already exists in
    the table, an error is raised and nothing is changed; otherwise all its rows are inserted.

    Args:
        unique_keys: Skip the duplicate check because ``source`` is already deduplicated by key.
        unless_older: See :func:`merge_upsert`.
        earlier: Replay guard used to first roll back rows that earlier attempts inserted with null
            or duplicate keys, since a second merge could not match them.
    """
    require_columns(source, keys)
    if not table.exists():
        if earlier is not None and not unique_keys:
            earlier.inserted_repeats.replace(
                _flag_duplicate_keys(source, keys).filter(_DUPLICATE_FLAG_COL)
            )
        overwrite_keyed_table(table, source, keys[0])
        return
    source = align_to_schema(source, table.edition().schema)
    if unique_keys:
        blocks = table.partitions_of(source.select(*map(quoted, keys)))
        has_duplicates = False
    else:
        blocks, has_duplicates = _profile_batch_keys(table, source, keys)
    target = table.read(blocks)
    if earlier is not None:
        target = target.filter(~earlier.wrote.eqNullSafe(True) | all_not_null(keys))
    if not has_duplicates:
        rewrite_blocks(
            table, merge_upsert(target, source, keys, unless_older), blocks, keys[0]
        )
        return

    with Scratch(table.spark) as scratch:
        duplicate_keys = _flag_duplicate_keys(source, keys).filter(_DUPLICATE_FLAG_COL)
        if earlier is not None and earlier.inserted_repeats.exists():
            replayed_keys = earlier.inserted_repeats.read().join(
                duplicate_keys, list(keys), "left_semi"
            )
            flagged_target = lookup_join(target, scratch.store(replayed_keys), keys)
            should_roll_back = (earlier.wrote & col(_DUPLICATE_FLAG_COL)).eqNullSafe(
                True
            )
            target = flagged_target.filter(~should_roll_back).drop(_DUPLICATE_FLAG_COL)
        require_unambiguous_merge(target, duplicate_keys, keys)
        keys_table = (
            earlier.inserted_repeats
            if earlier
            else Table(table.spark, f"{scratch.path}/keys")
        )
        keys_table.replace(duplicate_keys)
        flagged_source = lookup_join(source, keys_table.read(), keys)
        merged = merge_upsert(
            target,
            flagged_source.filter(isnull(_DUPLICATE_FLAG_COL)),
            keys,
            unless_older,
        )
        duplicate_rows = flagged_source.filter(_DUPLICATE_FLAG_COL).drop(
            _DUPLICATE_FLAG_COL
        )
        rewrite_blocks(table, merged.unionByName(duplicate_rows), blocks, keys[0])


def _profile_batch_keys(
    table: Table, source: DataFrame, keys: Sequence[str]
) -> tuple[set[str] | None, bool]:
    """Return the blocks a batch affects and whether it has duplicate keys, in one aggregation."""
    partitioning = table.edition().partitioning
    key_flags = _flag_duplicate_keys(source, keys)
    if partitioning is None:
        return None, not key_flags.filter(_DUPLICATE_FLAG_COL).isEmpty()
    block = partitioning.label(expr(partitioning.expression))
    has_duplicates_by_block = dict(
        key_flags.groupBy(block).agg(bool_or(_DUPLICATE_FLAG_COL)).collect()
    )
    return set(has_duplicates_by_block), any(has_duplicates_by_block.values())
