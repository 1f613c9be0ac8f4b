"""Persistent state stores used by the streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, isnotnull, lit, when
from pyspark.sql.types import StructType

from lakemart.functions.columns import all_of, quoted
from lakemart.operators.dedup import dedup_keep_first
from lakemart.sources.key_blocks import overwrite_keyed_table, rewrite_blocks
from lakemart.sources.parquet import Partitioning, scan_parquet
from lakemart.sources.scratch import Scratch
from lakemart.sources.table import Table

_MICRO_BATCH = "micro_batch"
_IS_INCOMING = "_is_offer"
_KEY_CHANGES = "_key_changes"


def batch_tag(batch_id: int) -> str:
    """Return the tag that marks a table as last written by this micro-batch."""
    return f"{_MICRO_BATCH}={batch_id}"


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe semi or anti join. Both sides must have one row per join key."""
    return left.join(
        right, all_of(left[key].eqNullSafe(right[key]) for key in keys), how
    )


def replace_keys(
    table: Table, keys: Sequence[str], delete_df: DataFrame, insert_df: DataFrame
) -> None:
    """Delete the keys in ``delete_df`` from a keyed table, then insert ``insert_df``.

    The inserted keys must be a subset of the deleted keys. Only the affected blocks are rewritten.
    """
    if not table.exists():
        overwrite_keyed_table(table, insert_df, keys[0])
        return
    blocks = table.partitions_of(delete_df)
    unchanged_df = _null_safe_join(table.read(blocks), delete_df, keys, "left_anti")
    rewrite_blocks(table, unchanged_df.unionByName(insert_df), blocks, keys[0])


@dataclass(frozen=True)
class AppendLog:
    """An exactly-once append log. Each micro-batch has its own partition, overwritten on replay."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        writer = df.withColumn(_MICRO_BATCH, lit(batch_id)).write.partitionBy(
            _MICRO_BATCH
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def read(self, schema: StructType) -> DataFrame:
        """Return all rows appended so far."""
        return scan_parquet(self.spark, self.path, schema).drop(_MICRO_BATCH)


@dataclass(frozen=True)
class StateChanges:
    """The ``before`` rows (if any) and ``after`` rows for the keys changed by a micro-batch.

    Both come from one materialised table, so evaluating them never re-reads the state table.
    """

    before: DataFrame
    after: DataFrame
    is_empty: bool


@dataclass(frozen=True)
class KeyedState:
    """A state table that keeps the first row per key, ordered by ``preference``.

    The result is independent of arrival order. Ties keep the existing row, so replays are
    idempotent. Null is a valid key. If ``columns`` is set, only those columns are stored.
    """

    table: Table
    keys: Sequence[str]
    preference: Sequence[Column]
    columns: Sequence[str] | None = None

    def revise(self, batch_df: DataFrame, scratch: Scratch) -> StateChanges:
        """Compute the state changes for a batch, deduplicating it by key before any join."""
        incoming_df = scratch.store(
            dedup_keep_first(batch_df, self.keys, self.preference)
        )
        if not self.table.exists():
            return StateChanges(incoming_df.limit(0), incoming_df, is_empty=False)
        existing_df = self.table.read(self.table.partitions_of(incoming_df))
        matched_df = _null_safe_join(existing_df, incoming_df, self.keys, "left_semi")
        candidates_df = incoming_df.withColumn(_IS_INCOMING, lit(True)).unionByName(
            matched_df.withColumn(_IS_INCOMING, lit(False)), allowMissingColumns=True
        )
        window = Window.partitionBy(*map(quoted, self.keys)).orderBy(
            *self.preference, _IS_INCOMING
        )
        flagged_df = candidates_df.withColumn(
            _KEY_CHANGES, first(_IS_INCOMING).over(window)
        )
        changed_df, row_count = scratch.store_counted(
            flagged_df.filter(_KEY_CHANGES).drop(_KEY_CHANGES)
        )
        before_df, after_df = (
            changed_df.filter(col(_IS_INCOMING) == flag) for flag in (False, True)
        )
        return StateChanges(
            before_df.drop(_IS_INCOMING),
            after_df.drop(_IS_INCOMING),
            is_empty=not row_count,
        )

    def commit(self, changes: StateChanges) -> None:
        """Upsert the changes into the state table, rewriting only blocks with changed keys."""
        if not changes.is_empty:
            updates_df = changes.after.select(
                *map(quoted, self.columns or changes.after.columns)
            )
            replace_keys(self.table, self.keys, changes.after, updates_df)


@dataclass(frozen=True)
class RunningTotals:
    """An incremental aggregate over keyed state that retracts old rows and adds new ones.

    Attributes:
        counted: Transforms state rows into the rows to aggregate, with group and measure columns.
        count_name: Name of the row count column.
        sums: Maps each sum column to its source column and data type. A companion ``<name>_values``
            column counts non-null inputs, so the sum reverts to null once all are retracted.
        partitioning: Partitions a large aggregate by group, so a batch rewrites only part of it.
    """

    table: Table
    counted: Callable[[DataFrame], DataFrame]
    groups: Sequence[str]
    count_name: str
    sums: Mapping[str, tuple[str, str]]
    partitioning: Partitioning | None = None

    def apply(self, changes: StateChanges, batch_id: int, scratch: Scratch) -> None:
        """Apply state changes to the totals exactly once. Call this before committing the changes.

        Incrementing is not idempotent, but overwriting is. The new totals for the affected groups
        are therefore staged under the batch ID first, and a replay only copies them in again.
        """
        if changes.is_empty:
            return
        tag = batch_tag(batch_id)
        staging_table = Table(self.table.spark, f"{self.table.path}/_last_batch")
        if not staging_table.exists() or staging_table.edition().tag != tag:
            staging_table.replace(self._new_totals(changes, scratch), tag=tag)

        totals_df = staging_table.read()
        updates_df = totals_df.filter(col(self.count_name) > 0).withColumns(
            {name: when(col(f"{name}_values") > 0, col(name)) for name in self.sums}
        )
        if not self.table.exists():
            self.table.replace(updates_df, self.partitioning)
            return
        partitions = self.table.partitions_of(totals_df)
        unchanged_df = _null_safe_join(
            self.table.read(partitions), totals_df, self.groups, "left_anti"
        )
        self.table.replace_partitions(unchanged_df.unionByName(updates_df), partitions)

    def read(self) -> DataFrame:
        """Return the stored totals without their internal columns."""
        return self.table.read().select(*self.groups, self.count_name, *self.sums)

    def _new_totals(self, changes: StateChanges, scratch: Scratch) -> DataFrame:
        delta_df = self._add_up(
            self._entries(changes.after, 1), self._entries(changes.before, -1)
        )
        if not self.table.exists():
            return delta_df
        delta_df = scratch.store(delta_df)
        existing_df = self.table.read(self.table.partitions_of(delta_df))
        return self._add_up(
            delta_df, _null_safe_join(existing_df, delta_df, self.groups, "left_semi")
        )

    def _add_up(self, left: DataFrame, right: DataFrame) -> DataFrame:
        aggs = [F.sum(self.count_name).alias(self.count_name)]
        for name, (_, data_type) in self.sums.items():
            count_col = f"{name}_values"
            aggs += [
                F.sum(name).cast(data_type).alias(name),
                F.sum(count_col).alias(count_col),
            ]
        return left.unionByName(right).groupBy(*self.groups).agg(*aggs)

    def _entries(self, state_df: DataFrame, sign: int) -> DataFrame:
        exprs = [lit(sign).alias(self.count_name)]
        for name, (source_col, _) in self.sums.items():
            exprs.append((col(source_col) * sign).alias(name))
            exprs.append(
                when(isnotnull(source_col), sign).otherwise(0).alias(f"{name}_values")
            )
        return self.counted(state_df).select(*self.groups, *exprs)
