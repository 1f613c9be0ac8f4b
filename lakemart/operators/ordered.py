"""Skew-aware window functions for groups of any size.

Spark processes each window partition in a single task. That is fine for most groups, which use a
regular window here. Hot groups are instead range-partitioned by their sort order into evenly sized
slices. The window runs within each slice, and values carried over from other slices come from a
summary with one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from lakemart.functions.columns import quoted
from lakemart.operators.skew import find_hot_keys
from lakemart.sources.scratch import Scratch

_GROUP_COL = "_group"
_SLICE_COL = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into per-slice and cross-slice steps."""

    over: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> Scan:
    """Compute the cumulative sum through the current row. Nulls count as 0."""
    value = coalesce(value, lit(0))
    return Scan(
        over=lambda window: F.sum(value).over(_through_current_row(window)),
        summarize_slice=lambda sort_key: F.sum(value),
        across_slices=lambda slice_sum, window: F.sum(slice_sum).over(
            _before_current_row(window)
        ),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def running_max(value: Column) -> Scan:
    """Compute the cumulative maximum through the current row."""
    return Scan(
        over=lambda window: F.max(value).over(_through_current_row(window)),
        summarize_slice=lambda sort_key: F.max(value),
        across_slices=lambda slice_max, window: F.max(slice_max).over(
            _before_current_row(window)
        ),
        combine=greatest,
    )


def position() -> Scan:
    """Compute the 1-based row number within each group as a 64-bit integer."""
    return running_sum(lit(1))


def _adjacent_row_scan(
    value: Column, offset_fn: Callable[..., Column], boundary_fn: Callable[..., Column]
) -> Scan:
    # Wrap in a struct to distinguish an adjacent row with a null value from one in another slice.
    wrapped = struct(value.alias("value"))
    return Scan(
        over=lambda window: offset_fn(wrapped).over(window),
        summarize_slice=lambda sort_key: boundary_fn(wrapped, sort_key),
        across_slices=lambda boundary_value, window: offset_fn(boundary_value).over(
            window
        ),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def previous(value: Column) -> Scan:
    """Get the previous row's value (lag), or null for the first row of a group."""
    return _adjacent_row_scan(value, lag, max_by)


def next_value(value: Column) -> Scan:
    """Get the next row's value (lead), or null for the last row of a group."""
    return _adjacent_row_scan(value, lead, min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ascending order within groups, supporting chained scans and filters."""

    keys: Sequence[str]
    order_by: Sequence[str]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        profile: DataFrame | None = None,
        scratch: Scratch | None = None,
    ) -> "OrderedGroups":
        """Group ``df`` by ``keys``, or treat it as a single group if ``keys`` is empty.

        ``order_by`` must be unique within each group. Pass ``profile`` to detect hot keys from a
        DataFrame that has the same keys but is cheaper to scan.
        """
        if not keys:
            return cls.of_few(df, keys, order_by, scratch)
        hot_keys = find_hot_keys(df if profile is None else profile, keys)
        if hot_keys is None:
            return cls(keys, order_by, df, None)
        sliced = cls.of_few(df.filter(hot_keys.is_hot), keys, order_by, scratch).sliced
        return cls(keys, order_by, df.filter(~hot_keys.is_hot), sliced)

    @classmethod
    def of_few(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        scratch: Scratch | None = None,
    ) -> "OrderedGroups":
        """Group like :meth:`of`, but slice every group. Use for known low-cardinality keys."""
        group_key = struct(*map(quoted, keys)) if keys else lit(0)
        partitioned = df.repartitionByRange(*map(quoted, [*keys, *order_by]))
        sliced = partitioned.withColumns(
            {_GROUP_COL: group_key, _SLICE_COL: spark_partition_id()}
        )
        # Range boundaries are sampled, so materialize the slices to keep them stable.
        return cls(
            keys, order_by, None, (scratch or Scratch(df.sparkSession)).store(sliced)
        )

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column for each scan."""
        whole = None if self.whole is None else self._scan_whole(scans)
        sliced = None if self.sliced is None else self._scan_sliced(scans)
        return OrderedGroups(self.keys, self.order_by, whole, sliced)

    def filter(self, condition: Column) -> "OrderedGroups":
        """Keep rows matching ``condition``. Later scans see only those rows."""
        parts = (
            None if df is None else df.filter(condition)
            for df in (self.whole, self.sliced)
        )
        return OrderedGroups(self.keys, self.order_by, *parts)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added by scans."""
        parts = [
            df.drop(_GROUP_COL, _SLICE_COL)
            for df in (self.whole, self.sliced)
            if df is not None
        ]
        return reduce(DataFrame.unionByName, parts)

    def _window(self, *partition_by: str) -> WindowSpec:
        return Window.partitionBy(*map(quoted, partition_by)).orderBy(
            *map(quoted, self.order_by)
        )

    def _scan_whole(self, scans: Mapping[str, Scan]) -> DataFrame:
        window = self._window(*self.keys)
        null_carry = lit(None)
        return self.whole.withColumns(
            {
                name: scan.combine(scan.over(window), null_carry)
                for name, scan in scans.items()
            }
        )

    def _scan_sliced(self, scans: Mapping[str, Scan]) -> DataFrame:
        window = self._window(_GROUP_COL, _SLICE_COL)
        local = self.sliced.withColumns(
            {name: scan.over(window) for name, scan in scans.items()}
        )
        # Safe to broadcast at any input size: one row per shuffle partition plus one per hot group.
        carry = broadcast(self._carried(scans))
        combined = {
            name: scan.combine(col(name), col("_carried")[name])
            for name, scan in scans.items()
        }
        return (
            local.join(carry, [_GROUP_COL, _SLICE_COL], "left")
            .withColumns(combined)
            .drop("_carried")
        )

    def _carried(self, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute the values carried into each slice from the other slices of its group."""
        sort_key = struct(*map(quoted, self.order_by))
        summaries = self.sliced.groupBy(_GROUP_COL, _SLICE_COL).agg(
            *(
                scan.summarize_slice(sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        window = Window.partitionBy(_GROUP_COL).orderBy(_SLICE_COL)
        values = [
            scans[name].across_slices(col(name), window).alias(name) for name in scans
        ]
        return summaries.select(
            _GROUP_COL, _SLICE_COL, struct(*values).alias("_carried")
        )
