"""The raw layer: unmodified source rows under ``<load_type>/<table>/load_date=<date>``.

A batch directory is subpartitioned into parts: one for the full batch, one per sub-daily window,
or one per streaming micro-batch. Spark stages each part and commits it after all tasks succeed,
and only then is the part recorded in the directory's commit marker. A failed extract is therefore
never visible and leaves previously landed data intact. Concurrent extracts into the same batch
directory are not supported.
"""

import re
import time
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    split,
    substring_index,
)
from pyspark.sql.types import StructType

from lakemart.errors import MissingDataError, ParameterError
from lakemart.functions.dates import (
    to_calendar_date,
    elapsed_seconds,
    timestamp_ntz_literal,
)
from lakemart.operators.filters import filter_window
from lakemart.parameters import (
    INCREMENTAL,
    LOAD_TYPES,
    Batch,
    Windows,
    as_datetime,
    validate_identifier,
)
from lakemart.sources import storage
from lakemart.sources.frames import create_empty_df
from lakemart.sources.parquet import partition_by_day, write_partitioned, write_parquet
from lakemart.sources.scratch import Scratch
from lakemart.sources.table import Table

_DATE_PREFIX = "load_date="
_DAY_COLUMN = "_day"
_PART_COLUMN = "_part"

# Name of the part that contains a full batch.
_FULL_DAY_PART = "all"

# Window parts are named <start>-<end>, both as offsets from midnight on the start date.
_TIME_PATTERN = r"(\d+)(\d\d)(\d\d(?:\.\d+)?)"
_WINDOW_PATTERN = f"{_TIME_PATTERN}-{_TIME_PATTERN}"


@dataclass(frozen=True)
class LandingMetadata:
    """A batch's parts, their schema if they all match, and its commit time (epoch microseconds)."""

    parts: list[str]
    schema: dict | None
    landed_at: int


class BatchDirectory:
    """The directory that stores one raw batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._marker = storage.AtomicJsonRecord(spark, path)

    def landing(self) -> LandingMetadata | None:
        """Return the landing metadata, or ``None`` if nothing has been committed."""
        record = self._marker.read()
        return record and LandingMetadata(**record)

    def land(self, df: DataFrame) -> int:
        """Overwrite the batch and return the row count. An empty batch is still readable."""
        return self.land_parts(
            df.withColumn(_PART_COLUMN, lit(_FULL_DAY_PART)), [_FULL_DAY_PART]
        )

    def read(self) -> DataFrame:
        """Read the batch's raw rows."""
        return _scan([self])

    def part_folder(self, part: str) -> str:
        """Return the directory path of a part."""
        return f"{self.path}/{_PART_COLUMN}={part}"

    def land_parts(self, df: DataFrame, expected_parts: Collection[str]) -> int:
        """Write ``df`` by its part column. Expected parts with no rows are written empty."""
        row_count, written_parts = write_partitioned(
            df, self.path, [_PART_COLUMN], col(_PART_COLUMN)
        )
        self.publish(written_parts, expected_parts, df.drop(_PART_COLUMN).schema)
        return row_count

    def publish(
        self,
        written_parts: Collection[str],
        expected_parts: Collection[str],
        schema: StructType,
    ) -> None:
        """Commit newly written parts. A full-day part supersedes all other parts."""
        parts = {*written_parts, *expected_parts}
        self._empty(parts - set(written_parts), schema)
        previous = self.landing() or LandingMetadata([], None, 0)
        retained_parts = (
            set() if _FULL_DAY_PART in parts else set(previous.parts) - parts
        )
        schema_json = schema.toNullable().jsonValue()
        metadata = LandingMetadata(
            sorted(parts | retained_parts),
            (
                schema_json
                if not retained_parts or previous.schema == schema_json
                else None
            ),
            max(time.time_ns() // 1000, previous.landed_at + 1),
        )
        self._marker.publish(asdict(metadata))
        self._empty(set(previous.parts) - parts - retained_parts, schema)

    def refuse_overlaps(self, parts: Collection[str]) -> None:
        """Raise if these windows would duplicate rows by overlapping other existing parts."""
        metadata = self.landing()
        other_parts = set(
            metadata.parts if metadata and _FULL_DAY_PART not in parts else ()
        ) - set(parts)
        overlaps = sorted(
            {
                other
                for other in other_parts
                for part in parts
                if _windows_overlap(part, other)
            }
        )
        if overlaps:
            raise ParameterError(
                f"{self.path} already holds {', '.join(overlaps)}; "
                "extract the same windows again, or the whole day"
            )

    def _empty(self, parts: Collection[str], schema: StructType) -> None:
        for part in sorted(parts):
            write_parquet(create_empty_df(self.spark, schema), self.part_folder(part))


class RawZone:
    """Date-partitioned raw batches for any number of tables under one root path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def table_folder(self, table_name: str, load_type: str = INCREMENTAL) -> str:
        """Return the parent path of a table's batch directories for one load type."""
        return f"{self.root}/{validate_identifier(load_type)}/{validate_identifier(table_name)}"

    def folder(self, batch: Batch) -> str:
        """Return the directory path of a batch."""
        parent = self.table_folder(batch.table_name, batch.load_type)
        return f"{parent}/{_DATE_PREFIX}{batch.load_date}"

    def land(self, df: DataFrame, batch: Batch) -> int:
        """Overwrite the batch and return the row count. An empty batch is still readable."""
        return self._dated(batch).land(df)

    def land_days(
        self,
        df: DataFrame,
        table_name: str,
        time_column: str,
        days: Collection[date] | None = None,
        load_type: str = INCREMENTAL,
    ) -> int:
        """Write ``df`` to daily batches in a single pass and return the number of rows written.

        If ``days`` is given, exactly those batches are overwritten, even if they receive no rows.
        Rows for other days and rows with a null timestamp are dropped.
        """
        event_date = to_calendar_date(time_column)
        filtered_df = df.filter(
            event_date.isNotNull() if days is None else event_date.isin(list(days))
        )
        partitioned_df = filtered_df.withColumns(
            {_DAY_COLUMN: event_date, _PART_COLUMN: lit(_FULL_DAY_PART)}
        )
        if time_column == "load_date":
            partitioned_df = partitioned_df.drop(time_column)
        expected_parts = {str(day): [_FULL_DAY_PART] for day in days or ()}
        return self._land(partitioned_df, table_name, load_type, expected_parts)

    def land_windows(
        self, df: DataFrame, table_name: str, time_column: str, windows: Windows
    ) -> list[Batch]:
        """Write each window, even if empty, to the batch for its start date in a single pass.

        Other windows on those dates are unchanged. Returns the affected batches.
        """
        partitions = [
            (str(start.date()), _part_name(start, end))
            for start, end in windows.bounds()
        ]
        expected_parts = defaultdict(list)
        for day, part in partitions:
            expected_parts[day].append(part)
        batches = {day: Batch.of(table_name, day) for day in expected_parts}
        for day, parts in expected_parts.items():
            self._dated(batches[day]).refuse_overlaps(parts)

        elapsed = elapsed_seconds(timestamp_ntz_literal(windows.start), time_column)
        window_index = floor(elapsed / windows.length.total_seconds()).cast("int")
        labels = [
            (
                lit(values[0])
                if len(partitions) == 1
                else split(lit(" ".join(values)), " ")[window_index]
            )
            for values in zip(*partitions, strict=True)
        ]
        filtered_df = filter_window(df, time_column, windows.start, windows.end)
        partitioned_df = filtered_df.withColumns(
            {_DAY_COLUMN: labels[0].cast("date"), _PART_COLUMN: labels[1]}
        )
        self._land(partitioned_df, table_name, INCREMENTAL, expected_parts)
        return list(batches.values())

    def append_days(
        self, df: DataFrame, table_name: str, time_column: str, batch_id: int
    ) -> int:
        """Append rows to their daily batches. Replaying the same ``batch_id`` is idempotent."""
        event_date = to_calendar_date(time_column)
        labels = {_DAY_COLUMN: event_date, _PART_COLUMN: lit(f"delivery{batch_id}")}
        partitioned_df = df.filter(event_date.isNotNull()).withColumns(labels)
        return self._land(partitioned_df, table_name, INCREMENTAL, {})

    def landed(self, table_name: str) -> dict[Batch, int]:
        """Map a table's landed batches, in order, to their commit times in epoch microseconds."""
        batches = sorted(
            Batch.of(table_name, name.removeprefix(_DATE_PREFIX), load_type)
            for load_type in LOAD_TYPES
            for name in storage.list_names(
                self.spark, self.table_folder(table_name, load_type)
            )
            if name.startswith(_DATE_PREFIX)
        )
        return {
            batch: landed_at
            for batch in batches
            if (landed_at := self.landed_at(batch)) is not None
        }

    def landed_at(self, batch: Batch) -> int | None:
        """Return a batch's last commit time in epoch microseconds, or ``None`` if not landed."""
        metadata = self._dated(batch).landing()
        return metadata and metadata.landed_at

    def batches(self, table_name: str) -> list[Batch]:
        """Return a table's landed batches in the order they must be applied."""
        return list(self.landed(table_name))

    def read(self, batch: Batch) -> DataFrame:
        """Read the raw rows of a single batch."""
        return self._dated(batch).read()

    def read_dated(self, batches: Sequence[Batch]) -> DataFrame:
        """Read batches in one scan, deriving ``load_date`` from the directory name."""
        return _scan([*map(self._dated, batches)]).withColumn(
            "load_date", _load_date_from_path()
        )

    def read_windows(self, batches: Sequence[Batch]) -> DataFrame:
        """Read batches, adding the ``window_start`` and ``window_end`` of each row's part."""
        bounds = {
            "window_start": _window_bound(1, "0"),
            "window_end": _window_bound(4, "24"),
        }
        return _scan([*map(self._dated, batches)]).withColumns(bounds)

    def count(self, batches: Sequence[Batch]) -> dict[Batch, int]:
        """Return the row count of each batch, using one scan per table and load type."""
        counts = dict.fromkeys(batches, 0)
        for group_key in {(batch.table_name, batch.load_type) for batch in batches}:
            by_date = {
                b.load_date: b
                for b in batches
                if (b.table_name, b.load_type) == group_key
            }
            daily_counts_df = (
                self.read_dated(list(by_date.values())).groupBy("load_date").count()
            )
            counts.update(
                (by_date[day], row_count)
                for day, row_count in daily_counts_df.collect()
            )
        return counts

    def _dated(self, batch: Batch) -> BatchDirectory:
        return BatchDirectory(self.spark, self.folder(batch))

    def _land(
        self,
        df: DataFrame,
        table: str,
        load_type: str,
        expected_parts: Mapping[str, Sequence[str]],
    ) -> int:
        """Write ``df`` by day and part. If nonempty, ``expected_parts`` must cover every day."""

        def get_batch_dir(day: str) -> BatchDirectory:
            return self._dated(Batch.of(table, day, load_type))

        if len(expected_parts) == 1:
            ((day, parts),) = expected_parts.items()
            return get_batch_dir(day).land_parts(df.drop(_DAY_COLUMN), parts)
        if "load_date" in map(str.lower, df.columns):
            # Stage the data: partitioning by load_date would drop the source column of that name.
            with Scratch(self.spark) as scratch:
                staging_table = Table(self.spark, scratch.path)
                staging_table.replace(df, partition_by_day("landing_day", _DAY_COLUMN))
                return sum(
                    get_batch_dir(day).land_parts(
                        staging_table.read({day}).drop(_DAY_COLUMN),
                        expected_parts.get(day, ()),
                    )
                    for day in sorted({*staging_table.edition().sides, *expected_parts})
                )

        partition_cols = ["load_date", _PART_COLUMN]
        row_count, labels = write_partitioned(
            df.withColumnRenamed(_DAY_COLUMN, "load_date").hint(
                "rebalance", *partition_cols
            ),
            self.table_folder(table, load_type),
            partition_cols,
            concat_ws(" ", *partition_cols),
        )
        written_parts = defaultdict(list)
        schema = df.drop(_DAY_COLUMN, _PART_COLUMN).schema
        for day, part in map(str.split, labels):
            written_parts[day].append(part)
        for day in sorted({*written_parts, *expected_parts}):
            get_batch_dir(day).publish(
                written_parts[day], expected_parts.get(day, ()), schema
            )
        return row_count


def _scan(batch_dirs: Sequence[BatchDirectory]) -> DataFrame:
    paths, schemas = [], []
    for batch_dir in batch_dirs:
        metadata = batch_dir.landing()
        if metadata is None:
            raise MissingDataError(f"no batch has landed at {batch_dir.path}")
        paths += map(batch_dir.part_folder, metadata.parts)
        schemas.append(metadata.schema)
    reader = batch_dirs[0].spark.read.option("recursiveFileLookup", True)
    if schemas[0] is not None and all(schema == schemas[0] for schema in schemas):
        return reader.schema(StructType.fromJson(schemas[0])).parquet(*paths)
    return reader.option("mergeSchema", True).parquet(*paths)


def _part_name(start: datetime, end: datetime) -> str:
    midnight = as_datetime(start.date())
    if start == midnight and end - start >= timedelta(days=1):
        return _FULL_DAY_PART

    def format_offset(timestamp: datetime) -> str:
        hours = (timestamp - midnight) // timedelta(hours=1)
        return f"{hours:02}{timestamp:%M%S.%f}".removesuffix(".000000")

    return f"{format_offset(start)}-{format_offset(end)}"


def _windows_overlap(window: str, other: str) -> bool:
    if not re.fullmatch(_WINDOW_PATTERN, other):
        return other == _FULL_DAY_PART
    (start, end), (other_start, other_end) = (
        map(float, x.split("-")) for x in (window, other)
    )
    return start < other_end and other_start < end


def _partition_value_from_path(prefix: str) -> Column:
    return substring_index(
        substring_index("_metadata.file_path", f"/{prefix}", -1), "/", 1
    )


def _load_date_from_path() -> Column:
    return _partition_value_from_path(_DATE_PREFIX).cast("date")


def _window_bound(first_group: int, default_hours: str) -> Column:
    def extract_field(group: int, default: str) -> Column:
        text = regexp_extract(
            _partition_value_from_path(f"{_PART_COLUMN}="),
            _WINDOW_PATTERN,
            first_group + group,
        )
        return coalesce(nullif(text, lit("")), lit(default))

    hours = extract_field(0, default_hours).cast("int")
    minutes = extract_field(1, "0").cast("int")
    elapsed = make_dt_interval(
        lit(0), hours, minutes, extract_field(2, "0").cast("decimal(8,6)")
    )
    return _load_date_from_path().cast("timestamp_ntz") + elapsed
