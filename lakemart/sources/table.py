"""A Parquet table with atomic commits, regardless of size.

Overwriting a Parquet directory deletes its contents first, so a failed job would lose the table and
a merge could not read its own target. Writes therefore alternate between two locations: the
``blue`` and ``green`` directories for full overwrites, and two slots per partition for partition
overwrites. New data goes to the inactive locations, and a small commit marker activates them all at
once. A reader that is open during a write keeps its original snapshot. Concurrent writers are not
supported.
"""

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from lakemart.errors import MissingDataError
from lakemart.functions.columns import quoted
from lakemart.sources.frames import create_empty_df
from lakemart.sources.parquet import (
    Partitioning,
    scan_parquet,
    get_compression_codec,
    write_partitioned,
    write_parquet,
)
from lakemart.sources.storage import AtomicJsonRecord

SLOT_COLUMN = "_side"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a committed version of a table.

    ``sides`` maps each nonempty partition to its active slot. ``rows`` is the row count, which is
    known only if the last write was a full overwrite.
    """

    location: str
    rows: int | None
    schema: StructType
    partitioning: Partitioning | None
    sides: Mapping[str, int]
    tag: str | None


class Table:
    """A Parquet table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._marker = AtomicJsonRecord(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._live() is not None

    def edition(self) -> TableVersion:
        """Return the current committed version."""
        version = self._live()
        if version is None:
            raise MissingDataError(f"there is no table at {self.path}")
        return version

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, only those are listed and scanned."""
        version = self.edition()
        if version.partitioning is None:
            return scan_parquet(self.spark, version.location, version.schema)
        partition_col = version.partitioning.name
        labels = sorted(
            version.sides if partitions is None else version.sides.keys() & partitions
        )
        if not labels:
            return create_empty_df(self.spark, version.schema)
        schema = StructType([*version.schema, StructField(partition_col, StringType())])
        paths = (
            f"{version.location}/{partition_col}={label}/{SLOT_COLUMN}={version.sides[label]}"
            for label in labels
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", version.location)
            .parquet(*paths)
        )
        if partitions is not None:
            df = df.filter(version.partitioning.is_in(labels))
        return df.select(*map(quoted, version.schema.names))

    def count(self) -> int:
        """Return the row count, from metadata when available."""
        row_count = self.edition().rows
        return self.read().count() if row_count is None else row_count

    def replace(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        tag: str | None = None,
    ) -> int:
        """Overwrite the table's data and schema, and return the row count.

        ``df`` may read from this table. ``tag`` is committed atomically with the data, so a
        restarted writer can check whether its write succeeded.
        """
        version = self._live()
        blue_path = f"{self.path}/blue"
        inactive_path = (
            f"{self.path}/green"
            if version and version.location == blue_path
            else blue_path
        )
        if partitioning is None:
            row_count = write_parquet(
                df, inactive_path, get_compression_codec(self.spark)
            )
            written_labels = ()
        else:
            partitioned_df = partitioning.arrange(df).withColumn(SLOT_COLUMN, lit(0))
            row_count, written_labels = _write_partition_slots(
                partitioned_df, inactive_path, partitioning, keep_others=False
            )
        self._publish(
            TableVersion(
                inactive_path,
                row_count,
                df.schema,
                partitioning,
                dict.fromkeys(written_labels, 0),
                tag,
            )
        )
        return row_count

    def create_if_absent(
        self, schema: StructType, partitioning: Partitioning | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.replace(create_empty_df(self.spark, schema), partitioning)

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the partition labels of ``df``, or ``None`` if the table is unpartitioned."""
        partitioning = self.edition().partitioning
        return partitioning.partitions_of(df) if partitioning else None

    def set_tag(self, tag: str) -> None:
        """Update the tag in a metadata-only commit."""
        self._publish(replace(self.edition(), tag=tag))

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str] | None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, preserving other partitions and the tag.

        ``df`` may read from this table. The write fails if any row falls outside ``partitions``.
        Passing ``None`` overwrites the whole table.
        """
        version = self.edition()
        partitioning = version.partitioning
        if partitions is None:
            self.replace(df, partitioning, version.tag)
        elif partitions:
            error_message = lit(
                f"a row lies outside the {partitioning.name} partitions being replaced"
            )
            slot_zero_labels = [
                label for label in partitions if version.sides.get(label) == 0
            ]
            inactive_slot = when(partitioning.is_in(slot_zero_labels), 1).when(
                partitioning.is_in(partitions), 0
            )
            partitioned_df = partitioning.arrange(df).withColumn(
                SLOT_COLUMN, inactive_slot.otherwise(raise_error(error_message))
            )
            _, written_labels = _write_partition_slots(
                partitioned_df, version.location, partitioning, keep_others=True
            )
            slots = {
                label: slot
                for label, slot in version.sides.items()
                if label not in partitions
            }
            slots |= {
                label: int(version.sides.get(label) == 0) for label in written_labels
            }
            self._publish(replace(version, rows=None, sides=slots))

    def _publish(self, version: TableVersion) -> None:
        self._marker.publish(
            {
                "folder": version.location.rpartition("/")[2],
                "rows": version.rows,
                "schema": version.schema.jsonValue(),
                "partitioning": version.partitioning and asdict(version.partitioning),
                "sides": version.sides,
                "tag": version.tag,
            }
        )

    def _live(self) -> TableVersion | None:
        record = self._marker.read()
        return record and TableVersion(
            location=f"{self.path}/{record['folder']}",
            rows=record["rows"],
            schema=StructType.fromJson(record["schema"]),
            partitioning=record["partitioning"]
            and Partitioning(**record["partitioning"]),
            sides=record["sides"],
            tag=record["tag"],
        )


def _write_partition_slots(
    df: DataFrame, path: str, partitioning: Partitioning, keep_others: bool
) -> tuple[int, set[str]]:
    partition_cols = [partitioning.name, SLOT_COLUMN, *partitioning.own_columns]
    return write_partitioned(
        df,
        path,
        partition_cols,
        partitioning.label(col(partitioning.name)),
        keep_others,
    )
