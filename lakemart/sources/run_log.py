"""The append-only log of load attempts."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, unix_micros

from lakemart.parameters import Batch, validate_identifier
from lakemart.sources import storage
from lakemart.sources.frames import create_empty_df, create_literal_df

# Values of the status column.
SUCCESS = "SUCCESS"
FAILED = "FAILED"

SCHEMA = "table_name string, load_date date, status string, processed_at timestamp, load_type string"

# Stored rows also record the batch's landing time as of the start of the attempt.
_STORED_SCHEMA = f"{SCHEMA}, landed_at bigint"


@dataclass(frozen=True)
class SuccessfulLoad:
    """Processing and landing times of a batch's last successful load, in epoch microseconds."""

    at: int
    landed_at: int


class RunLog:
    """A log with one row per batch load attempt.

    Each append writes a unique directory under the table name, so loads of different tables can
    log concurrently and each load reads only its own table's history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def append(
        self,
        batches: Sequence[Batch],
        status: str,
        landed: Mapping[Batch, int | None] | None = None,
    ) -> None:
        """Log an attempt's status. ``landed`` holds each batch's landing time when it started."""
        for table_name in {batch.table_name for batch in batches}:
            entries = [
                {
                    **asdict(batch),
                    "status": status,
                    "landed_at": landed and landed.get(batch),
                }
                for batch in batches
                if batch.table_name == table_name
            ]
            entries_df = create_literal_df(self.spark, entries, _STORED_SCHEMA)
            log_df = entries_df.withColumn("processed_at", current_timestamp())
            log_df.write.parquet(f"{self.path}/{table_name}/{uuid.uuid4().hex}")

    @contextmanager
    def attempt(
        self, *batches: Batch, landed: Mapping[Batch, int | None] | None = None
    ) -> Iterator[None]:
        """Log the outcome of the block. Exceptions are logged as failures and re-raised."""
        try:
            yield
        except Exception:
            self.append(batches, FAILED, landed)
            raise
        self.append(batches, SUCCESS, landed)

    def read(self, table_name: str | None = None) -> DataFrame:
        """Read all load attempts, optionally for a single table."""
        return self._scan(table_name, SCHEMA)

    def loaded(self, table_name: str) -> dict[Batch, SuccessfulLoad]:
        """Map each successfully loaded batch of a table to its latest successful load."""
        if not storage.exists(self.spark, self._folder(table_name)):
            return {}
        successes_df = self._scan(table_name, _STORED_SCHEMA).filter(
            col("status") == SUCCESS
        )
        processed_at = unix_micros("processed_at")
        latest_df = successes_df.groupBy("load_date", "load_type").agg(
            F.max(processed_at), F.max(coalesce("landed_at", processed_at))
        )
        return {
            Batch(table_name, day, load_type): SuccessfulLoad(*times)
            for day, load_type, *times in latest_df.collect()
        }

    def _folder(self, table_name: str | None) -> str:
        return (
            self.path
            if table_name is None
            else f"{self.path}/{validate_identifier(table_name)}"
        )

    def _scan(self, table_name: str | None, schema: str) -> DataFrame:
        path = self._folder(table_name)
        if not storage.exists(self.spark, path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
