"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, is not recomputed on each read, and has size
statistics that let Spark choose the right join strategy.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakemart.errors import ParameterError
from lakemart.sources.parquet import scan_parquet, write_parquet
from lakemart.sources.storage import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ParameterError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="lakemart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query in the block finishes.

    Otherwise they remain until garbage collection and accumulate on disk during long jobs.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class Scratch:
    """A uniquely named temporary directory for intermediate tables.

    It is deleted when the ``with`` block exits, or otherwise at application shutdown. Cleanup only
    ever deletes the directory that this instance created.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.path = f"{get_checkpoint_dir(spark)}/lakemart-{uuid.uuid4().hex}"
        self._filesystem, self._own_folder = hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._own_folder)
        self._filesystem.deleteOnExit(self._own_folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back to truncate its lineage."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return scan_parquet(self.spark, path, df.schema)

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`store`, but also return the row count without running an extra job."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        row_count = write_parquet(df, path)
        return scan_parquet(self.spark, path, df.schema), row_count

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._filesystem.cancelDeleteOnExit(self._own_folder)
        self._filesystem.delete(self._own_folder, True)
