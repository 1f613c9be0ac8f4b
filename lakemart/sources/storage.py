"""Directory listings and small metadata files on any Hadoop-compatible file system."""

import json
from collections.abc import Mapping
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions raised when reading a partially written file on a checksummed file system.
_PARTIAL_FILE_ERRORS = ("ChecksumException", "EOFException")


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return location.getFileSystem(hadoop_conf), location


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    filesystem, location = hadoop_path(spark, path)
    return filesystem.makeQualified(location).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, location = hadoop_path(spark, path)
    return filesystem.exists(location)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, location = hadoop_path(spark, folder)
    if not filesystem.exists(location):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(location)
    )


class AtomicJsonRecord:
    """A small JSON record that is stored in a directory and updated atomically.

    Writes alternate between two versioned files, and readers use the complete file with the highest
    version. A crash mid-write leaves the previous version current, and no rename is needed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def read(self) -> dict | None:
        """Return the current record, or ``None`` if none has been committed."""
        return self._latest()["record"]

    def publish(self, record: Mapping[str, object]) -> None:
        """Atomically replace the record."""
        next_version = self._latest()["number"] + 1
        filesystem, files = self._files
        stream = filesystem.create(files[next_version % len(files)])
        try:
            stream.write(
                bytearray(
                    json.dumps({"number": next_version, "record": record}).encode()
                )
            )
        finally:
            stream.close()

    @cached_property
    def _files(self) -> tuple:
        filesystem, stem = hadoop_path(self.spark, f"{self.folder}/_published")
        return filesystem, [
            stem.suffix(f"_{parity}.json") for parity in ("even", "odd")
        ]

    def _latest(self) -> dict:
        filesystem, files = self._files
        versions = [
            _read_json(filesystem, file) for file in files if filesystem.exists(file)
        ]
        fallback = {"number": -1, "record": None}
        return max(
            filter(None, versions),
            key=lambda version: version["number"],
            default=fallback,
        )


def _read_json(filesystem, file) -> dict | None:
    """Parse a small JSON file, returning ``None`` if it is incomplete. Other errors propagate."""
    stream = filesystem.open(file)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _PARTIAL_FILE_ERRORS:
            return None
        raise
    finally:
        stream.close()
