"""Read and write a corpus as binary token id files, in patched frame-of-reference (PFOR) blocks.

A token directory contains ``blocks/*.pfor`` and a Parquet ``manifest`` that lists the files in
order, with each file's starting token offset. File layout (8-byte little-endian integers)::

    blocks         see :mod:`lakemart.llm.frame_of_reference`
    block index    the start offset of each block, then the end offset of the last
    documents      per document: id, null flag (1 if the id is null), and end token offset
    footer         block count, document count, and the 8 magic bytes "PFORTOK1"

The index lets a reader fetch any range of ids without decoding the rest. Each task attempt writes
to unique file names, and only files from successful attempts are added to the manifest, so readers
never see partial output from a lost executor. The directory can be on any file system that both
Spark and Arrow can access.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from lakemart.errors import ParameterError
from lakemart.llm.batches import (
    MEGABYTE,
    unflatten_bytes,
    slice_by_size,
    lengths_to_offsets,
    split_batches,
)
from lakemart.llm.frame_of_reference import BLOCK_VALUES, pack, unpack
from lakemart.llm.rows import compute_num_tasks
from lakemart.llm.tokenizing import TextEncoder
from lakemart.operators.ordered import OrderedGroups, running_sum
from lakemart.sources import storage
from lakemart.sources.scratch import Scratch

_MAGIC = b"PFORTOK1"
_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_WRITE_RESULT_SCHEMA = (
    "task int, part int, file string, n_documents long, n_tokens long, n_bytes long"
)

_BATCH_BYTES = 6 * MEGABYTE
_IDS_PER_CHUNK = 1 << 18
_DOCUMENTS_PER_TASK = 50_000


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    percentile: float = 90,
    file_tokens: int = 1 << 28,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new token directory at ``path``.

    Documents are sorted by ascending integer ``doc_id``. Each block's bit width fits ``percentile``
    percent of its ids, and the writer rolls over to a new file once it reaches ``file_tokens`` ids.

    A null or empty text is encoded as just ``end_id``. Every row is written: null ids sort last,
    and a hash of the text breaks ties between rows with the same id. Other columns are ignored, and
    empty input produces a directory with no documents.
    """
    spark = docs.sparkSession
    if not (0 < percentile <= 100 and 0 <= end_id < 1 << 32 and file_tokens > 0):
        raise ParameterError(
            "the percentile, the end id or the file size is out of range"
        )
    if storage.list_names(spark, path):
        raise ParameterError(f"{path} is not empty")
    blocks_dir = f"{storage.qualify_path(spark, path)}/blocks"
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        small_batches = split_batches(batches, min(_BATCH_BYTES, file_tokens // 4 + 1))
        encoded_batches = _encode_batches(
            small_batches, tokenizer_broadcast.value, end_id
        )
        for part, first_batch in enumerate(encoded_batches):
            file_name = f"{partition_id:06}-{part:04}-{uuid.uuid4().hex}.pfor"
            remaining_batches = chain([first_batch], encoded_batches)
            file_stats = _write_file(
                f"{blocks_dir}/{file_name}", remaining_batches, percentile, file_tokens
            )
            sort_keys = {
                "task": pa.array([partition_id], pa.int32()),
                "part": pa.array([part], pa.int32()),
            }
            yield pa.record_batch(
                sort_keys
                | {"file": [file_name]}
                | {k: [v] for k, v in file_stats.items()}
            )

    sort_order = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        .repartitionByRange(
            compute_num_tasks(spark, docs.count(), _DOCUMENTS_PER_TASK), *sort_order
        )
        .sortWithinPartitions(*sort_order)
    )
    with Scratch(spark) as scratch:
        files = scratch.store(
            sorted_docs.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
        )
        ordered_files = OrderedGroups.of(files, [], ["task", "part"], scratch=scratch)
        running_totals = ordered_files.scan(end=running_sum(col("n_tokens"))).rows()
        manifest = running_totals.withColumn("start", col("end") - col("n_tokens"))
        manifest.drop("task", "part", "end").write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file`` with its ``n_documents``, ``n_tokens``, ``n_bytes`` and ``start``."""
    return spark.read.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode every document in a token directory.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``,
    its token ids serialized as little-endian unsigned 32-bit integers.
    """
    blocks_dir = f"{storage.qualify_path(spark, path)}/blocks"

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{blocks_dir}/{entry['file']}") as file:
                yield from file.documents(entry["start"])

    files = read_manifest(spark, path).select("file", "start")
    one_file_per_task = files.repartitionByRange(max(1, files.count()), "start")
    return one_file_per_task.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for a single token file."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        self._file = filesystem.open_input_file(path)
        footer_start = self._file.size() - _FOOTER_BYTES
        footer = self._file.read_at(_FOOTER_BYTES, max(footer_start, 0))
        if not footer.endswith(_MAGIC):
            self._file.close()
            raise OSError(f"{uri} is not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        metadata_size = 8 * (n_blocks + 1 + 3 * n_documents)
        metadata = np.frombuffer(
            self._file.read_at(metadata_size, footer_start - metadata_size), "<i8"
        )
        self._block_starts = metadata[: n_blocks + 1]
        doc_ids, is_null, ends = metadata[n_blocks + 1 :].reshape(-1, 3).T
        self.doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))
        self.doc_offsets = np.append(0, ends)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start < end <= self.doc_offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {end}")
        first_block, offset_in_block = divmod(start, BLOCK_VALUES)
        offsets = self._block_starts[first_block : (end - 1) // BLOCK_VALUES + 2]
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        return unpack(data, offsets[:-1] - offsets[0])[
            offset_in_block : offset_in_block + end - start
        ]

    def documents(self, file_start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches with a bounded number of tokens."""
        for start, end in slice_by_size(np.diff(self.doc_offsets), _IDS_PER_CHUNK):
            offsets = self.doc_offsets[start : end + 1]
            ids = self.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start:end],
                    "start": file_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": unflatten_bytes(ids, 4 * (offsets - offsets[0])).cast(
                        pa.binary()
                    ),
                }
            )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith(("file:", "/")):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple]:
    """Yield each batch's document ids, per-document token counts and flattened token ids."""
    encoder = None
    for batch in batches:
        encoder = encoder or TextEncoder(tokenizer_json)
        token_lists = encoder.encode(batch["text"])
        lengths = token_lists.value_lengths().to_numpy()
        ids = np.insert(
            token_lists.flatten().to_numpy().view(np.uint32), np.cumsum(lengths), end_id
        )
        yield batch["doc_id"], lengths + 1, ids


def _write_file(
    uri: str, encoded_batches: Iterable[tuple], percentile: float, file_tokens: int
) -> dict[str, int]:
    """Write ``encoded_batches`` until the file is full or the input is exhausted."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    block_sizes = []
    doc_entries = []
    n_tokens = 0
    pending_ids = np.zeros(0, np.uint32)
    with filesystem.open_output_stream(path) as file:

        def write_blocks(values: np.ndarray) -> None:
            for start in range(0, len(values), _IDS_PER_CHUNK):
                data, sizes = pack(values[start : start + _IDS_PER_CHUNK], percentile)
                file.write(data)
                block_sizes.append(sizes)

        for doc_ids, lengths, ids in encoded_batches:
            is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
            ends = n_tokens + np.cumsum(lengths)
            doc_entries.append(
                np.column_stack([doc_ids.fill_null(0).to_numpy(), is_null, ends])
            )
            n_tokens, pending_ids = int(ends[-1]), np.append(pending_ids, ids)
            full_blocks, pending_ids = np.split(
                pending_ids, [len(pending_ids) - n_tokens % BLOCK_VALUES]
            )
            write_blocks(full_blocks)
            if n_tokens >= file_tokens:
                break
        write_blocks(pending_ids)
        block_index = lengths_to_offsets(np.concatenate(block_sizes))
        doc_table = np.vstack(doc_entries)
        file.write(np.append(block_index, doc_table).astype("<i8").tobytes())
        file.write(
            struct.pack(_FOOTER_FORMAT, len(block_index) - 1, len(doc_table), _MAGIC)
        )
        return {
            "n_documents": len(doc_table),
            "n_tokens": n_tokens,
            "n_bytes": file.tell(),
        }
