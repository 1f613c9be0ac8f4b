"""Helpers for vectorized text processing over size-bounded Arrow batches."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakemart.sources.frames import as_schema

MEGABYTE = 1 << 20

# Optional key in a batch function's result, holding the input row index of each output row.
ROW_INDEX_COL = "_row"

# Fixed per-row overhead, so that batches of empty texts are also bounded.
_ROW_BYTES = 256

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive ``(start, end)`` ranges that exceed ``limit`` by at most one item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def as_text(texts: pa.Array) -> pa.LargeStringArray:
    """Decode as UTF-8, replacing each invalid byte with U+FFFD and nulls with empty strings."""
    try:
        return as_bytes(texts).cast(pa.large_string())
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape") for text in as_bytes(texts).tolist()
        )
        return pa.array(
            [_ESCAPED_BYTE.sub("\ufffd", text) for text in escaped], pa.large_string()
        )


def wrap_texts(
    texts: pa.LargeBinaryArray, prefix: bytes, suffix: bytes
) -> pa.LargeBinaryArray:
    """Add a constant prefix and suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(x, pa.large_binary()) for x in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def flatten_bytes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Rebuild a binary array from its buffers; the zero-copy inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``limit`` bytes or list items of ``column``. Rows are never split."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy() + _ROW_BYTES
        for start, end in slice_by_size(sizes, limit):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, object]],
    keep_cols: Sequence[str],
    added_ddl: str,
    limit: int = MEGABYTE,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``batch_fn`` to each Arrow batch and return ``keep_cols`` plus the computed columns.

    ``batch_fn`` returns the columns declared in ``added_ddl``, keyed by name. There is one output
    row per input row, unless it also returns ``ROW_INDEX_COL``.
    """
    added_schema = as_schema(added_ddl)
    added_fields, keep_cols = to_arrow_schema(added_schema), list(keep_cols)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit, sized_by):
            result = batch_fn(batch)
            selected = (
                batch.select(keep_cols).take(result[ROW_INDEX_COL])
                if ROW_INDEX_COL in result
                else batch.select(keep_cols)
            )
            columns = [
                _as_arrow(result[field.name], field.type) for field in added_fields
            ]
            yield pa.record_batch(
                [*selected.columns, *columns], [*keep_cols, *added_fields.names]
            )

    return df.mapInArrow(
        process_partition,
        StructType([*(df.schema[name] for name in keep_cols), *added_schema]),
    )


def _as_arrow(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
