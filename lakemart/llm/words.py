"""Word-level text utilities: Spark column expressions and vectorized batch operations."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    element_at,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    split,
    trim,
)

from lakemart.llm.batches import (
    as_bytes,
    unflatten_bytes,
    wrap_texts,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_SPACE = ord(" ")


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(_WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), _WHITESPACE_PATTERN, " "))


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text before word ``count + 1``, which must exist, preserving whitespace."""
    parts = split(
        concat(lit(" "), text), lit(_WHITESPACE_PATTERN), (count + 2).cast("int")
    )
    return left(text, length(text) - length(element_at(parts, -1)))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which delimit words."""
    return (data == _SPACE) | ((data >= 0x09) & (data <= 0x0D))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed across the whole batch.

    ``raw`` holds the original texts, each followed by a space; ``raw_offsets`` and ``starts`` are
    the byte offsets of its texts and words. ``joined`` holds only the words, each followed by a
    space, at ``offsets``. Text ``i`` spans word indices ``[bounds[i], bounds[i + 1])``.
    """

    raw: np.ndarray
    raw_offsets: np.ndarray
    starts: np.ndarray
    joined: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split whole texts into words on whitespace."""
        raw, raw_offsets = flatten_bytes(wrap_texts(as_bytes(texts), b"", b" "))
        keep_mask = ~is_whitespace(raw)
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        keep_mask[ends] = True
        joined = raw[keep_mask]
        offsets = lengths_to_offsets(ends - starts + 1)
        joined[offsets[1:] - 1] = _SPACE
        return cls(
            raw,
            raw_offsets,
            starts,
            joined,
            offsets,
            np.searchsorted(starts, raw_offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values within each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def dictionary(self) -> pa.DictionaryArray:
        """Dictionary-encode the words."""
        return unflatten_bytes(self.joined, self.offsets).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, summed over its 8-byte chunks and stable across batches."""
        chunk_counts = (np.diff(self.offsets) + 7) // 8
        chunk_indices = expand_ranges(0, chunk_counts)
        chunk_starts = np.repeat(self.offsets[:-1], chunk_counts) + 8 * chunk_indices
        excess_bytes = np.maximum(
            chunk_starts + 8 - np.repeat(self.offsets[1:], chunk_counts), 0
        )
        padded = np.append(self.joined, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.joined), "<u8", padded, strides=(1,))
        values = uint64_view[chunk_starts] << (8 * excess_bytes).view(np.uint64)
        chunk_hashes = splitmix64_finalize(
            splitmix64_finalize(values) + chunk_indices.view(np.uint64)
        )
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every ``window_size``-word window that fits within one text."""
        text_end = np.repeat(self.bounds[1:], self.counts())
        return np.flatnonzero(
            np.arange(window_size, len(self) + window_size) <= text_end
        )

    def covered(
        self, range_starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the words covered by any of the given word ranges."""
        start_counts = np.bincount(range_starts, minlength=len(self) + 1)
        end_counts = np.bincount(range_starts + lengths, minlength=len(self) + 1)
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def phrases(
        self, range_starts: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the words of each range, joined by single spaces."""
        joined = self.joined.tobytes()
        starts = self.offsets[range_starts]
        ends = self.offsets[range_starts + lengths] - 1
        return (
            joined[start:end] for start, end in zip(starts.data, ends.data, strict=True)
        )
