"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

Recompression assigns each window of words an *anchor*, a high-level symbol shared by all identical
windows. Consecutive windows with the same anchor form a *span*, and the job shuffles one row per
span rather than one per word:

1. Identical spans are counted. If a span occurs more than once, all its windows are duplicates.
2. A span that occurs once and shares its anchor with no other span has no duplicate windows.
3. When distinct spans share an anchor, as at the boundaries of a copied passage, their windows are
   compared individually.

Words are compared by 128-bit BLAKE2 digests; an anchor hash collision only adds comparisons. The
job collects the *unique* windows and removes the rest, so the copies of a passage, however many,
are only counted (with map-side partial aggregation) and never joined or collected. To keep one copy
of each passage, it collects the earliest occurrence of every window instead.
"""

from collections.abc import Iterable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    first,
    isnull,
    lit,
    struct,
)

from lakemart.errors import ParameterError
from lakemart.llm.batches import (
    ROW_INDEX_COL,
    unflatten_bytes,
    map_batches,
    lengths_to_offsets,
    expand_ranges,
)
from lakemart.llm.recompression import window_anchors
from lakemart.llm.rows import to_keyed_documents, from_keyed_documents
from lakemart.llm.words import Words
from lakemart.operators.joins import lookup_join
from lakemart.sources.scratch import Scratch, shuffles_released

# A window range is packed into one integer: start index in the high bits, count in the low bits.
_COUNT_BITS = 16

_DIGEST_SCHEMA = "windows long, digest_high long, digest_low long"


def find_repeats(
    docs: DataFrame, window_size: int = 35, keep_first: bool = False
) -> DataFrame:
    """Remove every word covered by a ``window_size``-word sequence that also occurs elsewhere.

    All occurrences are removed, including overlapping ones within a text, and duplicates are
    detected on the original input. With ``keep_first``, a sequence is a duplicate only if it also
    starts *earlier*: in a row with a smaller id, or earlier in the same text. Null ids sort last,
    and a hash breaks ties between rows with the same id.

    Returns, per row, ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and
    ``removed``, a list of ``(first_word, n_words)`` ranges. Each word is removed along with its
    trailing whitespace.

    Null, empty and short texts are unchanged. Each row is a separate document regardless of its id,
    so duplicate rows count as copies of each other. Other columns are ignored, and empty input
    produces an empty result.
    """
    deduped = _remove_repeated_windows(
        to_keyed_documents(docs.select("doc_id", "text")), window_size, keep_first
    )
    return deduped.select("rest.doc_id", "text", "n_words", "n_removed", "removed")


def remove_repeats(
    docs: DataFrame, window_size: int = 35, keep_first: bool = False
) -> DataFrame:
    """Return all rows and columns of ``docs``, with text deduplicated as in :func:`find_repeats`."""
    return from_keyed_documents(
        _remove_repeated_windows(to_keyed_documents(docs), window_size, keep_first),
        docs.columns,
    )


def _remove_repeated_windows(
    keyed_docs: DataFrame, window_size: int, keep_first: bool
) -> DataFrame:
    if not 1 <= window_size < 1 << _COUNT_BITS:
        raise ParameterError(f"a window has from 1 to {(1 << _COUNT_BITS) - 1} words")
    retained_ranges = _collect_ranges_by_document(
        _find_retained_windows(keyed_docs, window_size, keep_first), "windows"
    )
    return map_batches(
        keyed_docs.join(retained_ranges, "key", "left"),
        lambda batch: _remove_batch_repeats(batch, window_size),
        ["rest"],
        "text string, n_words long, n_removed long, "
        "removed array<struct<first_word: long, n_words: long>>",
    )


def _find_retained_windows(
    keyed_docs: DataFrame, window_size: int, keep_first: bool
) -> DataFrame:
    """Return ``key`` and ``windows`` for every window range not classified as a duplicate."""
    classified_spans = _classify_spans(keyed_docs, window_size, keep_first)
    ambiguous_ranges = _collect_ranges_by_document(
        classified_spans.filter("in_doubt"), "windows", "repeats"
    )
    single_windows = map_batches(
        keyed_docs.join(ambiguous_ranges, "key"),
        lambda batch: _hash_single_windows(batch, window_size),
        ["key"],
        f"repeats boolean, {_DIGEST_SCHEMA}",
    )
    resolved_spans = classified_spans.filter(isnull("in_doubt")).select(
        "key", "windows", "repeats"
    )
    return resolved_spans.unionByName(
        _dedup_by_digest(single_windows, keep_first)
    ).filter(~col("repeats"))


def _classify_spans(
    keyed_docs: DataFrame, window_size: int, keep_first: bool
) -> DataFrame:
    """Return distinct spans, flagging duplicates (``repeats``) and ambiguous anchors (``in_doubt``)."""
    spark = keyed_docs.sparkSession
    spans = map_batches(
        keyed_docs.select("key", "text"),
        lambda batch: _hash_anchor_spans(batch, window_size),
        ["key"],
        f"anchor long, {_DIGEST_SCHEMA}",
    ).withColumn("repeats", lit(False))
    with Scratch(spark) as scratch, shuffles_released(spark):
        distinct_spans = scratch.store(_dedup_by_digest(spans, keep_first, "anchor"))
        is_ambiguous = (count("*") > 1) & ~bool_and("repeats")
        ambiguous_anchors = (
            distinct_spans.groupBy("anchor")
            .agg(is_ambiguous.alias("in_doubt"))
            .filter("in_doubt")
        )
        classified_spans = lookup_join(
            distinct_spans, scratch.store(ambiguous_anchors), ["anchor"]
        )
        return Scratch(spark).store(classified_spans.drop("anchor"))


def _dedup_by_digest(
    hashed_ranges: DataFrame, keep_first: bool, *extra_keys: str
) -> DataFrame:
    """Return one occurrence per digest, with its ``repeats`` flag.

    With ``keep_first``, keep the earliest occurrence, which does not count as a duplicate.
    Otherwise, keep an arbitrary one.
    """
    grouped = hashed_ranges.groupBy(*extra_keys, "digest_high", "digest_low")
    if keep_first:
        earliest = grouped.agg(
            F.min(struct("key", "windows", "repeats")).alias("earliest")
        )
        return earliest.select(*extra_keys, "earliest.*")
    deduped = grouped.agg(
        first("key").alias("key"),
        first("windows").alias("windows"),
        ((count("*") > 1) | bool_or("repeats")).alias("repeats"),
    )
    return deduped.drop("digest_high", "digest_low")


def _collect_ranges_by_document(ranges: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's ``ranges`` into a list, whose size is bounded by its word count."""
    grouped = ranges.select("key", *fields).repartition("key").groupBy("key")
    return grouped.agg(collect_list(struct(*fields)).alias("ranges"))


def _hash_anchor_spans(batch: pa.RecordBatch, window_size: int) -> dict:
    words = Words.of(batch["text"])
    starts = words.window_starts(window_size)
    if not len(starts):
        return {
            "anchor": starts,
            **_hash_window_ranges(words, starts, starts, window_size),
        }
    anchors, occurrences = window_anchors(words.hashes(), window_size)
    span_offsets = np.flatnonzero(np.diff(occurrences[starts], prepend=-1))
    span_starts = starts[span_offsets]
    counts = np.diff(span_offsets, append=len(starts))
    return {
        "anchor": anchors[span_starts].view(np.int64),
        **_hash_window_ranges(words, span_starts, counts, window_size),
    }


def _hash_single_windows(batch: pa.RecordBatch, window_size: int) -> dict:
    words = Words.of(batch["text"])
    range_starts, counts = _flatten_ranges(batch, words)
    is_duplicate = (
        batch["ranges"].flatten().field("repeats").to_numpy(zero_copy_only=False)
    )
    starts = expand_ranges(range_starts, counts)
    return {
        "repeats": np.repeat(is_duplicate, counts),
        **_hash_window_ranges(words, starts, 1, window_size),
    }


def _hash_window_ranges(
    words: Words, range_starts: np.ndarray, counts: np.ndarray | int, window_size: int
) -> dict:
    """Return one row per window range, with the digest of all the words it covers."""
    row_indices = np.searchsorted(words.bounds, range_starts, side="right") - 1
    high, low = _hash_phrases(words.phrases(range_starts, counts + window_size - 1))
    packed_ranges = (range_starts - words.bounds[row_indices]) << _COUNT_BITS | counts
    return {
        ROW_INDEX_COL: row_indices,
        "windows": packed_ranges,
        "digest_high": high,
        "digest_low": low,
    }


def _hash_phrases(phrases: Iterable[bytes]) -> np.ndarray:
    digests = np.fromiter(
        (blake2b(phrase, digest_size=16).digest() for phrase in phrases), "S16"
    )
    return digests.view(np.int64).reshape(-1, 2).T


def _flatten_ranges(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``ranges`` into batch-wide start indices and window counts."""
    ranges = batch["ranges"]
    packed_ranges = ranges.flatten().field("windows").to_numpy()
    text_start = np.repeat(
        words.bounds[:-1], ranges.value_lengths().fill_null(0).to_numpy()
    )
    return text_start + (packed_ranges >> _COUNT_BITS), packed_ranges & (
        (1 << _COUNT_BITS) - 1
    )


def _remove_batch_repeats(batch: pa.RecordBatch, window_size: int) -> dict:
    """Remove the words of every window outside the retained ranges."""
    texts = batch["text"]
    words = Words.of(texts)
    starts = words.window_starts(window_size)
    is_retained = words.covered(*_flatten_ranges(batch, words))
    is_removed = words.covered(starts[~is_retained[starts]], window_size)

    continues_run = np.append(False, is_removed) & np.append(is_removed, False)
    continues_run[words.bounds] = False
    run_first = np.flatnonzero(is_removed & ~continues_run[:-1])
    run_last = np.flatnonzero(is_removed & ~continues_run[1:])
    row_indices = np.searchsorted(words.bounds, run_first, side="right") - 1
    run_offsets = np.searchsorted(run_first, words.bounds)
    removed_runs = pa.StructArray.from_arrays(
        [run_first - words.bounds[row_indices], run_last - run_first + 1],
        ["first_word", "n_words"],
    )

    text_end = words.raw_offsets[1:] - 1
    next_word_start = np.append(words.starts, len(words.raw))[run_last + 1]
    run_bytes = (
        np.minimum(next_word_start, text_end[row_indices]) - words.starts[run_first]
    )
    keep_mask = np.ones(len(words.raw), bool)
    keep_mask[text_end] = keep_mask[
        expand_ranges(words.starts[run_first], run_bytes)
    ] = False
    offsets = (
        words.raw_offsets
        - np.arange(len(texts) + 1)
        - lengths_to_offsets(run_bytes)[run_offsets]
    )
    remaining = unflatten_bytes(words.raw[keep_mask], offsets).view(pa.large_string())
    return {
        "text": pc.if_else(texts.is_valid(), remaining, None),
        "n_words": words.counts(),
        "n_removed": words.sum_by_text(is_removed),
        "removed": pa.LargeListArray.from_arrays(run_offsets, removed_runs),
    }
