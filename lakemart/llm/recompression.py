"""Recompression of word sequences and anchor selection for sliding windows.

Rounds alternate between two steps (Jeż, "Recompression: a simple and powerful technique for word
equations", 2016). Run compression replaces each run of equal symbols with one symbol. Pair
compression partitions the symbols into left and right classes and replaces each adjacent left-right
pair with one symbol. Symbol names and classes are content hashes, so all tasks in a job assign the
same names without sharing a dictionary.

Identical passages compress identically except near their boundaries, where the result depends on
the surrounding words. Each symbol therefore records its context: the range of words that determined
it. A symbol is *interior* to a window that contains its entire context, and identical windows have
exactly the same interior symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lakemart.llm.words import splitmix64_finalize

# A symbol spanning this many words rarely recurs by chance.
_MIN_ANCHOR_WORDS = 5

_OUT_OF_BOUNDS = 1 << 29
_NO_SYMBOL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _Symbols:
    """Symbols as parallel arrays: hash (``name``), ``length`` in words, context ``low..high``."""

    name: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "_Symbols":
        return _Symbols(
            self.name[index], self.length[index], self.low[index], self.high[index]
        )

    def merged(
        self, starts: np.ndarray, context_first: np.ndarray, context_last: np.ndarray
    ):
        """Return the symbols at ``starts``, with contexts widened to span all inspected symbols."""
        low = np.append(self.low, np.int32(-_OUT_OF_BOUNDS))[context_first]
        high = np.append(self.high, np.int32(_OUT_OF_BOUNDS))[context_last]
        return _Symbols(self.name[starts], self.length[starts], low, high)


def _compress_runs(symbols: _Symbols) -> tuple[_Symbols, np.ndarray]:
    """Collapse each run into one symbol; return the sequence and the new symbols' indices."""
    starts = np.flatnonzero(np.append(True, symbols.name[1:] != symbols.name[:-1]))
    ends = np.append(starts[1:], len(symbols.name))
    result = symbols.merged(starts, starts - 1, ends)
    new_indices = np.flatnonzero(ends - starts > 1)
    run_lengths = ends[new_indices] - starts[new_indices]
    result.name[new_indices] = splitmix64_finalize(
        splitmix64_finalize(result.name[new_indices]) ^ run_lengths.astype(np.uint64)
    )
    result.length[new_indices] *= run_lengths
    return result, new_indices


def _compress_pairs(
    symbols: _Symbols, round_number: int
) -> tuple[_Symbols, np.ndarray]:
    """Merge each left-right pair; return the sequence and the new symbols' indices."""
    is_left = (symbols.name & (1 << round_number)) != 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    # Pairing depends on the successor of a left symbol and on the predecessor of a right symbol.
    context_last = starts + is_left[starts]
    result = symbols.merged(starts, context_last - 1, context_last)
    new_indices = np.flatnonzero(is_pair_start[starts])
    right_indices = starts[new_indices] + 1
    result.name[new_indices] = splitmix64_finalize(
        splitmix64_finalize(result.name[new_indices]) + symbols.name[right_indices]
    )
    result.length[new_indices] += symbols.length[right_indices]
    return result, new_indices


def _interior_symbols(word_hashes: np.ndarray, window_size: int) -> Iterator[_Symbols]:
    """Yield the new symbols from each compression step that are interior to some window."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = _Symbols(word_hashes, np.ones_like(positions), positions, positions)
    # Each round shrinks the sequence by a quarter, so later symbols would not fit in the window.
    for round_number in range(window_size.bit_length()):
        runs, new_runs = _compress_runs(symbols)
        symbols, new_pairs = _compress_pairs(runs, round_number)
        for new_symbols in (runs[new_runs], symbols[new_pairs]):
            yield new_symbols[new_symbols.high - new_symbols.low < window_size]


def window_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and anchor occurrence id for the window starting at each word.

    The anchor is an interior symbol selected from the window's content alone, so identical windows
    have the same anchor at the same offset. Symbols long enough to be distinctive are preferred,
    with ties going to those that are interior to the most windows. A window with no interior
    symbols, such as part of a long run, falls back to its first word.
    """
    symbols_by_step = list(_interior_symbols(word_hashes, window_size))
    symbol_hashes, lengths, low, high = (
        np.concatenate([getattr(symbols, field) for symbols in symbols_by_step])
        for field in ("name", "length", "low", "high")
    )
    length_penalty = np.maximum(_MIN_ANCHOR_WORDS - lengths, 0).astype(np.int64)
    context_span = np.minimum(high - low, 0xFFF).astype(np.int64)
    tiebreaker = (symbol_hashes >> 48).astype(np.int64)
    sort_keys = (
        length_penalty << 60
        | context_span << 48
        | tiebreaker << 32
        | np.arange(len(symbol_hashes))
    )
    min_keys = _min_over_covering_ranges(
        np.maximum(high - window_size + 1, 0), low, sort_keys, len(word_hashes)
    )

    fallback_ids = len(symbol_hashes) + np.arange(len(word_hashes))
    occurrence_ids = np.where(
        min_keys == _NO_SYMBOL, fallback_ids, min_keys & 0xFFFFFFFF
    )
    return np.append(symbol_hashes, word_hashes)[occurrence_ids], occurrence_ids


def _min_over_covering_ranges(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
):
    """Return each position's minimum value over the inclusive ranges ``first..last`` covering it.

    Uses a reverse sparse table: each range is split into two overlapping blocks of power-of-two
    length, and each block's value is pushed down to its two halves.
    """
    levels = np.frexp(last - first + 1)[1] - 1
    minima = np.full(size, _NO_SYMBOL)
    for level in range(levels.max(initial=-1), -1, -1):
        block_size = 1 << level
        indices = np.flatnonzero(levels == level)
        minima[block_size:] = np.minimum(minima[block_size:], minima[:-block_size])
        np.minimum.at(minima, first[indices], values[indices])
        np.minimum.at(minima, last[indices] - block_size + 1, values[indices])
    return minima
