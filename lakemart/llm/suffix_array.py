"""Suffix array search for all occurrences of many short patterns in one text."""

import numpy as np

from lakemart.llm.batches import expand_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text``, sorted by at least their first ``depth`` symbols.

    Symbols must be positive, and the text is treated as zero-padded. Each pass packs as many ranks
    from the previous pass as fit into one 64-bit sort key.
    """
    ranks, sorted_depth = text.astype(np.int64), 1
    while True:
        rank_bits = max(1, int(ranks.max(initial=0)).bit_length())
        ranks_per_key = min(63 // rank_bits, -(-depth // sorted_depth))
        keys = np.zeros_like(ranks)
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * sorted_depth :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return order.astype(np.int32)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


def occurrences(
    text: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern index and start position of every match.

    Row ``i`` of ``patterns`` has ``lengths[i]`` symbols. The suffixes that start with a pattern form
    a contiguous range of the suffix array. Vectorized binary searches narrow the ranges of all
    patterns, one symbol at a time. Empty patterns never match.
    """
    depth = patterns.shape[1]
    suffixes = build_suffix_array(text, depth)
    padded = np.append(text, np.zeros(depth, text.dtype))
    low = np.zeros(len(patterns), np.int64)
    high = np.where(lengths > 0, len(text), 0)
    for offset in range(depth):
        active = np.flatnonzero((lengths > offset) & (low < high))
        targets = patterns[active, offset]
        symbols = padded[offset:]
        low[active] = _lower_bound(
            symbols, suffixes, targets, low[active], high[active]
        )
        high[active] = _lower_bound(
            symbols, suffixes, targets + 1, low[active], high[active]
        )
    pattern_indices = np.repeat(np.arange(len(patterns), dtype=np.int32), high - low)
    return pattern_indices, suffixes[expand_ranges(low, high - low)]


def _lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Find the first suffix in each range whose symbol is at least that range's target."""
    for power in reversed(range(int((high - low).max(initial=0)).bit_length())):
        probe = low + (1 << power)
        is_below = symbols[suffixes.take(probe - 1, mode="clip")] < targets
        low = np.where((probe <= high) & is_below, probe, low)
    return low
