"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

import numpy as np
import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(text: str | None, n: int) -> list[tuple[str, ...]]:
    words = split_words(text)
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def previously_seen_positions(texts: Sequence[str | None], n: int) -> list[set[int]]:
    """Return each text's word positions covered by a previously seen n-gram."""
    seen = set()
    positions_by_text = [set() for _ in texts]
    for text, positions in zip(texts, positions_by_text, strict=True):
        for start, ngram in enumerate(word_ngrams(text, n)):
            if ngram in seen:
                positions.update(range(start, start + n))
            seen.add(ngram)
    return positions_by_text


def duplicate_positions(texts: Sequence[str | None], n: int) -> list[set[int]]:
    """Return each text's word positions covered by an n-gram that is duplicated in the corpus."""
    ngrams_by_text = [word_ngrams(text, n) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(n)
        }
        for ngrams in ngrams_by_text
    ]


def remove_duplicate_spans(texts: Sequence[str | None], n: int) -> list[list[str]]:
    return [
        [
            word
            for position, word in enumerate(split_words(text))
            if position not in duplicates
        ]
        for text, duplicates in zip(texts, duplicate_positions(texts, n), strict=True)
    ]


def base_statistics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(duplicate_positions([text], 8)[0]),
    }


def simhash(text: str | None, n: int = 3) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - n + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + n]), 42)
        for start in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit for bit, ones in enumerate(bits.sum(axis=0)) if 2 * ones > len(hashes)
    )


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def hamming_groups(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    ids = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    adjacency = (
        np.flatnonzero(np.bitwise_count(values ^ value) <= max_distance)
        for value in values
    )
    return smallest_reachable(
        ids,
        (
            (ids[a], ids[b])
            for a, neighbours in enumerate(adjacency)
            for b in neighbours
        ),
    )


def capped_targets(
    sizes: Mapping, weights: Mapping, budget: float, epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while len(capped) < len(sizes):
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source in uncapped
            if scale * uncapped[source] > epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= {source: epochs * sizes[source] for source in over_cap}
    return capped


def sainte_lague(votes: Mapping[str, int], seats: int) -> list[str]:
    """Return the winner of each seat, in allocation order, using the Sainte-Laguë method."""
    winners, seat_counts = [], Counter()
    for _ in range(seats):
        quotients = {
            name: Fraction(votes[name], 2 * seat_counts[name] + 1)
            for name in sorted(votes)
        }
        winners.append(max(quotients, key=quotients.get))
        seat_counts[winners[-1]] += 1
    return winners


def nearest(ids: np.ndarray, vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors * vectors[ids == query_id]).sum(axis=1)
    ranked_ids = ids[np.lexsort((ids, -scores))]
    return ranked_ids[ranked_ids != query_id][:k].tolist()
