"""Document-level text statistics for quality rules and classifiers."""

import string

import numpy as np
import pyarrow as pa

from lakemart.llm.batches import unflatten_bytes
from lakemart.llm.words import Words, is_whitespace

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"

REPEAT_WINDOW = 8

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": f"characters among {SYMBOLS}",
    "n_letters": "ASCII letters, and all code points beyond ASCII",
    "n_capitals": "the letters A to Z",
    "n_digits": "the digits 0 to 9",
    "n_stops": "full stops and question marks",
    "n_exclamations": "exclamation marks",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier line",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_echo_words": "words that equal the word before them",
    "n_repeat_words": f"words in a window of {REPEAT_WINDOW} words that the text holds twice",
}

_COUNTED_CHARACTERS = {
    "n_symbols": SYMBOLS,
    "n_letters": string.ascii_letters,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".?",
    "n_exclamations": "!",
}


def text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute all ``STATISTICS`` per text. Counts are exact, and 0 for a text with no words."""
    return _character_counts(words) | _line_counts(words) | _word_counts(words)


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    lengths = np.diff(words.raw_offsets)
    bin_indices = np.repeat(np.arange(len(lengths)) * 256, lengths)
    bin_indices += words.raw
    histograms = np.bincount(bin_indices, minlength=256 * len(lengths)).reshape(-1, 256)
    counts = {
        name: histograms[:, list(characters.encode())].sum(axis=1)
        for name, characters in _COUNTED_CHARACTERS.items()
    }
    # In UTF-8, each non-ASCII code point has exactly one byte >= 0xC0 (its lead byte).
    non_ascii = histograms[:, 0xC0:].sum(axis=1)
    non_space_ascii = histograms[
        :, np.flatnonzero(~is_whitespace(np.arange(0x80)))
    ].sum(axis=1)
    counts["n_letters"] += non_ascii
    return counts | {"word_chars": non_space_ascii + non_ascii}


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    texts = unflatten_bytes(words.raw, words.raw_offsets).tolist()
    lines_by_text = [
        [line for line in text[:-1].split(b"\n") if line.strip()] for text in texts
    ]
    n_lines = np.array([len(lines) for lines in lines_by_text])
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - [len(set(lines)) for lines in lines_by_text],
    }


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    text_indices = words.owners()
    # Identical words share a code within a text, but never across texts.
    codes = _factorize(text_indices << 32 | words.dictionary().indices.to_numpy())
    frequencies = np.bincount(codes)[codes]
    max_frequency = np.zeros_like(words.counts())
    np.maximum.at(max_frequency, text_indices, frequencies)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    repeat_starts = _repeated_windows(codes, frequencies > 1)
    return {
        "n_words": words.counts(),
        "n_distinct_words": words.sum_by_text(is_first),
        "n_top_word": max_frequency,
        "n_echo_words": words.sum_by_text(np.diff(codes, prepend=-1) == 0),
        "n_repeat_words": words.sum_by_text(
            words.covered(repeat_starts, REPEAT_WINDOW)
        ),
    }


def _repeated_windows(codes: np.ndarray, is_repeated: np.ndarray) -> np.ndarray:
    """Find the start indices of repeated windows by prefix doubling.

    Only windows whose two halves both repeat are compared. A window that crosses a text boundary
    never repeats, because each pair of texts is adjacent at most once.
    """
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        starts = np.flatnonzero(is_repeated[:-step] & is_repeated[step:])
        pair_codes = _factorize(codes[starts] << 32 | codes[starts + step])
        codes = np.zeros_like(codes)
        is_repeated = np.zeros_like(is_repeated)
        codes[starts], is_repeated[starts] = (
            pair_codes,
            np.bincount(pair_codes)[pair_codes] > 1,
        )
        width += step
    return np.flatnonzero(is_repeated)
