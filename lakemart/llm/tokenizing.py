"""Encode text with a ``tokenizers`` file, caching the token ids of each word."""

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakemart.llm.batches import (
    as_bytes,
    as_text,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
)
from lakemart.llm.chunks import encode_in_chunks
from lakemart.llm.words import is_whitespace

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Trailing punctuation is split off to avoid caching a word separately for each mark.
_PUNCTUATION = ".,"
_SPLIT_CHARS = string.whitespace + _PUNCTUATION

# A task clears its cache once the cached words and token ids exceed this size.
_MAX_CACHE_BYTES = 40 << 20

_WORDS_PER_CALL = 100


class TextEncoder:
    """Caching encoder that returns the same ids as tokenizing whole texts, adding no special tokens.

    A byte-level tokenizer always starts a new token at the last whitespace before a word, regardless
    of context, and at punctuation after a letter. Texts are split at these boundaries, and only
    cache misses are sent to the tokenizer. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if _can_split_at_words(config) else None
        )
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[_UNICODE_SPACE_LEAD_BYTES] = False
        for token in config["added_tokens"]:
            self._starts_word[token["content"].encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, or an empty list for null."""
        texts = as_text(texts)
        if self._token_bytes is None:
            return pa.array(
                map(self._ids_of, texts.tolist()), pa.large_list(pa.int32())
            )
        return encode_in_chunks(as_bytes(texts), self._may_cut_before, self._recall)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _may_cut_before(self, data: np.ndarray) -> np.ndarray:
        can_split = is_whitespace(data)
        space_positions = np.flatnonzero(can_split)
        can_split[space_positions] = self._starts_word[
            data.take(space_positions + 1, mode="clip")
        ]
        for punct_byte in _PUNCTUATION.encode():
            positions = np.flatnonzero(data == punct_byte)
            can_split[positions] = self._is_letter[data[positions - 1]]
        return can_split

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def _recall(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._tokenize(words.take(misses))])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Tokenize concatenated words, then split the ids per word using token byte lengths."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        can_concat = (
            is_whitespace(data[starts])
            & self._starts_word[data.take(starts + 1, mode="clip")]
        )
        can_concat &= (np.diff(offsets) > 1) & (
            np.arange(len(words)) % _WORDS_PER_CALL > 0
        )
        texts = as_text(
            unflatten_bytes(data, np.append(starts[~can_concat], len(data)))
        ).tolist()
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, texts)), np.int32)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def _can_split_at_words(config: dict) -> bool:
    """Check that the tokenizer is plain byte-level BPE with no added tokens affected by splitting."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(_SPLIT_CHARS)
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's byte length, indexed by id. The vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
