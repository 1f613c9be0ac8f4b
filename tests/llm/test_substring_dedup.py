"""Tests that identical windows share a recompression anchor and substring dedup is exact."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemart.errors import ParameterError
from lakemart.llm import queries
from lakemart.llm.recompression import window_anchors
from lakemart.llm.substring_dedup import find_repeats, remove_repeats
from lakemart.llm.words import Words
from lakemart.sources.datasets import read_dataset
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_colliding_columns,
    words,
)
from tests.support import assert_rows, rows_of

small_vocab_sequences = st.lists(st.sampled_from("aaabbcdefg"), max_size=80)


def compute_anchors(
    sequence: list[str], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    return window_anchors(
        Words.of(pa.array([" ".join(sequence)])).hashes(), window_size
    )


def places_removed(row) -> list[int]:
    return [
        position
        for start, length in row.removed
        for position in range(start, start + length)
    ]


def assert_equals_brute_force(spark, texts: list, window_size: int) -> None:
    actual = (
        find_repeats(documents(spark, texts), window_size).orderBy("doc_id").collect()
    )
    expected_removed = brute_force.duplicate_positions(texts, window_size)
    expected_words = brute_force.remove_duplicate_spans(texts, window_size)
    assert [brute_force.split_words(row.text) for row in actual] == expected_words
    for row, removed, remaining in zip(
        actual, expected_removed, expected_words, strict=True
    ):
        assert (row.n_words, row.n_removed) == (
            len(removed) + len(remaining),
            len(removed),
        )
        assert places_removed(row) == sorted(removed)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    small_vocab_sequences,
    small_vocab_sequences.filter(len),
    small_vocab_sequences,
    small_vocab_sequences,
)
def test_window_anchor_is_independent_of_context(prefix, window, gap, suffix):
    anchors, occurrences = compute_anchors(
        [*prefix, *window, *gap, *window, *suffix], len(window)
    )
    first_start = len(prefix)
    second_start = len(prefix) + len(window) + len(gap)
    assert (
        anchors[first_start]
        == anchors[second_start]
        == compute_anchors(window, len(window))[0][0]
    )
    assert occurrences[first_start] != occurrences[second_start]


def test_anchors_are_sparse_and_rarely_collide():
    anchors, occurrences = compute_anchors(words(100_000, 1), 35)
    num_anchor_changes = np.count_nonzero(np.diff(occurrences))
    assert (
        num_anchor_changes < 100_000 / 7
        and len(set(anchors)) > 0.9 * num_anchor_changes
    )


@pytest.mark.parametrize(
    ("window", "alphabet"), [(1, 4000), (6, 6), (35, 2), (35, 500)]
)
def test_random_texts_with_shared_spans_match_brute_force(spark, window, alphabet):
    rng = random.Random(alphabet)

    def generate_words(count: int) -> list[str]:
        return [f"w{rng.randrange(alphabet)}" for _ in range(count)]

    shared_words = generate_words(2000)

    def generate_span() -> list[str]:
        start = rng.randrange(2000)
        size = rng.randint(0, 2 * window)
        periodic = (generate_words(rng.randint(1, 4)) * size)[:size]
        return rng.choice(
            [generate_words(size), shared_words[start : start + size], periodic]
        )

    texts = [
        " ".join(w for _ in range(rng.randint(0, 8)) for w in generate_span())
        for _ in range(150)
    ]
    assert_equals_brute_force(spark, texts, window)
    keep_first_result = find_repeats(
        documents(spark, texts), window, keep_first=True
    ).orderBy("doc_id")
    expected_removed = brute_force.previously_seen_positions(texts, window)
    assert [*map(places_removed, keep_first_result.collect())] == [
        *map(sorted, expected_removed)
    ]


def test_keep_first_retains_first_occurrence_of_duplicate_span(spark):
    texts = ["x a b c", "a b c y", "a b c y", "a b c", "d e f d e f", None, ""]
    docs = with_colliding_columns(documents(spark, texts, [2, 1, 1, None, 3, 4, 5]))
    deduplicated = remove_repeats(docs, 3, keep_first=True).select("doc_id", "text")
    expected = [
        (1, "a b c y"),
        (1, ""),
        (2, "x "),
        (3, "d e f "),
        (4, None),
        (5, ""),
        (None, ""),
    ]
    assert_rows(deduplicated, *expected)


def test_removes_frequent_spans_unless_shorter_than_window(spark, as_if_large):
    long_span, short_span = prose(35, 1), prose(34, 2)
    texts = [
        f"a{n} {long_span} b{n} {short_span} c{n} {prose(20, n + 3)}"
        for n in range(300)
    ]
    assert brute_force.duplicate_positions(texts, 35) == [set(range(1, 36))] * 300
    assert_equals_brute_force(spark, texts, 35)


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = prose(250_000, 1)
    boundary_texts = ["p q r", "s t u", "p q r s t u"]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        long_text,
        long_text[700_000:700_900],
        "x " * 70_000,
    ]
    assert_equals_brute_force(spark, texts, 6)


def test_preserves_whitespace_and_columns_and_treats_each_row_as_a_document(spark):
    mixed_whitespace_text = " keep\tthis\n1 2\n3  and\r\nthat "
    texts = [
        mixed_whitespace_text,
        "1 2 3",
        "end 1 2 3",
        "a b c",
        "a b c",
        None,
        "x y z",
    ]
    docs = with_colliding_columns(documents(spark, texts, [1, 1, None, 2, 2, None, 1]))
    deduplicated = remove_repeats(docs, 3)
    assert deduplicated.dtypes == docs.dtypes
    assert rows_of(deduplicated.drop("text")) == rows_of(docs.drop("text"))
    assert_rows(
        deduplicated.select("doc_id", "text"),
        *[(1, " keep\tthis\nand\r\nthat "), (1, ""), (1, "x y z")],
        *[(2, ""), (2, ""), (None, "end "), (None, None)],
    )


def test_handles_empty_input_and_rejects_invalid_window_size(spark):
    assert_rows(find_repeats(documents(spark, [])))
    with pytest.raises(ParameterError):
        find_repeats(documents(spark, []), 0)


def test_query_matches_brute_force(spark, odd_dir):
    docs = read_dataset(spark, odd_dir, "documents").collect()
    expected = []
    for row, remaining in zip(
        docs,
        brute_force.remove_duplicate_spans([row.text for row in docs], 35),
        strict=True,
    ):
        num_words = len(brute_force.split_words(row.text))
        digest = sha256(" ".join(remaining).encode()).hexdigest()
        expected.append((row.doc_id, num_words, num_words - len(remaining), digest))
    assert_rows(queries.substring_dedup(spark, odd_dir), *expected)
