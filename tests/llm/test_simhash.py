"""Tests SimHash fingerprints and near-duplicate grouping by ball hashing against brute force."""

import random
from collections import defaultdict

import pytest

from lakemart.errors import ParameterError
from lakemart.llm import queries
from lakemart.llm.components import connected_components
from lakemart.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicate_groups,
    find_near_duplicate_pairs,
)
from lakemart.sources.datasets import read_dataset
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_colliding_columns,
)
from tests.support import assert_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def clusters_from_labels(labels: dict) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in labels.items():
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_brute_force(spark, width):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a b c " * 40, prose(200_000, 1)]
    actual = compute_fingerprints(
        with_colliding_columns(documents(spark, texts)), width
    )
    assert_rows(
        actual,
        *enumerate(to_signed_int64(brute_force.simhash(text, width)) for text in texts),
    )


@pytest.mark.parametrize("distance", range(6))
def test_near_duplicate_pairs_yield_exact_hamming_distance_groups(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(25))]:
        for num_flips in (
            0,
            distance,
            distance + 1,
            distance,
            1,
            distance,
            distance + 2,
        ):
            fingerprint ^= sum(1 << bit for bit in rng.sample(range(64), num_flips))
            fingerprints.add(to_signed_int64(fingerprint))
    pairs = find_near_duplicate_pairs(
        table(spark, "fingerprint long", [(v,) for v in fingerprints]), distance
    ).collect()
    assert len(set(pairs)) == len(pairs)
    assert all(0 < ((a ^ b) % 2**64).bit_count() <= distance for a, b in pairs)
    expected = brute_force.hamming_groups(
        {value: value for value in fingerprints}, distance
    )
    assert brute_force.smallest_reachable(fingerprints, pairs) == expected


def test_connected_components_handles_chains_hubs_and_degenerate_edges(
    spark, at_any_size
):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 400)]
    edges += [(rng.randrange(500, 600), rng.randrange(600, 700)) for _ in range(60)]
    degenerate_edges = [(7, 6), (7, 6), (900, 900), (None, 901), (902, None)]
    actual = connected_components(
        table(spark, "a long, b long", [*edges, *degenerate_edges])
    ).collect()
    expected = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    assert len(actual) == len(expected) and clusters_from_labels(
        dict(actual)
    ) == clusters_from_labels(expected)


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    original, other = prose(3000, 1), prose(3000, 2)
    texts = [
        f"{original} more",
        original.upper(),
        original,
        original,
        other,
        None,
        " ",
        "alone",
    ]
    docs = with_colliding_columns(
        documents(spark, texts, [9, None, 4, 4, 4, 8, 7, None])
    )
    assert_rows(
        near_duplicate_groups(docs).select("doc_id", "component_id"),
        *[(9, 4), (None, 4), (4, 4), (4, 4), (4, 4), (8, 7), (7, 7), (None, None)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text"),
        (4, original),
        (4, other),
        (7, " "),
        (None, "alone"),
    )


def test_handles_empty_input_and_rejects_invalid_distance(spark):
    assert_rows(near_duplicate_groups(documents(spark, [])))
    with pytest.raises(ParameterError):
        find_near_duplicate_pairs(table(spark, "fingerprint long", []), 9)


def test_query_matches_brute_force(spark, odd_dir):
    docs = read_dataset(spark, odd_dir, "documents").collect()
    fingerprints = {row.doc_id: brute_force.simhash(row.text) for row in docs}
    groups = brute_force.hamming_groups(fingerprints, 3)
    expected = (
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert_rows(queries.simhash_groups(spark, odd_dir), *expected)
