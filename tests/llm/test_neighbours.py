"""Tests for exact multi-index radius lookups and nearest-neighbour search recall."""

import math
from collections import defaultdict

import numpy as np
import pytest

from lakemart.errors import ParameterError
from lakemart.llm import queries
from lakemart.llm.binary_codes import Coder, MultiIndex
from lakemart.llm.neighbours import VectorIndex, nearest_neighbours
from lakemart.sources.datasets import read_dataset
from tests.llm import brute_force
from tests.llm.corpora import table, with_colliding_columns
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def collect_neighbours(result_df) -> dict[int, list]:
    neighbours = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours[row.query_id].append(row)
    return neighbours


def compute_recall(result_df, ids: np.ndarray, vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k, asserting that each query has k sorted results with exact scores."""
    vectors_by_id = dict(zip(ids.tolist(), vectors, strict=True))
    recalls = []
    for query_id, rows in collect_neighbours(result_df).items():
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        expected_scores = [
            vectors_by_id[query_id] @ vectors_by_id[row.vec_id] for row in rows
        ]
        assert [row.score for row in rows] == pytest.approx(expected_scores, abs=1e-12)
        expected_ids = brute_force.nearest(ids, vectors, query_id, k)
        recalls.append(len(set(expected_ids) & {row.vec_id for row in rows}) / k)
    return np.mean(recalls)


@pytest.mark.parametrize("substrings", [4, 6, 8, 64])
@pytest.mark.parametrize("radius", [0, 3, 11, 26, 64])
def test_radius_lookup_matches_brute_force(substrings, radius):
    rng = np.random.default_rng(radius)
    bit_flips = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) ** 2).view(
        np.uint64
    )
    codes = bit_flips ^ np.uint64(0xDEADBEEFCAFEF00D)
    index = MultiIndex(codes, radius, substrings)
    for code in codes[:20]:
        expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
        assert index.within_radius(code).tolist() == expected.tolist()


def test_learned_rotation_has_lower_quantisation_error_than_random():
    rng = np.random.default_rng(1)
    sample = rng.standard_normal((2000, 63)) * np.linspace(0.2, 1, 63)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = Coder.fit(sample, 1.0, seed=0).rotation
    assert rotation.T @ rotation == pytest.approx(np.eye(64), abs=1e-9)
    random_rotation = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    assert (
        np.abs(sample @ rotation[:-1]).sum()
        > 1.02 * np.abs(sample @ random_rotation[:-1]).sum()
    )


def test_recall_across_blocks_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(2)
    ids = np.arange(3000)
    vectors = rng.standard_normal((30, 24))[ids % 30] + 0.6 * rng.standard_normal(
        (3000, 24)
    )
    vectors *= rng.lognormal(0, 0.3, (3000, 1))
    vectors[::3] = vectors[0]
    df = table(spark, VECTOR_SCHEMA, zip(ids.tolist(), vectors.tolist(), strict=True))
    result_df = nearest_neighbours(
        df,
        df.filter("vec_id % 7 = 0"),
        k=10,
        block_rows=400,
        fit_rows=500,
        trial_queries=100,
    )
    assert (
        len(collect_neighbours(result_df)) == 429
        and compute_recall(result_df, ids, vectors, 10) >= 0.9
    )


def test_radius_expands_when_too_few_candidates_are_found(spark):
    vectors = np.random.default_rng(3).standard_normal((60, 64))
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    neighbours = collect_neighbours(nearest_neighbours(df, df, k=5, radius=20))
    assert [len(rows) for rows in neighbours.values()] == [5] * 60


def test_index_round_trip_preserves_search_results(spark, tmp_path):
    vectors = np.random.default_rng(4).standard_normal((200, 16))
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.build(df)
    queries_df = df.filter("vec_id % 20 = 0")
    index.write(str(tmp_path / "full"))
    neighbours = collect_neighbours(
        VectorIndex.read(spark, str(tmp_path / "full")).search(queries_df, k=5)
    )
    assert len(neighbours) == 10 and neighbours == collect_neighbours(
        index.search(queries_df, k=5)
    )

    VectorIndex.build(df.limit(0)).write(str(tmp_path / "empty"))
    assert_rows(VectorIndex.read(spark, str(tmp_path / "empty")).search(queries_df))


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0]),
    ]
    invalid_rows = [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    df = with_colliding_columns(
        table(spark, VECTOR_SCHEMA, [*valid_rows, *invalid_rows])
    )
    result_df = nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3, 4)"))
    assert_rows(
        result_df.drop("hamming"), (1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)
    )

    single_row_df = df.filter("vec_id = 1")
    for vectors_df, queries_df in (
        (df.limit(0), df),
        (df, df.limit(0)),
        (single_row_df, single_row_df),
    ):
        empty_df = nearest_neighbours(vectors_df, queries_df)
        assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()
    with pytest.raises(ParameterError):
        nearest_neighbours(df, df, k=0)


def test_query_finds_neighbours_of_every_twentieth_vector_with_high_recall(
    spark, odd_dir
):
    rows = (
        read_dataset(spark, odd_dir, "embeddings").dropna(subset="embedding").collect()
    )
    ids = np.array([row.vec_id for row in rows])
    vectors = np.array([row.embedding for row in rows])
    result_df = queries.nearest_embeddings(spark, odd_dir)
    assert sorted(collect_neighbours(result_df)) == sorted(ids[ids % 20 == 0])
    assert compute_recall(result_df, ids, vectors, 20) >= 0.9
