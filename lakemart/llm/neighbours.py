"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Each vector is encoded as a learned binary code. Vectors and queries are hash-partitioned by id into
blocks of bounded size, so duplicate vectors do not cause skew. A task indexes one block of codes,
retrieves all candidates within a Hamming radius for one block of queries, and reranks them by exact
inner product. Neither side is broadcast or collected.

The radius is calibrated on the data: a bounded sample of queries is run by brute force against all
rows, and the smallest radius that reaches the target recall on that sample is used.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    isnotnull,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lakemart.errors import ParameterError
from lakemart.llm.batches import map_batches
from lakemart.llm.binary_codes import CODE_BITS, Coder, MultiIndex
from lakemart.llm.model_files import read_arrays, write_arrays
from lakemart.llm.rows import bounded_sample
from lakemart.sources.frames import create_empty_df
from lakemart.sources.scratch import Scratch

_MATCH_SCHEMA = "query_id long, vec_id long, score double, hamming long"
_RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score", "hamming"]

# Target number of (query block, index block) pairs per core. Query blocks shrink to reach it.
_CELLS_PER_CORE = 3


@dataclass(frozen=True)
class VectorIndex:
    """A reusable index whose ``entries`` hold every valid vector and its binary ``code``.

    An empty index (``rows == 0``) has no ``coder`` and returns no matches.
    """

    entries: DataFrame
    rows: int
    coder: Coder | None

    @classmethod
    def build(
        cls, vectors: DataFrame, fit_rows: int = 4096, seed: int = 0
    ) -> "VectorIndex":
        """Index all ``vectors``, with a rotation fitted on at most ``fit_rows`` of them."""
        if fit_rows < 1:
            raise ParameterError("the rotation must be fitted on at least one row")
        scratch = Scratch(vectors.sparkSession)
        vectors = scratch.store(_clean_vectors(vectors))
        norm = aggregate("embedding", lit(0.0), lambda acc, value: hypot(acc, value))
        n_rows, dimensions, max_norm = vectors.agg(
            count("*"), F.max(size("embedding")), F.max(norm)
        ).first()
        if not n_rows:
            return cls(vectors.withColumn("code", lit(None).cast("long")), 0, None)
        sample = bounded_sample(vectors, "vec_id", fit_rows, n_rows, seed).toArrow()
        coder = Coder.fit(_to_matrix(sample["embedding"], dimensions), max_norm, seed)
        return cls(scratch.store(_with_codes(vectors, coder)), n_rows, coder)

    def write(self, path: str) -> None:
        """Save the index to a new directory so that later jobs can :meth:`read` it."""
        self.entries.write.parquet(f"{path}/entries")
        arrays = asdict(self.coder) if self.coder else {}
        write_arrays(
            self.entries.sparkSession, f"{path}/coder", arrays | {"rows": self.rows}
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load a saved index. The coder is written last, so a partial write fails to load."""
        arrays = read_arrays(spark, f"{path}/coder")
        n_rows = int(arrays.pop("rows"))
        return cls(
            spark.read.parquet(f"{path}/entries"),
            n_rows,
            Coder(**arrays) if n_rows else None,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.97,
        radius: int | None = None,
        substrings: int = 6,
        block_rows: int = 8192,
        trial_queries: int = 256,
        seed: int = 0,
    ) -> DataFrame:
        """Find up to ``k`` approximate nearest neighbours per query, excluding the query's own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id``, ``score`` (the inner product in double
        precision) and ``hamming``; ties go to the smaller id. Unless ``radius`` is given, it is
        calibrated to reach ``recall`` on at most ``trial_queries`` queries. A query is retried with
        a wider radius until it has ``k`` matches or the radius covers the whole index.
        """
        if min(k, block_rows, trial_queries) < 1 or not 0 < recall <= 1:
            raise ParameterError(
                "counts must be positive, and the recall above 0 and at most 1"
            )
        if not 4 <= substrings <= CODE_BITS or not 0 <= (radius or 0) <= CODE_BITS:
            raise ParameterError(
                f"substrings must be from 4, the radius from 0, to {CODE_BITS}"
            )
        spark = queries.sparkSession
        scratch = Scratch(spark)
        queries = scratch.store(_clean_vectors(queries))
        n_pending = queries.count()
        if not self.rows or not n_pending:
            return create_empty_df(spark, f"{_MATCH_SCHEMA}, rank int").select(
                *_RESULT_COLUMNS
            )
        if radius is None:
            sample = bounded_sample(
                queries, "vec_id", trial_queries, n_pending, seed + 1
            ).toArrow()
            radius = _estimate_radius(recall, self.entries, sample, self.coder, k)

        results = []
        index_blocks = math.ceil(self.rows / block_rows)
        min_query_blocks = (
            _CELLS_PER_CORE * spark.sparkContext.defaultParallelism / index_blocks
        )
        while n_pending:
            query_blocks = math.ceil(
                max(n_pending / block_rows, min(n_pending, min_query_blocks))
            )
            block_pairs = _cogroup_blocks(
                queries, self.entries, query_blocks, index_blocks
            )
            matches = scratch.store(
                _top_k_per_query(
                    _search(block_pairs, self.coder, radius, substrings, k), k
                )
            )
            if radius >= CODE_BITS:
                results.append(matches)
                break
            completed = matches.filter(col("rank") == k).select("query_id")
            queries = scratch.store(
                queries.join(completed.toDF("vec_id"), "vec_id", "left_anti")
            )
            n_pending = queries.count()
            radius = min(2 * radius + 8, CODE_BITS)
            results.append(
                matches.join(completed, "query_id", "left_semi")
                if n_pending
                else matches
            )
        return reduce(DataFrame.unionByName, results).select(*_RESULT_COLUMNS)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    fit_rows: int = 4096,
    seed: int = 0,
    **search_kwargs,
) -> DataFrame:
    """Build a :class:`VectorIndex` of ``vectors`` and search it once.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Rows are dropped if the id is null,
    or the vector is null, empty, zero or has a null or non-finite component. Short vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically largest vector. Ties go
    to the smaller id, other columns are ignored, and empty input produces an empty result.
    """
    index = VectorIndex.build(vectors, fit_rows, seed)
    return index.search(queries, k, seed=seed, **search_kwargs)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(embeddings), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dimensions]


def _with_codes(vectors: DataFrame, coder: Coder) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> dict:
        codes = coder.index_codes(_to_matrix(batch["embedding"], coder.dimensions))
        return {"code": codes.view(np.int64)}

    return map_batches(
        vectors, encode_batch, vectors.columns, "code long", sized_by="embedding"
    )


def _estimate_radius(
    recall: float, entries: DataFrame, sample: pa.Table, coder: Coder, k: int
) -> int:
    """Estimate the Hamming radius needed to reach ``recall`` on the sampled queries."""

    def brute_force(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batches:
            yield from _rerank(
                sample, block, coder, lambda code: slice(None), k
            ).to_batches()

    ground_truth = _top_k_per_query(entries.mapInArrow(brute_force, _MATCH_SCHEMA), k)
    return math.ceil(ground_truth.agg(percentile("hamming", recall)).first()[0] or 0)


def _cogroup_blocks(
    queries: DataFrame, entries: DataFrame, query_blocks: int, index_blocks: int
):
    """Cogroup every query block with every index block."""

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    query_side = queries.withColumn("query_block", hash_to_block(query_blocks))
    query_side = query_side.withColumn("index_block", explode_blocks(index_blocks))
    index_side = entries.withColumn("index_block", hash_to_block(index_blocks))
    index_side = index_side.withColumn("query_block", explode_blocks(query_blocks))
    group_keys = ["query_block", "index_block"]
    return query_side.groupBy(*group_keys).cogroup(index_side.groupBy(*group_keys))


def _search(
    block_pairs, coder: Coder, radius: int, substrings: int, k: int
) -> DataFrame:
    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        index = MultiIndex(block["code"].to_numpy().view(np.uint64), radius, substrings)
        return _rerank(queries, block, coder, index.within_radius, k)

    return block_pairs.applyInArrow(search_block, _MATCH_SCHEMA)


def _rerank(queries: pa.Table, block, coder: Coder, get_candidates, k: int) -> pa.Table:
    """Return each query's top ``k`` rows by inner product among ``get_candidates(code)``."""
    ids = block["vec_id"].to_numpy()
    codes = block["code"].to_numpy().view(np.uint64)
    vectors = _to_matrix(block["embedding"], coder.dimensions)
    row_indices = np.arange(len(ids))
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"], coder.dimensions)
    query_codes = coder.query_codes(query_vectors)
    top_rows = np.full((len(query_vectors), k), -1)
    top_scores = np.zeros((len(query_vectors), k))
    for query, code in enumerate(query_codes):
        candidates = get_candidates(code)
        # Unlike matmul, einsum sums every row in the same order, so duplicate vectors tie exactly.
        rows = row_indices[candidates]
        scores = np.einsum("ij,j->i", vectors[candidates], query_vectors[query])
        min_score = np.partition(scores, -k - 1)[-k - 1] if len(rows) > k else -np.inf
        shortlist = np.flatnonzero(
            (scores >= min_score) & (ids[rows] != query_ids[query])
        )
        top_k = shortlist[np.lexsort((ids[rows[shortlist]], -scores[shortlist]))[:k]]
        top_rows[query, : len(top_k)], top_scores[query, : len(top_k)] = (
            rows[top_k],
            scores[top_k],
        )
    has_match = top_rows >= 0
    query = np.nonzero(has_match)[0]
    row = top_rows[has_match]
    return pa.table(
        {
            "query_id": query_ids[query],
            "vec_id": ids[row],
            "score": top_scores[has_match],
            "hamming": np.bitwise_count(query_codes[query] ^ codes[row]).astype(
                np.int64
            ),
        }
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query. Spark applies the limit within each task first."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
