"""Tests that rendezvous hashing respects shard weights and minimizes record reassignment."""

import math
import zlib
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from lakemart.errors import ParameterError
from lakemart.llm import queries
from lakemart.llm.sharding import assign_shards, moved_records, shard_of, write_shards
from lakemart.sources.datasets import read_dataset
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_colliding_columns
from tests.support import assert_rows, rows_of


def rendezvous_shard(key: int, num_shards: int) -> int:
    key_hash = xxhash.xxh64_intdigest(str(key), xxhash.xxh64_intdigest(bytes(4), 42))
    hashes = [
        xxhash.xxh64_intdigest(n.to_bytes(4, "little"), key_hash)
        for n in range(num_shards)
    ]
    return min(
        range(num_shards), key=lambda n: -math.log(((hashes[n] >> 12) + 0.5) / 2**52)
    )


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = shard_of("id", {3: 1, 7: 2, 9: 5}).alias("shard")
    counts = dict(spark.range(400_000).groupBy(shard).count().collect())
    assert counts == pytest.approx({3: 50_000, 7: 100_000, 9: 250_000}, rel=0.015)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (5, "to_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1, 1 / 4),
        ({0: 1, 1: 1, 2: 2, 3: 1}, "to_shard", 2, 2 / 5 - 1 / 4),
    ],
)
def test_resharding_moves_records_only_to_or_from_changed_shard(
    spark, after, side, shard, share
):
    moved_counts = rows_of(moved_records(spark.range(20_000), "id", 4, after), side)
    assert moved_counts == pytest.approx({(shard,): share * 20_000}, rel=0.06)


def test_shard_assignment_depends_on_seed_but_not_key_type(spark):
    shard = shard_of("id", 40)
    assert (
        spark.range(500).filter(shard != shard_of(col("id").cast("int"), 40)).isEmpty()
    )
    assert spark.range(500).filter(shard != shard_of("id", 40, seed=1)).count() > 450


def test_assigns_contiguous_slots_and_preserves_columns_for_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, prose(200_000, 1), *["copy"] * 300]
    doc_ids = [None, None, *range(len(EDGE_CASE_TEXTS) - 1), *[5] * 300]
    docs = with_colliding_columns(documents(spark, texts, doc_ids))
    sharded = assign_shards(docs.withColumn("slot", lit("replaced")), "doc_id", 3)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert rows_of(sharded.drop("shard", "slot")) == rows_of(docs)
    assert_contiguous_slots(sharded.collect())
    assert rows_of(assign_shards(docs.repartition(7), "doc_id", 3)) == rows_of(sharded)
    assert_rows(assign_shards(docs.limit(0), "doc_id", 3))


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    write_shards(spark.range(100), "id", 3, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(stored, *((key, rendezvous_shard(key, 3)) for key in range(100)))


@pytest.mark.parametrize("shards", [0, {}, {1: 0}, {1: math.nan}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ParameterError):
        shard_of("id", shards)


def test_query_matches_reference_implementation(spark, odd_dir):
    result = queries.rendezvous_shards(spark, odd_dir)
    assert_contiguous_slots(result.collect())
    docs = read_dataset(spark, odd_dir, "documents").collect()
    payloads = {row.doc_id: (row.text or "").encode() for row in docs}
    assert_rows(
        result.drop("slot"),
        *(
            (
                key,
                len(data) + 16,
                zlib.crc32(data),
                "key",
                rendezvous_shard(key, 40),
                rendezvous_shard(key, 41),
            )
            for key, data in payloads.items()
        ),
    )
