"""Near-duplicate detection using SimHash fingerprints and a meet-in-the-middle join.

Two fingerprints within Hamming distance ``d`` share a bit-flipped variant about ``d / 2`` bits from
each. Each distinct fingerprint therefore emits the variants in its Hamming ball of half that radius,
and a shuffle on the variant co-locates all near-duplicates. Only close fingerprints can share a join
key, so the work scales linearly with the corpus and there are no hot keys.

For an odd distance ``2h + 1``, one side must flip one bit beyond the ball's radius. One of the two
fingerprints has at least ``h + 1`` of the differing bits set, so these extra variants only need to
clear set bits. At distance 3 this yields about 570 variants instead of 2,081, with no loss of recall.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
)

from lakemart.errors import ParameterError
from lakemart.llm.batches import map_batches, expand_ranges
from lakemart.llm.components import connected_components
from lakemart.llm.rows import (
    to_keyed_documents,
    compute_num_tasks,
    from_keyed_documents,
)
from lakemart.llm.words import Words
from lakemart.operators.joins import lookup_join
from lakemart.sources.scratch import Scratch

_BITS = 64
_HASH_SEED = 42

# Above this distance, a Hamming ball can contain hundreds of thousands of variants.
_MAX_HAMMING_DISTANCE = 5

# Limits the size of the hash table that each task builds for the variant join.
_BALL_VARIANTS_PER_TASK = 400_000


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` for each row.

    ASCII letters are lowercased, and every shingle of ``shingle_words`` words is hashed with XXH64,
    including duplicates. A fingerprint bit is set if it is set in more than half of the hashes. A
    shorter text forms a single shingle; a text that is null or has no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ParameterError("a shingle has at least one word")

    def process_batch(batch: pa.RecordBatch) -> dict:
        return {"fingerprint": _fingerprint_batch(batch["text"], shingle_words)}

    texts = docs.select("doc_id", col("text").cast("string"))
    return map_batches(texts, process_batch, ["doc_id"], "fingerprint long")


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    shingle_sizes = np.clip(words.counts(), 1, shingle_words)
    shingle_counts = words.counts() - shingle_sizes + 1
    shingles = words.phrases(
        expand_ranges(words.bounds[:-1], shingle_counts),
        np.repeat(shingle_sizes, shingle_counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )

    # Count set bits one byte at a time: multiply each text's byte histogram by a bit lookup table.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    histogram_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    result = np.empty((len(texts), _BITS // 8), np.uint8)
    for byte_index, byte_values in enumerate(
        hashes.view(np.uint8).reshape(-1, _BITS // 8).T
    ):
        histograms = np.bincount(
            histogram_offsets + byte_values, minlength=256 * len(texts)
        )
        bit_counts = histograms.reshape(-1, 256) @ byte_to_bits
        result[:, byte_index] = np.packbits(2 * bit_counts > shingle_counts[:, None])
    return result.view("<i8").ravel()


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return verified pairs ``(a, b)`` that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints_df`` must be unique on ``fingerprint``. Fingerprints that share a variant are
    each paired with the smallest one whose Hamming ball contains it, rather than with one another.
    This yields the same connected components with at most one pair per emitted variant.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ParameterError(
            f"the bit distance must be from 0 to {_MAX_HAMMING_DISTANCE}"
        )
    radius, is_odd = divmod(max_distance, 2)
    ball_masks = [mask for num_bits in range(radius + 1) for mask in _masks(num_bits)]
    extra_masks = _masks(radius + 1) if is_odd else []
    num_partitions = compute_num_tasks(
        fingerprints_df.sparkSession,
        fingerprints_df.count() * len(ball_masks),
        _BALL_VARIANTS_PER_TASK,
    )
    partitioned_df = fingerprints_df.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    fingerprint = col("fingerprint")
    mask = col("mask")

    def generate_variants(masks: list[int]) -> DataFrame:
        mask_array = expr(f"array({', '.join(f'{value}L' for value in masks)})")
        within_radius = bit_count(mask) <= radius
        only_clears_bits = fingerprint.bitwiseAND(mask) == mask
        return (
            partitioned_df.withColumn("mask", explode(mask_array))
            .filter(within_radius | only_clears_bits)
            .select(fingerprint.bitwiseXOR(mask).alias("variant"), fingerprint)
            .repartition(num_partitions, "variant")
        )

    representatives_df = (
        generate_variants(ball_masks)
        .groupBy("variant")
        .agg(F.min(fingerprint).alias("host"))
    )
    candidates_df = generate_variants(ball_masks + extra_masks).join(
        representatives_df.hint("shuffle_hash"), "variant"
    )
    distance = bit_count(fingerprint.bitwiseXOR(col("host")))
    return (
        candidates_df.filter(distance.between(1, max_distance))
        .select(
            least(fingerprint, "host").alias("a"),
            greatest(fingerprint, "host").alias("b"),
        )
        .distinct()
    )


def _masks(num_bits: int) -> list[int]:
    """Return all signed 64-bit integers with exactly ``num_bits`` bits set."""
    bits = [*(1 << bit_index for bit_index in range(_BITS - 1)), -(1 << (_BITS - 1))]
    return [sum(set_bits) for set_bits in combinations(bits, num_bits)]


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts that are null or have no
    words share fingerprint zero and are linked like any others. Duplicate rows are preserved.
    ``component_id`` is null only if all ids in the group are null. Other columns are ignored, and
    empty input returns an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    fingerprints_df = scratch.store(compute_fingerprints(docs, shingle_words))
    distinct_df = scratch.store(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = connected_components(
        find_near_duplicate_pairs(distinct_df, max_distance)
    )
    members_df = scratch.store(
        distinct_df.join(
            components_df.toDF("fingerprint", "component"), "fingerprint", "left"
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids_df = scratch.store(
        members_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    lookup_df = lookup_join(members_df, component_ids_df, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints_df, lookup_df, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per near-duplicate group (the smallest ``doc_id``), preserving all columns."""
    keyed_df = to_keyed_documents(docs)
    groups = near_duplicate_groups(
        keyed_df.select(col("key").alias("doc_id"), "text"), shingle_words, max_distance
    )
    duplicates_df = groups.filter(col("doc_id") != col("component_id"))
    deduped_df = keyed_df.join(
        duplicates_df.select(col("doc_id").alias("key")), "key", "left_anti"
    )
    return from_keyed_documents(deduped_df, docs.columns)
