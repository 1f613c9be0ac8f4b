"""Tests for source mixing targets and Sainte-Laguë block allocation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakemart.errors import ParameterError
from lakemart.llm import queries
from lakemart.llm.mixing import mix_sources, assign_cyclic_weights
from lakemart.sources.datasets import read_dataset
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_colliding_columns,
)
from tests.support import (
    PYTHON_OPERATORS,
    assert_rows,
    executed_plans,
    find_operators,
    rows_of,
)


def weights(spark, *rows: tuple):
    return table(spark, "source string, weight double", rows)


@pytest.fixture(scope="module")
def three_sources(spark):
    """Create three sources, each with 20 documents totalling 400 words."""
    texts = [prose(10 + 20 * (seed % 2), seed) for seed in range(60)]
    return documents(spark, texts, sources=[name for name in "abc" for _ in range(20)])


def test_block_allocation_matches_sainte_lague_per_shard(spark):
    source_weights = {"a": 53, "b": 24, "c": 23}
    docs = documents(
        spark, [prose(400, seed) for seed in range(30)], sources="abc" * 10
    )
    mix = mix_sources(
        docs, weights(spark, *source_weights.items()), block_words=8, shard_blocks=7
    )
    block_sources = brute_force.sainte_lague(source_weights, 1500)
    quotas = Counter((block // 7, source) for block, source in enumerate(block_sources))
    assert_rows(
        mix.quotas(), *((*key, block_count) for key, block_count in quotas.items())
    )
    block_sizes_df = mix.spans().groupBy("block", "source").agg(F.sum("n_words"))
    assert_rows(
        block_sizes_df,
        *((block, source, 8) for block, source in enumerate(block_sources)),
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, three_sources):
    def collect_usage(docs, seed: int):
        weights_df = weights(spark, ("a", 1), ("b", 1), ("c", 1))
        return rows_of(
            mix_sources(docs, weights_df, share=0.5, seed=seed).usage(),
            "doc_id",
            "taken",
        )

    baseline = collect_usage(three_sources, 0)
    assert (
        collect_usage(three_sources.repartition(5), 0)
        == baseline
        != collect_usage(three_sources, 1)
    )
    assert sum(word_count for _, word_count in baseline) == 600


def test_sources_without_valid_weights_are_not_sampled(spark, three_sources):
    weights_df = weights(
        spark, ("a", 1), ("a", 1), ("b", None), ("b", float("nan")), ("b", -1), ("x", 5)
    )
    usage_df = mix_sources(three_sources, weights_df, max_epochs=2).usage()
    totals_df = usage_df.groupBy("source", "target").sum("taken")
    assert_rows(totals_df, ("a", 800.0, 800), ("b", 0.0, 0), ("c", 0.0, 0))


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "\U0001f642", "\uff5e", "", "b", "null"]
    weights_df = assign_cyclic_weights(
        documents(spark, [""] * len(sources), sources=sources), (1, 2, 3)
    )
    order = ["", "B", "b", "null", "\uff5e", "\U0001f642", None]
    assert_rows(weights_df, *((source, 1.0 + i % 3) for i, source in enumerate(order)))


def test_mixing_handles_edge_cases_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "a copy", "a copy", prose(200_000, 1)]
    ids = [None, None, *range(len(EDGE_CASE_TEXTS) - 2), 50, 50, 60]
    sources = [None] * len(EDGE_CASE_TEXTS) + ["small", "small", "large"]
    docs = with_colliding_columns(documents(spark, texts, ids, sources))
    mix = queries.build_default_mix(docs)
    mixed = mix.documents().collect()
    usage = mix.usage().collect()
    assert len(usage) == len(texts)
    assert list(mixed[0].asDict()) == docs.columns and mixed[0]["size"] == "own size"

    (truncated,) = [row.text for row in mixed if row.source == "large"]
    (large_usage,) = [row for row in usage if row.source == "large"]
    assert (
        texts[-1].startswith(truncated)
        and len(brute_force.split_words(truncated)) == large_usage.taken
    )
    assert large_usage.taken == pytest.approx(large_usage.target, rel=0.002)
    text_counts = Counter(row.text for row in mixed if row.source != "large")
    assert text_counts == Counter(
        [text for text in texts[:-1] if brute_force.split_words(text)] * 3
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mix = queries.build_default_mix(documents(spark, texts))
    assert_rows(
        mix.usage(), *((doc_id, 0, 0, 0.0, 0, "web") for doc_id in range(len(texts)))
    )
    assert_rows(mix.documents())


def test_rejects_zero_max_epochs(spark, three_sources):
    with pytest.raises(ParameterError):
        mix_sources(three_sources, weights(spark), max_epochs=0)


def test_query_meets_capped_targets_without_python_udfs(spark, odd_dir):
    with executed_plans(spark) as plans:
        usage = queries.source_mix(spark, odd_dir).collect()
    assert not find_operators(plans, PYTHON_OPERATORS)

    docs = read_dataset(spark, odd_dir, "documents").collect()
    sizes = {row.doc_id: len(brute_force.split_words(row.text)) for row in docs}
    source_sizes = defaultdict(int)
    sampled_words = defaultdict(int)
    for row in docs:
        source_sizes[row.source] += sizes[row.doc_id]
    order = sorted(source_sizes, key=lambda source: (source is None, source))
    source_weights = {source: 1 + i % 3 for i, source in enumerate(order)}
    targets = brute_force.capped_targets(
        source_sizes, source_weights, sum(sizes.values()), 3
    )
    assert sorted((row.doc_id, row.size) for row in usage) == sorted(sizes.items())
    for row in usage:
        assert row.source_size == source_sizes[row.source] and row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.01)
