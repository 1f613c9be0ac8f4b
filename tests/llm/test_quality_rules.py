"""Tests for exact text statistics and the label model's unsupervised accuracy estimates."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from lakemart.errors import ParameterError
from lakemart.llm import queries
from lakemart.llm.quality_rules import (
    Rule,
    compute_rule_votes,
    drop_low_quality,
    fit_label_model,
    score_documents,
)
from lakemart.llm.text_statistics import text_statistics
from lakemart.llm.words import Words
from lakemart.sources.datasets import read_dataset
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_colliding_columns,
)
from tests.support import assert_rows, find_operators, get_physical_plan, rows_of

repetitive_texts = st.lists(
    st.sampled_from(["a ", "a ", "a\n", "b "]), max_size=60
).map("".join)


def assert_base_statistics(row, text: str | None) -> None:
    expected = brute_force.base_statistics(text)
    assert {name: row[name] for name in expected} == expected
    failed = (
        expected["n_words"] < 20
        or 100 * expected["n_repeat_words"] > 30 * expected["n_words"]
    )
    assert row.base_failed == failed and not (failed and row.kept)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text() | repetitive_texts, min_size=1
    )
)
def test_statistics_match_brute_force(texts):
    actual = text_statistics(Words.of(pa.array(texts, pa.string())))
    for i, text in enumerate(texts):
        words = brute_force.split_words(text)
        expected = brute_force.base_statistics(text) | {
            "n_distinct_words": len(set(words)),
            "n_top_word": max(map(words.count, words), default=0),
            "n_echo_words": sum(a == b for a, b in zip(words, words[1:], strict=False)),
        }
        assert {name: actual[name][i] for name in expected} == expected


def test_label_model_estimates_accuracies_from_rule_agreement(spark):
    rng = np.random.default_rng(1)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.55}
    true_labels = np.where(rng.random(40_000) < 0.7, 1, -1)
    votes = {
        name: np.where(
            rng.random(len(true_labels)) < accuracy, true_labels, -true_labels
        )
        * (rng.random(len(true_labels)) < 0.6)
        for name, accuracy in accuracies.items()
    }
    votes_df = spark.createDataFrame(pa.table(votes)).select(struct("*").alias("votes"))
    model = fit_label_model(votes_df)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)

    conflicts_df = votes_df.filter(
        "votes.a = 1 AND votes.b = 0 AND votes.c = -1 AND votes.d = -1"
    )
    assert conflicts_df.select(model.posterior(col("votes"))).first()[0] > 0.9


def test_rejects_low_quality_text_but_keeps_prose_failing_one_rule(spark):
    with_prices = prose(200, 99).replace(". ", " $$. ")
    texts = [
        with_prices,
        *(prose(80, n) for n in range(40)),
        *(junk(80, n) for n in range(12)),
    ]
    scored_rows = score_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.kept for row in scored_rows] == [True] * 41 + [False] * 12
    assert scored_rows[0].votes.symbols == -1


@pytest.mark.parametrize(("make", "kept"), [(prose, True), (junk, False)])
def test_single_class_corpus_is_classified_uniformly(spark, make, kept):
    scored_df = score_documents(
        documents(spark, [make(30 + 5 * seed, seed) for seed in range(200)])
    )
    assert rows_of(scored_df, "kept") == {(kept,): 200}


def test_edge_cases_are_scored_and_filtering_preserves_columns(spark):
    clean_text = prose(50, 1)
    long_text = prose(300_000, 2)
    texts = [*EDGE_CASE_TEXTS, clean_text, long_text, f"{long_text[:99_999]} " * 3]
    for row in score_documents(
        with_colliding_columns(documents(spark, texts))
    ).collect():
        assert_base_statistics(row, texts[row.doc_id])
        assert row.kept == (texts[row.doc_id] in (clean_text, long_text))

    texts = [clean_text, clean_text, junk(50, 1), clean_text, None]
    ids = [1, 1, 1, None, None]
    docs = with_colliding_columns(documents(spark, texts, ids))
    assert rows_of(drop_low_quality(docs)) == rows_of(
        docs.filter(col("text") == clean_text)
    )
    assert_rows(drop_low_quality(docs.limit(0)))


def test_filtering_avoids_shuffle_and_matches_scoring(spark, as_if_large):
    docs = documents(
        spark, [make(80, seed) for seed in range(12) for make in (prose, junk)]
    )
    filtered_df = drop_low_quality(docs)
    assert not find_operators([get_physical_plan(filtered_df)], ["Exchange", "Join"])
    assert rows_of(filtered_df, "doc_id") == rows_of(
        score_documents(docs).filter("kept"), "doc_id"
    )
    assert rows_of(filtered_df) == rows_of(docs.filter("doc_id % 2 = 0"))


def test_fitted_model_filters_streaming_input(spark, tmp_path):
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "good", "progress")
    )
    train_docs = documents(
        spark, [make(80, seed) for seed in range(12) for make in (prose, junk)]
    )
    model = fit_label_model(compute_rule_votes(train_docs))
    documents(spark, [prose(60, 50), junk(60, 50), None]).write.parquet(input_dir)
    filtered_df = drop_low_quality(
        spark.readStream.schema(train_docs.schema).parquet(input_dir), model=model
    )
    writer = filtered_df.writeStream.trigger(availableNow=True)
    writer.start(
        output_dir, "parquet", checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert_rows(
        spark.read.parquet(output_dir).select("doc_id", "text"), (0, prose(60, 50))
    )


def test_rejects_rule_sets_with_too_many_vote_patterns(spark):
    rules = [
        Rule(f"r{n}", bad=f"n_words < {n}", good="n_words > 50") for n in range(20)
    ]
    with pytest.raises(ParameterError):
        score_documents(documents(spark, []), rules)


def test_query_computes_exact_statistics_and_agrees_with_unseen_labels(spark, odd_dir):
    docs, labels_df = (
        read_dataset(spark, odd_dir, name) for name in ("documents", "labels")
    )
    texts = dict(docs.select("doc_id", "text").collect())
    label_rows = labels_df.dropna().collect()
    scored_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, odd_dir).collect()
    }
    assert scored_by_id.keys() == texts.keys()
    for doc_id, row in scored_by_id.items():
        assert_base_statistics(row, texts[doc_id])
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        class_rows = [
            scored_by_id[row.doc_id] for row in label_rows if row.quality == label
        ]
        assert (
            np.mean([row.kept == label for row in class_rows if not row.base_failed])
            >= min_recall
        )
