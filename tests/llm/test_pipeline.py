"""Tests that each corpus pipeline stage processes the full output of the previous stage."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lakemart.llm import queries
from lakemart.sources.datasets import read_dataset
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_colliding_columns,
)
from tests.support import assert_rows


def collect_stage_outputs(spark, docs, scratch) -> list[list]:
    """Collect each stage's output, asserting that all but the last stage preserve the schema."""
    outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = scratch.store(stage(spark, docs, ""))
        outputs.append(docs.collect())
    return outputs


def test_removes_low_quality_and_duplicate_text_and_keeps_clean_documents(
    spark, scratch
):
    clean = {doc_id: prose(300, doc_id) for doc_id in range(20)} | {
        20: prose(150_000, 20)
    }
    passage = prose(60, 99)
    overlapping = {
        n: f"{prose(90, n)} a{n}\n{passage}\nb{n} {prose(90, n + 9)}" for n in (30, 31)
    }
    duplicates = [(40, clean[1]), (41, f"{clean[20]} Edited."), (2, clean[2])]
    low_quality = [
        *((50 + n, junk(90, n)) for n in range(4)),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    ids, texts = zip(
        *clean.items(), *overlapping.items(), *duplicates, *low_quality, strict=True
    )
    sources = [("a", "b", None)[(doc_id or 0) % 3] for doc_id in ids]
    docs = with_colliding_columns(documents(spark, texts, ids, sources))
    filtered, deduped, span_deduped, mixed, encoded = collect_stage_outputs(
        spark, docs, scratch
    )

    assert sorted(row.doc_id for row in filtered) == sorted(
        [*clean, *overlapping, 40, 41, 2]
    )
    assert sorted(row.doc_id for row in deduped) == [*clean, *overlapping]
    expected_texts = clean | {
        n: text.replace(f"{passage}\n", "") for n, text in overlapping.items()
    }
    assert {row.doc_id: row.text for row in span_deduped} == expected_texts
    small_source_counts = Counter(row.doc_id for row in mixed if row.source)
    assert small_source_counts == {
        doc_id: 3 for doc_id in expected_texts if doc_id % 3 < 2
    }
    for row in mixed:
        assert expected_texts[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    expected_tokens = sorted((row.doc_id, tokenizer.encode(row.text)) for row in mixed)
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected_tokens


def test_every_stage_handles_edge_cases_and_empty_input(spark):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS * 2,
        [None, 1] * len(EDGE_CASE_TEXTS),
        [None] * 2 * len(EDGE_CASE_TEXTS),
    )
    non_blank_count = 2 * sum(
        bool(brute_force.split_words(text)) for text in EDGE_CASE_TEXTS
    )
    expected_counts = [
        0,
        non_blank_count // 2 + 1,
        docs.count(),
        non_blank_count,
        docs.count(),
    ]
    for (_, stage), expected_count in zip(
        corpus_pipeline.STAGES, expected_counts, strict=True
    ):
        assert len(stage(spark, docs, "").collect()) == expected_count
        assert_rows(stage(spark, docs.limit(0), ""))


def test_run_encodes_source_documents(spark, small_dir):
    encoded = corpus_pipeline.run(spark, small_dir).collect()
    input_ids = {
        row.doc_id for row in read_dataset(spark, small_dir, "documents").collect()
    }
    assert (
        len(input_ids) / 2
        < len({row.doc_id for row in encoded} & input_ids)
        < len(input_ids)
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in encoded)
