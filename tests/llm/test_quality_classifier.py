"""Tests for factorisation machine correctness and classifier accuracy on held-out documents."""

import math
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lakemart.llm import queries
from lakemart.llm.factorisation_machine import FactorisationMachine, SparseRows
from lakemart.llm.quality_classifier import QualityClassifier, fit_classifier
from lakemart.sources.datasets import read_dataset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    table,
    with_colliding_columns,
)
from tests.support import assert_rows, rows_of

LABEL_SCHEMA = "doc_id long, label int"
SPARSE_ROW = SparseRows(
    np.array([0, 4]), np.array([0, 2, 3, 5]), np.array([1.0, -0.5, 2.0, 0.3])
)
FM_MODEL = FactorisationMachine(0.2, np.random.default_rng(1).normal(size=(6, 4)) / 2)


def collect_scores(classifier, docs) -> np.ndarray:
    return np.array(
        [row.score for row in classifier.score(docs).orderBy("doc_id").collect()]
    )


def test_linear_time_score_matches_pairwise_sum():
    terms = FM_MODEL.parameters[SPARSE_ROW.features] * SPARSE_ROW.values[:, None]
    logit = (
        FM_MODEL.bias
        + terms[:, 0].sum()
        + sum(a @ b for a, b in combinations(terms[:, 1:], 2))
    )
    assert FM_MODEL.probabilities(SPARSE_ROW) == pytest.approx(
        [1 / (1 + math.exp(-logit))]
    )


def test_gradients_match_finite_differences():
    _, gradients = FM_MODEL.gradients(SPARSE_ROW, np.array([1]))
    for (i, j), gradient in np.ndenumerate(gradients):
        perturbed_params = FM_MODEL.parameters.copy()
        perturbed_params[SPARSE_ROW.features[i], j] += 1e-6
        perturbed_prob = FactorisationMachine(
            FM_MODEL.bias, perturbed_params
        ).probabilities(SPARSE_ROW)[0]
        loss_delta = math.log(FM_MODEL.probabilities(SPARSE_ROW)[0] / perturbed_prob)
        assert loss_delta / 1e-6 == pytest.approx(gradient, abs=1e-4)


def test_feature_interactions_learn_xor():
    bits = np.random.default_rng(2).integers(0, 2, (400, 2))
    rows = SparseRows(np.arange(0, 801, 2), (bits + [0, 2]).ravel(), np.ones(800))
    labels = bits[:, 0] ^ bits[:, 1]
    model = FactorisationMachine.fit(rows, labels, features=4, rank=4, epochs=1, seed=0)
    assert np.abs(model.probabilities(rows) - labels).max() < 0.2


@pytest.mark.parametrize("signal", ["words", "structure", "metadata"])
def test_classifier_learns_from_each_feature_type(spark, signal):
    labels = np.arange(400) % 3 > 0
    spam = "buy cheap pills now win big cash"
    negative_generators = {
        "words": lambda size, seed: f"{prose(size, seed)} {spam}",
        "structure": junk,
    }
    texts = [
        (prose if label else negative_generators.get(signal, prose))(
            30 + seed % 37, seed
        )
        for seed, label in enumerate(labels)
    ]
    links = (
        (col("doc_id") % 3 > 0).cast("int") * 50 if signal == "metadata" else lit(None)
    )
    docs = documents(spark, texts).withColumn("in links", links)
    labels_df = table(spark, LABEL_SCHEMA, enumerate(labels[:300].astype(int).tolist()))
    scores = collect_scores(
        fit_classifier(docs, labels_df, ["in links"], sample_rows=250), docs
    )
    assert np.mean((scores[300:] > 0.5) == labels[300:]) >= 0.95


@pytest.mark.parametrize("metadata", [(), ("n_chars",)])
def test_classifier_round_trip_preserves_scores(spark, tmp_path, metadata):
    docs = documents(spark, [prose(60, 1), junk(60, 2), prose(90, 3), None])
    fitted = fit_classifier(
        docs, table(spark, LABEL_SCHEMA, [(0, 1), (1, 0)]), metadata
    )
    fitted.write(spark, str(tmp_path / "model"))
    loaded = QualityClassifier.read(spark, str(tmp_path / "model"))
    assert loaded.metadata == metadata
    assert (
        collect_scores(loaded, docs).tolist() == collect_scores(fitted, docs).tolist()
    )


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(250_000, 1),
        junk(80, 1),
        junk(80, 1),
        prose(80, 2),
    ]
    docs = with_colliding_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 20, 21, 21, None])
    )
    invalid_labels = [(1, None), (2, 7), (3, 0), (3, 1), (None, 1), (99, 1)]
    labels = [(0, 0), (20, 1), (21, 0), (21, 0), *invalid_labels]
    classifier = fit_classifier(docs, table(spark, LABEL_SCHEMA, labels), ["n_chars"])
    scores = collect_scores(classifier, docs)
    assert len(scores) == len(texts) and ((scores >= 0) & (scores <= 1)).all()
    assert scores[-1] == scores[-2] < 0.5 < scores[-3]
    assert_rows(classifier.score(docs.limit(0)))

    untrained = fit_classifier(docs.limit(0), table(spark, LABEL_SCHEMA, []))
    assert set(collect_scores(untrained, docs)) == {0.5}


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    result_df = queries.quality_scores(spark, data_dir)
    docs, labels_df = (
        read_dataset(spark, data_dir, name) for name in ("documents", "labels")
    )
    rows = result_df.collect()
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    assert len(rows) == docs.count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) >= 0.97
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    flipped_df = labels_df.withColumn(
        "quality", col("quality").bitwiseXOR(is_held_out.cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    masked_docs = docs.withColumns({"lang": lit("xx"), "source": lit("other")})
    masked_docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_of(queries.quality_scores(spark, str(tmp_path))) == rows_of(result_df)
