"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Executors extract features from the full texts. The model is fitted on a bounded sample of the
labelled rows and then sent to the tasks, which score every document in one pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col

from lakemart.errors import ParameterError
from lakemart.functions.columns import column
from lakemart.llm.batches import map_batches, lengths_to_offsets
from lakemart.llm.factorisation_machine import FactorisationMachine, SparseRows
from lakemart.llm.model_files import read_arrays, write_arrays
from lakemart.llm.rows import bounded_sample
from lakemart.llm.text_statistics import text_statistics
from lakemart.llm.words import Words
from lakemart.operators.dedup import dedup_keep_first

# Structural features, as (numerator, denominator) pairs of text statistics.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_repeat_words", "n_words"),
)

# Dense features are standardised. These bounds prevent near-constant features and outliers from
# dominating the score.
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class _Features:
    """Per-document features: an L2-normalised sparse hashed word vector and dense ``measures``."""

    offsets: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    measures: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, word_buckets: int) -> "_Features":
        words = Words.of(batch["text"])
        keys = words.owners() * word_buckets + (words.hashes() % word_buckets).astype(
            np.int64
        )
        keys, counts = np.unique(keys, return_counts=True)
        doc_indices, buckets = np.divmod(keys, word_buckets)
        weights = np.sqrt(counts / words.counts()[doc_indices]).astype(np.float32)

        stats = text_statistics(words)
        ratios = [
            stats[numer] / np.maximum(stats[denom], 1) for numer, denom in _RATIOS
        ]
        metadata = batch["metadata"].flatten().to_numpy(zero_copy_only=False)
        dense = np.column_stack([*ratios, metadata.reshape(len(batch), -1)])
        offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        return cls(offsets, buckets, weights, np.sign(dense) * np.log1p(np.abs(dense)))

    def as_columns(self) -> dict:
        return {
            "buckets": pa.LargeListArray.from_arrays(self.offsets, self.buckets),
            "weights": pa.LargeListArray.from_arrays(self.offsets, self.weights),
            "measures": list(self.measures),
        }

    @classmethod
    def from_columns(cls, table: pa.Table, n_dense: int) -> "_Features":
        buckets, weights, dense = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("buckets", "weights", "measures")
        )
        offsets = lengths_to_offsets(pc.list_value_length(table["buckets"]).to_numpy())
        return cls(offsets, buckets, weights, dense.reshape(-1, n_dense))

    def rows(self, mean: np.ndarray, stddev: np.ndarray) -> SparseRows:
        """Build sparse rows of standardised dense features followed by hashed word features."""
        n_docs, n_dense = self.measures.shape
        scaled = np.where(
            np.isfinite(self.measures), (self.measures - mean) / stddev, 0
        )
        scaled = np.clip(scaled, -_MAX_Z_SCORE, _MAX_Z_SCORE)
        insert_positions = np.repeat(self.offsets[:-1], n_dense)
        return SparseRows(
            self.offsets + n_dense * np.arange(n_docs + 1),
            np.insert(
                self.buckets + n_dense,
                insert_positions,
                np.tile(np.arange(n_dense), n_docs),
            ),
            np.insert(self.weights, insert_positions, scaled.ravel()),
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. Its size depends on the bucket count and rank, not on the corpus."""

    machine: FactorisationMachine
    word_buckets: int
    metadata: Sequence[str]
    centre: np.ndarray
    spread: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (the probability of label 1) for every row.

        Scores depend only on the text and metadata columns. Null text is treated as empty, and null
        or non-finite metadata is imputed with the training mean. Duplicate rows are preserved, and
        empty input produces an empty result.
        """
        model = self.machine
        word_buckets = self.word_buckets
        mean = self.centre
        stddev = self.spread

        def score_batch(batch: pa.RecordBatch) -> dict:
            rows = _Features.of(batch, word_buckets).rows(mean, stddev)
            return {"score": model.probabilities(rows)}

        return map_batches(
            _select_inputs(docs, self.metadata), score_batch, ["doc_id"], "score double"
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory, so that later corpora get comparable scores."""
        arrays = asdict(self)
        model_arrays = arrays.pop("machine")
        write_arrays(spark, path, arrays | model_arrays)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load the classifier saved at ``path`` by :meth:`write`."""
        arrays = read_arrays(spark, path)
        return cls(
            FactorisationMachine(float(arrays["bias"]), arrays["parameters"]),
            int(arrays["word_buckets"]),
            tuple(arrays["metadata"].tolist()),
            arrays["centre"],
            arrays["spread"],
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_rows: int = 8000,
    word_buckets: int = 1 << 15,
    rank: int = 8,
    epochs: int = 4,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier that predicts ``label`` (0 or 1) from text and numeric ``metadata`` columns.

    Labels are joined on ``doc_id``, and at most ``sample_rows`` labelled documents are sampled by
    id hash. Only their features are collected to the driver: at most ``word_buckets`` values per
    document, plus a few dense features.

    Null ids, invalid labels and ids with conflicting labels are dropped. Documents are deduplicated
    by id. If there are no labelled documents, every score is 0.5.
    """
    if min(sample_rows, word_buckets, rank, epochs) < 1:
        raise ParameterError(
            "the sample size, buckets, rank and epochs must be positive"
        )
    label = col("label").cast("double")
    mean_labels = (
        labels.filter(label.isin(0, 1)).groupBy("doc_id").agg(avg(label).alias("label"))
    )
    valid_labels = mean_labels.filter(label.isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(
        valid_labels, "doc_id", sample_rows, valid_labels.count(), seed
    )
    labelled_docs = _select_inputs(docs, metadata).join(
        broadcast(sampled_labels), "doc_id"
    )
    doc_features = map_batches(
        labelled_docs,
        lambda batch: _Features.of(batch, word_buckets).as_columns(),
        ["doc_id", "label"],
        "buckets array<int>, weights array<float>, measures array<double>",
    )
    sample = dedup_keep_first(
        doc_features, ["doc_id"], ["measures", "buckets", "weights"]
    )
    sample = sample.toArrow().sort_by("doc_id")

    features = _Features.from_columns(sample, len(_RATIOS) + len(metadata))
    dense = np.ma.masked_invalid(features.measures)
    mean = dense.mean(axis=0).filled(0)
    stddev = np.maximum(dense.std(axis=0).filled(0), _MIN_STDDEV)
    model = FactorisationMachine.fit(
        features.rows(mean, stddev),
        sample["label"].to_numpy(),
        len(mean) + word_buckets,
        rank,
        epochs,
        seed,
    )
    return QualityClassifier(model, word_buckets, tuple(metadata), mean, stddev)


def _select_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    values = array(*(column(name).try_cast("double") for name in metadata))
    return docs.select(
        "doc_id",
        col("text").cast("string"),
        values.cast("array<double>").alias("metadata"),
    )
