"""Predefined queries that run the corpus operators on a directory of tables.

Each query takes ``(spark, data_dir)``. The directory contains ``documents``, ``labels``,
``embeddings`` and ``pages`` as ``<name>.parquet``. Tokenizer files are loaded from
``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from lakemart.errors import ParameterError
from lakemart.llm import sentence_pieces
from lakemart.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from lakemart.llm.neighbours import nearest_neighbours
from lakemart.llm.piece_model import PieceModel
from lakemart.llm.quality_classifier import fit_classifier
from lakemart.llm.quality_rules import score_documents
from lakemart.llm.sharding import assign_shards, shard_of
from lakemart.llm.simhash import near_duplicate_groups
from lakemart.llm.substring_dedup import find_repeats
from lakemart.llm.token_files import read_tokens, write_tokens
from lakemart.llm.url_filters import ALLOW, BLOCK, classify_pages, create_rule_table
from lakemart.llm.words import normalize_whitespace
from lakemart.sources.datasets import read_dataset
from lakemart.sources.scratch import Scratch

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
MAX_EPOCHS = 3
NUM_SHARDS = 40
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
REPEAT_WORDS = 35
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
NUM_FOLDS = 5
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path to a tokenizer file."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ParameterError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(base_dir, filename)


def encode_with_default_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, token count and round-trip check result."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_df = sentence_pieces.encode(docs, model, verify=True)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "ids", n_tokens, "round_trip")


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix the size of the input corpus, assigning the default source weights round-robin."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), max_epochs=MAX_EPOCHS
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the SentencePiece model and verify the round trip."""
    return encode_with_default_model(
        read_dataset(spark, data_dir, "documents"), tokenizer_dir
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the default mix uses from each document, with its source's target."""
    return build_default_mix(read_dataset(spark, data_dir, "documents")).usage()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, filter decision and probability of being good."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = score_documents(read_dataset(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *stat_cols, "base_failed", "kept", "quality")


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard assignment if one shard were added.

    Record size is the text length in bytes plus 16. The value ``key`` in the ``law`` column means
    that placement depends only on the id and the number of shards.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_dataset(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(Scratch(spark).store(records), "doc_id", NUM_SHARDS)
    return sharded_df.withColumn("grown_shard", shard_of("doc_id", NUM_SHARDS + 1))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by 20."""
    vectors = read_dataset(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return nearest_neighbours(vectors, query_vectors, NUM_NEIGHBOURS)


def token_blocks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    output_dir = f"{Scratch(spark).path}/tokens"
    docs = read_dataset(spark, data_dir, "documents")
    write_tokens(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    tokens_df = read_tokens(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and remaining text digest."""
    deduped_df = find_repeats(read_dataset(spark, data_dir, "documents"), REPEAT_WORDS)
    digest = sha2(normalize_whitespace(col("text")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_dataset(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the held-out labels."""
    docs = read_dataset(spark, data_dir, "documents")
    train_labels = read_dataset(spark, data_dir, "labels").filter(~_is_held_out())
    classifier = fit_classifier(
        docs,
        train_labels.select("doc_id", col("quality").alias("label")),
        metadata=["n_chars"],
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return classifier.score(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its own URL or its aliases' URLs."""
    return classify_pages(
        read_dataset(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
