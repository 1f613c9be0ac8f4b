"""Tests that encoding matches SentencePiece token IDs and decoding restores the input text."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as formats

from lakemart.errors import ParameterError
from lakemart.llm import queries
from lakemart.llm.piece_model import PieceModel
from lakemart.llm.sentence_pieces import decode, decode_ids, encode, encode_texts
from lakemart.llm.suffix_array import occurrences, build_suffix_array
from lakemart.sources.datasets import read_dataset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_colliding_columns,
)
from tests.support import assert_rows, get_physical_plan

symbols = st.integers(1, 3) | st.just(0x110000)


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.load(model_file)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture
def edited(model_file, tmp_path):
    """Return a function that saves a modified copy of the model and returns its path."""

    def save_edited_model(edit_fn) -> str:
        proto = formats.ModelProto.FromString(Path(model_file).read_bytes())
        edit_fn(proto)
        (tmp_path / "edited.model").write_bytes(proto.SerializeToString())
        return str(tmp_path / "edited.model")

    return save_edited_model


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(symbols, min_size=1), st.lists(st.lists(symbols, max_size=9), min_size=1)
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    suffixes = build_suffix_array(np.array(text), len(text)).tolist()
    assert suffixes == sorted(range(len(text)), key=lambda start: text[start:])
    padded = np.array([pattern + [0] * (9 - len(pattern)) for pattern in patterns])
    matches = occurrences(
        np.array(text), padded, np.array([len(pattern) for pattern in patterns])
    )
    assert sorted(zip(*matches, strict=True)) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(text))
        if pattern and text[start : start + len(pattern)] == pattern
    ]


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text() | st.text(" \u2581ae-=.\n"), min_size=1))
def test_encoding_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    assert encode_texts(pa.array(texts), model).tolist() == library.encode(texts)


def test_encoding_matches_sentencepiece_on_concatenated_pieces_and_repeated_chars(
    model, library
):
    rng = random.Random(1)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(259, len(library))]
    texts = [
        "".join(rng.choices(pieces, k=30)).replace("\u2581", "") for _ in range(1500)
    ]
    texts += [*pieces, *(char * length for char in " -=a*.0" for length in range(70))]
    assert encode_texts(pa.array(texts), model).tolist() == library.encode(texts)


@pytest.mark.parametrize("unit", ["a", "=", " ", "-=", "ha", "acgt"])
def test_encoding_matches_sentencepiece_on_long_unsegmented_text(model, library, unit):
    random_text = "".join(random.Random(6).choices(unit, k=3000))
    for text in (
        f"x{unit * 20_001}y",
        random_text,
        *(unit * length for length in range(126, 132)),
    ):
        assert encode_texts(pa.array([text]), model).tolist() == [library.encode(text)]


def test_decoding_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(2)
    candidate_ids = [*range(300), library.piece_to_id("\u2581")]
    sequences = [rng.choices(candidate_ids, k=rng.randint(1, 6)) for _ in range(3000)]
    assert decode_ids(pa.array(sequences), model).tolist() == library.decode(sequences)


def test_unigram_model_selects_highest_scoring_segmentation(edited):
    def convert_to_unigram(proto) -> None:
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        proto.normalizer_spec.remove_extra_whitespaces = True
        rng = random.Random(3)
        for piece in proto.pieces:
            piece.score = -rng.randint(1 << 12, 1 << 14) / 1024

    path = edited(convert_to_unigram)
    texts = [*EDGE_CASE_TEXTS[1:], prose(200, 1), "=" * 701, "ha" * 400]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert encode_texts(pa.array(texts), PieceModel.load(path)).tolist() == expected


def test_unknown_characters_map_to_unk_id_without_byte_fallback(edited):
    def disable_byte_fallback(proto) -> None:
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]

    path = edited(disable_byte_fallback)
    texts = list(EDGE_CASE_TEXTS[1:])
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert encode_texts(pa.array(texts), PieceModel.load(path)).tolist() == expected


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
@pytest.mark.parametrize("spanning", [[], ["of\u2581the", "a b"]])
def test_user_defined_pieces_match_sentencepiece_and_round_trip(edited, kind, spanning):
    # Synthetic special tokens. Some overlap, and one contains an out-of-vocabulary character.
    special_tokens = [
        "<turn>",
        "<turn>>",
        "n><t",
        "\n",
        "\U0001f9ff!",
        "\u2581<eot>",
        *spanning,
    ]

    def add_special_tokens(proto) -> None:
        user_defined_type = formats.ModelProto.SentencePiece.USER_DEFINED
        proto.trainer_spec.model_type = getattr(proto.trainer_spec, kind)
        rng = random.Random(4)
        for piece in proto.pieces:
            if kind == "UNIGRAM":
                piece.score = -rng.randint(1 << 12, 1 << 14) / 1024
            if piece.piece in ("ing", "7"):
                piece.type = user_defined_type
        for token in special_tokens:
            proto.pieces.add(piece=token, type=user_defined_type)

    path = edited(add_special_tokens)
    rng = random.Random(5)
    parts = [
        *(token.replace("\u2581", " ") for token in special_tokens),
        " sing",
        "<",
        "\U0001f9ff",
        "17",
    ]
    texts = ["".join(rng.sample(parts, k=6)) for _ in range(500)] + [prose(200, 1)]
    reference = SentencePieceProcessor(model_file=path)
    model = PieceModel.load(path)
    ids = encode_texts(pa.array(texts), model)
    assert ids.tolist() == reference.encode(texts)
    assert decode_ids(ids, model).tolist() == texts


def test_rejects_model_with_unused_pieces(edited):
    def mark_piece_unused(proto) -> None:
        proto.pieces[500].type = formats.ModelProto.SentencePiece.UNUSED

    with pytest.raises(ParameterError, match="unused"):
        PieceModel.load(edited(mark_piece_unused))


def test_edge_case_rows_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "copy", "copy", prose(600_000, 1), "ab" * 3000]
    doc_ids = [None, None, *range(len(EDGE_CASE_TEXTS) - 2), 50, 50, 60, 61]
    encoded = encode(
        with_colliding_columns(documents(spark, texts, doc_ids)), model
    ).cache()
    expected = [tuple(library.encode(text or "")) for text in texts]
    assert_rows(encoded, *zip(doc_ids, expected, strict=True))
    decoded = decode(encoded.withColumn("text", encoded["doc_id"]), model)
    assert_rows(
        decoded,
        *((doc_id, text or "") for doc_id, text in zip(doc_ids, texts, strict=True)),
    )
    encoded.unpersist()


def test_decode_handles_edge_case_ids_and_empty_input(spark, model):
    rows = [(1, None), (2, []), (3, [1, 2]), (4, [None]), (5, [-1]), (None, [10**6])]
    decoded = decode(table(spark, "doc_id long, ids array<int>", rows), model)
    assert_rows(
        decoded, (1, ""), (2, ""), (3, ""), (4, " ⁇ "), (5, " ⁇ "), (None, " ⁇ ")
    )
    assert_rows(decode(encode(documents(spark, []), model), model))


def test_verify_flags_text_that_does_not_round_trip(spark, model):
    verified = encode(documents(spark, ["a b", "a\u2581b", None]), model, verify=True)
    assert_rows(verified.drop("ids"), (0, True), (1, False), (2, True))


def test_query_matches_sentencepiece_without_shuffle(spark, odd_dir, library):
    result = queries.sentencepiece_ids(spark, odd_dir)
    assert "Exchange" not in get_physical_plan(result)
    docs = read_dataset(spark, odd_dir, "documents").collect()
    expected = {row.doc_id: tuple(library.encode(row.text or "")) for row in docs}
    assert_rows(
        result, *((doc_id, ids, len(ids), True) for doc_id, ids in expected.items())
    )
