"""Tests that token files store the tokenizer's exact IDs in order and support range reads."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakemart.errors import ParameterError
from lakemart.llm import queries
from lakemart.llm.frame_of_reference import pack, unpack
from lakemart.llm.token_files import TokenFile, read_manifest, read_tokens, write_tokens
from lakemart.llm.tokenizing import TextEncoder
from lakemart.sources.datasets import read_dataset
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_colliding_columns
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *" \n\n\t\r\x1c\x85\xa0\u2003\u3000'.,<1é",
    " ",
    "a",
    "ll",
    "s",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> TextEncoder:
    return TextEncoder(Path(tokenizer_file).read_text())


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), min_size=1),
    st.integers(1, 40),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_pack_unpack_round_trip(values, repeats, percentile):
    values = np.array(values * repeats, np.uint32)
    packed, sizes = pack(values, percentile)
    assert len(packed) == sizes.sum()
    assert (
        unpack(packed, np.cumsum(sizes) - sizes)[: len(values)].tolist()
        == values.tolist()
    )


def test_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 70_000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 100]] += 1 << 15
    packed, _ = pack(values, 90)
    assert packed[:7] == (70_000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert packed[7 + 3 * 16 :] == bytes([5, 0, 16, 100, 0, 16])
    assert len(pack(values, 100)[0]) == 7 + 16 * 16
    assert len(pack(np.full(128, 9), 90)[0]) == 7


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(edge_case_texts | st.text(), min_size=1))
def test_splitting_at_word_boundaries_preserves_token_ids(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts)).tolist() == [ids_of(text) for text in texts]


def test_falls_back_to_full_text_encoding_for_other_tokenizers():
    path = queries.get_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        TextEncoder(Path(path).read_text()).encode(pa.array(EDGE_CASE_TEXTS)).tolist()
        == expected
    )


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_file, ids_of
):
    texts = [*EDGE_CASE_TEXTS, "copy", "copy", prose(200_000, 1), "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS), 0, -1), -4, -4, 2**62, None]
    output_dir = tmp_path / "team's tokens"
    write_tokens(
        with_colliding_columns(documents(spark, texts, doc_ids)),
        str(output_dir),
        tokenizer_file,
        50256,
    )
    # Simulate a partial file left by a task whose executor was lost.
    (output_dir / "blocks" / "000000-0000-lost.pfor").write_bytes(b"half a file")

    stored = read_tokens(spark, str(output_dir)).orderBy("start").collect()
    offset = 0
    assert [row.doc_id for row in stored] == [*sorted(doc_ids[:-1]), None]
    for row in stored:
        expected = [*ids_of(texts[doc_ids.index(row.doc_id)]), 50256]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert (row.start, row.n_tokens) == (offset, len(expected))
        offset += row.n_tokens
    with pytest.raises(OSError, match="not a complete"):
        TokenFile(str(output_dir / "blocks" / "000000-0000-lost.pfor"))
    with pytest.raises(ParameterError, match="not empty"):
        write_tokens(documents(spark, []), str(output_dir), tokenizer_file)


def test_files_roll_over_when_full_and_support_range_reads(
    spark, tmp_path, tokenizer_file, ids_of
):
    texts = [prose(150, seed) for seed in range(120)]
    write_tokens(
        documents(spark, texts), str(tmp_path), tokenizer_file, file_tokens=2000
    )
    token_stream = [token_id for text in texts for token_id in (*ids_of(text), 0)]
    manifest = read_manifest(spark, str(tmp_path)).collect()
    assert sum(entry.n_tokens for entry in manifest) == len(token_stream)
    for entry in manifest:
        assert entry.n_tokens < 2500
        with TokenFile(str(tmp_path / "blocks" / entry.file)) as token_file:
            for start, end in ((0, entry.n_tokens), (127, 129), (128, 256), (300, 301)):
                expected = token_stream[entry.start + start : entry.start + end]
                assert token_file.ids(start, end).tolist() == expected


def test_empty_input_writes_readable_empty_dataset(spark, tmp_path, tokenizer_file):
    write_tokens(documents(spark, []), str(tmp_path), tokenizer_file)
    assert_rows(read_tokens(spark, str(tmp_path)))


def test_query_matches_full_text_tokenization(spark, odd_dir, ids_of):
    expected, offset = [], 0
    for row in read_dataset(spark, odd_dir, "documents").orderBy("doc_id").collect():
        ids = np.array([*ids_of(row.text), 0], "<u4")
        expected.append((row.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows(queries.token_blocks(spark, odd_dir), *expected)
