"""SentencePiece encoding and decoding, using a suffix array to match pieces.

Each task concatenates the texts in a batch and builds a suffix array. Binary search finds all
occurrences of each vocabulary piece, which form the edges of a lattice. The edges are sorted by
position and relaxed, and the best path is recovered by backtracking. Pieces never cross word
boundaries, so each distinct word in a batch is indexed only once. No shuffle is required.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakemart.llm.batches import (
    MEGABYTE,
    as_bytes,
    as_text,
    wrap_texts,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    expand_ranges,
)
from lakemart.llm.chunks import encode_in_chunks
from lakemart.llm.piece_model import NO_PIECE, SPACE_MARK, PieceModel
from lakemart.llm.suffix_array import occurrences

# A batch's lattice uses about 70 times as much memory as its text.
_BATCH_BYTES = 3 * MEGABYTE // 2

# One vectorized step costs as much as relaxing this many edges individually. Typical words end
# within _WORD_STEPS steps, so the scalar loop only handles later steps with few edges, such as
# those in a long run of one character.
_EDGES_PER_STEP = 64
_WORD_STEPS = 128


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, matching SentencePiece's output.

    With ``verify``, the ids are decoded in the same task, and ``round_trip`` indicates whether the
    result equals the input. It is false when the model rewrites the text, as it does for U+2581.

    Null and empty texts produce no ids. Out-of-vocabulary characters use byte fallback, or the
    unknown id if the model has no byte pieces. Rows are encoded independently, regardless of id.
    Other columns are ignored, and empty input returns an empty result.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        texts = as_bytes(batch["text"])
        ids = encode_texts(texts, model)
        if not verify:
            return {"ids": ids}
        return {
            "ids": ids,
            "round_trip": pc.equal(as_bytes(decode_ids(ids, model)), texts),
        }

    output_schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    texts = docs.select("doc_id", col("text").cast("string"))
    return map_batches(texts, encode_batch, ["doc_id"], output_schema, _BATCH_BYTES)


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``.

    Null and empty lists decode to an empty string, and control ids produce no output. Null and
    out-of-range ids are treated as the unknown id. Each invalid UTF-8 byte decodes to U+FFFD.
    """
    return map_batches(
        encoded_df.select("doc_id", "ids"),
        lambda batch: {"text": decode_ids(batch["ids"], model)},
        ["doc_id"],
        "text string",
        sized_by="ids",
    )


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.LargeListArray:
    """Encode a batch of texts into lists of token ids."""

    def mark_word_starts(data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return is_space & np.diff(is_space, prepend=True) & model.splits_at_words

    normalized = _normalize_texts(as_text(texts), model)
    return encode_in_chunks(
        normalized, mark_word_starts, lambda words: _encode_words(words, model)
    )


def _normalize_texts(
    texts: pa.LargeStringArray, model: PieceModel
) -> pa.LargeBinaryArray:
    """Apply the model's text normalization, using plain spaces instead of the space marker."""
    if model.normalizer is not None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.normalizer)
        texts = pa.array(
            [processor.normalize(text) for text in texts.tolist()], pa.large_string()
        )
    texts = as_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    if model.normalizer is None and model.leading_space:
        return pc.if_else(
            pc.equal(pc.binary_length(texts), 0), texts, wrap_texts(texts, b" ", b"")
        )
    return texts


def _encode_words(words: pa.LargeBinaryArray, model: PieceModel) -> pa.LargeListArray:
    """Encode all words in one lattice, terminating each with a sentinel that no piece contains."""
    data, byte_offsets = flatten_bytes(wrap_texts(words, b"", b" "))
    symbols = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4") + 1
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    word_offsets = np.searchsorted(char_offsets, byte_offsets)
    symbols[word_offsets[1:] - 1] = 0

    starts, ids = _best_path(*_build_lattice_edges(symbols, model), len(symbols), model)
    is_unknown = ids == model.unknown_id
    if model.byte_ids is None:
        # Collapse consecutive unknown characters into a single unknown id.
        follows_unknown = np.append(False, is_unknown[:-1] & (np.diff(starts) == 1))
        token_counts = np.where(is_unknown & follows_unknown, 0, 1)
        ids = np.repeat(ids, token_counts)
    else:
        token_counts = np.where(
            is_unknown, char_offsets[starts + 1] - char_offsets[starts], 1
        )
        fallback_bytes = data[
            expand_ranges(char_offsets[starts[is_unknown]], token_counts[is_unknown])
        ]
        ids = np.repeat(ids, token_counts)
        ids[ids == model.unknown_id] = model.byte_ids[fallback_bytes]
    list_offsets = lengths_to_offsets(token_counts)[
        np.searchsorted(starts, word_offsets)
    ]
    return pa.LargeListArray.from_arrays(list_offsets, ids)


def _build_lattice_edges(
    symbols: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's piece id and start. Out-of-vocabulary characters get the unknown id."""
    pieces, starts = occurrences(symbols, model.patterns, model.lengths)
    is_unknown = symbols != 0
    is_unknown[starts[model.lengths[pieces] == 1]] = False
    unknown_starts = np.flatnonzero(is_unknown).astype(np.int32)
    edges = np.append(
        pieces, np.full_like(unknown_starts, model.unknown_id)
    ), np.append(starts, unknown_starts)
    return (
        _apply_reserved_pieces(*edges, len(symbols), model)
        if model.is_reserved.any()
        else edges
    )


def _apply_reserved_pieces(
    pieces: np.ndarray, starts: np.ndarray, size: int, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Select reserved pieces by leftmost-longest match and drop the edges that overlap them."""
    ends = starts + np.maximum(model.lengths, 1)[pieces]
    reserved_edges = np.flatnonzero(model.is_reserved[pieces])
    is_covered = np.zeros(size, bool)
    is_selected = np.zeros(len(pieces), bool)
    for edge in reserved_edges[
        np.lexsort((-ends[reserved_edges], starts[reserved_edges]))
    ].tolist():
        if not is_covered[starts[edge]]:
            is_covered[starts[edge] : ends[edge]] = is_selected[edge] = True
    covered_prefix_sum = lengths_to_offsets(is_covered)
    keep_mask = is_selected | (covered_prefix_sum[ends] == covered_prefix_sum[starts])
    return pieces[keep_mask], starts[keep_mask]


def _best_path(
    pieces: np.ndarray, starts: np.ndarray, size: int, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and piece ids along the best path, from left to right.

    The lattice splits into independent segments at positions that no edge crosses. All segments are
    backtracked simultaneously.
    """
    lengths = np.maximum(model.lengths, 1)
    ends = starts + lengths[pieces]
    positions = np.arange(size + 1, dtype=np.int32)
    max_ends = np.zeros_like(positions)
    np.maximum.at(max_ends[1:], starts, ends)
    is_boundary = np.maximum.accumulate(max_ends) <= positions
    last_piece = _relax_edges(pieces, starts, ends, is_boundary, model)

    path_pieces = np.full_like(positions, NO_PIECE)
    cursors = np.flatnonzero(is_boundary & (last_piece != NO_PIECE))
    while len(cursors):
        piece = last_piece[cursors]
        cursors = cursors - lengths[piece]
        path_pieces[cursors] = piece
        cursors = cursors[~is_boundary[cursors]]
    path_starts = np.flatnonzero(path_pieces != NO_PIECE)
    return path_starts, path_pieces[path_starts]


def _relax_edges(
    pieces: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_boundary: np.ndarray,
    model: PieceModel,
) -> np.ndarray:
    """Return the last piece of the best path ending at each position.

    Edges are sorted by end offset within their segment, so that one vectorized step relaxes the
    same offset in all segments.
    """
    positions = np.arange(len(is_boundary), dtype=np.int32)
    steps = ends - np.maximum.accumulate(positions * is_boundary)[starts]
    order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
    edge_counts = np.bincount(steps)
    last_vectorized_step = np.flatnonzero(edge_counts >= _EDGES_PER_STEP).max(
        initial=_WORD_STEPS
    )
    step_offsets = np.cumsum(edge_counts[: last_vectorized_step + 1])

    relax_batch, relax_one = model.path_rule.relaxers(len(positions))
    last_piece = np.full_like(positions, NO_PIECE)
    for lo, hi in pairwise(step_offsets.data):
        edges = order[lo:hi]
        piece = pieces[edges]
        start = starts[edges]
        end = ends[edges]
        improved = relax_batch(
            np.where(is_boundary[start], NO_PIECE, last_piece[start]), piece, start, end
        )
        last_piece[end[improved]] = piece[improved]

    edges = order[step_offsets[-1] :]
    edges = edges[np.lexsort((starts[edges], ends[edges]))]
    remaining_edges = zip(
        pieces[edges].data, starts[edges].data, ends[edges].data, strict=True
    )
    last_piece_view = last_piece.data
    boundary_view = is_boundary.data
    for piece, start, end in remaining_edges:
        if relax_one(
            NO_PIECE if boundary_view[start] else last_piece_view[start],
            piece,
            start,
            end,
        ):
            last_piece_view[end] = piece
    return last_piece


def decode_ids(id_lists: pa.Array, model: PieceModel) -> pa.LargeStringArray:
    """Decode a batch of token id lists into texts."""
    list_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, byte_offsets = flatten_bytes(model.surfaces.take(ids))
    starts = byte_offsets[list_offsets[:-1]]
    ends = byte_offsets[list_offsets[1:]]
    if model.leading_space:
        # Strip the dummy prefix space added by encoding, found on the first non-empty token.
        non_empty = np.flatnonzero(starts < ends)
        first_id = ids[
            np.searchsorted(byte_offsets, starts[non_empty], side="right") - 1
        ]
        starts[non_empty] += model.patterns[first_id, 0] == ord(" ") + 1
    texts = [data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)]
    return as_text(pa.array(texts, pa.large_binary()))
