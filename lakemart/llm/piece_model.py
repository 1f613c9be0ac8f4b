"""An array representation of a SentencePiece model, with its lattice path selection rule.

The lattice has one edge for each occurrence of a piece. Edges are relaxed from left to right, and
each position stores the last piece of the best path ending there.

For a unigram model, the best path has the highest total score. BPE scores only encode merge order,
so summing them would produce different token ids from those used in training. Instead, the BPE
result is the unique path on which every adjacent pair is compatible: encoding the pair in isolation
yields the same two pieces. A BPE edge is therefore relaxed if its piece is compatible with the
previous one.

User-defined pieces, such as chat template tokens, should not be split. A BPE model reserves their
occurrences before merging, and a unigram model scores them above all other pieces.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2 as formats

from lakemart.errors import ParameterError

# The symbol that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "\u2581"

# Sentinel id for the previous piece when an edge does not depend on one.
NO_PIECE = -1

_NO_MERGE = np.iinfo(np.int32).max
_PAIR_CACHE_SIZE = 1_048_573
_RECENT_PAIR_CACHE_SIZE = 1 << 16


class UnigramRelaxation:
    """Edge relaxation for unigram models. Ties go to the path with the longer last piece."""

    def __init__(self, scores: np.ndarray) -> None:
        self._scores = scores

    def relaxers(self, n_positions: int):
        """Return vectorized and scalar functions that select the best edge into a position.

        The vectorized function expects all incoming edges of its end positions in one call.
        """
        best_scores = np.full(n_positions, -np.inf)

        def relax(
            prev_piece: np.ndarray,
            piece: np.ndarray,
            start: np.ndarray,
            end: np.ndarray,
        ):
            total = (
                np.where(prev_piece == NO_PIECE, 0.0, best_scores[start])
                + self._scores[piece]
            )
            order = np.lexsort((start, -total, end))
            best_edges = order[np.diff(end[order], prepend=-1) != 0]
            best_scores[end[best_edges]] = total[best_edges]
            return best_edges

        def relax_one(prev_piece: int, piece: int, start: int, end: int) -> bool:
            total = (
                0.0 if prev_piece == NO_PIECE else best_scores[start]
            ) + self._scores[piece]
            if improved := total > best_scores[end]:
                best_scores[end] = total
            return improved

        return relax, relax_one


class BpeRelaxation:
    """Edge relaxation for BPE models, based on each piece's precomputed merge sequence."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray) -> None:
        self._size = len(scores)
        rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
        ranks = {piece: rank_by_id[piece_id] for piece, piece_id in ids.items()}
        shape = (self._size, max(map(len, ids)))
        # Indexed by (piece id, merge step): first symbol, last symbol and rank of the next merge.
        self._head = np.repeat(
            np.arange(self._size, dtype=np.int32)[:, None], shape[1], axis=1
        )
        self._tail = self._head.copy()
        self._next_rank = np.full(shape, _NO_MERGE, np.int32)
        self.unreachable, last_merges = [], {self._size**2: _NO_MERGE}
        for piece, piece_id in ids.items():
            symbols = list(piece)
            for step in range(len(piece) - 1):
                rank, pos = min(
                    (ranks.get(left + right, _NO_MERGE), pos)
                    for pos, (left, right) in enumerate(pairwise(symbols))
                )
                if rank == _NO_MERGE:
                    self.unreachable.append(piece_id)
                    break
                head, tail = ids[symbols[0]], ids[symbols[-1]]
                self._head[piece_id, step], self._tail[piece_id, step] = head, tail
                self._next_rank[piece_id, step] = rank
                if len(symbols) == 2:
                    last_merges[head * self._size + tail] = rank
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        self._pairs, self._pair_ranks = np.array(sorted(last_merges.items())).T.copy()
        self._remembered = None

    def relaxers(self, n_positions: int):
        """Return vectorized and scalar functions that accept edges by pair compatibility."""
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, -1)

        def relax(
            prev_piece: np.ndarray,
            piece: np.ndarray,
            start: np.ndarray,
            end: np.ndarray,
        ):
            accepted = prev_piece == NO_PIECE
            to_check = np.flatnonzero(~accepted)
            accepted[to_check] = self._recall(
                prev_piece[to_check].astype(np.int64) * self._size + piece[to_check]
            )
            return accepted

        @lru_cache(_RECENT_PAIR_CACHE_SIZE)
        def is_compatible(pair: int) -> bool:
            return bool(self._recall(np.array([pair]))[0])

        def relax_one(prev_piece: int, piece: int, start: int, end: int) -> bool:
            return prev_piece == NO_PIECE or is_compatible(
                prev_piece * self._size + piece
            )

        return relax, relax_one

    def _recall(self, pairs: np.ndarray) -> np.ndarray:
        """Check pair compatibility using a fixed-size cache of ``2 * pair + result`` entries."""
        entries = self._remembered[pairs % _PAIR_CACHE_SIZE]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            uncached, inverse = np.unique(pairs[misses], return_inverse=True)
            computed = 2 * uncached + self._stay_apart(*np.divmod(uncached, self._size))
            self._remembered[uncached % _PAIR_CACHE_SIZE], entries[misses] = (
                computed,
                computed[inverse],
            )
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by rank; return False where a cross-boundary merge occurs."""
        compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            left_rank = self._next_rank[left_idx]
            right_rank = self._next_rank[right_idx]
            boundary = (
                self._tail[left_idx].astype(np.int64) * self._size
                + self._head[right_idx]
            )
            pos = np.searchsorted(self._pairs, boundary)
            boundary_rank = np.where(
                self._pairs[pos] == boundary, self._pair_ranks[pos], _NO_MERGE
            )
            # When ranks tie, the leftmost merge is applied first.
            crosses = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            compatible[active[crosses]] = False
            left_step[active] += left_rank <= right_rank
            right_step[active] += left_rank > right_rank
            active = active[~crosses & (np.minimum(left_rank, right_rank) < _NO_MERGE)]
        return compatible


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id. Its size depends on the model file, not on the corpus.

    ``patterns`` holds each piece's code points plus one, and ``lengths`` its code point count;
    pieces that never match text, such as ``<s>``, have length 0. ``surfaces`` holds each id's
    decoded bytes. ``is_reserved`` flags pieces that are always selected wherever they occur.
    ``normalizer`` is the serialized model if it defines normalization to apply before tokenizing.
    """

    patterns: np.ndarray
    lengths: np.ndarray
    surfaces: pa.LargeBinaryArray
    path_rule: UnigramRelaxation | BpeRelaxation
    is_reserved: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    leading_space: bool
    splits_at_words: bool
    normalizer: bytes | None

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE or unigram ``.model`` file from the driver's local file system."""
        content = Path(path).read_bytes()
        model = formats.ModelProto.FromString(content)
        piece_types = formats.ModelProto.SentencePiece
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        ids = {}
        byte_ids = np.zeros(256, np.int32)
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            if entry.type in (piece_types.NORMAL, piece_types.USER_DEFINED):
                # Spaces are escaped before tokenizing, so pieces with a literal space never match.
                if " " not in entry.piece:
                    ids[entry.piece.replace(SPACE_MARK, " ")] = piece_id
                surfaces.append(entry.piece.replace(SPACE_MARK, " ").encode())
            elif entry.type == piece_types.BYTE:
                byte_ids[int(entry.piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(entry.piece[3:-1]))
            elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
                surfaces.append(
                    trainer_spec.unk_surface.encode()
                    * (entry.type == piece_types.UNKNOWN)
                )
            else:
                raise ParameterError(f"{path} has unused pieces")
        is_user_defined = np.array(
            [entry.type == piece_types.USER_DEFINED for entry in model.pieces]
        )
        learned = {
            piece: n
            for piece, n in ids.items()
            if len(piece) == 1 or not is_user_defined[n]
        }
        if (
            trainer_spec.treat_whitespace_as_suffix
            or not set("".join(learned)) <= learned.keys()
        ):
            raise ParameterError(
                f"{path} marks the ends of words, or lacks single characters"
            )

        lengths = np.zeros(len(surfaces), np.int32)
        patterns = np.zeros((len(surfaces), max(map(len, ids))), np.int32)
        for piece, piece_id in ids.items():
            lengths[piece_id] = len(piece)
            patterns[piece_id, : len(piece)] = [
                ord(character) + 1 for character in piece
            ]
        scores = np.array([entry.score for entry in model.pieces])
        if trainer_spec.model_type == trainer_spec.BPE:
            path_rule = BpeRelaxation(learned, scores)
            lengths[path_rule.unreachable] = 0
        elif trainer_spec.model_type == trainer_spec.UNIGRAM:
            # Apply SentencePiece's unknown-character penalty and its bonus for user-defined pieces.
            scores[trainer_spec.unk_id] = (
                scores[(lengths > 0) & ~is_user_defined].min() - 10
            )
            byte_lengths = np.array(
                [len(entry.piece.encode()) for entry in model.pieces]
            )
            scores[is_user_defined] = 0.1 * (byte_lengths[is_user_defined] - 1)
            path_rule = UnigramRelaxation(scores)
        else:
            raise ParameterError(f"{path} is neither a BPE nor a unigram model")
        has_normalizer = (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        return cls(
            patterns,
            lengths,
            pa.array(surfaces, pa.large_binary()),
            path_rule,
            is_reserved=is_user_defined & (trainer_spec.model_type == trainer_spec.BPE),
            unknown_id=trainer_spec.unk_id,
            byte_ids=byte_ids if trainer_spec.byte_fallback else None,
            leading_space=normalizer_spec.add_dummy_prefix,
            splits_at_words=not any(" " in piece.lstrip(" ") for piece in ids),
            normalizer=content if has_normalizer else None,
        )
