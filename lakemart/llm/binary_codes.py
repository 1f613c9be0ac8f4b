"""Learned 64-bit binary codes for vectors, and an index for exact Hamming radius search."""

from dataclasses import dataclass

import numpy as np

from lakemart.llm.batches import lengths_to_offsets, expand_ranges

CODE_BITS = 64

_ROTATION_STEPS = 30


@dataclass(frozen=True)
class Coder:
    """Encodes vectors so that a large inner product corresponds to a small Hamming distance.

    Indexed vectors are scaled into the unit ball and augmented with an extra dimension to lie on
    the unit sphere, which reduces maximum inner product search to angular search. Each bit is the
    sign of one component after a rotation, learned by iterative quantisation (ITQ) to minimise the
    quantisation error (Gong and Lazebnik, "Iterative quantization", 2011).
    """

    greatest_norm: float
    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, seed: int) -> "Coder":
        """Fit the rotation by alternating sign quantisation and orthogonal Procrustes updates."""
        augmented = _augment_vectors(sample, max_norm)
        centre = augmented.mean(axis=0)
        centred = augmented - centre
        init_matrix = np.random.default_rng(seed).standard_normal(
            (len(centre), CODE_BITS)
        )
        rotation = _nearest_rotation(init_matrix)
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_rotation(centred.T @ np.sign(centred @ rotation))
        return cls(max_norm, centre, rotation)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.centre) - 1

    def index_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors for indexing."""
        return _pack_sign_bits(
            (_augment_vectors(vectors, self.greatest_norm) - self.centre)
            @ self.rotation
        )

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode query vectors. The code depends only on a query's direction."""
        return _pack_sign_bits(vectors @ self.rotation[:-1])


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _pack_sign_bits(rotated: np.ndarray) -> np.ndarray:
    return np.packbits(rotated > 0).view(np.uint64)


class MultiIndex:
    """Multi-index hashing with one table per code substring (Norouzi, Punjani and Fleet, 2012).

    ``radius + 1`` is split evenly into per-substring thresholds. A code whose Hamming distance
    reaches the threshold in every substring is outside the radius, so probing each table for
    values at a distance below its threshold finds every code within the radius.
    """

    def __init__(self, codes: np.ndarray, radius: int, num_tables: int) -> None:
        def split_evenly(total: int) -> np.ndarray:
            return total // num_tables + (np.arange(num_tables) < total % num_tables)

        widths = split_evenly(CODE_BITS)
        self._radius = radius
        self._shifts = lengths_to_offsets(widths)[:-1].astype(np.uint64)
        self._masks = ((1 << widths) - 1).astype(np.uint64)
        self._table_starts = np.arange(num_tables) << widths.max()

        buckets = self._buckets(codes[:, None]).ravel()
        self._rows = np.argsort(buckets, kind="stable") // num_tables
        self._codes = codes[self._rows]
        self._bucket_sizes = np.bincount(buckets, minlength=num_tables << widths.max())
        self._bucket_starts = lengths_to_offsets(self._bucket_sizes)

        flip_masks = [
            np.flatnonzero(np.bitwise_count(np.arange(1 << width)) < threshold)
            for width, threshold in zip(widths, split_evenly(radius + 1), strict=True)
        ]
        self._flips = np.concatenate(flip_masks)
        self._flipped_table = np.repeat(
            np.arange(num_tables), [len(masks) for masks in flip_masks]
        )

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return self._table_starts + ((codes >> self._shifts) & self._masks).astype(
            np.int64
        )

    def within_radius(self, code: np.uint64) -> np.ndarray:
        """Return the sorted row indices of exactly the codes within the radius of ``code``."""
        probes = self._buckets(code)[self._flipped_table] ^ self._flips
        hits = expand_ranges(self._bucket_starts[probes], self._bucket_sizes[probes])
        rows = np.sort(
            self._rows[hits[np.bitwise_count(self._codes[hits] ^ code) <= self._radius]]
        )
        return rows[np.diff(rows, prepend=-1) != 0]
