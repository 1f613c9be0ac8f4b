"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Values are encoded in blocks of 128 (Zukowski et al., "Super-scalar RAM-CPU cache compression",
2006). A block stores its minimum and bit-packs each value's delta from that minimum, using the
smallest bit width that covers a chosen percentile of the deltas. The high bits of the few larger
deltas are stored in an exception list::

    minimum      4 bytes, little-endian
    width        1 byte: bits per value
    exceptions   1 byte: exception count
    patch size   1 byte: size of an exception's high bits, in bytes
    planes       16 bytes per bit plane, least significant first: one bit of all 128 deltas
    exceptions   each a 1-byte position followed by the high bits, little-endian

Blocks are built together as the rows of a matrix, and a mask selects the bytes in use.
"""

import math

import numpy as np

BLOCK_VALUES = 128

_PLANE_BYTES = BLOCK_VALUES // 8
_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)
_EXCEPTION = np.dtype([("position", "u1"), ("high", "<u4")])


def pack(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array and return the packed blocks and their sizes in bytes.

    The final block is padded by repeating the last value.
    """
    padded = np.pad(
        values.astype(np.uint32, copy=False), (0, -len(values) % BLOCK_VALUES), "edge"
    )
    blocks = padded.reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    header = np.zeros(len(blocks), _HEADER)
    cutoff = sorted_blocks[:, math.ceil(percentile / 100 * BLOCK_VALUES) - 1]
    header["minimum"] = minimum = sorted_blocks[:, 0]
    header["width"] = width = _bit_length(cutoff - minimum)
    header["patch"] = (_bit_length((sorted_blocks[:, -1] - minimum) >> width) + 7) // 8

    deltas = blocks - minimum[:, None]
    high_bits = deltas >> width[:, None]
    block_idx, position = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_VALUES)
    header["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    exception_mask = _prefix_mask(header["exceptions"])
    exceptions = np.zeros(exception_mask.shape, _EXCEPTION)
    exceptions["position"][exception_mask] = position
    exceptions["high"][exception_mask] = high_bits[block_idx, position]

    planes = np.empty((len(blocks), width.max(), _PLANE_BYTES), np.uint8)
    for bit in range(width.max()):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        plane = np.packbits(byte & (1 << bit % 8), bitorder="little")
        planes[:, bit] = plane.reshape(-1, _PLANE_BYTES)

    parts = [
        part.view(np.uint8).reshape(len(blocks), -1)
        for part in (header, planes, exceptions)
    ]
    used_mask = _used_bytes_mask(header)
    return np.hstack(parts)[used_mask].tobytes(), np.count_nonzero(used_mask, axis=1)


def unpack(data: bytes, block_starts: np.ndarray) -> np.ndarray:
    """Decode all values from contiguous blocks that begin at ``block_starts`` and span ``data``."""
    data = np.frombuffer(data, np.uint8)
    header = (
        data[block_starts[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER).ravel()
    )
    used_mask = _used_bytes_mask(header)
    max_width = int(header["width"].max())
    matrix = np.zeros(used_mask.shape, np.uint8)
    matrix[used_mask] = data
    planes, patches = np.hsplit(
        matrix[:, _HEADER.itemsize :], [max_width * _PLANE_BYTES]
    )
    planes = planes.reshape(len(header), max_width, _PLANE_BYTES)

    values = np.zeros((len(header), BLOCK_VALUES), np.uint32)
    for low_bit in range(0, max_width, 8):
        byte = np.zeros(values.size, np.uint8)
        for bit in range(low_bit, min(low_bit + 8, max_width)):
            byte |= np.unpackbits(planes[:, bit], bitorder="little") * np.uint8(
                1 << bit % 8
            )
        values |= byte.reshape(values.shape).astype(np.uint32) << low_bit

    exception_mask = _prefix_mask(header["exceptions"])
    exceptions = np.frombuffer(patches.tobytes(), _EXCEPTION)[exception_mask.ravel()]
    block_idx = np.repeat(np.arange(len(header)), header["exceptions"])
    values[block_idx, exceptions["position"]] |= (
        exceptions["high"] << header["width"][block_idx]
    )
    values += header["minimum"][:, None]
    return values.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint32)


def _prefix_mask(counts: np.ndarray) -> np.ndarray:
    """Return a boolean matrix where the first ``counts[i]`` entries of row ``i`` are true."""
    return np.arange(counts.max()) < counts[:, None]


def _used_bytes_mask(header: np.ndarray) -> np.ndarray:
    plane_mask = np.repeat(_prefix_mask(header["width"]), _PLANE_BYTES, axis=1)
    patch_mask = np.arange(_EXCEPTION.itemsize) <= header["patch"][:, None]
    exception_mask = (
        _prefix_mask(header["exceptions"])[:, :, None] & patch_mask[:, None, :]
    )
    header_mask = np.ones((len(header), _HEADER.itemsize), bool)
    return np.hstack([header_mask, plane_mask, exception_mask.reshape(len(header), -1)])
