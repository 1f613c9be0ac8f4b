"""Chunked tokenization that encodes each distinct chunk only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lakemart.llm.batches import unflatten_bytes, flatten_bytes


def encode_in_chunks(
    texts: pa.LargeBinaryArray,
    find_boundaries: Callable[[np.ndarray], np.ndarray],
    encode: Callable[[pa.LargeBinaryArray], pa.LargeListArray],
) -> pa.LargeListArray:
    """Return the token ids of each text.

    ``find_boundaries`` returns a mask of the bytes that can start a chunk without changing the
    tokenization. It may look one byte ahead, so its result for a text's last byte is ignored.
    ``encode`` receives the distinct, non-empty chunks and returns the token ids of each.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.append(find_boundaries(data), True)
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = unflatten_bytes(data, chunk_offsets).dictionary_encode()
    if not len(chunks):
        return pa.array([[]] * len(texts), pa.large_list(pa.int32()))
    token_ids = encode(chunks.dictionary).take(chunks.indices)
    first_chunk_idx = np.searchsorted(chunk_offsets, text_offsets)
    return pa.LargeListArray.from_arrays(
        token_ids.offsets.take(first_chunk_idx), token_ids.values
    )
