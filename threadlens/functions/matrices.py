"""Conversions between NumPy matrices and the Arrow lists or bytes used for task I/O."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty list array to a matrix, one row per list. Null elements become NaN."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def compress_array(values: np.ndarray, dtype: type[np.number]) -> bytes:
    """Losslessly compress ``dtype`` values with zstd after grouping bytes by significance."""
    flat = np.ascontiguousarray(values, dtype).ravel()
    byte_planes = flat.view(np.uint8).reshape(-1, flat.itemsize).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def decompress_array(compressed: pa.BinaryScalar, dtype: type[np.number]) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat array."""
    raw = pa.input_stream(compressed.as_buffer(), compression="zstd").read()
    byte_planes = np.frombuffer(raw, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(list(byte_planes), axis=1).view(dtype).ravel()
