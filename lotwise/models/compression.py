"""Lossless compression for the arrays that tree learners send between tasks."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class CompressedArray(NamedTuple):
    """A byte-shuffled, zstd-compressed array.

    Storing byte planes (the first byte of every row, then the second, and so on) compresses much better.
    A column-major byte matrix already has this layout and is also decompressed in column-major order.
    """

    kind: str
    shape: tuple[int, ...]
    planes: bytes

    @classmethod
    def of(cls, array: np.ndarray) -> CompressedArray:
        row_size = array.itemsize * math.prod(array.shape[1:])
        rows = (
            array
            if array.itemsize == 1 and array.ndim == 2
            else array.ravel().view(np.uint8).reshape(-1, row_size)
        )
        planes = np.ascontiguousarray(rows.T)
        return cls(
            array.dtype.str,
            array.shape,
            pa.compress(planes.tobytes(), "zstd", asbytes=True),
        )

    def array(self) -> np.ndarray:
        row_size = np.dtype(self.kind).itemsize * math.prod(self.shape[1:])
        planes = pa.decompress(
            self.planes, row_size * self.shape[0], "zstd", asbytes=True
        )
        rows = np.frombuffer(planes, np.uint8).reshape(row_size, -1).T
        if rows.shape == self.shape:
            return rows.copy("F").view(self.kind)
        # Copying plane by plane is several times faster than copying a few bytes per row.
        interleaved = np.empty(rows.shape, np.uint8)
        for offset, plane in enumerate(rows.T):
            interleaved[:, offset] = plane
        return interleaved.ravel().view(self.kind).reshape(self.shape)
