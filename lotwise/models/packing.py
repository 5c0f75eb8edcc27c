"""Compact serialization of a forest's top trees and subtrees, keeping only the fields needed for scoring."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.models.trees import CLOSED, NODE

# Decodes to NaN as a raw node's value, which distinguishes the packed and raw formats. Followed by the node count.
_MAGIC_BYTES = b"\xff" * 8
_HEADER_BYTES = len(_MAGIC_BYTES) + 4
_INTERNAL_NODE = 255
_SPLIT_DTYPE = np.dtype([("feature", "<u2"), ("cut", "<u4")])
_LEAF_VALUE_DTYPE = np.dtype("<f8")


def pack_nodes(tree: np.ndarray) -> bytes:
    """Serialize a tree's splits and rounded leaf values. Child nodes must be in the same order as their parents."""
    is_internal = tree["left"] > 0
    node_types = np.where(is_internal, _INTERNAL_NODE, tree["state"]).astype(np.uint8)
    splits = tree[list(_SPLIT_DTYPE.names)].astype(_SPLIT_DTYPE)[is_internal]
    leaf_values = np.rint(tree["value"][~is_internal]).astype(_LEAF_VALUE_DTYPE)
    # Group bytes of the same significance to improve compression.
    byte_planes = (
        array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
        for array in (node_types, splits, leaf_values)
    )
    compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return (
        _MAGIC_BYTES
        + len(tree).to_bytes(4, "big")
        + compressor.compress(b"".join(byte_planes))
        + compressor.flush()
    )


def unpack_nodes(packed: bytes) -> np.ndarray:
    """Deserialize a tree from the output of ``pack_nodes`` or from raw node bytes."""
    if not packed.startswith(_MAGIC_BYTES):
        return np.frombuffer(packed, NODE)
    tree = np.zeros(
        int.from_bytes(packed[len(_MAGIC_BYTES) : _HEADER_BYTES], "big"), NODE
    )
    node_types, byte_planes = np.split(
        np.frombuffer(zlib.decompress(packed[_HEADER_BYTES:]), np.uint8), [len(tree)]
    )
    internal_ids = np.flatnonzero(node_types == _INTERNAL_NODE)
    leaf_ids = np.flatnonzero(node_types != _INTERNAL_NODE)
    splits, leaf_values = (
        np.frombuffer(section.reshape(dtype.itemsize, -1).T.tobytes(), dtype)
        for section, dtype in zip(
            np.split(byte_planes, [len(internal_ids) * _SPLIT_DTYPE.itemsize]),
            (_SPLIT_DTYPE, _LEAF_VALUE_DTYPE),
        )
    )
    tree["state"], tree["left"][internal_ids] = np.where(
        node_types == _INTERNAL_NODE, CLOSED, node_types
    ), np.arange(1, len(tree), 2)
    (
        tree["feature"][internal_ids],
        tree["cut"][internal_ids],
        tree["value"][leaf_ids],
    ) = (splits["feature"], splits["cut"], leaf_values)
    return tree


def unpacked_size() -> Column:
    """Return an expression for the unpacked size of the ``nodes`` column, in bytes."""
    num_nodes = F.conv(
        F.hex(F.substring("nodes", len(_MAGIC_BYTES) + 1, 4)), 16, 10
    ).cast("bigint")
    is_packed = F.substring("nodes", 1, len(_MAGIC_BYTES)) == F.lit(_MAGIC_BYTES)
    return F.when(is_packed, num_nodes * NODE.itemsize).otherwise(F.length("nodes"))
