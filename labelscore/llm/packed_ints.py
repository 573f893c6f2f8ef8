"""Patched frame-of-reference blocks for unsigned 32-bit integers.

A payload holds a header, an index with each block's data offset, the blocks'
packed values and the exceptions:

* every block has ``BLOCK`` values, less the block's minimum, in as many bits
  as a chosen percentile of them needs;
* the few values that need more bits stand whole in an exception list;
* the index lets a reader decode single blocks.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
HEADER = np.dtype([("magic", "S4"), ("values", "<u8"), ("blocks", "<u4")])
INDEX = np.dtype([("offset", "<u8"), ("patches", "<u8"), ("base", "<u4"), ("width", "u1")])
PATCH = np.dtype([("at", "<u2"), ("value", "<u4")])
MAGIC = b"PFR1"


def pack(values: np.ndarray, percentile: float = 90.0) -> bytes:
    """``values`` (unsigned, below 2**32) as one payload."""
    blocks = -(-len(values) // BLOCK)
    grid = np.zeros(blocks * BLOCK, np.uint32)
    grid[: len(values)] = values
    if len(values) < len(grid):
        grid[len(values) :] = values[len(values) // BLOCK * BLOCK :].min()
    grid = grid.reshape(blocks, BLOCK)
    index = np.zeros(blocks, INDEX)
    index["base"] = grid.min(axis=1, initial=2**32 - 1)
    rest = grid - index["base"][:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    index["width"] = np.ceil(np.log2(np.partition(rest, rank, axis=1)[:, rank].astype(np.float64) + 1))
    row, at = np.nonzero(rest.astype(np.uint64) >> index["width"].astype(np.uint64)[:, None])
    patches = np.zeros(len(at), PATCH)
    patches["at"], patches["value"] = at, rest[row, at]
    sizes = index["width"].astype(np.uint64) * np.uint64(BLOCK // 8)
    index["offset"] = np.cumsum(sizes) - sizes
    index["patches"] = np.searchsorted(row, np.arange(blocks))
    data = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(index["width"]):
        same = np.flatnonzero(index["width"] == width)
        bits = np.unpackbits(rest[same].view(np.uint8).reshape(len(same), BLOCK, 4), axis=2, bitorder="little")[:, :, :width]
        packed = np.packbits(bits.reshape(len(same), -1), axis=1, bitorder="little")
        data[index["offset"][same].astype(np.int64)[:, None] + np.arange(packed.shape[1])] = packed
    head = np.array([(MAGIC, len(values), blocks)], HEADER)
    return b"".join((head.tobytes(), index.tobytes(), data.tobytes(), patches.tobytes()))


def unpack(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The values of blocks ``first`` up to ``last`` (exclusive; all by default)."""
    head = np.frombuffer(payload, HEADER, 1)[0]
    if head["magic"] != MAGIC:
        raise ValueError("not a payload of packed integers")
    blocks = int(head["blocks"])
    last = blocks if last is None else min(last, blocks)
    index = np.frombuffer(payload, INDEX, blocks, HEADER.itemsize)
    start = HEADER.itemsize + index.nbytes
    size = int(index["width"].astype(np.int64).sum()) * (BLOCK // 8)
    data = np.frombuffer(payload, np.uint8, size, start)
    patches = np.frombuffer(payload, PATCH, -1, start + size) if len(payload) > start + size else np.zeros(0, PATCH)
    some = index[first:last]
    out = np.zeros((len(some), BLOCK), np.uint32)
    for width in np.unique(some["width"]):
        same = np.flatnonzero(some["width"] == width)
        packed = data[some["offset"][same].astype(np.int64)[:, None] + np.arange(int(width) * BLOCK // 8)]
        bits = np.zeros((len(same), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(same), BLOCK, width)
        out[same] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    ends = np.append(index["patches"], len(patches)).astype(np.int64)
    own = patches[ends[first] : ends[last]] if blocks else patches
    row = np.repeat(np.arange(len(some)), np.diff(ends[first : last + 1])) if blocks else []
    out[row, own["at"]] = own["value"]
    out += some["base"][:, None]
    return out.ravel()[: int(head["values"]) - first * BLOCK]
