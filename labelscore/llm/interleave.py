"""Repeated strings from Burrows-Wheeler transforms that are merged, not re-sorted.

Each shard of strings is sorted once, by its suffixes' first symbols.  Shards
are merged by refining an interleave: a list that says which shard each place
of the merged order comes from.  One round sorts the places by the symbols
before them (two at a time), until they follow the first ``depth`` symbols.
Places that no round has parted by then share those: an interval of repeats.
A place that stands alone, or whose string has ended, is settled and leaves.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 257


class Transform:
    """A shard's suffix order, and for each place the symbols before it (as one
    number) and the place of the suffix that starts with them.

    ``text`` holds symbols above 0, and a 0 after each string."""

    def __init__(self, text: np.ndarray, depth: int):
        self.step = 2 if depth % 2 == 0 else 1
        # seven symbols of nine bits at first, then ranks of twice as many each time
        rank, known = np.zeros(len(text), np.uint64), 7
        for i in range(known):
            rank[: len(text) - i] |= text[i:].astype(np.uint64) << np.uint64(9 * (known - 1 - i))
        while True:
            self.order = np.argsort(rank)
            sorted_rank = rank[self.order]
            rank[self.order] = np.cumsum(np.append(False, sorted_rank[1:] != sorted_rank[:-1])).astype(np.uint64)
            if known >= depth:
                break
            rank[:-known] = (rank[:-known] << np.uint64(32)) | rank[known:]
            rank[-known:] <<= np.uint64(32)
            known *= 2
        place = np.empty(len(text), np.int32)
        place[self.order] = np.arange(len(text), dtype=np.int32)
        self.earlier = np.roll(place, self.step)[self.order]
        symbols = np.roll(text, 1).astype(np.uint32)
        if self.step == 2:
            symbols += np.roll(text, 2).astype(np.uint32) * SYMBOLS
        self.before = symbols[self.order]


def merged_classes(shards: list[Transform], depth: int) -> list[np.ndarray]:
    """For each shard and place in its text, the number of the interval whose
    suffixes share the first ``depth`` symbols; 0 for those that share them with
    none or end before."""
    step = shards[0].step
    used = np.zeros(SYMBOLS**step, bool)
    for s in shards:
        used[s.before] = True
    # few of the possible pairs occur, so their ranks fit 16 bits, which sort fastest
    kind = np.uint16 if used.sum() <= 1 << 16 else np.uint32
    rank = (np.cumsum(used) - 1).astype(kind)
    present = np.flatnonzero(used)
    ends = (present % SYMBOLS == 0) | (present < SYMBOLS ** (step - 1))
    first = np.cumsum([0, *(len(s.order) for s in shards)])
    before = np.concatenate([rank[s.before] for s in shards])
    earlier = np.concatenate([s.earlier + at for s, at in zip(shards, first.astype(np.int32))])
    ended = ends[before]
    # the interleave: places of all shards, at first one shard after the other
    merged = np.arange(len(before), dtype=np.int32)
    interval = np.zeros(len(before), np.int32)
    for _ in range(depth // step):
        going = ~ended[merged]
        merged, interval = merged[going], interval[going]
        symbol = before[merged]
        order = np.argsort(symbol, kind="stable")
        merged, interval, symbol = earlier[merged[order]], interval[order], symbol[order]
        new = np.ones(len(merged) + 1, bool)
        new[1:-1] = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        several = ~(new[:-1] & new[1:])
        merged, interval = merged[several], np.cumsum(new[:-1], dtype=np.int32)[several]
    found = np.zeros(len(before), np.int32)
    found[merged] = interval
    out = []
    for shard, at in zip(shards, first):
        own = np.empty(len(shard.order), np.int32)
        own[shard.order] = found[at : at + len(shard.order)]
        out.append(own)
    return out
