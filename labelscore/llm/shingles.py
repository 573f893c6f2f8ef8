"""Word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5
ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
SHIFT = np.uint64(32)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> SHIFT)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> SHIFT)


_codes = np.arange(256)
BREAKS = (_codes == 32) | ((_codes >= 9) & (_codes <= 13))
#: A number for each byte; A-Z as a-z.
LETTERS = mixed(np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint64) + np.uint64(1))


class Powers:
    """Powers of ``ODD`` and of its inverse, as many as were needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = 2 * n
            cls.up = np.cumprod(np.append(np.uint64(1), np.full(n, ODD)), dtype=np.uint64)
            cls.down = np.cumprod(np.append(np.uint64(1), np.full(n, INVERSE)), dtype=np.uint64)
        return cls.up, cls.down


def word_hashes(text: str) -> np.ndarray:
    """A hash for each run of characters other than ASCII white space, A-Z in lower case."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    edge = np.diff(np.concatenate([[True], BREAKS[raw], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = Powers.upto(len(raw) + 1)
    sums = np.append(np.uint64(0), np.cumsum(LETTERS[raw] * up[: len(raw)], dtype=np.uint64))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(text: str | None) -> np.ndarray:
    """The distinct runs of ``WORDS`` words; fewer words are one run, none is none."""
    words = word_hashes(text or "")
    n = max(1, len(words) - WORDS + 1) if len(words) else 0
    runs = np.full(n, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for i in range(min(WORDS, len(words))):
        runs = runs * ODD + words[i : i + n]
    return np.unique(mixed(runs))


def set_id(found: np.ndarray) -> int:
    """A signed 64-bit number that stands for the whole set."""
    return int(mixed(np.array([mixed(found + ODD).sum(dtype=np.uint64) + np.uint64(len(found))])).astype(np.int64)[0])
