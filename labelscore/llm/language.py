"""Language identification by unigram pieces, summed over all segmentations.

A public vocabulary fixes the pieces; each language gives them its own
probabilities.  A word's probability is the sum over every way to cut it into
pieces, found by the forward algorithm.  Training counts pieces by their
expected use (forward-backward) under a prior that follows the vocabulary's
order.  Both passes work on arrays of distinct words.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.storage import ship_package, spread

#: Runs of letters; longer ones are read in stretches.
LETTERS = re.compile(r"[^\W\d_]{1,32}")
START = "▁"
ODD = np.uint64(0x9E3779B97F4A7C15)


def words(text: str) -> list[str]:
    found = LETTERS.findall(text.lower())
    # number signs such as a half or a Roman four count as word characters, but are no letters
    if text.isascii():
        return found
    return [part for w in found for part in ([w] if w.isalpha() else "".join(c if c.isalpha() else " " for c in w).split())]


class Pieces:
    """The vocabulary's pieces, found in words by their hashes."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.size = len(pieces)

    @staticmethod
    def _key(piece: str) -> np.uint64:
        h = 0
        for c in piece:
            h = (h * int(ODD) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return np.uint64(h)

    def spans(self, words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Code points of each word with its start mark, padded, and for each
        length the piece that starts at each place (``size`` if none; single
        characters outside the vocabulary are ``size + 1``)."""
        marked = [START + w for w in words]
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        width = int(lengths.max(initial=1))
        flat = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        grid = np.zeros((len(marked), width), np.uint64)
        grid[np.arange(width) < lengths[:, None]] = flat
        found, h = [], np.zeros((len(marked), width), np.uint64)
        for n in range(1, min(self.longest, width) + 1):
            h = h[:, : width - n + 1] * ODD + grid[:, n - 1 :]
            inside = np.arange(width - n + 1) + n <= lengths[:, None]
            ids = np.full(h.shape, self.size, np.int32)
            asked = h[inside]
            at = np.minimum(np.searchsorted(self.keys, asked), self.size - 1)
            ids[inside] = np.where(self.keys[at] == asked, self.order[at], self.size + (n == 1))
            found.append(ids)
        return lengths, found


def forward(lengths: np.ndarray, spans: list[np.ndarray], weight: np.ndarray) -> np.ndarray:
    """``[place, word, language]``: the summed probability of what stands
    before each place.  ``weight`` has a row per piece, then one of zeros and
    one for unknown characters."""
    width = spans[0].shape[1]
    sums = np.zeros((width + 1, len(lengths), weight.shape[1]))
    sums[0] = 1
    for end in range(1, width + 1):
        live = np.flatnonzero(lengths >= end)
        for n in range(1, min(len(spans), end) + 1):
            sums[end, live] += sums[end - n, live] * weight[spans[n - 1][live, end - n]]
    return sums


def expected_counts(pieces: Pieces, words: list[str], times: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """How often each piece is used in ``words`` on average over all segmentations."""
    lengths, spans = pieces.spans(words)
    weight = prior[:, None]
    before = forward(lengths, spans, weight)[:, :, 0]
    width = spans[0].shape[1]
    after = np.zeros((width + 1, len(words)))
    after[lengths, np.arange(len(words))] = 1
    used = np.zeros(len(prior))
    share = times / before[lengths, np.arange(len(words))]
    for start in range(width - 1, -1, -1):
        for n in range(1, min(len(spans), width - start) + 1):
            ids = spans[n - 1][:, start]
            part = prior[ids] * after[start + n]
            after[start] += part
            used += np.bincount(ids, before[start] * part * share, len(prior))
    return used


def batched(words: list[str], size: int = 50_000):
    """Distinct words in order of length, so that little is padded."""
    ordered = sorted(words, key=len)
    return (ordered[i : i + size] for i in range(0, len(ordered), size))


def vocabulary(path: str) -> list[str]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


def prior(size: int) -> np.ndarray:
    """Early pieces of a merge vocabulary are the frequent ones."""
    p = 1 / (np.arange(size) + 10.0)
    return np.append(p / p.sum(), [0.0, 1e-7])


def train(docs: DataFrame, pieces: list[str], smoothing: float = 2000.0) -> tuple[list[str], np.ndarray]:
    """Languages in order of name and their piece probabilities.

    ``docs`` has ``text`` and ``lang``; rows with a null in either are left out.
    The driver gets one number per language and piece."""
    base = prior(len(pieces))

    def count(frames):
        table, held = Pieces(pieces), {}

        def flush():
            for lang, seen in held.items():
                used = np.zeros(len(base))
                for some in batched(list(seen)):
                    used += expected_counts(table, some, np.array([seen[w] for w in some], float), base)
                ids = np.flatnonzero(used[: len(pieces)])
                yield pd.DataFrame({"lang": lang, "piece": ids, "used": used[ids]})
            held.clear()

        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                held.setdefault(lang, Counter()).update(words(text))
                if sum(map(len, held.values())) > 500_000:
                    yield from flush()
        yield from flush()

    ship_package(docs.sparkSession)
    rows = docs.filter("text is not null and lang is not null").select("lang", "text")
    found = rows.mapInPandas(count, "lang string, piece int, used double").groupBy("lang", "piece").agg(F.sum("used").alias("used")).toPandas()
    langs = sorted(found["lang"].unique())
    used = np.zeros((len(base), len(langs)))
    used[found["piece"], pd.Categorical(found["lang"], categories=langs).codes] = found["used"]
    common = (used.sum(axis=1) + base) / (used.sum() + 1)
    weight = (used + smoothing * common[:, None]) / (used.sum(axis=0) + smoothing)
    weight[-2], weight[-1] = 0, 1e-7
    return langs, weight


def identify(docs: DataFrame, pieces: list[str], model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``: the likeliest language and its
    posterior probability.

    Null text, text without letters, and any text when no language was learned
    are ``und`` with score 0.  Only ``text`` decides.  Repeated rows are judged
    each, and no documents give no rows."""
    langs, _ = model
    shared = docs.sparkSession.sparkContext.broadcast((pieces, model[1]))

    def score(frames):
        pieces, weight = shared.value
        table = Pieces(pieces)
        for frame in frames:
            for at in range(0, len(frame), 2500):
                part = frame.iloc[at : at + 2500]
                found = [words(t) if t else [] for t in part["text"]]
                counts = np.fromiter(map(len, found), np.int64, len(found))
                codes, distinct = pd.factorize(np.array([w for ws in found for w in ws], object))
                logs = np.zeros((len(distinct), len(langs)))
                place = {w: i for i, w in enumerate(distinct)}
                for some in batched(list(distinct)) if langs else ():
                    lengths, spans = table.spans(some)
                    sums = forward(lengths, spans, weight)
                    logs[[place[w] for w in some]] = np.log(sums[lengths, np.arange(len(some))])
                rows = np.repeat(np.arange(len(part)), counts)
                total = np.stack([np.bincount(rows, logs[codes, k], len(part)) for k in range(len(langs))], axis=1) if langs else np.zeros((len(part), 1))
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                known = (counts > 0) & bool(langs)
                best = total.argmax(axis=1)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array,
                    "lang_pred": np.where(known, np.array([*langs, "und"], object)[best], "und"),
                    "score": np.where(known, chance.max(axis=1) / chance.sum(axis=1), 0.0),
                })

    ship_package(docs.sparkSession)
    return spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInPandas(score, "doc_id long, lang_pred string, score double")
