"""Quality by perplexity under a word model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs.  Its
logarithm splits into parts that simply add up: one for each word of a text, and
one more for each pair of neighbours that trusted text has.  So a text's score is
a sum over its words and pairs ("grams"), each found by its key alone, and one it
shares with no trusted text adds nothing.

Grams and documents meet in shards.  Each task cuts its documents into grams,
sorts them and sends each shard one packed array; the shard adds up what its part
of the model knows and returns one sum for each document.  Grams that make up a
large share of trusted text would all meet in a few shards.  They are few by that
very rule, so every task gets them and adds them up itself.

Each language has its own limit: a quantile of its trusted texts.  So that none of
them is measured by itself, each half of the trusted texts trains a model, and a
trusted text is scored by the other half's.  All other texts get the mean of both.
"""

from __future__ import annotations

import re
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscore.storage import by_key, ship_package, spread, stored

#: A word, or the next piece of a very long one.
WORD = re.compile(r"\S{1,24}")
#: The last bits of a packed gram say which document of its array it is from.
SLOT_BITS = 9
#: Bits that tell grams of one shard apart.  A shard's part of the model does not
#: grow with the corpus, so one unknown gram in 10,000 is mistaken at most.
GRAM_BITS = 36
#: Characters of documents whose grams one shard reads, a piece at a time.
SHARD_CHARS = 2**31
#: Grams that are at least this share of trusted words go to every task.  No more
#: than 2**18 words and as many pairs can be.
COMMON = 2.0**-18
PACKED = "shard int, kind int, grams binary, numbers binary"
#: What a packed row holds; smaller kinds are parts of the model of that number.
QUESTION, KNOWN = 100, 101


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, and how many each text has.

    An empty word ends each text and stands before its first one.  A word that
    repeats the one before counts as a word of its own, so that endless
    repetition is as unlikely as it is in trusted text."""
    words, counts = [], []
    for text in texts:
        own = WORD.findall(text)
        own.append("")
        words += own
        counts.append(len(own))
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    again = (hashes == np.roll(hashes, 1)) & (hashes != hashes[-1:])
    return np.where(again, ~hashes, hashes), np.array(counts, np.int64)


def contexts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The hash of the word before each word."""
    before = np.roll(hashes, 1)
    before[np.cumsum(counts) - counts] = hashes[-1]
    return before


def _count_pairs(batches):
    for batch in batches:
        for at in range(0, len(batch), 2**SLOT_BITS):
            hashes, counts = hashed_words(batch.column("text").slice(at, 2**SLOT_BITS).to_pylist())
            pairs = pd.DataFrame({"v": contexts(hashes, counts), "w": hashes}).astype("int64")
            found = pairs.groupby(["v", "w"], sort=False).size().reset_index(name="n")
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)


def _kept_back(counts: DataFrame, n: str) -> tuple[Column, dict]:
    """Modified Kneser-Ney discounts for counts of one, two and more, as a column,
    and the totals they come from."""
    totals = counts.agg(*[F.count_if(F.col(n) == k).alias(f"n{k}") for k in range(1, 5)], F.count("*").alias("kinds"), F.sum(n).alias("all")).first()
    seen = [max(1, totals[f"n{k}"]) for k in range(1, 5)]
    y = seen[0] / (seen[0] + 2 * seen[1])
    one, two, more = (min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))
    return F.when(F.col(n) == 1, one).when(F.col(n) == 2, two).otherwise(more), totals.asDict()


def fit(trusted: DataFrame) -> tuple[DataFrame, float, int]:
    """``(gram, gain, n)`` for each word and pair of the ``trusted`` texts, the bits
    that an unknown word costs, and the number of words.

    ``gain`` is what a gram takes off these bits.  All counts are joined by key."""
    ship_package(trusted.sparkSession)
    each = trusted.filter("text is not null").select("text").mapInArrow(_count_pairs, "v long, w long, n long")
    pairs = stored(each.groupBy("v", "w").agg(F.sum("n").alias("n")), "quality-pairs")
    back, totals = _kept_back(pairs, "n")
    after = pairs.groupBy(F.col("v").alias("word")).agg(F.sum(back).alias("held"), F.sum("n").alias("n"))
    before = pairs.groupBy(F.col("w").alias("word")).agg(F.count("*").alias("befores"))
    words = stored(after.join(before, "word"), "quality-words")
    back_below, below = _kept_back(words, "befores")
    if not totals["kinds"]:
        return words.select(F.col("word").alias("gram"), F.lit(0.0).alias("gain"), "n"), 0.0, 0
    shared = words.agg(F.sum(back_below)).first()[0] / (below["kinds"] + 1)
    alone = (F.col("befores") - back_below + shared) / below["all"]
    unknown = -log2(shared / below["all"])
    words = words.select("word", "held", "n", alone.alias("alone"))
    of_words = words.select(F.col("word").alias("gram"), (F.log2(F.col("alone") * F.col("held") / F.col("n")) + unknown).alias("gain"), "n")
    known = pairs.join(words.select(F.col("word").alias("w"), "alone"), "w").join(words.select(F.col("word").alias("v"), "held"), "v")
    turned = F.shiftleft("v", 1).bitwiseXOR(F.shiftrightunsigned("v", 63))
    gain = F.log2(1 + (F.col("n") - back) / (F.col("held") * F.col("alone")))
    return of_words.union(known.select(F.col("w").bitwiseXOR(turned), gain, "n")), unknown, totals["all"]


def _kept_bits(shard_bits: int) -> int:
    return min(64 - SLOT_BITS, shard_bits + GRAM_BITS)


def _shortened(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    """The first bits of each hash, with room for a slot behind them."""
    return hashes >> np.uint64(64 - _kept_bits(shard_bits)) << np.uint64(SLOT_BITS)


def _by_shard(grams: np.ndarray, shard_bits: int):
    """``(shard, from, to)`` for sorted ``grams``, whose first bits name the shard."""
    of = grams >> np.uint64(_kept_bits(shard_bits) + SLOT_BITS - shard_bits)
    none = np.uint64(2**shard_bits)
    edges = np.flatnonzero(np.diff(of, prepend=none, append=none))
    return [(int(of[a]), a, b) for a, b in zip(edges[:-1], edges[1:])]


def _steps(grams: np.ndarray) -> bytes:
    """Sorted numbers as steps, all first bytes first, which compresses well."""
    return np.diff(grams, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _gains(grams: np.ndarray, known: np.ndarray, gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each packed gram's gain, and whether it is ``known``."""
    plain = grams >> np.uint64(SLOT_BITS)
    if not len(known):
        return np.zeros(len(grams)), np.zeros(len(grams), bool)
    at = np.minimum(np.searchsorted(known, plain), len(known) - 1)
    found = known[at] == plain
    return np.where(found, gain[at], 0.0), found


def _sorted_model(grams: np.ndarray, gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(grams)
    return grams[order] >> np.uint64(SLOT_BITS), gain[order]


def _pack_model(shard_bits: int, number: int):
    def pack(batches):
        for batch in batches:
            grams = _shortened(batch.column("gram").to_numpy(zero_copy_only=False).view(np.uint64), shard_bits)
            order = np.argsort(grams)
            grams, gain = grams[order], batch.column("gain").to_numpy(zero_copy_only=False)[order].astype(np.float32)
            rows = [(s, number, _steps(grams[a:b]), gain[a:b].tobytes()) for s, a, b in _by_shard(grams, shard_bits)]
            yield _packed(rows)

    return pack


def _packed(rows: list) -> pa.RecordBatch:
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shard", "kind", "grams", "numbers"])


def _ask(shard_bits: int, common):
    def ask(batches):
        models = [_sorted_model(*m) for m in common.value]
        for batch in batches:
            for at in range(0, len(batch), 2**SLOT_BITS):
                part = batch.slice(at, 2**SLOT_BITS)
                keys = part.column("key").to_numpy()
                hashes, counts = hashed_words(part.column("text").to_pylist())
                before = contexts(hashes, counts)
                pairs = hashes ^ (before << np.uint64(1)) ^ (before >> np.uint64(63))
                slots = np.repeat(np.arange(len(keys), dtype=np.uint64), counts)
                low = np.uint64(2**SLOT_BITS - 1)
                grams = np.sort(np.concatenate([_shortened(h, shard_bits) | slots for h in (hashes, pairs)]))
                slots = (grams & low).astype(np.int64)
                here = [_gains(grams, *m) for m in models]
                sums = [np.bincount(slots, gain, len(keys)) for gain, _ in here]
                rows = [(int(hashes[0] % np.uint64(2**shard_bits)), KNOWN, keys.tobytes(), np.stack([counts, *sums]).tobytes())]
                grams = grams[~np.all([found for _, found in here], axis=0)]
                for shard, a, b in _by_shard(grams, shard_bits):
                    asked = np.bincount((grams[a:b] & low).astype(np.int64), minlength=len(keys)) > 0
                    rows.append((shard, QUESTION, _steps(grams[a:b]), keys[asked].tobytes()))
                yield _packed(rows)

    return ask


def _answer(n_models: int):
    names = ["key", "words", *(f"gain{i}" for i in range(n_models)), "copies"]

    def answer(batches):
        """Read each shard's parts of the models, then its questions."""
        shard, parts, models = None, [], None
        for batch in batches:
            for row in range(len(batch)):
                of, kind, grams, numbers = (batch.column(c)[row].as_py() for c in ("shard", "kind", "grams", "numbers"))
                if of != shard:
                    shard, parts, models = of, [[] for _ in range(n_models)], None
                if kind < n_models:
                    parts[kind].append((_from_steps(grams), np.frombuffer(numbers, np.float32)))
                    continue
                if kind == KNOWN:
                    keys = np.frombuffer(grams, np.int64)
                    words, *gains = np.frombuffer(numbers, np.float64).reshape(1 + n_models, -1)
                    copies = np.ones(len(keys), np.int64)
                else:
                    if models is None:
                        none = [(np.empty(0, np.uint64), np.empty(0))]
                        models = [_sorted_model(*(np.concatenate(c) for c in zip(*(p or none)))) for p in parts]
                        parts = []
                    packed = _from_steps(grams)
                    slots = (packed & np.uint64(2**SLOT_BITS - 1)).astype(np.int64)
                    keys, asked = np.frombuffer(numbers, np.int64), np.bincount(slots) > 0
                    gains = np.stack([np.bincount(slots, _gains(packed, *m)[0])[asked] for m in models])
                    some = gains.any(axis=0)
                    keys, gains = keys[some], gains[:, some]
                    words, copies = np.zeros(len(keys)), np.zeros(len(keys), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, words, *gains, copies)], names)

    return answer


def score(docs: DataFrame, model: DataFrame, unknown: float, n_words: int) -> DataFrame:
    """``(key, words, bits)`` for each different ``key`` of ``docs``, which has
    ``key`` and ``text``.  A text's end counts as one of its words."""
    return score_by_each(docs, [(model, unknown, n_words)]).withColumnRenamed("bits0", "bits")


def score_by_each(docs: DataFrame, models: list[tuple[DataFrame, float, int]]) -> DataFrame:
    """As :func:`score` by several models at once, with their bits as ``bits0``,
    ``bits1`` and so on."""
    spark = docs.sparkSession
    docs = docs.filter("text is not null")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shard_bits = (max(2 * spark.sparkContext.defaultParallelism, chars // SHARD_CHARS) - 1).bit_length()
    common, met = [], None
    for number, (model, _, n_words) in enumerate(models):
        is_common = F.col("n") >= max(2.0, n_words * COMMON)
        found = model.filter(is_common).select("gram", "gain").toPandas()
        common.append((_shortened(found["gram"].to_numpy(np.int64).view(np.uint64), shard_bits), found["gain"].to_numpy(np.float64)))
        parts = model.filter(~is_common).select("gram", "gain").mapInArrow(_pack_model(shard_bits, number), PACKED)
        met = parts if met is None else met.union(parts)
    shared = spark.sparkContext.broadcast(common)
    met = met.union(spread(docs.select("key", "text")).mapInArrow(_ask(shard_bits, shared), PACKED))
    met = met.repartition(2**shard_bits, "shard").sortWithinPartitions("shard", "kind")
    gains = [f"gain{i}" for i in range(len(models))]
    schema = ", ".join(["key long", "words double", *(f"{g} double" for g in gains), "copies long"])
    sums = met.mapInArrow(_answer(len(models)), schema).groupBy("key").agg(*[F.sum(c).alias(c) for c in ("words", *gains, "copies")])
    words = F.col("words") / F.col("copies")
    bits = [(words * unknown - F.col(g) / F.col("copies")).alias(f"bits{i}") for i, (g, (_, unknown, _)) in enumerate(zip(gains, models))]
    return sums.select("key", words.alias("words"), *bits)


def judge(docs: DataFrame, trusted: DataFrame, quantile: float = 0.999, least: int = 20) -> DataFrame:
    """``row`` (all columns of ``docs``), its ``perplexity``, its language's
    ``limit`` and whether it is ``kept``.

    ``trusted`` has the ``doc_id`` of documents to learn from.  All of them train
    the models, copies of a text the same one, and the ``quantile`` of all their
    perplexities is their language's limit, raised a little where these are few.
    Short texts vary more, so each counts as ``least`` usual words longer than it is.  Languages with fewer than ``1 / (1 - quantile)``
    such texts, and null, take the limit of all languages together where it is higher.

    Null and blank texts have no perplexity and are not kept.  Without trusted
    text, every other text is kept.  Rows with the same id and text count as one
    when they are scored, and each keeps its own row."""
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"), "doc_id", "lang", "text")
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    ids = by_key(trusted.select("doc_id"))
    models = []
    for i in range(2):
        model, unknown, n_words = fit(keyed.filter(half == i).select("doc_id", "text").join(ids, "doc_id", "left_semi"))
        models.append((stored(model, "quality-model"), unknown, n_words))
    learned = keyed.select("doc_id", "key", "lang", half.alias("half")).join(ids, "doc_id", "left_semi")
    learned = stored(learned.select("key", "lang", "half"), "quality-trusted")
    # a half without text has no say
    by = [F.when(F.lit(n_words > 0), F.col(f"bits{i}")) for i, (_, _, n_words) in enumerate(models)]
    bits = F.when(F.col("half") == 0, by[1]).when(F.col("half") == 1, by[0]).otherwise((by[0] + by[1]) / 2)
    found = score_by_each(keyed.select("key", "text"), models).join(by_key(learned.select("key", "half").distinct()), "key", "left")
    scored = stored(found.select("key", "words", F.coalesce(bits, *by, F.lit(0.0)).alias("bits")), "quality-scores")
    aside = learned.join(scored.filter("words > 1"), "key")
    usual = aside.agg(F.sum("bits") / F.sum("words")).first()[0]
    rate = (F.col("bits") + least * F.lit(usual or 0.0)) / (F.col("words") + F.lit(least if usual else 0))
    found = aside.select("lang", rate.alias("rate")).rollup("lang").agg(
        F.percentile_approx("rate", [0.5, quantile], 10000).alias("q"), F.count("*").alias("n"), F.grouping("lang").alias("all")
    )
    # a few texts rarely show the whole spread
    found = found.select("lang", "n", "all", (F.col("q")[1] + (F.col("q")[1] - F.col("q")[0]) / F.sqrt("n")).alias("own"))
    limits = stored(found, "quality-limits")
    pooled = F.lit((limits.filter("all = 1").first() or {"own": None})["own"]).cast("double")
    own = F.when(F.col("n") * (1 - quantile) >= 1, F.col("own")).otherwise(F.greatest("own", pooled))
    by_language = limits.filter("all = 0 and lang is not null").select(F.col("lang").alias("of"), own.alias("own"))
    joined = keyed.select("row", "key", "lang").join(scored.filter("words > 1"), "key", "left").join(by_language, F.col("lang") == F.col("of"), "left")
    most = F.coalesce("own", pooled)
    return joined.select("row", F.pow(F.lit(2.0), rate).alias("perplexity"), F.pow(F.lit(2.0), most).alias("limit"),
                         F.coalesce(rate <= most, F.col("words").isNotNull()).alias("kept"))
