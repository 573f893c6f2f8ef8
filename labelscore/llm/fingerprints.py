"""Document fingerprints from closed syncmers.

Every run of ``K`` characters is looked at through its inner runs of ``S``.
It is an anchor when its smallest inner run (by hash) is the first or the
last one.  That depends on the run alone, not on its surroundings, so an edit
changes only the anchors that it touches, and equal passages share theirs
wherever they stand.  Two texts are alike as far as they share anchors in the
same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.llm.rows import text_or_empty
from labelscore.storage import ship_package

K, S = 16, 5
ODD = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> SHIFT)) * ODD
    return h ^ (h >> SHIFT)


def _window_min(h: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width``."""
    n, have = len(h) - width + 1, 1
    while 2 * have <= width:
        h = np.minimum(h[:-have], h[have:])
        have *= 2
    return np.minimum(h[:n], h[width - have : width - have + n])


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a text's anchors and their 32-bit hashes.

    A text shorter than ``K`` characters is a single anchor, unless empty."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(codes) < K:
        h = int.from_bytes(hashlib.blake2b(codes.tobytes(), digest_size=4).digest(), "little")
        return np.zeros(min(1, len(codes)), np.int64), np.full(min(1, len(codes)), h, np.uint32)
    inner = codes[: len(codes) - S + 1].copy()
    for i in range(1, S):
        inner = inner * ODD + codes[i : i + len(inner)]
    inner = _mixed(inner)
    width = K - S + 1
    least = _window_min(inner, width)
    at = np.flatnonzero((inner[: len(least)] == least) | (inner[width - 1 :] == least))
    whole = np.zeros(len(at), np.uint64)
    for i in (*range(0, width - 1, S), width - 1):
        whole = whole * ODD + inner[at + i]
    return at, (_mixed(whole) >> SHIFT).astype(np.uint32)


def fingerprint(text: str) -> np.ndarray:
    """A text's distinct anchors in order of where they first stand; equal texts have equal ones."""
    anchors = syncmers(text)[1]
    return anchors[np.sort(np.unique(anchors, return_index=True)[1])]


def longest_rise(places: np.ndarray) -> int:
    """Most of ``places`` that ascend when the others are left out."""
    if (np.diff(places) > 0).all():
        return len(places)
    ends: list[int] = []  # the lowest end of a rise of each length so far
    for place in places.tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Anchors that stand in both in the same order, as a part of all anchors of
    both; 1 for two empty texts."""
    shared, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return longest_rise(in_b[np.argsort(in_a)]) / (len(a) + len(b) - len(shared)) if len(a) + len(b) else 1.0


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) dealt into ranges of ids, each followed by
    the first document of the next range (``ahead``), the last range by the very
    first.  Sorted, so a streaming pass sees each document with its successor."""
    spark = docs.sparkSession
    least = -(1 << 63)
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).withColumn("place", F.coalesce("doc_id", F.lit(least)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.col("place").cast("double")).approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts)
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]

    def ranged(df):
        by = Bucketizer(splits=splits, inputCol="number", outputCol="range")
        return by.transform(df.withColumn("number", F.col("place").cast("double"))).withColumn("range", F.col("range").cast("int")).drop("number")

    firsts = sorted((r[0], r[1]) for r in ranged(rows.select("place")).groupBy("range").agg(F.min("place")).collect())
    before = spark.createDataFrame([(place, firsts[i - 1][0]) for i, (_, place) in enumerate(firsts)], "place long, previous int")
    dealt = ranged(rows).join(F.broadcast(before), "place", "left").select(
        "doc_id", "text", "place",
        F.explode(F.array(F.struct(F.col("range"), F.lit(False).alias("ahead")), F.struct(F.col("previous").alias("range"), F.lit(True).alias("ahead")))).alias("to"),
    ).filter("to.range is not null")
    dealt = dealt.select("doc_id", "text", "place", "to.range", "to.ahead")
    return dealt.repartitionById(len(splits) - 1, F.col("range")).sortWithinPartitions("range", "ahead", "place", "text")


COMPARED = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy of it.

    The edited copy swaps the last quarter of the text for as many characters
    from the start of the next document in ascending ``doc_id`` order (the
    first follows the last).  ``near_edited`` and ``near_next`` are the
    fingerprint's likeness to the edited copy's and to the next document's.
    Null text is empty; rows with one id follow each other in order of their
    text, null ids come first; a lone document is its own successor."""

    def compare(batches):
        held = None
        done = None
        out = []
        for rows in batches:
            for row in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "text", "range", "ahead"))):
                key, text, where, ahead = row
                if ahead and done == where:
                    continue
                marks = fingerprint(text)
                if held is not None:
                    out.append(compared(*held, text, marks))
                held = None if ahead else (key, text, marks)
                done = where if ahead else None
                if len(out) == 200:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    def compared(key, text, marks, next_text, next_marks):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + next_text[:cut]
        edited_marks = fingerprint(edited)
        return {
            "doc_id": key, "n_chars": len(text), "edited_text": edited,
            "fingerprint": marks.tobytes().hex(), "edited_fingerprint": edited_marks.tobytes().hex(),
            "near_edited": likeness(marks, edited_marks), "near_next": likeness(marks, next_marks),
        }

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_text", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    ship_package(docs.sparkSession)
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], COMPARED)
    return with_next(docs).mapInArrow(compare, COMPARED)
