"""Removes passages that documents with smaller ids already hold.

Every byte covered by a ``LENGTH``-byte string that also starts in a document
with a smaller ``doc_id`` goes.  Three steps find those strings:

* Every such string has an anchor: the smallest hash of its inner ``K``-byte
  runs.  Anchors that a single document has are left out.
* The strings of one anchor that follow each other form a fragment.  Fragments
  with one anchor meet in one task, equal ones of a task as one.
* There, Burrows-Wheeler transforms of shards of fragments are merged by
  interleave refinement (``interleave``), and each interval of equal strings
  takes the smallest id of its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.llm.interleave import Transform, merged_classes
from labelscore.llm.rows import text_or_empty
from labelscore.llm.shingles import ODD, mixed
from labelscore.storage import ship_package, spread, stored

LENGTH, K = 50, 20
#: Bytes of fragments that are sorted as one shard.
SHARD = 1 << 21
BYTES = mixed(np.arange(1, 257).astype(np.uint64))
POSTING = np.dtype([("anchor", "<u4"), ("row", "<i8")])
FRAGMENT = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("row", "<i8"), ("start", "<u4"), ("strings", "<u4")])
SPAN = np.dtype([("row", "<i8"), ("start", "<u4"), ("strings", "<u4")])


def _runs(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` values."""
    powers, have, out, done = values, 1, None, 0
    while width:
        if width & 1:
            part = powers[done:]
            out = part if out is None else _joined(out[: len(part)], part)
            done += have
        width >>= 1
        if width:
            powers = _joined(powers[: len(powers) - have], powers[have:])
            have *= 2
    return out


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * ODD
    out += b
    out ^= out >> np.uint64(29)
    return out


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragments of a text's bytes: anchor, first string's start, number of strings."""
    if len(raw) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = _runs(BYTES[raw], K) * ODD
    least ^= least >> np.uint64(32)
    width, have = LENGTH - K + 1, 1
    n = len(least) - width + 1
    while 2 * have <= width:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    least = np.minimum(least[:n], least[width - have : width - have + n])
    start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return least[start], start, np.diff(np.append(start, n))


def _split(rows: np.ndarray, part: np.ndarray, parts: int) -> list[np.ndarray]:
    order = np.argsort(part, kind="stable")
    return np.split(rows[order], np.cumsum(np.bincount(part, minlength=parts))[:-1])


def _by_row(records: np.ndarray, parts: int) -> pa.RecordBatch:
    """Records on their way to the task that gathers their rows."""
    pieces = _split(records, (records["row"].astype(np.uint64) % np.uint64(parts)).astype(np.int64), parts)
    return pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), pa.array([p.tobytes() for p in pieces], pa.binary())], ["part", "records"])


def gathered(dealt: DataFrame, kind: np.dtype, parts: int, name: str) -> DataFrame:
    """One line per ``row`` with all its records, less the row's number."""
    fields = [f for f in kind.names if f != "row"]
    rest = np.dtype([(f, kind[f]) for f in fields])

    def gather(batches):
        held = [np.frombuffer(x.as_buffer(), kind) for rows in batches for x in rows.column("records")]
        found = np.concatenate(held) if held else np.zeros(0, kind)
        found = found[np.argsort(found["row"], kind="stable")]
        nodes, first = np.unique(found["row"], return_index=True)
        out = np.empty(len(found), rest)
        for f in fields:
            out[f] = found[f]
        ends = np.append(first, len(found)).tolist()
        for at in range(0, len(nodes), 10_000):
            some = range(at, min(at + 10_000, len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[at : at + 10_000]), pa.array([out[ends[i] : ends[i + 1]].tobytes() for i in some], pa.binary())], ["row", name])

    return dealt.repartitionById(parts, F.col("part")).mapInArrow(gather, f"row long, {name} binary")


def shared_anchors(docs: DataFrame, parts: int) -> DataFrame:
    """``(row, anchors)``: those of each row's anchors that other rows have too."""

    def deal(batches):
        for rows in batches:
            for at in range(0, len(rows), 2000):
                some = rows.slice(at, 2000)
                found = [np.unique(anchors(np.frombuffer(t.encode(), np.uint8))[0]) for t in some.column("text").to_pylist()]
                out = np.zeros(sum(map(len, found)), POSTING)
                full = np.concatenate(found)
                out["anchor"], out["row"] = full >> np.uint64(32), np.repeat(some.column("row").to_numpy(), list(map(len, found)))
                # what several rows of this task have needs no answer, and only one posting
                _, first, group, times = np.unique(full, return_index=True, return_inverse=True, return_counts=True)
                asked = _split(out[first], (full[first] % np.uint64(parts)).astype(np.int64), parts)
                known = _by_row(out[times[group] > 1], parts)
                yield pa.RecordBatch.from_arrays([known.column("part"), pa.array([p.tobytes() for p in asked], pa.binary()), known.column("records")], ["part", "postings", "records"])

    def answer(batches):
        held, known = [], []
        for rows in batches:
            held += [np.frombuffer(x.as_buffer(), POSTING) for x in rows.column("postings")]
            known += [np.frombuffer(x.as_buffer(), POSTING) for x in rows.column("records")]
        if held:
            asked = np.concatenate(held)
            asked = asked[np.argsort(asked["anchor"], kind="stable")]
            same = asked["anchor"][1:] == asked["anchor"][:-1]
            yield _by_row(np.concatenate([*known, asked[(np.append(same, False) | np.append(False, same))[: len(asked)]]]), parts)

    dealt = docs.select("row", "text").mapInArrow(deal, "part int, postings binary, records binary").repartitionById(parts, F.col("part"))
    return gathered(dealt.mapInArrow(answer, "part int, records binary"), POSTING, parts, "anchors")


def _fragments(texts, rows, docs, wanted):
    """Fragments of the wanted anchors and their bytes, one after another."""
    heads, bodies = [], []
    for text, row, doc, raw_anchors in zip(texts, rows, docs, wanted):
        raw = np.frombuffer(text.encode(), np.uint8)
        anchor, start, strings = anchors(raw)
        asked = np.unique(np.frombuffer(raw_anchors, "<u4"))
        some = np.isin((anchor >> np.uint64(32)).astype(np.uint32), asked)
        head = np.zeros(int(some.sum()), FRAGMENT)
        head["anchor"], head["start"], head["strings"], head["doc"], head["row"] = anchor[some], start[some], strings[some], doc, row
        heads.append(head)
        bodies.append(raw[_places(head["start"], head["strings"] + LENGTH - 1)])
    return np.concatenate(heads), np.concatenate(bodies)


def _places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each, ``size`` long, in a row."""
    size = size.astype(np.int64)
    return np.repeat(start.astype(np.int64) - np.cumsum(size) + size, size) + np.arange(size.sum())


def _distinct(heads: np.ndarray, body: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which fragments are equal: the one with the smallest id of each, and for
    every fragment the place of its equal there.  Also where each one's bytes start."""
    size = heads["strings"].astype(np.int64) + LENGTH - 1
    at = np.cumsum(size) - size
    # a fragment's bytes as two sums that depend on each byte's place in it
    place = np.arange(len(body)) - np.repeat(at, size)
    values = BYTES[body]
    sums = [np.add.reduceat(mixed(values + place.astype(np.uint64) * np.uint64(k)), at) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
    order = np.lexsort((heads["doc"], sums[1], sums[0]))
    new = np.append(True, (sums[0][order][1:] != sums[0][order][:-1]) | (sums[1][order][1:] != sums[1][order][:-1]))
    group = np.empty(len(heads), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], group, at


def smallest_documents(heads: np.ndarray, body: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each string of distinct fragments, the smallest id that has it."""
    size = heads["strings"].astype(np.int64) + LENGTH - 1
    shards = max(2, -(-int(size.sum()) // SHARD))
    texts, owners = [], []
    for some in np.array_split(np.arange(len(heads)), shards):
        text = np.zeros(int((size[some] + 1).sum()), np.uint16)
        ends = np.cumsum(size[some] + 1)
        begin = ends - size[some] - 1
        text[_places(begin, size[some])] = body[_places(at[some], size[some])].astype(np.uint16) + 1
        texts.append(text)
        owners.append(_places(begin, heads["strings"][some]))
    classes = merged_classes([Transform(t, LENGTH) for t in texts], LENGTH)
    own = np.concatenate([c[o] for c, o in zip(classes, owners)])
    least = np.full(int(own.max(initial=0)) + 1, np.iinfo(np.int64).max)
    docs = np.repeat(heads["doc"], heads["strings"])
    np.minimum.at(least, own, docs)
    return np.where(own > 0, least[own], docs)


def repeated_spans(docs: DataFrame, parts: int) -> DataFrame:
    """``(row, spans)``: starts and lengths of runs of strings that a document
    with a smaller id has."""
    tasks = 3 * parts  # fragments take more memory than other steps

    def deal(batches):
        for rows in batches:
            for at in range(0, len(rows), 500):
                some = rows.slice(at, 500)
                texts = [t or "" for t in pc.struct_field(some.column("whole"), "text").to_pylist()]
                ids = pc.struct_field(some.column("whole"), "doc_id").to_pylist()
                heads, body = _fragments(texts, some.column("row").to_pylist(), ids, some.column("anchors").to_pylist())
                if not len(heads):
                    continue
                least, group, begin = _distinct(heads, body)
                # of equal fragments, only the smallest id's has to be looked up
                later = heads[heads["doc"] > heads["doc"][least][group]]
                keep = np.flatnonzero(heads["doc"] == heads["doc"][least][group])
                keep = keep[np.argsort(heads["anchor"][keep], kind="stable")]
                part = (heads["anchor"][keep] % np.uint64(tasks)).astype(np.int64)
                ids = _split(keep, part, tasks)
                done = _by_row(_spans(later), tasks)
                packed = [body[_places(begin[i], heads["strings"][i] + LENGTH - 1)].tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(tasks, dtype=np.int32)), pa.array([heads[i].tobytes() for i in ids], pa.binary()),
                    pa.array([pa.compress(p, "zstd", asbytes=True) for p in packed], pa.binary()), pa.array(list(map(len, packed)), pa.int64()),
                    done.column("records")], ["part", "heads", "body", "size", "records"])

    def meet(batches):
        heads, bodies, spans = [], [], []
        for rows in batches:
            for head, body, size in zip(*(rows.column(c) for c in ("heads", "body", "size"))):
                heads.append(np.frombuffer(head.as_buffer(), FRAGMENT))
                bodies.append(np.frombuffer(pa.decompress(body.as_buffer(), size.as_py(), "zstd"), np.uint8))
            spans += [np.frombuffer(x.as_buffer(), SPAN) for x in rows.column("records")]
        if sum(map(len, heads)):
            spans.append(_looked_up(np.concatenate(heads), np.concatenate(bodies)))
        if spans:
            yield _by_row(np.concatenate(spans), parts)

    dealt = docs.mapInArrow(deal, "part int, heads binary, body binary, size long, records binary").repartitionById(tasks, F.col("part"))
    return gathered(dealt.mapInArrow(meet, "part int, records binary"), SPAN, parts, "spans")


def _spans(heads: np.ndarray) -> np.ndarray:
    out = np.empty(len(heads), SPAN)
    for field in SPAN.names:
        out[field] = heads[field]
    return out


def _looked_up(heads: np.ndarray, body: np.ndarray) -> np.ndarray:
    """Runs of strings in ``heads`` that a smaller id has."""
    least, group, at = _distinct(heads, body)
    chosen = heads[least]
    # an anchor with a single distinct fragment has nothing to compare
    _, inverse, times = np.unique(chosen["anchor"], return_inverse=True, return_counts=True)
    compared = times[inverse] > 1
    strings = chosen["strings"].astype(np.int64)
    smallest = np.repeat(chosen["doc"], strings)
    if compared.any():
        smallest[np.repeat(compared, strings)] = smallest_documents(chosen[compared], body, at[least[compared]])
    first = np.cumsum(strings) - strings
    places = _places(first[group], heads["strings"])
    hit = smallest[places] < np.repeat(heads["doc"], heads["strings"])
    owner = np.repeat(np.arange(len(heads)), heads["strings"])
    offset = _places(np.zeros(len(heads), np.int64), heads["strings"])
    edge = np.flatnonzero(hit & ~(np.append(False, hit[:-1]) & np.append(False, owner[1:] == owner[:-1])))
    close = np.flatnonzero(hit & ~(np.append(hit[1:], False) & np.append(owner[1:] == owner[:-1], False)))
    out = np.empty(len(edge), SPAN)
    out["row"], out["start"], out["strings"] = heads["row"][owner[edge]], heads["start"][owner[edge]] + offset[edge], close - edge + 1
    return out


CLEANED = "n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_bytes`` of its UTF-8 text, how many
    were removed (``n_removed``) in how many runs (``n_spans``), and the ``kept`` bytes.

    ``docs`` needs ``doc_id`` and ``text``; null text is empty.  Rows with a null
    id lose nothing and take nothing from others; rows that share an id take
    nothing from each other.  With ``whole_characters``, ``kept`` also loses what
    is left of characters that a cut went through, and so is text."""
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())
    rows = spread(docs.select("doc_id", text_or_empty().alias("text"), key.alias("row")).filter("doc_id is not null"))
    wanted = stored(shared_anchors(rows, parts), "shared-anchors").withColumnRenamed("row", "of")
    # both joins read one shuffle of the documents
    whole = docs.select(F.struct("*").alias("whole"), key.alias("row"))
    spans = repeated_spans(whole.join(wanted.hint("merge"), F.col("row") == F.col("of")).select("whole", "row", "anchors"), parts).withColumnRenamed("row", "of")

    rest = np.dtype([(f, SPAN[f]) for f in ("start", "strings")])

    def cut(batches):
        for rows in batches:
            out = []
            for text, spans in zip(pc.struct_field(rows.column("whole"), "text").to_pylist(), rows.column("spans").to_pylist()):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                change = np.zeros(len(raw) + 1, np.int64)
                if spans:
                    span = np.frombuffer(spans, rest)
                    np.add.at(change, span["start"].astype(np.int64), 1)
                    np.add.at(change, span["start"].astype(np.int64) + span["strings"] + LENGTH - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = raw[~gone].tobytes()
                kept = kept.decode("utf-8", "ignore").encode() if whole_characters else kept
                out.append((len(raw), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()) if len(raw) else 0, kept))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([rows.column("whole"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = whole.join(spans.hint("merge"), F.col("row") == F.col("of"), "left").select("whole", "spans")
    return joined.mapInArrow(cut, f"row {whole.schema['whole'].dataType.simpleString()}, {CLEANED}")
