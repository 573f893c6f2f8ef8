"""Chat formatting by columnar byte assembly.

A conversation becomes one text, in which control strings mark the turns:
``[SYS]system[INST]question[/INST]answer</s>``.  Any other role is written out,
as ``[ROLE]tool[/ROLE]result</s>``.  A backslash after the first character of
a control string within a role or a text keeps it from being read as one, and
is taken away when the text is read back.

Each batch of turns is put together as bytes: numpy works out where every
header, text and ending goes, and all are copied into one Arrow buffer.  Texts
never become Python strings on the way.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.storage import ship_package

HEADERS = {"system": b"[SYS]", "user": b"[INST]", "assistant": b"[/INST]"}
ENDINGS = {"system": b"", "user": b""}
OPEN_ROLE, CLOSE_ROLE, END = b"[ROLE]", b"[/ROLE]", b"</s>"
ROLES = {mark.decode(): role for role, mark in HEADERS.items()}
CONTROL = re.compile(r"(\[SYS\]|\[/?INST\]|\[/?ROLE\]|</s>)")
#: A control string, or one that has backslashes after its first character.
GUARDED = r"([\[<])(\\*(?:SYS\]|/?INST\]|/?ROLE\]|/s>))"
GUARDED_BYTES = re.compile(GUARDED.encode())
GUARDED_ONCE = re.compile(GUARDED.replace(r"(\\*", r"\\(\\*"))
#: Turn numbers that share a row of the output, and bytes after which a row ends.
TURNS, BYTES = 4096, 1 << 23
FORMATTED = "block long, part long, n_turns long, text string, loss array<struct<start: int, length: int>>"


def ramps(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def scatter(out: np.ndarray, to: np.ndarray, data: np.ndarray, at: np.ndarray, lengths: np.ndarray, long: int = 2048) -> None:
    """Copy the pieces of ``data`` that start ``at`` to their places in ``out``.

    Short pieces move together by index, long ones one by one, so that indices
    take little memory beside the bytes."""
    short = lengths < long
    out[ramps(to[short], lengths[short])] = data[ramps(at[short], lengths[short])]
    for a, b, n in zip(to[~short].tolist(), at[~short].tolist(), lengths[~short].tolist()):
        out[a : a + n] = data[b : b + n]


def raw(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array without nulls, and where each string starts (and the last ends)."""
    ends = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    data = strings.buffers()[2]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8), ends - ends[0]


def guards(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where a backslash goes in: behind the first character of each control
    string (which holds no other such character) that lies within one string."""
    found = np.array([m.span() for m in GUARDED_BYTES.finditer(data)], np.int64).reshape(-1, 2)
    return found[np.searchsorted(ends, found[:, 0], "right") == np.searchsorted(ends, found[:, 1], "left"), 0] + 1


def characters(out: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """UTF-8 characters between each start and end; ranges ascend and do not overlap."""
    first = np.append((out & 0xC0) != 0x80, False)
    found = np.add.reduceat(first, np.column_stack([starts, ends]).ravel(), dtype=np.int64)[::2]
    return np.where(ends > starts, found, 0)


def assemble(roles: pa.Array, texts: pa.Array, groups: np.ndarray) -> pa.RecordBatch:
    """One formatted text for each group of turns; ``groups`` has their first rows.

    ``loss`` says where the assistant's texts stand, in characters."""
    named = roles.dictionary_encode()
    names, role = named.dictionary.to_pylist(), named.indices.to_numpy()
    written = [GUARDED_BYTES.sub(rb"\1\\\2", n.encode()) for n in names]
    fixed = [HEADERS.get(n, OPEN_ROLE + w + CLOSE_ROLE) for n, w in zip(names, written)] + [ENDINGS.get(n, END) for n in names]
    sizes = np.array([len(f) for f in fixed])
    places = np.cumsum(sizes) - sizes
    head, tail = role, role + len(names)

    data, ends = raw(texts)
    slashes = guards(data, ends)
    data, ends = np.insert(data, slashes, ord("\\")), ends + np.searchsorted(slashes, ends)
    body = np.diff(ends)
    after = np.cumsum(sizes[head] + body + sizes[tail])
    start = np.append(0, after[:-1])
    text = start + sizes[head]

    buffer = pa.allocate_buffer(int(after[-1]))
    out, marks = np.frombuffer(buffer, np.uint8), np.frombuffer(b"".join(fixed), np.uint8)
    scatter(out, start, marks, places[head], sizes[head])
    scatter(out, text, data, ends[:-1], body)
    scatter(out, text + body, marks, places[tail], sizes[tail])

    counts = np.diff(np.append(groups, len(role)))
    before, said = characters(out, start, text), characters(out, text, text + body)
    n_chars = np.cumsum(before + said + sizes[tail])  # endings are ASCII
    at = n_chars - said - sizes[tail]
    at -= np.repeat(np.append(0, n_chars)[groups], counts)
    answers = np.flatnonzero(role == names.index("assistant")) if "assistant" in names else np.zeros(0, np.int64)
    spans = pa.StructArray.from_arrays([pa.array(v[answers], pa.int32()) for v in (at, said)], ["start", "length"])
    own = np.searchsorted(answers, np.append(groups, len(role)))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(counts),
            pa.StringArray.from_buffers(len(groups), pa.py_buffer(np.append(start[groups], after[-1]).astype(np.int32)), buffer),
            pa.ListArray.from_arrays(pa.array(own, pa.int32()), spans),
        ],
        ["n_turns", "text", "loss"],
    )


def _formatted(batches):
    """Formats sorted turns.  The last conversation of a batch waits for the next
    batch, unless it has grown so long that its row has to end."""
    rest, n_rows = None, 0

    def row(turns, groups):
        nonlocal n_rows
        lines = assemble(turns.column("role"), turns.column("text"), groups)
        numbers = pa.array(np.arange(n_rows, n_rows + len(lines)))
        n_rows += len(lines)
        keys = [turns.column(c).take(pa.array(groups)) for c in ("conv_id", "block")]
        return pa.RecordBatch.from_arrays([*keys, numbers, *lines.columns], ["conv_id", "block", "part", *lines.schema.names])

    for turns in batches:
        held = turns if rest is None else pa.concat_batches([rest, turns])
        if not len(held):
            continue
        keys = np.column_stack([pc.fill_null(held.column(c).dictionary_encode().indices, -1) for c in ("conv_id", "block")])
        groups = np.append(0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)
        if len(groups) > 1:
            yield row(held.slice(0, groups[-1]), groups[:-1])
        rest = held.slice(groups[-1])
        if rest.nbytes > BYTES:
            yield row(rest, groups[:1])
            rest = None
    if rest is not None:
        yield row(rest, np.zeros(1, np.int64))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as training text, with the places that count for the loss.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  One row per conversation: ``conv_id``, ``n_turns``, its ``text`` and
    ``loss``, the assistant's texts in it (``start`` and ``length`` in characters,
    backslashes included).  A conversation whose turn numbers cross a multiple of
    4096, or that passes 8 MB, goes on in further rows, in order of ``block`` and
    ``part``, so no task has to hold a long one.

    Turns without a number come first, in a block of their own; equal numbers
    follow in order of role and text, and repeated rows are repeated turns.  Null
    roles and texts are empty.  Turns without ``conv_id`` form one conversation.
    No turns give no rows."""
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", F.floor(F.col("turn") / TURNS).alias("block"), "turn", role, text)
    ordered = rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(_formatted, f"conv_id {dict(turns.dtypes)['conv_id']}, {FORMATTED}")


def unguarded(text: str) -> str:
    """``text`` as it was before formatting."""
    return GUARDED_ONCE.sub(r"\1\2", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns, role = [], ""
    parts = CONTROL.split(text)
    for mark, content in zip(parts[1::2], parts[2::2]):
        if mark == "[ROLE]":
            role = unguarded(content)
        elif mark != "</s>":
            turns.append((ROLES.get(mark, role), unguarded(content)))
    return turns


def _read_back(batches):
    """One row per conversation from its sorted rows, which are hashed one by one."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    lines = (row for rows in batches for at in range(0, len(rows), 100) for row in rows.slice(at, 100).to_pylist())
    found = []
    for key, own in groupby(lines, lambda r: r["conv_id"]):
        n_turns = n_loss = n_chars = 0
        said, learned = hashlib.sha256(), hashlib.sha256()
        for line in own:
            text = line["text"]
            n_chars += len(text)
            for role, content in read_turns(text):
                n_turns += 1
                said.update(f"{role}\n{content}\n".encode())
            for span in line["loss"]:
                content = unguarded(text[span["start"] : span["start"] + span["length"]])
                n_loss += len(content)
                learned.update(content.encode())
        found.append((key, n_turns, said.hexdigest(), n_loss, learned.hexdigest(), n_chars))
        if len(found) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*found)], names)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*found)], names)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted rows finds in each conversation, to compare
    with its source: ``n_turns``, the hash of all roles and texts (each followed by
    a line break), characters and hash of what counts for the loss, and
    ``formatted_chars``."""
    ship_package(formatted.sparkSession)
    rows = formatted.select("conv_id", "block", "part", "text", "loss").repartition("conv_id")
    schema = f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.sortWithinPartitions("conv_id", "block", "part").mapInArrow(_read_back, schema)
