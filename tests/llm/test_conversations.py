"""Chat formatting and the trie of conversations on small made-up chats."""

import hashlib
import random
import re

import pytest

from labelscore.llm import chat, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, part string, block int"


def made_up_turns():
    """Made-up chats: control strings, backslashes, empty and long texts, nulls, odd roles, repeated rows."""
    pieces = ["[INST]", "[/INST]", "</s>", "[SYS]", "[ROLE]", "[/ROLE]", "\\", "[\\INST]", "<", "/s>", "[", "INST]", "é", "漢字", "\U0001f600", " ok ", "\n", ""]
    rng = random.Random(5)
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "assistant", "system", "tool", "[INST]", "a\nb", "", None])
            rows.append((conv if conv else None, turn, role, None if rng.random() < 0.05 else "".join(rng.choices(pieces, k=rng.randint(0, 9))), "x", 1))
    rows += [(500, None, "user", "no number", "x", 1), (500, 0, "assistant", "ü" * 9000 + "</s>", "x", 1)] * 2
    rows += [(501, t, "user" if t % 2 else "assistant", f"turn {t}", "x", 1) for t in range(9000)]
    return rows


def test_chats_read_back_as_they_were(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    formatted = chat.format_conversations(turns)
    found = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    expected = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert set(found) == set(expected)
    lengths = {}
    for r in formatted.collect():
        lengths[r.conv_id] = lengths.get(r.conv_id, 0) + len(r.text)
    for conv, own in expected.items():
        said = "".join(f"{r}\n{t}\n" for r, t in own)
        answers = "".join(t for r, t in own if r == "assistant")
        assert (found[conv].n_turns, found[conv].turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(answers), hashlib.sha256(answers.encode()).hexdigest())
        assert found[conv].formatted_chars == lengths[conv]
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_formatted_text(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Say </s>"), (1, 2, "assistant", "</s>"), (1, 3, "tool", "3")]  # made up
    line = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert line.text == "[SYS]Be brief.[INST]Say <\\/s>[/INST]<\\/s></s>[ROLE]tool[/ROLE]3</s>"
    assert [line.text[s.start : s.start + s.length] for s in line.loss] == ["<\\/s>"] and line.n_turns == 4


def test_long_rows_end(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(chat, "BYTES", 200)
    batches = [pa.RecordBatch.from_pydict({"conv_id": [1] * 4 + [2], "block": [0] * 5, "role": ["user"] * 5, "text": ["x" * 60] * 5}) for _ in range(3)]
    found = pa.Table.from_batches(chat._formatted(batches)).to_pylist()
    assert sum(r["n_turns"] for r in found) == 15 and len({r["part"] for r in found}) == len(found)


def plain_trie(conversations):
    """Every node of ``{conv_id: [(role, text), ...]}``, counted one by one."""
    members, children = {}, {}
    for conv, own in conversations.items():
        for d in range(len(own) + 1):
            node = tuple(own[:d])
            members.setdefault(node, []).append(conv)
            if d:
                children.setdefault(node[:-1], set()).add(node)
    words = {n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0 for n in members}
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, ())),
            sum(n not in children for n in below), sum((len(members[n]) - 1) * words[n] for n in below), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("block", [5, 40, 1 << 18])
def test_trie_matches_a_plain_count(spark, block):
    rng = random.Random(block)
    said = [("user", "a b"), ("user", "a"), ("assistant", "c  d e"), ("", ""), ("assistant", "")]  # made up
    conversations = {c: [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in range(200)}
    conversations |= {c: [said[0], said[2]] for c in range(200, 260)} | {300: [said[0]] * 50}
    rows = [(c, t, r or None, x or None, "p", 1) for c, own in conversations.items() for t, (r, x) in enumerate(own)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "p", 1)], TURNS)
    convs = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.conversation_trie(turns, convs, block).collect()
    expected = plain_trie(conversations)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.conversation_trie(none).count() == 0
    lone = conversation_trie.conversation_trie(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in lone] == [(7, 0, None, 1, 0, 1, 0)]
