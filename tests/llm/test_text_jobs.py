"""Corpus operators on small made-up documents, against plain computations."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from labelscore.llm import fingerprints, jaccard, language, mixing, packing, quality, repeats, token_files
from labelscore.operators.components import roots

SCHEMA = "doc_id long, text string, lang string, source string, start long, size long, row string"
BASE = " ".join(f"word{i} of{i % 7}" for i in range(60))
SHARED = "this passage is longer than fifty bytes and stands in several documents"
TEXTS = [
    BASE, BASE, BASE.replace("word3 ", "changed "), None, "", "  \n ", "one two", "one two", "é" * 40 + SHARED + "ß",
    "before " + SHARED + " after", SHARED, SHARED + SHARED, "x" * 200, "x" * 49, "Σ İ 漢字 it's <|endoftext|> end.", "long " * 3000 + BASE,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: repeats, ties, nulls, and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None, 1, 2, "r") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def ids_of(model, text, end):
    return np.array(model.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_packing_fills_windows_and_keeps_every_id(docs, none):
    path, model = tokenizer("word_bpe_49k.json")
    pieces = sorted(packing.pack_documents(docs, path, end_id=2, window=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    filled = {}
    for p in pieces:
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
        whole = ids_of(model, TEXTS[p.doc_id], 2)
        assert p.doc_tokens == len(whole) and bytes(p.token_ids) == whole[p.start : p.start + p.length].tobytes()
    assert set(list(filled.values())[:-1]) == {64}
    assert sum(p.length for p in pieces) == sum(len(ids_of(model, t, 2)) for t in TEXTS)
    assert packing.pack_documents(none, path, end_id=2).count() == 0


def test_token_files_round_trip(spark, docs, none, tmp_path):
    path, model = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=0, segment=50)
    start = 0
    for row in sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id):
        whole = ids_of(model, TEXTS[row.doc_id], 0)
        assert (row.start, row.n_tokens, bytes(row.token_ids)) == (start, len(whole), whole.tobytes())
        start += len(whole)
    token_files.write_token_files(none, str(tmp_path / "none"), path, end_id=0)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_fingerprints_of_edited_and_next_documents(docs, none):
    found = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    texts = [t or "" for t in TEXTS]
    for i, t in enumerate(texts):
        cut = len(t) // 4
        edited = t[: len(t) - cut] + texts[(i + 1) % len(texts)][:cut]
        assert found[i].edited_text == edited and found[i].n_chars == len(t)
    assert isinstance(found[0].fingerprint, str) and found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1
    assert found[1].near_next > 0.8 > found[2].near_next
    assert fingerprints.compare_with_next(none).count() == 0


def test_fingerprints_keep_the_order_of_passages():
    rng = np.random.default_rng(9)
    a, b = (" ".join(rng.choice([f"word{i}" for i in range(900)], 300)) for _ in range(2))  # made up
    whole, swapped = fingerprints.fingerprint(f"{a} {b}"), fingerprints.fingerprint(f"{b} {a}")
    assert fingerprints.likeness(whole, whole) == 1 and 0.4 < fingerprints.likeness(whole, swapped) < 0.7
    assert fingerprints.longest_rise(np.array([5, 1, 2, 9, 3, 4])) == 4


def test_number_signs_are_no_letters():
    assert language.words("½ ² Ⅳ 7") == [] and language.words("m² É½a") == ["m", "é", "a"]


def test_mix_meets_targets_and_repeats_itself(spark, none):
    # made-up sources: one holds a third of all documents, one is tiny
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "repeat('w ', cast(1 + id % 97 as int)) as text",
        "case when id % 3 = 0 then 'a' when id % 500 = 1 then 'b' when id % 7 = 0 then null else 'c' end as source")
    plan = mixing.mix_plan(docs)
    rows = plan.collect()
    assert sorted(rows) == sorted(plan.collect()) and all(r.copies <= 3 for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert abs(sum(targets.values()) - total) < 1e-3 * total
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r["size"] * r.copies for r in own) - target) < 100
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_plan(none).count() == mixing.mix_documents(none).count() == 0


def test_mix_fills_the_gap_before_a_very_long_document(spark):
    # made-up sources of 400-word documents; one also has a document of 500,000 words, which comes up when 480,000 are missing
    long = spark.range(5000, 6000).selectExpr("id as doc_id", "repeat('w ', 500000) as text")
    at = long.filter(mixing.draw(17).between(0.36, 0.39)).first().doc_id
    docs = spark.range(2651).selectExpr(
        f"if(id = 2650, {at}, id) as doc_id", "repeat('w ', if(id = 2650, 500000, 400)) as text", "if(id < 650, 'b', 'a') as source")
    rows = [r for r in mixing.mix_plan(docs, weights=(1, 1)).collect() if r.source == "a"]
    assert rows[0].target == 780_000 and [r.copies for r in rows if r.doc_id == at] == [0]
    assert 0 <= 780_000 - sum(r["size"] * r.copies for r in rows) < 400
    mixed = mixing.mix_documents(docs, weights=(1, 1))
    assert mixed.filter("source = 'a'").count() == sum(r.copies for r in rows)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, docs, none):
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(3000)])
    made = [list(rng.choice(words, 80)) for _ in range(20)]
    texts = []
    for i in range(200):  # made-up copies of twenty texts with a few words changed
        t = list(made[i % 20])
        for at in rng.choice(80, rng.integers(0, 5), replace=False):
            t[at] = f"new{i}-{at}"
        texts.append(" ".join(t))
    for rows in (texts, TEXTS):
        frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
        sets = [shingle_set((t or "").lower() if t is None or t.isascii() else t.replace("A", "a")) for t in rows]
        links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        a, b = np.array(links).T
        root = roots(a, b, len(sets))
        found = {r.doc_id: r for r in jaccard.near_duplicate_classes(frame).collect()}
        assert [found[i].component_id for i in range(len(sets))] == root.tolist()
        assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    left = jaccard.one_of_each(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, r in enumerate(root) if i == r}
    assert jaccard.near_duplicate_classes(none).count() == 0


def test_repeats_match_a_plain_search(docs, none):
    raw = [(t or "").encode() for t in TEXTS]
    found = {r.row.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in enumerate(raw):
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 49):
            if any(text[at : at + 50] in other for other in raw[:i]):
                gone[at : at + 50] = True
        kept = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
        assert (bytes(found[i].kept), found[i].n_removed) == (kept, int(gone.sum()))
        assert found[i].n_spans == int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
    assert repeats.remove_repeats(none).count() == 0


def test_long_runs_of_one_passage_are_removed_whole(spark):
    # a made-up run whose 50-byte strings are more than 16 bits can count
    run = "ab " * 33_350
    rows = [(1, f"first {run}"), (2, f"SECOND {run}END")]
    found = {r.row.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert bytes(found[1].kept).decode() == rows[0][1] and found[1].n_removed == 0
    # the space before the run is in both documents
    assert (bytes(found[2].kept), found[2].n_removed, found[2].n_spans) == (b"SECONDEND", len(run) + 1, 1)


def test_languages_are_told_apart(spark, docs, none):
    # two made-up languages with their own syllables
    rng = np.random.default_rng(1)
    syllables = {"aa": ["ba", "lo", "ti", "ne"], "bb": ["schr", "ung", "ich", "keit"]}
    rows = [(i, " ".join("".join(rng.choice(syllables[k], 3)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = language.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = language.train(frame.filter("doc_id < 60"), pieces)
    found = language.identify(frame.filter("doc_id >= 60"), pieces, model).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] and r.score > 0.99 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.identify(docs, pieces, model).collect()}
    assert odd[3] == odd[4] == odd[5] == "und" and len(odd) == len(TEXTS)
    assert {r.lang_pred for r in language.identify(docs, pieces, language.train(none, pieces)).collect()} == {"und"}


def test_quality_keeps_trusted_kinds_of_text(spark, docs, none):
    # made-up prose, and the same with symbols after each word
    rng = np.random.default_rng(2)
    words = ["the", "thing", "of", "and", "ration", "hand", "over", "under", "land"]
    good = [" ".join(rng.choice(words, 200)) for _ in range(200)]
    bad = [t.replace(" ", "%%% ") for t in good[:20]] + ["same " * 200]
    frame = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + bad)], "doc_id long, text string, lang string")
    judged = {r.row.doc_id: r.kept for r in quality.judge(frame, frame.filter("doc_id < 150")).collect()}
    assert all(judged[i] for i in range(200)) and not any(judged[i] for i in range(200, 221))
    untrained = {r.row.doc_id: r.kept for r in quality.judge(docs, none).collect()}
    assert [i for i, kept in sorted(untrained.items()) if not kept] == [3, 4, 5]



def plain_kneser_ney(texts):
    """Bits of a text under an interpolated modified Kneser-Ney model of word pairs."""

    def read(text):
        words = text.split() + [""]
        return [(w, "again") if w and w == v else w for v, w in zip(["", *words], words)]

    def discounts(counts):
        n = [max(1, sum(c == k for c in counts)) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]

    pairs = Counter(p for t in texts for p in zip(["", *read(t)], read(t)))
    before = Counter(w for _, w in pairs)
    d, e = discounts(pairs.values()), discounts(before.values())
    spare = sum(e[min(c, 3)] for c in before.values()) / len(pairs) / (len(before) + 1)

    def chance(v, w):
        alone = (before[w] - e[min(before[w], 3)]) / len(pairs) + spare
        after = [c for (a, _), c in pairs.items() if a == v]
        if not after:
            return alone
        return (pairs[v, w] - d[min(pairs[v, w], 3)] + sum(d[min(c, 3)] for c in after) * alone) / sum(after)

    return lambda text: -sum(math.log2(chance(v, w)) for v, w in zip(["", *read(text)], read(text)))


def test_quality_scores_equal_a_plain_model(spark):
    # made-up prose
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["a", "be", "see", "do", "eel", f"x{i}"], 30)) for i in range(40)]
    odd = ["", " ", "a a a a", "unknown words here", "be see", "be see", "é " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts + odd)), "key long, text string")
    model, unknown, n_words = quality.fit(rows.filter("key < 30"))
    found = {r.key: r for r in quality.score(rows, model, unknown, n_words).collect()}
    bits = plain_kneser_ney(texts[:30])
    for key, text in enumerate(texts + odd):
        assert found[key].words == len(text.split()) + 1
        assert found[key].bits == pytest.approx(bits(text), rel=1e-5)


def test_quality_tells_shuffled_words_and_keeps_odd_rows(spark, docs, none):
    # made-up sentences whose words follow one another in a fixed order
    rng = np.random.default_rng(6)
    chain = [f"w{i}" for i in range(50)]
    texts = [" ".join(chain[(i + j) % 50] for j in range(100)) for i in range(120)]
    mixed = [" ".join(rng.permutation(t.split())) for t in texts[:20]]
    frame = spark.createDataFrame(list(enumerate(texts + mixed)), "doc_id long, text string").selectExpr("*", "'en' lang")
    judged = {r.row.doc_id: r for r in quality.judge(frame, frame.filter("doc_id < 100")).collect()}
    assert min(judged[i].perplexity for i in range(120, 140)) > 2 * max(judged[i].perplexity for i in range(120))
    assert not any(judged[i].kept for i in range(120, 140))
    twice = docs.union(docs).union(docs.limit(1).selectExpr("null", *[f"`{c}`" for c in docs.columns[1:]]))
    assert quality.judge(twice, docs).count() == 2 * len(TEXTS) + 1
    assert quality.judge(none, docs).count() == 0


def test_quality_learns_from_every_trusted_text(spark):
    # made-up texts of words that no other text has
    texts = [" ".join(f"t{i}w{j}" for j in range(60)) for i in range(41)]
    # the last text is not trusted; the others come again with ids that are not
    frame = spark.createDataFrame(list(enumerate(texts + [f"{t} " for t in texts[:40]])), "doc_id long, text string").selectExpr("*", "'en' lang")
    found = {r.row.doc_id: r.perplexity for r in quality.judge(frame, frame.filter("doc_id < 40")).collect()}
    assert 2 * max(found[i] for i in range(41, 81)) < found[40]
