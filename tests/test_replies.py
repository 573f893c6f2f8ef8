"""Reply parsing, verdicts and rejects."""

import json

import pytest

from labelscore.operators import matrix, replies, vocabulary

VOCAB = [(0, "rtm", "x"), (1, "pneumonia", "x"), (2, "Lx_Alveolar", "x")]

# Replies made up for the test, covering clean and malformed shapes.
CASES = [
    ('{"conditions":{"rtm":{"classification":"TP"}}}', [("rtm", "TP")], []),
    ('{"conditions":{"rtm":{}}}', [("rtm", "TN")], []),
    ("{}", [], []),
    ("nope", [], [(None, "not_json")]),
    ('{"conditions":{"RTM":{"classification":"TP"}}}', [], []),
    ('{"conditions":{"zzz":"x","rtm":{"classification":"TP"}}}', [("rtm", "TP")], []),
    ('{"conditions":{"rtm":{"ground_truth":"yes","classification":"TP"}}}', [("rtm", "TP")], []),
    ('{"conditions":{"rtm":{"classification":"TP"},"rtm":{"classification":"FN"}}}', [("rtm", "FN")], []),
    ('{"conditions":{"rtm":{"classification":"tp"}}}', [], [("rtm", "bad_classification")]),
    ('{"conditions":{"rtm":{"classification":null}}}', [], [("rtm", "bad_classification")]),
    ('{"conditions":{"rtm":{"classification":1}}}', [], [("rtm", "bad_classification")]),
    ('{"conditions":{"rtm":"TP","pneumonia":{"classification":"FP"}}}', [("pneumonia", "FP")], [("rtm", "entry_not_object")]),
    ('{"conditions":null}', [], [(None, "conditions_not_object")]),
    ('{"conditions":[]}', [], [(None, "conditions_not_object")]),
    ('[{"conditions":{}}]', [], [(None, "not_object")]),
    ('"text"', [], [(None, "not_object")]),
    ('{"conditions":{}} tail', [], [(None, "not_json")]),
    ('{"conditions":{}}]', [], [(None, "not_json")]),
    ('{"conditions":{}},0]', [], [(None, "not_json")]),
    ('```json\n{"conditions":{}}\n```', [], [(None, "not_json")]),
    ('  {"conditions":\n {"Lx_Alveolar": {"classification": "FN"}}}\n', [("Lx_Alveolar", "FN")], []),
    ('{"conditions":{"rtm":{"classification":"TP", "evidence":"\\u00e9 café ]"}}}', [("rtm", "TP")], []),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, "run-1", f"C{i}", "CL-1", "m", 1, text, None) for i, (text, _, _) in enumerate(CASES)]
    rows.append((100, "run-1", "C100", "CL-1", "m", 1, None, "timeout"))
    rows.append((101, "run-1", "C101", "CL-1", "m", 1, None, None))
    df = spark.createDataFrame(
        rows,
        "reply_id long, run_id string, case_id string, clinic_id string, model string, attempt int, reply string, error string",
    )
    return replies.parse_replies(df)


@pytest.fixture(scope="module")
def vocab(spark):
    return vocabulary.vocabulary_table(spark.createDataFrame(VOCAB, "ordinal int, condition string, body_system string"))


def test_verdicts(parsed, vocab):
    got = sorted(tuple(r) for r in replies.reply_verdicts(parsed, vocab).select("reply_id", "condition", "outcome").collect())
    expected = sorted((i, c, o) for i, (_, v, _) in enumerate(CASES) for c, o in v)
    assert got == expected


def test_rejects(parsed, vocab):
    got = sorted(
        (r["reply_id"], r["condition"] or "", r["reason"])
        for r in replies.reply_rejects(parsed, vocab).collect()
    )
    expected = sorted((i, c or "", reason) for i, (_, _, rej) in enumerate(CASES) for c, reason in rej)
    assert got == expected


def test_rejects_keep_text(parsed, vocab):
    texts = {r["reply_id"]: r["reply"] for r in replies.reply_rejects(parsed, vocab).collect()}
    for i, text in texts.items():
        assert text == CASES[i][0]


def test_used_flags(parsed):
    used = {r["reply_id"]: r["used"] for r in parsed.collect()}
    for i, (text, _, rej) in enumerate(CASES):
        assert used[i] == (not any(c is None for c, _ in rej))
    assert used[100] is False and used[101] is False


def test_matrix_zero_fill_and_python_agreement(parsed, vocab):
    counts = matrix.confusion_counts(replies.reply_verdicts(parsed, vocab), vocab)
    rows = {r["condition"]: r for r in counts.collect()}
    assert set(rows) == {"rtm", "pneumonia", "Lx_Alveolar"}
    # brute force with Python's JSON reader
    tally = {c: {"TP": 0, "FN": 0, "TN": 0, "FP": 0} for _, c, _ in VOCAB}
    for text, _, _ in CASES:
        try:
            v = json.loads(text)
        except ValueError:
            continue
        if not isinstance(v, dict) or not isinstance(v.get("conditions", {}), dict):
            continue
        for k, e in v.get("conditions", {}).items():
            if k in tally and isinstance(e, dict):
                cls = e.get("classification", "TN")
                if cls in tally[k]:
                    tally[k][cls] += 1
    for c, t in tally.items():
        assert (rows[c]["tp"], rows[c]["fn"], rows[c]["tn"], rows[c]["fp"]) == (t["TP"], t["FN"], t["TN"], t["FP"])


def test_coverage(parsed, vocab):
    cov = {r["reply_id"]: (r["covered"], r["missing"], r["unknown_keys"]) for r in replies.reply_coverage(parsed, vocab).collect()}
    assert cov[5] == (1, 2, 1)
    assert cov[4] == (0, 3, 1)
    assert cov[2] == (0, 3, 0)
    assert 3 not in cov
