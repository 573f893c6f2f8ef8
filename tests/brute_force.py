"""Plain-Python statements of what the jobs return, computed row by row from
the Parquet tables with pandas, ``json`` and ``re``.  They share no code with
the library and serve as expected results over whole tables in tests."""

from __future__ import annotations

import datetime
import functools
import json
import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pandas as pd

from tests.rule_reading import CLAUSE, WORD, build_lexicon, lev, mentions

CODES = ("TP", "FN", "TN", "FP")
CELL_OUTCOME = (("True_Pos", "TP"), ("True_Neg", "TN"), ("False_Pos", "FP"), ("False_Neg", "FN"))
SPLIT = re.compile(r"[,;|/\\\n\r&]| and ")


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows(folder, table):
    df = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]


class Tables:
    def __init__(self, folder):
        self.folder = folder
        self.vocab = sorted((r["ordinal"], r["condition"]) for r in rows(folder, "finding_vocab"))
        self.aliases = [(r["alias"], r["condition"]) for r in rows(folder, "finding_aliases")]
        self._cache = {}

    def get(self, table):
        if table not in self._cache:
            self._cache[table] = rows(self.folder, table)
        return self._cache[table]


# ---- manual sheets --------------------------------------------------------

def clean_cell(cell, aliases):
    if cell is None:
        return []
    text = str(cell).strip().lower()
    alias_map = {a: c.lower() for a, c in aliases}
    out = []
    for piece in SPLIT.split(text):
        token = piece.replace("  ", " ").strip()
        if not token:
            continue
        token = alias_map.get(token, token)
        if token not in out:
            out.append(token)
    return out


def clean_label_lists(t: Tables):
    return {
        (r["sheet_row_id"], code, tuple(clean_cell(r[col], t.aliases)))
        for r in t.get("scoring_sheets") for col, code in CELL_OUTCOME
    }


def _manual_rows(t: Tables, sheet_rows):
    keys = {c.lower(): (o, c) for o, c in t.vocab}
    out = set()
    for r in sheet_rows:
        for col, code in CELL_OUTCOME:
            for tok in clean_cell(r[col], t.aliases):
                if tok in keys:
                    o, c = keys[tok]
                    out.add((r["sheet_row_id"], r["case_id"], o, c, code))
    return out


def manual_verdicts(t: Tables):
    return _manual_rows(t, t.get("scoring_sheets"))


def unmatched_label_tokens(t: Tables):
    keys = {c.lower() for _, c in t.vocab}
    cells, sheet_rows = Counter(), defaultdict(set)
    for r in t.get("scoring_sheets"):
        for col, _ in CELL_OUTCOME:
            for tok in clean_cell(r[col], t.aliases):
                if tok not in keys:
                    cells[tok] += 1
                    sheet_rows[tok].add(r["sheet_row_id"])
    return {(tok, n, len(sheet_rows[tok])) for tok, n in cells.items()}


def top_unmatched_tokens(t: Tables):
    ranked = sorted(unmatched_label_tokens(t), key=lambda x: (-x[1], x[0]))[:20]
    return {(i + 1, tok, n) for i, (tok, n, _) in enumerate(ranked)}


def deduped_sheets(t: Tables):
    best = {}
    for r in t.get("scoring_sheets"):
        k = (r["source_file"], r["row_number"])
        if k not in best or (r["loaded_at"], r["sheet_row_id"]) > (best[k]["loaded_at"], best[k]["sheet_row_id"]):
            best[k] = r
    return list(best.values())


# ---- replies --------------------------------------------------------------

def parse(text):
    """(reason or None, conditions dict or None, has_conditions)."""
    try:
        v = json.loads(text)
    except ValueError:
        return "not_json", None, False
    if not isinstance(v, dict):
        return "not_object", None, False
    if "conditions" not in v:
        return None, None, False
    if not isinstance(v["conditions"], dict):
        return "conditions_not_object", None, True
    return None, v["conditions"], True


def entry_status(e):
    if not isinstance(e, dict):
        return "reject", "entry_not_object"
    if "classification" not in e:
        return "ok", "TN"
    c = e["classification"]
    if isinstance(c, str) and c in CODES:
        return "ok", c
    return "reject", "bad_classification"


def parsed_replies(t: Tables):
    if "_parsed" not in t._cache:
        out = []
        for r in t.get("model_replies"):
            is_reply = r["error"] is None and r["reply"] is not None
            reason, conds, has = parse(r["reply"]) if is_reply else (None, None, False)
            out.append(dict(r, is_reply=is_reply, reason=reason, conds=conds, has=has,
                            used=is_reply and reason is None))
        t._cache["_parsed"] = out
    return t._cache["_parsed"]


def _entries(t: Tables, r):
    names = {c: o for o, c in t.vocab}
    for k, e in (r["conds"] or {}).items():
        if k in names:
            yield k, names[k], e, entry_status(e)


def reply_verdicts(t: Tables):
    return {
        (r["reply_id"], r["run_id"], r["case_id"], k, o, val)
        for r in parsed_replies(t) if r["used"]
        for k, o, _, (st, val) in _entries(t, r) if st == "ok"
    }


def reply_rejects(t: Tables):
    out = set()
    for r in parsed_replies(t):
        if r["reason"]:
            out.add((r["reply_id"], r["run_id"], r["case_id"], None, r["reason"], r["reply"]))
        elif r["used"]:
            for k, _, _, (st, val) in _entries(t, r):
                if st == "reject":
                    out.add((r["reply_id"], r["run_id"], r["case_id"], k, val, r["reply"]))
    return out


def reply_coverage(t: Tables):
    names = {c for _, c in t.vocab}
    out = set()
    for r in parsed_replies(t):
        if r["used"]:
            keys = set(r["conds"] or {})
            cov = len(keys & names)
            out.add((r["reply_id"], r["run_id"], r["case_id"], cov, len(names) - cov, len(keys - names)))
    return out


def reply_parse_quality(t: Tables):
    runs = {r["run_id"] for r in t.get("scoring_runs")}
    acc = defaultdict(lambda: [0, 0])
    for r in parsed_replies(t):
        if r["error"] is not None:
            res = "error"
        elif r["reply"] is None:
            res = "empty"
        elif r["reason"]:
            res = r["reason"]
        elif not r["has"]:
            res = "no_conditions"
        else:
            res = "ok"
        rej = sum(1 for *_, (st, _) in _entries(t, r) if st == "reject") if r["used"] else 0
        acc[(r["run_id"], res)][0] += 1
        acc[(r["run_id"], res)][1] += rej
    return {(run, res, n, e) for (run, res), (n, e) in acc.items() if run in runs}


def contradicting_verdicts(t: Tables):
    def bit(e, k):
        v = e.get(k)
        if isinstance(v, bool) or not isinstance(v, (int, float)) or v not in (0, 1):
            return None
        return int(v)

    implied = {(1, 1): "TP", (1, 0): "FN", (0, 1): "FP", (0, 0): "TN"}
    out = set()
    for r in parsed_replies(t):
        if r["used"]:
            for k, _, e, (st, val) in _entries(t, r):
                if st == "ok":
                    g, p = bit(e, "ground_truth"), bit(e, "prediction")
                    if g is not None and p is not None and implied[(g, p)] != val:
                        out.add((r["reply_id"], k, val, implied[(g, p)]))
    return out


def count_run_totals(t: Tables):
    acc = defaultdict(lambda: {"req": 0, "cases": set(), "err": 0, "ans": 0, "used": 0, "scored": set()})
    for r in parsed_replies(t):
        a = acc[r["run_id"]]
        a["req"] += 1
        if r["case_id"] is not None:
            a["cases"].add(r["case_id"])
        a["err"] += r["error"] is not None
        a["ans"] += r["is_reply"]
        if r["used"]:
            a["used"] += 1
            if r["case_id"] is not None:
                a["scored"].add(r["case_id"])
    out = set()
    for s in t.get("scoring_runs"):
        a = acc.get(s["run_id"], {"req": 0, "cases": set(), "err": 0, "ans": 0, "used": 0, "scored": set()})
        out.add((s["run_id"], s["model"], s["status"], a["req"], len(a["cases"]), a["err"], a["ans"], a["used"], len(a["scored"])))
    return out


def _arrival(r):
    # a reply without an arrival time orders before every timed one
    return (r["received_at"] is not None, r["received_at"] or 0, r["reply_id"])


def upsert_verdicts(t: Tables):
    current = {}
    for r in parsed_replies(t):
        if r["used"]:
            k = (r["run_id"], r["case_id"])
            if k not in current or _arrival(r) > _arrival(current[k]):
                current[k] = r
    return {
        (r["run_id"], r["case_id"], k, o, val, r["reply_id"])
        for r in current.values() for k, o, _, (st, val) in _entries(t, r) if st == "ok"
    }


def _counts(verdicts):
    c = Counter(verdicts)
    return tuple(c[x] for x in CODES)


def per_case_matrix(t: Tables):
    acc = defaultdict(list)
    for _, _, case, cond, o, out in reply_verdicts(t):
        acc[(case, o, cond)].append(out)
    return {(case, o, cond, *_counts(v), len(v)) for (case, o, cond), v in acc.items()}


def _frac(a, b, undefined=0.0):
    return a / b if b else undefined


def micro_macro_totals(t: Tables):
    per = {o: [] for o, _ in t.vocab}
    for *_, o, out in reply_verdicts(t):
        per[o].append(out)
    counts = {o: _counts(v) for o, v in per.items()}
    tp, fn, tn, fp = (sum(c[i] for c in counts.values()) for i in range(4))
    micro = ("micro", tp, fn, tn, fp, _frac(tp, tp + fn), _frac(tn, tn + fp), _frac(tp + tn, tp + fn + tn + fp))
    n = len(counts)
    macro = (
        "macro", tp, fn, tn, fp,
        sum(_frac(a, a + b) for a, b, _, _ in counts.values()) / n,
        sum(_frac(c, c + d) for _, _, c, d in counts.values()) / n,
        sum(_frac(a + c, a + b + c + d) for a, b, c, d in counts.values()) / n,
    )
    return {micro, macro}


def _matrix_counts(t: Tables, verdicts):
    per = {o: [] for o, _ in t.vocab}
    for o, out in verdicts:
        per[o].append(out)
    return [(o, c, *_counts(per[o])) for o, c in t.vocab]


def _model_layout(t: Tables, verdicts):
    out = set()
    for o, c, tp, fn, tn, fp in _matrix_counts(t, verdicts):
        total = tp + fn + tn + fp
        agree = (tp + tn) / total if total else 0
        out.add((
            o, c, tp, fn, tn, fp,
            round(_frac(tp, tp + fn) * 100, 2), round(_frac(tn, tn + fp) * 100, 2),
            total, tp + fn, tn + fp, total, f"{round(agree * 100, 0)}%",
        ))
    return out


def reply_confusion_matrix(t: Tables):
    return _model_layout(t, [(v[4], v[5]) for v in reply_verdicts(t)])


def run_confusion_matrix(t: Tables):
    per_run = defaultdict(list)
    for run, _, _, o, out, _ in upsert_verdicts(t):
        per_run[run].append((o, out))
    return {
        (run, o, c, tp, fn, tn, fp, _frac(tp, tp + fn), _frac(tn, tn + fp), _frac(tp + tn, tp + fn + tn + fp))
        for run, vs in per_run.items() for o, c, tp, fn, tn, fp in _matrix_counts(t, vs)
    }


def rule_confusion_matrix(t: Tables):
    return _model_layout(t, [(v[2], v[6]) for v, _ in _current_rule_verdicts(t)])


def manual_confusion_matrix(t: Tables):
    verdicts = _manual_rows(t, deduped_sheets(t))
    return {
        (o, c, tp, fn, tn, fp, _frac(tp, tp + fn), _frac(tn, tn + fp), tp + fn + tn + fp, tp + fn, tn + fp,
         tp + fn + tn + fp, _frac(tp + tn, tp + fn + tn + fp))
        for o, c, tp, fn, tn, fp in _matrix_counts(t, [(v[2], v[4]) for v in verdicts])
    }


def body_system_matrix(t: Tables):
    system = {r["ordinal"]: r["body_system"] for r in t.get("finding_vocab")}
    acc = defaultdict(lambda: [0, 0, 0, 0, 0])
    for o, c, tp, fn, tn, fp in _matrix_counts(t, [(v[4], v[5]) for v in reply_verdicts(t)]):
        a = acc[system[o]]
        for i, n in enumerate((1, tp, fn, tn, fp)):
            a[i] += n
    return {
        (s, n, tp, fn, tn, fp, _frac(tp, tp + fn), _frac(tn, tn + fp), _frac(tp + tn, tp + fn + tn + fp))
        for s, (n, tp, fn, tn, fp) in acc.items()
    }


def case_history(t: Tables):
    acc = defaultdict(lambda: [0, 0, 0, 0, set(), None])

    def later(a, b):
        return b if a is None or (b is not None and b > a) else a

    for r in t.get("report_pairs"):
        if r["case_id"] is not None:
            a = acc[r["case_id"]]
            a[0] += 1
            a[5] = later(a[5], r["received_at"])
    for r in t.get("scoring_sheets"):
        if r["case_id"] is not None:
            acc[r["case_id"]][1] += 1
    for r in parsed_replies(t):
        if r["case_id"] is not None:
            a = acc[r["case_id"]]
            a[2] += 1
            a[3] += r["used"]
            a[4].add(r["run_id"])
            a[5] = later(a[5], r["received_at"])
    return {(c, a[0], a[1], a[2], a[3], len(a[4]), a[5]) for c, a in acc.items()}


def current_pairs(t: Tables):
    best = {}
    for r in t.get("report_pairs"):
        k = r["case_id"]
        if k not in best or (r["received_at"], r["pair_id"]) > (best[k]["received_at"], best[k]["pair_id"]):
            best[k] = r
    return best


def model_comparison(t: Tables):
    model_of = {r["run_id"]: r["model"] for r in t.get("scoring_runs")}
    acc = defaultdict(lambda: [set(), set(), []])
    for run, case, _, _, out, _ in upsert_verdicts(t):
        if run in model_of:
            a = acc[model_of[run]]
            a[0].add(run)
            a[1].add(case)
            a[2].append(out)
    out = set()
    for m, (runs, cases, v) in acc.items():
        tp, fn, tn, fp = _counts(v)
        out.add((m, len(runs), len(cases), tp, fn, tn, fp, _frac(tp, tp + fn), _frac(tn, tn + fp), _frac(tp + tn, len(v))))
    return out


def reply_matrix_by_month(t: Tables):
    cur = current_pairs(t)
    acc = defaultdict(list)
    for _, case, cond, o, out, _ in upsert_verdicts(t):
        if case in cur:
            ts = cur[case]["study_ts"]
            acc[(ts.date().replace(day=1), o, cond)].append(out)
    result = set()
    for (m, o, cond), v in acc.items():
        tp, fn, tn, fp = _counts(v)
        result.add((m, o, cond, tp, fn, tn, fp, _frac(tp, tp + fn, None), _frac(tn, tn + fp, None)))
    return result


def _manual_vs_model_pairs(t: Tables):
    manual = defaultdict(set)
    names = {}
    for _, case, o, cond, out in _manual_rows(t, [r for r in deduped_sheets(t) if r["case_id"] is not None]):
        manual[(case, o)].add(out)
        names[o] = cond
    manual = {k: next(iter(v)) for k, v in manual.items() if len(v) == 1}
    return [
        (run, case, o, cond, manual[(case, o)], out)
        for run, case, cond, o, out, _ in upsert_verdicts(t) if (case, o) in manual
    ]


def manual_vs_model_disagreements(t: Tables):
    return {p for p in _manual_vs_model_pairs(t) if p[4] != p[5]}


def manual_model_agreement(t: Tables):
    acc = defaultdict(list)
    for run, _, o, cond, m, x in _manual_vs_model_pairs(t):
        acc[(run, o, cond)].append((m, x))
    out = set()
    for (run, o, cond), prs in acc.items():
        n = len(prs)
        truths = [(int(m in ("TP", "FN")), int(x in ("TP", "FN"))) for m, x in prs]
        po = sum(a == b for a, b in truths) / n
        p1 = sum(a for a, _ in truths) / n
        q1 = sum(b for _, b in truths) / n
        pe = p1 * q1 + (1 - p1) * (1 - q1)
        kappa = None if pe == 1 else (po - pe) / (1 - pe)
        out.add((run, o, cond, n, sum(m == x for m, x in prs), kappa))
    return out


# ---- rule labeller --------------------------------------------------------

def _mentions(t: Tables):
    if "_mentions" not in t._cache:
        lex = build_lexicon(t.vocab, t.aliases)
        t._cache["_mentions"] = [
            (r["pair_id"], side, m)
            for r in t.get("report_pairs")
            for side, text in (("truth", r["radiologist_report"]), ("ai", r["ai_report"]))
            for m in mentions(text, lex)
        ]
    return t._cache["_mentions"]


def find_mentions(t: Tables):
    return {(p, side, ci, s, e, o, c, d) for p, side, (ci, s, e, o, c, d, *_) in _mentions(t)}


def mention_polarity(t: Tables):
    return {(p, side, ci, s, e, c, pol) for p, side, (ci, s, e, o, c, d, pol, *_) in _mentions(t)}


def misspelling_candidates(t: Tables):
    acc = Counter()
    for _, _, (ci, s, e, o, c, d, pol, ev, phrase) in _mentions(t):
        if d > 0:
            acc[(phrase, o, c, d)] += 1
    return {(phrase, o, c, d, n) for (phrase, o, c, d), n in acc.items()}


def extract_evidence(t: Tables):
    first = {}
    for p, side, (ci, s, e, o, c, d, pol, ev, _) in sorted(_mentions(t), key=lambda m: (m[0], m[2][0], m[2][1])):
        if side == "ai":
            kind = "FN" if pol == "negated" else "FP"
            first.setdefault((p, o, kind), ev)
    return {
        (v[0], v[2], v[3], v[6], first.get((v[0], v[2], v[6]), ""))
        for v in rule_verdicts(t) if v[6] in ("FP", "FN")
    }


def rule_verdicts(t: Tables):
    if "_rule" in t._cache:
        return t._cache["_rule"]
    lex = build_lexicon(t.vocab, t.aliases)
    out = set()
    for r in t.get("report_pairs"):
        truth = {o for _, _, _, o, _, _, pol, _, _ in mentions(r["radiologist_report"], lex) if pol == "affirmed"}
        pred = {o for _, _, _, o, _, _, pol, _, _ in mentions(r["ai_report"], lex) if pol != "negated"}
        for o, c in t.vocab:
            g, p = int(o in truth), int(o in pred)
            out.add((r["pair_id"], r["case_id"], o, c, g, p, {(1, 1): "TP", (1, 0): "FN", (0, 1): "FP", (0, 0): "TN"}[(g, p)]))
    t._cache["_rule"] = out
    return out


def _current_rule_verdicts(t: Tables):
    cur = {r["pair_id"]: r for r in current_pairs(t).values()}
    return [(v, cur[v[0]]) for v in rule_verdicts(t) if v[0] in cur]


def condition_prevalence(t: Tables):
    acc = {o: [c, 0, 0] for o, c in t.vocab}
    for v, _ in _current_rule_verdicts(t):
        acc[v[2]][1] += 1
        acc[v[2]][2] += v[4]
    return {(o, c, n, p, _frac(p, n)) for o, (c, n, p) in acc.items()}


def condition_cooccurrence(t: Tables):
    present = defaultdict(set)
    for v, _ in _current_rule_verdicts(t):
        if v[4] == 1:
            present[v[0]].add((v[2], v[3]))
    acc = Counter()
    for conds in present.values():
        s = sorted(conds)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                acc[(s[i], s[j])] += 1
    return {(a[0], a[1], b[0], b[1], n) for (a, b), n in acc.items()}


def rule_matrix_by_species(t: Tables):
    acc = defaultdict(list)
    for v, pair in _current_rule_verdicts(t):
        acc[(pair["species"], v[2], v[3])].append(v[6])
    out = set()
    for (sp, o, c), vs in acc.items():
        tp, fn, tn, fp = _counts(vs)
        out.add((sp, o, c, tp, fn, tn, fp, _frac(tp, tp + fn), _frac(tn, tn + fp)))
    return out


def rule_vs_model_disagreements(t: Tables):
    rule = {(v[1], v[3]): (v[2], v[6]) for v, _ in _current_rule_verdicts(t)}
    out = set()
    for run, case, cond, o, out_m, _ in upsert_verdicts(t):
        if (case, cond) in rule and rule[(case, cond)][1] != out_m:
            out.add((run, case, cond, o, rule[(case, cond)][1], out_m))
    return out


OUTCOME_OF = {(1, 1): "TP", (1, 0): "FN", (0, 1): "FP", (0, 0): "TN"}


def consensus_verdicts(t: Tables):
    votes = defaultdict(list)
    for _, case, cond, o, out, _ in upsert_verdicts(t):
        votes[(case, o, cond)].append(out)
    rows = set()
    for key, own in votes.items():
        truth, prediction = (sum(v in ("TP", other) for v in own) for other in ("FN", "FP"))
        sides = int(truth > len(own) / 2), int(prediction > len(own) / 2)
        rows.add((*key, len(own), truth, prediction, *sides, OUTCOME_OF[sides], len(set(own)) == 1))
    return rows


def compare_runs_on_shared_cases(t: Tables):
    items = defaultdict(dict)
    for run, case, o, _, reader, out in _manual_vs_model_pairs(t):
        items[(case, o)][run] = out == reader
    cells = defaultdict(Counter)
    for (_, o), runs in items.items():
        for a in runs:
            for b in runs:
                if a < b:
                    cells[(a, b, o)][(runs[a], runs[b])] += 1
    names, rows = dict(t.vocab), set()
    for (a, b, o), n in cells.items():
        only_a, only_b = n[(True, False)], n[(False, True)]
        test = (only_a - only_b) ** 2 / (only_a + only_b) if only_a + only_b else None
        rows.add((a, b, o, names[o], sum(n.values()), n[(True, True)], only_a, only_b, n[(False, False)], test))
    return rows


WHITE = "[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"


def check_quoted_evidence(t: Tables):
    texts, rows = defaultdict(list), set()
    for r in t.get("report_pairs"):
        if r["ai_report"] is not None:
            texts[r["case_id"]].append(re.sub(WHITE, " ", r["ai_report"].lower()))
    for r in parsed_replies(t):
        for k, _, e, (st, val) in _entries(t, r) if r["used"] else ():
            if st == "ok" and isinstance(e.get("evidence"), str):
                quote = re.sub(WHITE, " ", e["evidence"].lower()).strip(" ")
                if quote:
                    found, n = any(quote in text for text in texts[r["case_id"]]), len(quote.split(" "))
                    rows.add((r["reply_id"], r["run_id"], r["case_id"], k, val, e["evidence"], n, found, found and n <= 10))
    return rows


def cases_for_next_run(t: Tables):
    submissions, judged, used = defaultdict(list), defaultdict(set), Counter()
    for r in t.get("report_pairs"):
        submissions[r["case_id"]].append((r["received_at"], r["pair_id"], r["radiologist_report"], r["ai_report"]))
    for own in submissions.values():
        own.sort(key=lambda s: s[:2])
    for r in parsed_replies(t):
        if r["used"] and submissions[r["case_id"]]:
            own = submissions[r["case_id"]]
            read = ([s for s in own if s[0] <= r["requested_at"]] or own[:1])[-1]
            judged[r["case_id"]].add(read[2:])
            used[r["case_id"]] += 1
    return {
        (c, own[-1][1], "corrected" if used[c] else "unanswered", used[c])
        for c, own in submissions.items() if own and own[-1][2:] not in judged[c]
    }


def _judged_cases(t: Tables):
    """Each case's current submission (None without one) and settled verdicts."""
    latest, cases = {}, {}
    for r in t.get("report_pairs"):
        old = latest.get(r["case_id"])
        if old is None or (old["received_at"], old["pair_id"]) < (r["received_at"], r["pair_id"]):
            latest[r["case_id"]] = r
    for row in consensus_verdicts(t):
        cases.setdefault(row[0], (latest.get(row[0]), {}))[1][row[1]] = (row[6], row[8])
    return cases


def mistaken_findings(t: Tables):
    names, seen = dict(t.vocab), defaultdict(Counter)
    for _, verdicts in _judged_cases(t).values():
        for a, (_, left) in verdicts.items():
            for b, (_, right) in verdicts.items():
                if a != b:
                    seen[(a, b)].update(judged=1, miss=left == "FN", alarm=right == "FP", both=(left, right) == ("FN", "FP"))
    rows = set()
    for (a, b), n in seen.items():
        if n["both"]:
            expected = n["miss"] * n["alarm"] / n["judged"]
            rows.add((a, names[a], b, names[b], n["both"], n["judged"], n["miss"], n["alarm"], expected, n["both"] / expected))
    return rows


def clinic_error_ratios(t: Tables):
    kinds, clinics = defaultdict(list), defaultdict(list)
    for case, (pair, verdicts) in _judged_cases(t).items():
        for o, (truth, out) in verdicts.items() if pair else ():
            kind, wrong = (o, truth, pair["species"]), out in ("FN", "FP")
            kinds[kind].append(wrong)
            clinics[pair["clinic_id"]].append((case, kind, wrong))
    rows = set()
    for clinic, own in clinics.items():
        expected = math.fsum(sum(kinds[kind]) / len(kinds[kind]) for _, kind, _ in own)
        errors = sum(wrong for *_, wrong in own)
        rows.add((clinic, len({case for case, *_ in own}), len(own), errors, expected, errors / expected if expected else None))
    return rows


def accuracy_change_points(t: Tables):
    found, names, rows = defaultdict(list), dict(t.vocab), set()
    for pair, verdicts in _judged_cases(t).values():
        for o, (_, out) in verdicts.items() if pair else ():
            day = pair["study_ts"].date()
            found[o].append((day - datetime.timedelta(days=day.weekday()), out in ("FN", "FP")))
    for o, own in found.items():
        splits = []
        for week in sorted({w for w, _ in own})[1:]:
            before, after = [e for w, e in own if w < week], [e for w, e in own if w >= week]
            share, chi2 = sum(e for _, e in own) / len(own), 0.0
            for side in (before, after) if 0 < share < 1 else ():
                for seen, usual in ((sum(side), share), (len(side) - sum(side), 1 - share)):
                    chi2 += (seen - len(side) * usual) ** 2 / (len(side) * usual)
            splits.append((week, len(before), sum(before), len(after), sum(after), chi2))
        if splits:
            most = max(s[-1] for s in splits)
            rows.add((o, names[o], *next(s for s in splits if s[-1] >= most * (1 - 1e-9))))
    return rows


def wordings_of_false_alarms(t: Tables):
    totals, seen, names, rows = Counter(), defaultdict(Counter), dict(t.vocab), set()
    for pair, verdicts in _judged_cases(t).values():
        if pair is None:
            continue
        phrases = set()
        for clause in CLAUSE.split((pair["ai_report"] or "").lower()):
            words = WORD.findall(clause)
            phrases |= {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}
        for o, (_, out) in verdicts.items():
            totals[(o, out)] += 1
            if out in ("FP", "TP"):
                for phrase in phrases:
                    seen[(o, phrase)][out] += 1
    by_condition = defaultdict(list)
    for (o, phrase), n in seen.items():
        fp, tp = totals[(o, "FP")], totals[(o, "TP")]
        if n["FP"] and fp and tp:
            by_condition[o].append((-(Fraction(n["FP"], fp) - Fraction(n["TP"], tp)), phrase, n["FP"], n["TP"]))
    for o, own in by_condition.items():
        for rank, (less, phrase, fp, tp) in enumerate(sorted(own)[:20], 1):
            rows.add((o, names[o], rank, phrase, fp, tp, float(-less)))
    return rows


def repair_manual_sheets(t: Tables):
    def bare(s):
        return "".join(c for c in s.lower() if c.isalpha() or c.isdecimal())

    by_key = {c.lower(): (o, c) for o, c in t.vocab}
    names = [(bare(c), o, c) for o, c in t.vocab] + [(bare(a), *by_key[c.lower()]) for a, c in t.aliases if c.lower() in by_key]

    @functools.cache
    def meaning(token):
        if token in by_key:
            return by_key[token][1]
        typed = bare(token)
        near = [(lev(typed, n), o, c, len(n)) for n, o, c in names if typed and n and abs(len(n) - len(typed)) <= 2]
        return min((m for m in near if m[0] <= (2 if m[3] >= 8 else 0)), default=(0, 0, None))[2]

    rows = set()
    for r in t.get("scoring_sheets"):
        for column, outcome in CELL_OUTCOME:
            tokens = clean_cell(r[column], t.aliases)
            meant = dict.fromkeys(c for c in map(meaning, tokens) if c)
            rows.add((r["sheet_row_id"], r["case_id"], outcome, tuple(meant), tuple(x for x in tokens if not meaning(x))))
    return rows


# Job name -> (expected-rows function, result columns in order).
STATEMENTS = {
    "mistaken_findings": (mistaken_findings, ["missed_ordinal", "missed", "reported_ordinal", "reported", "cases", "judged", "misses", "false_alarms", "expected", "lift"]),
    "clinic_error_ratios": (clinic_error_ratios, ["clinic_id", "cases", "verdicts", "errors", "expected", "ratio"]),
    "accuracy_change_points": (accuracy_change_points, ["ordinal", "condition", "week", "verdicts_before", "errors_before", "verdicts_after", "errors_after", "chi2"]),
    "wordings_of_false_alarms": (wordings_of_false_alarms, ["ordinal", "condition", "rank", "phrase", "fp_cases", "tp_cases", "excess"]),
    "repair_manual_sheets": (repair_manual_sheets, ["sheet_row_id", "case_id", "outcome", "conditions", "unresolved"]),
    "clean_label_lists": (clean_label_lists, ["sheet_row_id", "outcome", "tokens"]),
    "manual_verdicts": (manual_verdicts, ["sheet_row_id", "case_id", "ordinal", "condition", "outcome"]),
    "unmatched_label_tokens": (unmatched_label_tokens, ["token", "cells", "sheet_rows"]),
    "top_unmatched_tokens": (top_unmatched_tokens, ["rank", "token", "cells"]),
    "reply_verdicts": (reply_verdicts, ["reply_id", "run_id", "case_id", "condition", "ordinal", "outcome"]),
    "reply_rejects": (reply_rejects, ["reply_id", "run_id", "case_id", "condition", "reason", "reply"]),
    "reply_coverage": (reply_coverage, ["reply_id", "run_id", "case_id", "covered", "missing", "unknown_keys"]),
    "reply_parse_quality": (reply_parse_quality, ["run_id", "result", "replies", "entry_rejects"]),
    "contradicting_verdicts": (contradicting_verdicts, ["reply_id", "condition", "outcome", "implied_outcome"]),
    "count_run_totals": (count_run_totals, ["run_id", "model", "status", "requests", "cases", "errors", "answered", "used", "scored_cases"]),
    "upsert_verdicts": (upsert_verdicts, ["run_id", "case_id", "condition", "ordinal", "outcome", "reply_id"]),
    "per_case_matrix": (per_case_matrix, ["Case_ID", "ordinal", "condition", "tp", "fn", "tn", "fp", "total"]),
    "reply_confusion_matrix": (reply_confusion_matrix, ["ordinal", "condition", "tp_Positive", "fn_Positive", "tn_Positive", "fp_Positive", "Sensitivity", "Specificity", "Check", "Positive Ground Truth", "Negative Ground Truth", "Ground Truth Check", "Radiologist Agreement"]),
    "run_confusion_matrix": (run_confusion_matrix, ["run_id", "ordinal", "condition", "tp", "fn", "tn", "fp", "sensitivity", "specificity", "agreement"]),
    "rule_confusion_matrix": (rule_confusion_matrix, ["ordinal", "condition", "tp_Positive", "fn_Positive", "tn_Positive", "fp_Positive", "Sensitivity", "Specificity", "Check", "Positive Ground Truth", "Negative Ground Truth", "Ground Truth Check", "Radiologist Agreement"]),
    "manual_confusion_matrix": (manual_confusion_matrix, ["ordinal", "Condition", "tp_Positive", "fn_Positive", "tn_Positive", "fp_Positive", "Sensitivity", "Specificity", "Check", "Positive Ground Truth", "Negative Ground Truth", "Ground Truth Check", "Radiologist Agreement Rate"]),
    "body_system_matrix": (body_system_matrix, ["body_system", "conditions", "tp", "fn", "tn", "fp", "sensitivity", "specificity", "agreement"]),
    "micro_macro_totals": (micro_macro_totals, ["total_kind", "tp", "fn", "tn", "fp", "sensitivity", "specificity", "agreement"]),
    "case_history": (case_history, ["case_id", "submissions", "sheet_rows", "requests", "used_replies", "runs", "last_received_at"]),
    "model_comparison": (model_comparison, ["model", "runs", "cases", "tp", "fn", "tn", "fp", "sensitivity", "specificity", "agreement"]),
    "reply_matrix_by_month": (reply_matrix_by_month, ["month", "ordinal", "condition", "tp", "fn", "tn", "fp", "sensitivity", "specificity"]),
    "manual_vs_model_disagreements": (manual_vs_model_disagreements, ["run_id", "case_id", "ordinal", "condition", "manual_outcome", "model_outcome"]),
    "manual_model_agreement": (manual_model_agreement, ["run_id", "ordinal", "condition", "pairs", "agree", "kappa"]),
    "find_mentions": (find_mentions, ["pair_id", "side", "clause", "start_word", "end_word", "ordinal", "condition", "distance"]),
    "mention_polarity": (mention_polarity, ["pair_id", "side", "clause", "start_word", "end_word", "condition", "polarity"]),
    "misspelling_candidates": (misspelling_candidates, ["phrase", "ordinal", "condition", "distance", "occurrences"]),
    "extract_evidence": (extract_evidence, ["pair_id", "ordinal", "condition", "outcome", "evidence"]),
    "rule_verdicts": (rule_verdicts, ["pair_id", "case_id", "ordinal", "condition", "truth", "prediction", "outcome"]),
    "condition_prevalence": (condition_prevalence, ["ordinal", "condition", "cases", "positives", "prevalence"]),
    "condition_cooccurrence": (condition_cooccurrence, ["ordinal_a", "condition_a", "ordinal_b", "condition_b", "cases"]),
    "rule_matrix_by_species": (rule_matrix_by_species, ["species", "ordinal", "condition", "tp", "fn", "tn", "fp", "sensitivity", "specificity"]),
    "rule_vs_model_disagreements": (rule_vs_model_disagreements, ["run_id", "case_id", "condition", "ordinal", "rule_outcome", "model_outcome"]),
    "consensus_verdicts": (consensus_verdicts, ["case_id", "ordinal", "condition", "votes", "truth_votes", "prediction_votes", "truth", "prediction", "outcome", "unanimous"]),
    "compare_runs_on_shared_cases": (compare_runs_on_shared_cases, ["run_a", "run_b", "ordinal", "condition", "items", "both_right", "only_a_right", "only_b_right", "both_wrong", "mcnemar"]),
    "check_quoted_evidence": (check_quoted_evidence, ["reply_id", "run_id", "case_id", "condition", "outcome", "evidence", "words", "in_report", "valid"]),
    "cases_for_next_run": (cases_for_next_run, ["case_id", "pair_id", "reason", "used_replies"]),
}
