"""A direct, unoptimised Python reading of the rule labeller, used as the
expected result in tests."""

import re

CLAUSE = re.compile(r"[.;!?\n\r]|(?<![^\W\d_])but(?![^\W\d_])")
WORD = re.compile(r"[^\W\d_]+")
NEG = ["no", "no evidence of", "without", "negative for"]
HEDGE = ["possible", "cannot exclude", "suspicious for", "consistent with"]


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def build_lexicon(vocab, aliases):
    """vocab: [(ordinal, condition)], aliases: [(alias, condition)]."""
    by_name = {c: o for o, c in vocab}
    keys = []
    for o, c in vocab:
        keys.append((o, c, WORD.findall(c.lower())))
    for a, c in aliases:
        if c in by_name:
            keys.append((by_name[c], c, WORD.findall(a.lower())))
    return [(o, c, len(w), "".join(w)) for o, c, w in keys if w]


def mentions(text, lex):
    out = []
    if text is None or text.strip().lower() in ("", "nan"):
        return out
    for ci, clause in enumerate(CLAUSE.split(text.lower())):
        words = WORD.findall(clause)
        found = {}
        for s in range(len(words)):
            for n in range(1, 5):
                if s + n > len(words):
                    break
                letters = "".join(words[s:s + n])
                best = None
                for o, c, kn, kl in lex:
                    if letters == kl:
                        cand = (0, o, c)
                    elif kn == n and len(kl) >= 8 and abs(len(kl) - len(letters)) <= 2:
                        d = lev(letters, kl)
                        if d > 2:
                            continue
                        cand = (d, o, c)
                    else:
                        continue
                    if best is None or cand[:2] < best[:2]:
                        best = cand
                if best:
                    found[(s, s + n - 1)] = best
        kept = {
            k: v for k, v in found.items()
            if not any(a <= k[0] and k[1] <= b and (b - a) > (k[1] - k[0]) for a, b in found)
        }
        cues = {}
        for kind, phrases in (("negated", NEG), ("hedged", HEDGE)):
            for p in phrases:
                pw = p.split()
                for s in range(len(words) - len(pw) + 1):
                    if words[s:s + len(pw)] == pw:
                        e = s + len(pw) - 1
                        if s not in cues or cues[s][0] < e:
                            cues[s] = (e, kind)
        for (s, e), (d, o, c) in sorted(kept.items()):
            before = [(ce, kind) for cs, (ce, kind) in cues.items() if ce < s]
            pol = max(before)[1] if before else "affirmed"
            out.append((ci, s, e, o, c, d, pol, " ".join(words[s:s + 10]), " ".join(words[s:e + 1])))
    return out
