"""Learns from scored cases how models judge reports, and labels cases without one.

What a model makes of a finding depends mostly on the words around it: "no
evidence of", "possible", "is seen".  So the classifier counts, for each wording
around a mention, how often the runs found the mentioned condition.  The name of
the condition is left out of the wording, and rare conditions learn from common
ones.  Wordings that are rare themselves lean on shorter ones, down to a single
word on each side.

All estimates are quotients of whole counts, so a rerun gives the same outcomes.
Cases fall into folds by their id, and a case is scored from the other folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscore.functions.metrics import classify
from labelscore.operators.vocabulary import bounded, vocabulary_literal
from labelscore.storage import by_key, cut_lineage

FOLDS = 5
#: Words on each side of a mention, from the shortest wording to the longest.
REACH = (1, 2, 4)
#: How many sightings the next shorter wording counts as.
PRIOR = 4.0


def fold(case_id: str = "case_id") -> Column:
    return F.pmod(F.xxhash64(case_id), F.lit(FOLDS)).cast("int")


def wording(reach: int) -> Column:
    """Up to ``reach`` words on each side of a mention, which ``_`` stands for."""
    before = F.slice("words_before", F.greatest(F.size("words_before") - reach + 1, F.lit(1)), reach)
    return F.concat_ws(" ", before, F.lit("_"), F.slice("words_after", 1, reach))


def votes(verdicts: DataFrame) -> DataFrame:
    """Per case and condition: runs that judged it (``n``) and those that found it on each ``side``."""
    truth, ai = (F.count_if(F.col("outcome").isin("TP", other)) for other in ("FN", "FP"))
    counted = verdicts.groupBy("case_id", "ordinal").agg(F.count("*").alias("n"), truth.alias("truth"), ai.alias("ai"))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("found")) for s in ("truth", "ai")])
    return counted.select("case_id", "ordinal", "n", F.explode(sides).alias("s")).select("case_id", "ordinal", "s.side", "n", "s.found")


def _counts() -> list[Column]:
    """Sums by fold, as two arrays."""
    return [
        F.array(*[F.coalesce(F.sum(F.when(F.col("fold") == f, F.col(c))), F.lit(0)) for f in range(FOLDS)]).alias(c) for c in ("n", "found")
    ]


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    """Adds up arrays of sums by fold."""
    sums = [F.array(*[F.sum(F.col(c)[f]) for f in range(FOLDS)]).alias(c) for c in ("n", "found")]
    return rows.groupBy(*keys).agg(*sums)


def _rates(below: Column | None) -> Column:
    """For each fold, how often the others found the condition; ``below`` has the
    same for the shorter wording."""

    def rate(f: int) -> Column:
        n, found = (sum((F.col(c)[g] for g in range(FOLDS) if g != f), F.lit(0)) for c in ("n", "found"))
        return (found + PRIOR * (F.lit(0.5) if below is None else below[f])) / (n + PRIOR)

    return F.array(*[rate(f) for f in range(FOLDS)])


def learn_wordings(mentions: DataFrame) -> DataFrame:
    """``side``, the longest wording and ``rates``, one for each fold.

    ``mentions`` has ``side``, the wordings ``w1`` and on, ``fold``, ``n`` and ``found``.
    Mentions are counted by their longest wording first, and shorter ones are added
    up from those counts, so common words cost no single task."""
    names = [f"w{reach}" for reach in REACH]
    longest = cut_lineage(mentions.groupBy("side", *names).agg(*_counts()))
    known = _merged(longest, "side").select("side", _rates(None).alias("rates"))
    for i, name in enumerate(names):
        keys = ["side", *names[: i + 1]]
        counted = _merged(longest, *keys)
        lower = F.broadcast(known) if i == 0 else by_key(known)
        known = counted.join(lower, keys[:-1]).select(*keys, _rates(F.col("rates")).alias("rates"))
    return known


def prelabel(cases: DataFrame, mentions: DataFrame, verdicts: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per case and condition: ``truth_score`` and ``prediction_score`` from 0
    to 1, and the ``outcome`` that they imply above 0.5.

    ``cases`` has ``case_id``, ``pair_id``, ``truth_text`` and ``predicted_text``;
    ``mentions`` the conditions named in these texts.  The surest mention of a
    condition counts.  A condition that no mention names gets the share of such
    cases in which runs found it all the same, and a missing report 0."""
    names = [wording(reach).alias(f"w{reach}") for reach in REACH]
    named = mentions.join(by_key(cases.select("pair_id", "case_id")), "pair_id").select("case_id", "side", "ordinal", *names)
    judged = votes(verdicts)
    seen = cut_lineage(named.join(by_key(judged), ["case_id", "ordinal", "side"], "left").withColumn("fold", fold()).fillna(0, ["n", "found"]))
    rates = learn_wordings(seen)
    keys = ["side", *[f"w{reach}" for reach in REACH]]
    scored = seen.join(by_key(rates), keys).groupBy("case_id", "ordinal", "side").agg(F.max(F.col("rates")[F.col("fold")]).alias("score"), F.first("n").alias("n"), F.first("found").alias("found"))
    scored = cut_lineage(scored)

    # votes on conditions that the text does not name: all votes less those on named ones
    every = judged.withColumn("fold", fold()).select("side", "ordinal", "fold", "n", "found")
    less = scored.select("side", "ordinal", fold().alias("fold"), (-F.col("n")).alias("n"), (-F.col("found")).alias("found"))
    silent = every.unionByName(less).groupBy("side", "ordinal").agg(*_counts())
    silent = silent.select("side", "ordinal", _rates(F.array(*[F.lit(0.0)] * FOLDS)).alias("rates"))
    silent = silent.groupBy("ordinal").pivot("side", ["truth", "ai"]).agg(F.first("rates"))

    by_case = scored.groupBy("case_id").agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "side", "ordinal"), "score"))).alias("scores"))
    blank = [F.coalesce(F.trim(F.regexp_replace(c, r"\p{IsWhite_Space}+", " ")) == "", F.lit(True)).alias(s) for s, c in (("no_truth", "truth_text"), ("no_ai", "predicted_text"))]
    rows = cases.select("case_id", *blank).join(by_key(by_case), "case_id", "left")
    rows = rows.select("*", F.explode(vocabulary_literal(bounded(vocab, "vocabulary"))).alias("v")).select("*", "v.ordinal", "v.condition")
    rows = rows.join(F.broadcast(silent), "ordinal", "left")

    def score(side: str) -> Column:
        own = F.element_at("scores", F.concat_ws(":", F.lit(side), "ordinal"))
        return F.when(F.col(f"no_{side}"), 0.0).otherwise(F.coalesce(own, F.col(side)[fold()], F.lit(0.0)))

    found = rows.select("case_id", "ordinal", "condition", score("truth").alias("truth_score"), score("ai").alias("prediction_score"))
    outcome = classify((F.col("truth_score") > 0.5).cast("int"), (F.col("prediction_score") > 0.5).cast("int"))
    return found.withColumn("outcome", outcome)
