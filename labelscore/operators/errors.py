"""Where generated reports go wrong: which findings they confuse, which clinics
and weeks stand out, and which wordings go with false alarms.

All of these read :func:`judged_cases`, one row per case with its settled
verdicts, so a case counts once however many runs judged it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelscore.functions import text as T
from labelscore.operators.vocabulary import vocabulary_literal
from labelscore.storage import by_key

#: Longest phrase that is compared, in words.
PHRASE_WORDS = 3
#: Values of a statistic this close to each other, relatively, count as equal.
SAME = 1e-9


def judged_cases(consensus: DataFrame) -> DataFrame:
    """``(case_id, verdicts)`` out of one verdict per case and condition.

    A case has at most one verdict for each condition of the vocabulary."""
    verdict = F.struct("ordinal", "condition", "truth", "outcome")
    return consensus.groupBy("case_id").agg(F.collect_list(verdict).alias("verdicts"))


def _is_error(outcome: str | Column) -> Column:
    return (F.col(outcome) if isinstance(outcome, str) else outcome).isin("FN", "FP")


def error_rows(judged: DataFrame, vocab: DataFrame) -> DataFrame:
    """What each case says about every two conditions, in few rows.

    A case gives a row for each verdict, without ``other``; one more for each
    condition of the vocabulary that it lacks; and a ``mistaken`` one for each false
    alarm beside a missed finding.  So a case with all conditions, as most are, is
    not spread over all pairs of them."""
    ordinals = F.transform(vocabulary_literal(vocab), lambda v: v["ordinal"])
    lacking = F.array_except(ordinals, F.transform("verdicts", lambda v: v["ordinal"]))
    alarms = F.transform(F.filter("verdicts", lambda v: v["outcome"] == "FP"), lambda v: v["ordinal"])

    def row(a: Column, other: Column, mistaken: bool) -> Column:
        return F.struct(a["ordinal"].alias("one"), other.alias("other"), a["outcome"].alias("outcome"), F.lit(mistaken).alias("mistaken"))

    def rows(a: Column) -> Column:
        alone = F.transform(F.concat(F.array(F.lit(None).cast("int")), F.col("lacking")), lambda b: row(a, b, False))
        return F.when(a["outcome"] == "FN", F.concat(alone, F.transform("alarms", lambda b: row(a, b, True)))).otherwise(alone)

    sides = judged.select("verdicts", lacking.alias("lacking"), alarms.alias("alarms"))
    return sides.select(F.inline(F.flatten(F.transform("verdicts", rows))))


def mistaken_findings(judged: DataFrame, vocab: DataFrame) -> DataFrame:
    """How often reports miss one finding and name another in its place.

    ``expected`` is what two independent errors would give, and ``lift`` the factor
    above it.  How many cases have two conditions is the count of one less the
    cases that lack the other."""
    names = vocabulary_literal(vocab)
    ordinals = F.transform(names, lambda v: v["ordinal"])
    counted = error_rows(judged, vocab).groupBy("one", "other", "outcome", "mistaken").agg(F.count(F.lit(1)).alias("n"))

    # a count without another condition holds for all of them, and is lessened by the cases that lack one
    others = F.when(F.col("other").isNull(), F.filter(ordinals, lambda o: o != F.col("one"))).otherwise(F.array("other"))
    change = F.when(F.col("other").isNull() | F.col("mistaken"), F.col("n")).otherwise(-F.col("n"))
    spread = counted.select("one", "outcome", "mistaken", change.alias("n"), F.explode(others).alias("other"))
    # a false alarm is the reported side of its pair, anything else the missed side
    none = F.lit(0).cast("bigint")
    n, alone = F.col("n"), ~F.col("mistaken")
    sides = F.array(
        F.struct(F.col("one").alias("missed_ordinal"), F.col("other").alias("reported_ordinal"), F.when(F.col("mistaken"), n).otherwise(none).alias("cases"),
                 F.when(alone, n).otherwise(none).alias("judged"), F.when(alone & (F.col("outcome") == "FN"), n).otherwise(none).alias("misses"), none.alias("false_alarms")),
        F.struct(F.col("other").alias("missed_ordinal"), F.col("one").alias("reported_ordinal"), none.alias("cases"),
                 none.alias("judged"), none.alias("misses"), F.when(alone & (F.col("outcome") == "FP"), n).otherwise(none).alias("false_alarms")),
    )
    totals = spread.select(F.inline(sides)).groupBy("missed_ordinal", "reported_ordinal").agg(
        *[F.sum(c).alias(c) for c in ("cases", "judged", "misses", "false_alarms")]
    ).filter("cases > 0")

    def name(ordinal: str) -> Column:
        return F.filter(names, lambda v: v["ordinal"] == F.col(ordinal))[0]["condition"]

    expected = F.col("misses").cast("double") * F.col("false_alarms") / F.col("judged")
    return totals.select(
        "missed_ordinal", name("missed_ordinal").alias("missed"), "reported_ordinal", name("reported_ordinal").alias("reported"),
        "cases", "judged", "misses", "false_alarms", expected.alias("expected"),
    ).withColumn("lift", F.col("cases") / F.col("expected"))


def clinic_error_ratios(judged: DataFrame, cases: DataFrame) -> DataFrame:
    """Errors of each clinic against what its mix of cases leads to expect.

    ``cases`` has ``case_id``, ``clinic_id`` and ``species``.  A verdict's
    expected error is the share of errors among all clinics' verdicts with the
    same condition, truth and species.  Verdicts are counted per clinic and kind
    once, and these counts are summed over all clinics beside them."""
    each = judged.join(by_key(cases.select("case_id", "clinic_id", "species")), "case_id").select(
        "clinic_id", "species", F.posexplode("verdicts").alias("at", "v")
    )
    counted = each.groupBy("clinic_id", F.col("v.ordinal").alias("ordinal"), F.col("v.truth").alias("truth"), "species").agg(
        F.count_if(F.col("at") == 0).alias("cases"), F.count(F.lit(1)).alias("verdicts"),
        F.count_if(_is_error(F.col("v.outcome"))).alias("errors"),
    )
    of_kind = Window.partitionBy("ordinal", "truth", "species")
    share = F.sum("errors").over(of_kind) / F.sum("verdicts").over(of_kind)
    found = counted.withColumn("share", share).groupBy("clinic_id").agg(
        *[F.sum(c).alias(c) for c in ("cases", "verdicts", "errors")], F.sum(F.col("verdicts") * F.col("share")).alias("expected")
    )
    return found.withColumn("ratio", F.when(F.col("expected") > 0, F.col("errors") / F.col("expected")))


def accuracy_change_points(judged: DataFrame, cases: DataFrame) -> DataFrame:
    """The week from which each condition's share of errors differs most from before.

    ``cases`` has ``case_id`` and ``study_ts``.  Every week with verdicts but the
    first is tried; Pearson's chi-squared compares both sides, and the earliest
    of equally good weeks wins.  The windows read one row per condition and week."""
    week = F.date_trunc("week", "study_ts").cast("date").alias("week")
    each = judged.join(by_key(cases.select("case_id", week)), "case_id").select("week", F.inline("verdicts"))
    weekly = each.groupBy("ordinal", "condition", "week").agg(
        F.count(F.lit(1)).alias("verdicts"), F.count_if(_is_error("outcome")).alias("errors")
    )
    own = Window.partitionBy("ordinal", "condition")
    earlier = own.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    sides = weekly.select("ordinal", "condition", "week", *[
        c for name in ("verdicts", "errors")
        for c in (F.sum(name).over(earlier).alias(f"{name}_before"), F.sum(name).over(own).alias(f"all_{name}"))
    ]).filter("verdicts_before is not null")
    after = {f"{name}_after": F.col(f"all_{name}") - F.col(f"{name}_before") for name in ("verdicts", "errors")}
    n, wrong, before, wrong_before = (F.col(c).cast("double") for c in ("all_verdicts", "all_errors", "verdicts_before", "errors_before"))
    spread = before * (n - before) * wrong * (n - wrong)
    apart = wrong_before * n - before * wrong
    tried = sides.withColumns(after).withColumn("chi2", F.when(spread > 0, n * apart * apart / spread).otherwise(0.0))
    best = tried.withColumn("best", F.max("chi2").over(own)).filter(F.col("chi2") >= F.col("best") * (1 - SAME))
    columns = ["week", "verdicts_before", "errors_before", "verdicts_after", "errors_after", "chi2"]
    return best.groupBy("ordinal", "condition").agg(F.min(F.struct(*columns)).alias("first")).select("ordinal", "condition", "first.*")


def phrases(text: Column) -> Column:
    """Each different run of one to three words within a clause of ``text``."""

    def runs(w: Column) -> Column:
        from_word = lambda i: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(PHRASE_WORDS), F.size(w) - i + 1)), lambda n: F.array_join(F.slice(w, i, n), " ")
        )
        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(w)), from_word))

    by_clause = F.filter(F.transform(T.clauses(text), T.words), lambda w: F.size(w) > 0)
    return F.array_distinct(F.flatten(F.transform(by_clause, runs)))


def wordings_of_false_alarms(judged: DataFrame, cases: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` phrases of each condition that stand more often in reports with a
    false alarm than in reports that name the finding rightly.

    ``cases`` has ``case_id`` and ``predicted_text``.  Shares are compared as
    exact fractions, ties by phrase.  Conditions without cases of both kinds are
    left out; cases without a text count among all cases."""
    named = F.filter("verdicts", lambda v: v["outcome"].isin("FP", "TP"))
    read = judged.select("case_id", named.alias("named")).filter(F.size("named") > 0).join(
        by_key(cases.select("case_id", "predicted_text")), "case_id"
    )
    kinds = [F.count_if(F.col("outcome") == code) for code in ("FP", "TP")]
    totals = read.select(F.inline("named")).groupBy("ordinal").agg(kinds[0].alias("all_fp"), kinds[1].alias("all_tp"))
    each = read.select("named", F.explode(phrases(F.col("predicted_text"))).alias("phrase")).select("phrase", F.inline("named"))
    counted = each.groupBy("ordinal", "condition", "phrase").agg(kinds[0].alias("fp_cases"), kinds[1].alias("tp_cases"))
    both = counted.filter("fp_cases > 0").join(totals.filter("all_fp > 0 and all_tp > 0"), "ordinal")
    fp, tp, all_fp, all_tp = (F.col(c).cast("decimal(19,0)") for c in ("fp_cases", "tp_cases", "all_fp", "all_tp"))
    rank = F.row_number().over(Window.partitionBy("ordinal").orderBy(F.desc("lead"), "phrase"))
    ranked = both.withColumn("lead", fp * all_tp - tp * all_fp).withColumn("rank", rank).filter(F.col("rank") <= k)
    excess = F.col("fp_cases") / F.col("all_fp") - F.col("tp_cases") / F.col("all_tp")
    return ranked.select("ordinal", "condition", "rank", "phrase", "fp_cases", "tp_cases", excess.alias("excess"))
