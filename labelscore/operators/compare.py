"""Comparisons between verdict sources: manual sheets, model runs and the
rule labeller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelscore.functions.metrics import classify
from labelscore.operators.upserts import explode_verdicts
from labelscore.storage import by_key


def manual_case_outcomes(manual_verdicts: DataFrame) -> DataFrame:
    """One manual outcome per (case, condition).

    Sheet rows without a case id are dropped; a pair listed under more than
    one outcome is ambiguous and dropped; agreeing rows count once."""
    return (
        manual_verdicts.filter(F.col("case_id").isNotNull())
        .groupBy("case_id", "ordinal", "condition")
        .agg(F.min("outcome").alias("lo"), F.max("outcome").alias("hi"))
        .filter(F.col("lo") == F.col("hi"))
        .select("case_id", "ordinal", "condition", F.col("lo").alias("manual_outcome"))
    )


def manual_model_pairs(manual_outcomes: DataFrame, verdict_sets: DataFrame) -> DataFrame:
    """(run, case, condition) present on both sides, with both outcomes.

    A case's manual outcomes meet whole replies, from
    :func:`~labelscore.operators.upserts.merge_verdicts`, which lie by case and are
    fewer than their verdicts."""
    by_case = manual_outcomes.groupBy("case_id").agg(
        F.map_from_entries(F.collect_list(F.struct("condition", "manual_outcome"))).alias("manual")
    )
    verdicts = explode_verdicts(verdict_sets.join(by_key(by_case), "case_id"), "manual")
    return verdicts.select(
        "run_id", "case_id", "ordinal", "condition", F.col("outcome").alias("model_outcome"),
        F.element_at("manual", F.col("condition")).alias("manual_outcome"),
    ).filter(F.col("manual_outcome").isNotNull())


def disagreements(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("manual_outcome") != F.col("model_outcome")).select(
        "run_id", "case_id", "ordinal", "condition", "manual_outcome", "model_outcome"
    )


def agreement_with_kappa(pairs: DataFrame) -> DataFrame:
    """Per run and condition: pairs, agreeing pairs and Cohen's kappa on the
    truth labels the two outcomes imply (TP or FN means truly present)."""
    m = F.col("manual_outcome").isin("TP", "FN").cast("int")
    s = F.col("model_outcome").isin("TP", "FN").cast("int")
    agg = pairs.groupBy("run_id", "ordinal", "condition").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("manual_outcome") == F.col("model_outcome")).alias("agree"),
        F.sum(m).alias("m1"), F.sum(s).alias("s1"), F.count_if(m == s).alias("same"),
    )
    n = F.col("pairs").cast("double")
    po = F.col("same") / n
    p1, q1 = F.col("m1") / n, F.col("s1") / n
    pe = p1 * q1 + (1 - p1) * (1 - q1)
    kappa = F.when(pe != 1.0, (po - pe) / (1 - pe))
    return agg.select("run_id", "ordinal", "condition", "pairs", "agree", kappa.alias("kappa"))


def sample_per_condition(rows: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Up to ``k`` rows per condition, chosen by a seeded hash of the row key,
    so the same seed picks the same rows on every run.  Spark keeps only the
    top ``k`` of each condition in every partition before shuffling."""
    order = F.xxhash64(F.lit(seed), "run_id", "case_id", "ordinal")
    w = Window.partitionBy("ordinal").orderBy(order, "run_id", "case_id")
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def consensus(verdicts: DataFrame) -> DataFrame:
    """Each case's findings by majority over the runs that judged it.

    ``verdicts`` has one row per run, case and condition.  More than half of the
    votes settle a side as 1, so a tie is 0; ``unanimous`` marks cases where all
    runs gave the same outcome."""
    truth, prediction = F.col("outcome").isin("TP", "FN"), F.col("outcome").isin("TP", "FP")
    counted = verdicts.groupBy("case_id", "ordinal", "condition").agg(
        F.count(F.lit(1)).alias("votes"), F.count_if(truth).alias("truth_votes"), F.count_if(prediction).alias("prediction_votes"),
        (F.min("outcome") == F.max("outcome")).alias("unanimous"),
    )
    sides = {side: (2 * F.col(f"{side}_votes") > F.col("votes")).cast("int") for side in ("truth", "prediction")}
    settled = counted.withColumns(sides).withColumn("outcome", classify(F.col("truth"), F.col("prediction")))
    return settled.select(
        "case_id", "ordinal", "condition", "votes", "truth_votes", "prediction_votes", "truth", "prediction", "outcome", "unanimous"
    )


def paired_runs(pairs: DataFrame) -> DataFrame:
    """How two runs compare on the cases and conditions that both judged, against
    the reader's outcomes, with McNemar's statistic.

    ``pairs`` is :func:`manual_model_pairs`.  Items on which the same runs were
    right and wrong are counted together before runs are paired, so no verdict is
    joined with another."""
    right = F.col("manual_outcome") == F.col("model_outcome")
    judged = F.array_sort(F.collect_list(F.struct("run_id", right.alias("right")))).alias("runs")
    items = pairs.groupBy("case_id", "ordinal", "condition").agg(judged)
    alike = items.filter(F.size("runs") > 1).groupBy("ordinal", "condition", "runs").agg(F.count(F.lit(1)).alias("n"))
    two = F.transform("runs", lambda a: F.transform(F.filter("runs", lambda b: b["run_id"] > a["run_id"]), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    each = alike.select("ordinal", "condition", "n", F.explode(F.flatten(two)).alias("p"))
    a, b = F.col("p.a.right"), F.col("p.b.right")
    cells = {"both_right": a & b, "only_a_right": a & ~b, "only_b_right": ~a & b, "both_wrong": ~a & ~b}
    found = each.groupBy(F.col("p.a.run_id").alias("run_a"), F.col("p.b.run_id").alias("run_b"), "ordinal", "condition").agg(
        F.sum("n").alias("items"), *[F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias(name) for name, own in cells.items()]
    )
    apart = F.col("only_a_right") + F.col("only_b_right")
    change = (F.col("only_a_right") - F.col("only_b_right")).cast("double")
    return found.withColumn("mcnemar", F.when(apart > 0, change * change / apart))
