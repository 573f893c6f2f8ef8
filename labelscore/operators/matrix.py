"""Verdicts to confusion matrices.

Every path (manual sheets, model replies, the rule labeller) produces verdict
rows carrying ``ordinal`` and ``outcome``; one aggregation counts them per
condition, optionally per extra grouping columns, and fills conditions without
verdicts with zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.functions.metrics import (
    agreement,
    percent_2dp,
    percent_label,
    ratio,
    sensitivity,
    specificity,
)
from labelscore.operators.vocabulary import vocabulary_literal

OUTCOMES = ("TP", "FN", "TN", "FP")


def outcome_counts(verdicts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``tp, fn, tn, fp`` per ``by`` + ``ordinal``, with partial aggregation."""
    aggs = [F.count_if(F.col("outcome") == o).alias(o.lower()) for o in OUTCOMES]
    return verdicts.groupBy(*by, "ordinal").agg(*aggs)


def confusion_counts(verdicts: DataFrame, vocab: DataFrame, by: Sequence[str] = (), undefined: float | None = 0.0,
                     cases: DataFrame | None = None) -> DataFrame:
    """Counts and fractions per group and vocabulary condition.

    Without ``by`` every vocabulary condition gets a row, zeros included.
    With ``by``, each group that has verdicts gets a row for every condition.
    Columns: ``*by, ordinal, condition, tp, fn, tn, fp, sensitivity,
    specificity, agreement``.

    The counts of a group (at most one entry per condition) are gathered
    into a map, and the vocabulary literal is exploded against it, so the
    verdicts are read by one aggregation and no join fills the zeros.

    With ``cases`` (one row per case, with the ``by`` columns), ``verdicts`` need
    no true negatives: they are the cases that have no other outcome."""
    if cases is not None:
        every = cases.select(*by, F.lit(None).cast("int").alias("ordinal"), F.lit("TN").alias("outcome"))
        verdicts = verdicts.filter("outcome <> 'TN'").select(*by, "ordinal", "outcome").unionByName(every)
    counts = outcome_counts(verdicts, by)
    entry = F.when(F.col("ordinal").isNotNull(), F.struct("ordinal", F.struct(*[o.lower() for o in OUTCOMES])))
    per_group = counts.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(entry)).alias("m"), F.coalesce(F.max(F.when(F.col("ordinal").isNull(), F.col("tn"))), F.lit(0)).alias("cases")
    )
    rows = per_group.select(*by, "m", "cases", F.explode(vocabulary_literal(vocab)).alias("v"))
    found = F.element_at(F.col("m"), F.col("v.ordinal"))
    n = {o: F.coalesce(found[o.lower()], F.lit(0)).cast("bigint") for o in OUTCOMES}
    if cases is not None:
        n["TN"] = F.col("cases") - n["TP"] - n["FN"] - n["FP"]
    filled = rows.select(
        *by, F.col("v.ordinal").alias("ordinal"), F.col("v.condition").alias("condition"), *[n[o].alias(o.lower()) for o in OUTCOMES]
    )
    tp, fn, tn, fp = (F.col(o.lower()) for o in OUTCOMES)
    return filled.withColumns(
        {
            "sensitivity": sensitivity(tp, fn, undefined),
            "specificity": specificity(tn, fp, undefined),
            "agreement": agreement(tp, fn, tn, fp, undefined),
        }
    )


def manual_layout(counts: DataFrame, compat: bool = False) -> DataFrame:
    """The manual-scoring matrix: fractions 0-1, agreement as a fraction
    (always 0 with ``compat=True``, as the legacy spreadsheet workflow wrote it)."""
    tp, fn, tn, fp = (F.col(o.lower()) for o in OUTCOMES)
    return counts.select(
        "ordinal",
        F.col("condition").alias("Condition"),
        tp.alias("tp_Positive"), fn.alias("fn_Positive"), tn.alias("tn_Positive"), fp.alias("fp_Positive"),
        F.col("sensitivity").alias("Sensitivity"),
        F.col("specificity").alias("Specificity"),
        (tp + fn + tn + fp).alias("Check"),
        (tp + fn).alias("Positive Ground Truth"),
        (tn + fp).alias("Negative Ground Truth"),
        ((tp + fn) + (tn + fp)).alias("Ground Truth Check"),
        (F.lit(0.0) if compat else F.col("agreement")).alias("Radiologist Agreement Rate"),
    ).orderBy("ordinal")


def model_layout(counts: DataFrame) -> DataFrame:
    """The model-scoring matrix: percentages with two decimals and agreement
    as text such as ``71.0%``."""
    tp, fn, tn, fp = (F.col(o.lower()) for o in OUTCOMES)
    return counts.select(
        "ordinal",
        "condition",
        tp.alias("tp_Positive"), fn.alias("fn_Positive"), tn.alias("tn_Positive"), fp.alias("fp_Positive"),
        percent_2dp(ratio(tp, tp + fn)).alias("Sensitivity"),
        percent_2dp(ratio(tn, tn + fp)).alias("Specificity"),
        (tp + fn + tn + fp).alias("Check"),
        (tp + fn).alias("Positive Ground Truth"),
        (tn + fp).alias("Negative Ground Truth"),
        ((tp + fn) + (tn + fp)).alias("Ground Truth Check"),
        percent_label(tp, fn, tn, fp).alias("Radiologist Agreement"),
    ).orderBy("ordinal")


def micro_macro_totals(counts: DataFrame) -> DataFrame:
    """Two overall rows over per-condition counts (one row per condition).

    ``micro`` pools the counts; ``macro`` averages each condition's fraction,
    every condition included, with 0 for an undefined fraction."""
    tp, fn, tn, fp = (F.sum(o.lower()).cast("bigint") for o in OUTCOMES)
    pooled = counts.agg(
        tp.alias("tp"), fn.alias("fn"), tn.alias("tn"), fp.alias("fp"),
        F.avg(sensitivity(F.col("tp"), F.col("fn"))).alias("macro_sensitivity"),
        F.avg(specificity(F.col("tn"), F.col("fp"))).alias("macro_specificity"),
        F.avg(agreement(F.col("tp"), F.col("fn"), F.col("tn"), F.col("fp"))).alias("macro_agreement"),
    )
    c = {o: F.col(o.lower()) for o in OUTCOMES}
    # both rows come from the one pooled row, so the counts are read once
    kinds = F.array(
        F.struct(
            F.lit("micro").alias("total_kind"),
            sensitivity(c["TP"], c["FN"]).alias("sensitivity"),
            specificity(c["TN"], c["FP"]).alias("specificity"),
            agreement(c["TP"], c["FN"], c["TN"], c["FP"]).alias("agreement"),
        ),
        F.struct(
            F.lit("macro").alias("total_kind"),
            F.coalesce("macro_sensitivity", F.lit(0.0)).alias("sensitivity"),
            F.coalesce("macro_specificity", F.lit(0.0)).alias("specificity"),
            F.coalesce("macro_agreement", F.lit(0.0)).alias("agreement"),
        ),
    )
    return pooled.select("tp", "fn", "tn", "fp", F.explode(kinds).alias("k")).select(
        "k.total_kind", "tp", "fn", "tn", "fp", "k.sensitivity", "k.specificity", "k.agreement"
    )
