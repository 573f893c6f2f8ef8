"""Jobs comparing manual, model and time-sliced verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscore.operators import compare, manual, matrix, replies, upserts, vocabulary
from labelscore.sources.tables import read_table
from labelscore.storage import by_key


def _vocab(spark, folder):
    return vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))


def _verdict_sets(spark, folder) -> DataFrame:
    """Current reply per (run, case) with its verdicts as an array."""
    parsed = replies.parse_replies(read_table(spark, folder, "model_replies"))
    return upserts.merge_verdicts(upserts.reply_verdict_sets(parsed, _vocab(spark, folder)))


def manual_model_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and conditions that a reader and a run judged, with both outcomes."""
    sheets = manual.dedupe_scoring_sheets(read_table(spark, folder, "scoring_sheets"))
    lists = manual.clean_label_lists(sheets, read_table(spark, folder, "finding_aliases"))
    manual_side = compare.manual_case_outcomes(manual.manual_verdicts(lists, _vocab(spark, folder)))
    return compare.manual_model_pairs(manual_side, _verdict_sets(spark, folder))


def manual_vs_model_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Case-condition pairs where a reader and a run's current reply differ."""
    return compare.disagreements(manual_model_pairs(spark, folder))


def manual_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement and Cohen's kappa per run and condition."""
    return compare.agreement_with_kappa(manual_model_pairs(spark, folder))


def review_sample_disagreements(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Up to five disagreements per condition for a reader to re-check."""
    return compare.sample_per_condition(compare.disagreements(manual_model_pairs(spark, folder)), 5, seed)


def reply_matrix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts per study month of the case's current submission."""
    # the current submission's study date, chosen on narrow columns only
    subs = read_table(spark, folder, "report_pairs", "case_id", "pair_id", "study_ts", "received_at")
    current = subs.groupBy("case_id").agg(F.max_by("study_ts", F.struct("received_at", "pair_id")).alias("study_ts"))
    months = current.select("case_id", F.trunc(F.col("study_ts").cast("date"), "month").alias("month"))
    dated = _verdict_sets(spark, folder).join(by_key(months), "case_id")
    verdicts = dated.select("month", F.explode("verdicts").alias("v")).select("month", "v.ordinal", "v.outcome")
    counts = matrix.confusion_counts(verdicts, _vocab(spark, folder), by=["month"], undefined=None)
    return counts.select("month", "ordinal", "condition", "tp", "fn", "tn", "fp", "sensitivity", "specificity")


def run_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts per scoring run and condition over each run's
    current verdicts, so runs with other prompts or models can be compared
    condition by condition.  Every run with verdicts gets a row for every
    condition; fractions are 0 when undefined."""
    verdicts = _verdict_sets(spark, folder).select("run_id", F.explode("verdicts").alias("v")).select(
        "run_id", "v.ordinal", "v.outcome"
    )
    counts = matrix.confusion_counts(verdicts, _vocab(spark, folder), by=["run_id"])
    return counts.select(
        "run_id", "ordinal", "condition", "tp", "fn", "tn", "fp", "sensitivity", "specificity", "agreement"
    )


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled metrics per model over its runs' current verdicts."""
    runs = read_table(spark, folder, "scoring_runs", "run_id", "model")
    # one run may hold a large share of all verdicts: broadcast the runs
    sets = _verdict_sets(spark, folder).filter(F.size("verdicts") > 0).join(vocabulary.small_side(runs), "run_id")

    def count(code):
        return F.size(F.filter("verdicts", lambda v: v["outcome"] == code))

    per_set = sets.select("model", "run_id", "case_id", *[count(c).alias(c.lower()) for c in ("TP", "FN", "TN", "FP")])
    # one aggregation: exact distinct cases and runs are counted together
    totals = per_set.groupBy("model").agg(
        F.count_distinct("run_id").alias("runs"), F.count_distinct("case_id").alias("cases"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fn", "tn", "fp")],
    )
    tp, fn, tn, fp = (F.col(c) for c in ("tp", "fn", "tn", "fp"))
    from labelscore.functions.metrics import agreement, sensitivity, specificity
    return totals.select(
        "model", "runs", "cases", "tp", "fn", "tn", "fp",
        sensitivity(tp, fn).alias("sensitivity"), specificity(tn, fp).alias("specificity"),
        agreement(tp, fn, tn, fp).alias("agreement"),
    )
