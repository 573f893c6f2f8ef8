"""Jobs that settle verdicts, check them and plan the next scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscore.operators import compare, evidence, next_run, prelabel, replies, rules, upserts, vocabulary
from labelscore.plans.compare import manual_model_pairs
from labelscore.plans.current import current_verdicts
from labelscore.sources.tables import read_table


def _vocab(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))


def consensus_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's findings by majority over all runs that judged it."""
    return compare.consensus(current_verdicts(spark, folder))


def compare_runs_on_shared_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and misses of every two runs against the reader, on what both judged."""
    return compare.paired_runs(manual_model_pairs(spark, folder))


def check_quoted_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the evidence quoted for each verdict stands in the generated report."""
    quoted = evidence.quotes(replies.parse_replies(read_table(spark, folder, "model_replies")), _vocab(spark, folder))
    return evidence.check_quotes(quoted, read_table(spark, folder, "report_pairs").select("case_id", F.col("ai_report").alias("text")))


def cases_for_next_run(spark: SparkSession, folder: str) -> DataFrame:
    """Cases that no run has judged, or not since their reports were corrected."""
    parsed = replies.parse_replies(read_table(spark, folder, "model_replies"))
    return next_run.cases_for_next_run(parsed, read_table(spark, folder, "report_pairs"))


def prelabel_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes for every current case, as learned from the cases that runs have judged."""
    vocab = _vocab(spark, folder)
    cases = upserts.current_cases(read_table(spark, folder, "report_pairs")).select("case_id", "pair_id", "truth_text", "predicted_text")
    mentions = rules.analyse(cases, vocab, read_table(spark, folder, "finding_aliases"))
    return prelabel.prelabel(cases, mentions, current_verdicts(spark, folder), vocab)
