"""Data-quality and operational jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelscore.operators import profiles, replies
from labelscore.sources.tables import read_table


def report_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, empty, placeholder and very long report texts per clinic."""
    return profiles.report_text_profile(read_table(spark, folder, "report_pairs", "clinic_id", "radiologist_report", "ai_report"))


def sheet_case_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per clinic, reported cases with sheets and orphan sheet rows."""
    return profiles.sheet_case_coverage(
        read_table(spark, folder, "scoring_sheets", "clinic_id", "case_id"),
        read_table(spark, folder, "report_pairs", "clinic_id", "case_id"),
    )


def case_history(spark: SparkSession, folder: str) -> DataFrame:
    """One summary line per case across submissions, sheets and requests."""
    return profiles.case_history(
        read_table(spark, folder, "report_pairs", "case_id", "received_at"),
        read_table(spark, folder, "scoring_sheets", "case_id"),
        replies.parse_replies(read_table(spark, folder, "model_replies")),
    )


def latency_percentiles_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 reply latency per model."""
    return profiles.latency_percentiles(read_table(spark, folder, "model_replies", "model", "latency_ms"))


def approx_cases_by_clinic(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cases per clinic."""
    return profiles.approx_cases_by_clinic(read_table(spark, folder, "model_replies", "clinic_id", "case_id"))


def resume_scoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """Unanswered cases of unfinished runs, to restart only those."""
    return profiles.resume_scoring_run(
        read_table(spark, folder, "model_replies", "run_id", "case_id", "attempt", "requested_at", "reply_id", "error", "reply"),
        read_table(spark, folder, "scoring_runs", "run_id", "status"),
    )
