"""Jobs that prepare scorer input: report pairs, prompts and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscore.operators import prompts, replies, scoring, upserts, vocabulary
from labelscore.sources.cases import REPORT_COLUMNS, require_columns
from labelscore.sources.tables import read_table



def select_report_pairs(report_pairs: DataFrame) -> DataFrame:
    """Check both report columns exist (exact names) and select them as
    truth and predicted text; fails naming the first one missing."""
    require_columns(report_pairs.columns, REPORT_COLUMNS)
    return report_pairs.select(
        "pair_id", "case_id", F.col("radiologist_report").alias("truth_text"), F.col("ai_report").alias("predicted_text")
    )


def project_report_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Truth and predicted report text per pair."""
    return select_report_pairs(read_table(spark, folder, "report_pairs"))


def scan_prompt_table(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring instructions with the model settings flattened."""
    return prompts.scan_prompt_table(read_table(spark, folder, "prompt_configs"))


def _n_conditions(spark, folder) -> int:
    return vocabulary.vocabulary_size(read_table(spark, folder, "finding_vocab"))


def render_prompts(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    """Prompts for every report pair and prompt configuration; a missing
    report reads as empty text (``nan`` with ``compat=True``)."""
    return prompts.render_prompts(
        project_report_pairs(spark, folder), read_table(spark, folder, "prompt_configs"), _n_conditions(spark, folder),
        compat=compat,
    )


def render_schema_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts with the reply-shape description appended."""
    return prompts.render_prompts(
        project_report_pairs(spark, folder), read_table(spark, folder, "prompt_configs"), _n_conditions(spark, folder), schema_suffix=True
    )


def owed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Scorer requests for the cases that runs asked about without getting a
    usable reply, each under its next attempt."""
    owed = scoring.failed_cases(replies.parse_replies(read_table(spark, folder, "model_replies")))
    cases = upserts.current_cases(read_table(spark, folder, "report_pairs"))
    found = prompts.owed_requests(
        owed, cases, read_table(spark, folder, "scoring_runs"), read_table(spark, folder, "prompt_configs"), _n_conditions(spark, folder)
    )
    return found.select("run_id", "case_id", "attempt", "backend", "model", "temperature", "json_mode", "roles", "texts")
