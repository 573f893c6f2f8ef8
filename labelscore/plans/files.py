"""From case files to a matrix: folders of CSV files, workbooks or Parquet files
as clinics send them, without loading them into tables first.

The vocabulary, aliases and, unless given as files, prompts come from the tables
in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscore.operators import manual, scoring, upserts
from labelscore.operators.prompts import read_prompt_config_files
from labelscore.plans.manual import sheet_matrix
from labelscore.plans.scoring import case_requests, prompt_runs, saved_matrix
from labelscore.sources.cases import read_cases
from labelscore.sources.tables import read_table
from labelscore.storage import scratch_path

ROW_KEY = ("source_file", "row_number", "file_time")


def file_sheets(spark: SparkSession, path: str, sheet: str | None = None) -> DataFrame:
    """Scoring sheets read from files, as rows of ``scoring_sheets``.  A file may
    lack outcome columns; their cells are empty."""
    rows = read_cases(spark, path, sheet, ["case_id", "clinic_id", *manual.OUTCOME_COLUMNS.values()], required=())
    return rows.withColumn("sheet_row_id", F.xxhash64(*ROW_KEY)).withColumnRenamed("file_time", "loaded_at")


def file_pairs(spark: SparkSession, path: str, sheet: str | None = None, truth: str = "radiologist_report", predicted: str = "ai_report") -> DataFrame:
    """Report pairs read from files, as rows of ``report_pairs``.

    ``truth`` and ``predicted`` name the report columns, which every file must have.
    A row without a case id is a case of its own, named by its file and row."""
    rows = read_cases(spark, path, sheet, ["case_id", "clinic_id", "species", truth, predicted], required=(truth, predicted))
    return rows.select(
        F.xxhash64(*ROW_KEY).alias("pair_id"), F.coalesce("case_id", F.concat_ws(":", "source_file", "row_number")).alias("case_id"), "clinic_id", "species",
        F.lit(None).cast("timestamp_ntz").alias("study_ts"), F.col("file_time").alias("received_at"),
        F.col(truth).alias("radiologist_report"), F.col(predicted).alias("ai_report"),
    )


def manual_matrix_from_files(spark: SparkSession, folder: str, path: str, sheet: str | None = None, compat: bool = False) -> DataFrame:
    """The manual-scoring matrix of the scoring sheets under ``path``."""
    return sheet_matrix(spark, folder, manual.dedupe_scoring_sheets(file_sheets(spark, path, sheet)), compat)


def model_matrix_from_files(spark: SparkSession, folder: str, path: str, factory: scoring.ScorerFactory, backend: str = "messages",
                            prompts: str | None = None, prompt_id: int | None = None, output: str | None = None,
                            sheet: str | None = None, partitions: int | None = None, **columns: str) -> DataFrame:
    """Score the report pairs under ``path``, save the replies to ``output`` and
    return their matrix.

    ``prompts`` may name a folder of JSON prompt files to use in place of the
    table; ``columns`` names the report columns as in :func:`file_pairs`.  Run again
    with the same ``output``, it sends only what has no answer yet."""
    configs = read_prompt_config_files(spark, prompts) if prompts else read_table(spark, folder, "prompt_configs")
    vocab = read_table(spark, folder, "finding_vocab")
    cases = upserts.current_cases(file_pairs(spark, path, sheet, **columns))
    requests = case_requests(cases, configs, vocab, backend, prompt_id)
    saved = scoring.score_and_save(requests, factory, output or scratch_path(spark, "file-replies"), partitions)
    return saved_matrix(saved, prompt_runs(configs, backend, prompt_id), vocab)
