"""Jobs over manual scoring sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelscore.operators import manual, matrix, repair, vocabulary
from labelscore.sources.tables import read_table
from labelscore.storage import scratch_path


def _vocab(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))


def _label_lists(spark: SparkSession, folder: str, sheets: DataFrame | None = None) -> DataFrame:
    if sheets is None:
        sheets = read_table(spark, folder, "scoring_sheets")
    return manual.clean_label_lists(sheets, read_table(spark, folder, "finding_aliases"))


def vocabulary_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered vocabulary with its lower-case match key."""
    return _vocab(spark, folder)


def alias_table(spark: SparkSession, folder: str) -> DataFrame:
    """The alias dictionary with target spelled as given and lower-cased."""
    return vocabulary.alias_table(read_table(spark, folder, "finding_aliases"), read_table(spark, folder, "finding_vocab"))


def unpivot_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each outcome cell of every sheet row with its outcome code."""
    return manual.unpivot_outcomes(read_table(spark, folder, "scoring_sheets"))


def clean_label_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every outcome cell as a cleaned token list."""
    return _label_lists(spark, folder).select("sheet_row_id", "outcome", "tokens")


def manual_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict rows for the vocabulary conditions named in sheet cells."""
    return manual.manual_verdicts(_label_lists(spark, folder), _vocab(spark, folder))


def unmatched_label_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet tokens naming no condition, with their frequency."""
    return manual.unmatched_label_tokens(_label_lists(spark, folder), _vocab(spark, folder))


def top_unmatched_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent unmatched sheet tokens."""
    return manual.top_unmatched_tokens(unmatched_label_tokens(spark, folder))


def repair_manual_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's conditions, near spellings included, and what stays unresolved."""
    return repair.repair_label_lists(_label_lists(spark, folder), _vocab(spark, folder), read_table(spark, folder, "finding_aliases"))


def deduped_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring sheets with one row per workbook row (not written)."""
    return manual.dedupe_scoring_sheets(read_table(spark, folder, "scoring_sheets"))


def dedupe_scoring_sheets(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the deduplicated sheet table and return it as read back.

    ``output`` defaults to a fresh folder under the shared checkpoint folder."""
    path = output or scratch_path(spark, "scoring_sheets_deduped")
    deduped_sheets(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def manual_confusion_matrix(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    """The manual-scoring confusion matrix over each workbook row once.

    ``compat=True`` reproduces the legacy spreadsheet workflow: aliases resolve
    to conditions as spelled and the agreement column is 0."""
    return sheet_matrix(spark, folder, deduped_sheets(spark, folder), compat)


def sheet_matrix(spark: SparkSession, folder: str, sheets: DataFrame, compat: bool = False) -> DataFrame:
    """The matrix of ``sheets``, with the folder's vocabulary and aliases."""
    vocab = _vocab(spark, folder)
    lists = manual.clean_label_lists(sheets, read_table(spark, folder, "finding_aliases"), compat)
    verdicts = manual.manual_verdicts(lists, vocab)
    return matrix.manual_layout(matrix.confusion_counts(verdicts, vocab), compat)


def group_unmatched_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched sheet tokens clustered by one-edit spelling links."""
    from labelscore.operators.clusters import token_clusters

    return token_clusters(unmatched_label_tokens(spark, folder).select("token"))
