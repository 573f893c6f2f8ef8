"""Current-state tables kept by merging batches: the current submission of
each case and the current verdicts of each scoring run and case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelscore.operators import replies, upserts, vocabulary
from labelscore.sources.snapshots import MergedTable
from labelscore.sources.tables import read_table
from labelscore.storage import by_key, scratch_path

CASE_TABLE_COLUMNS = [
    "case_id", "pair_id", "clinic_id", "study_ts", "received_at",
    "truth_text", "predicted_text", "submissions", "first_received_at",
]


class CaseTable:
    """The current-case table under ``root``.  A merge appends its submissions."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergedTable(spark, root, upserts.merged_cases, upserts.superseded_without_texts)

    def merge(self, batch: DataFrame) -> None:
        self.table.append(upserts.case_submissions(batch))

    def read(self) -> DataFrame | None:
        return self.table.read()

    def compact(self) -> None:
        self.table.compact()


class VerdictTable:
    """The current verdicts per run and case under ``root``.  A merge parses its
    replies and appends their verdicts, one row for each reply."""

    def __init__(self, spark: SparkSession, root: str, vocab: DataFrame):
        self.table = MergedTable(spark, root, upserts.merge_verdicts)
        self.vocab = vocab

    def merge(self, model_replies: DataFrame) -> None:
        self.table.append(upserts.reply_verdict_sets(replies.parse_replies(model_replies), self.vocab))

    def read(self) -> DataFrame | None:
        sets = self.table.read()
        return None if sets is None else upserts.explode_verdicts(sets)

    def compact(self) -> None:
        self.table.compact()


def current_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Current submission per case, computed in one pass (not stored)."""
    return upserts.current_cases(read_table(spark, folder, "report_pairs"))


def current_verdicts(spark: SparkSession, folder: str, cases: DataFrame | None = None) -> DataFrame:
    """Current verdicts per run, case and condition (not stored).

    With ``cases``, only verdicts of its ``case_id``s, with its other columns.  They
    are joined to whole replies, which are fewer than verdicts and lie by case."""
    vocab = vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))
    parsed = replies.parse_replies(read_table(spark, folder, "model_replies"))
    sets = upserts.merge_verdicts(upserts.reply_verdict_sets(parsed, vocab))
    if cases is None:
        return upserts.explode_verdicts(sets)
    return upserts.explode_verdicts(sets.join(by_key(cases), "case_id"), *[c for c in cases.columns if c != "case_id"])


def upsert_report_pairs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge all submissions into a case table and return the table."""
    table = CaseTable(spark, root or scratch_path(spark, "cases"))
    table.merge(read_table(spark, folder, "report_pairs"))
    return table.read().select(*CASE_TABLE_COLUMNS)


def upsert_verdicts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge all replies into a verdict table and return the table."""
    vocab = vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))
    table = VerdictTable(spark, root or scratch_path(spark, "verdicts"), vocab)
    table.merge(read_table(spark, folder, "model_replies"))
    return table.read()
