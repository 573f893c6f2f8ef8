"""Jobs over stored model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscore.operators import matrix, replies, vocabulary
from labelscore.sources.tables import read_table
from labelscore.storage import scratch_path


def _vocab(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))


def parsed_replies(spark: SparkSession, folder: str) -> DataFrame:
    return replies.parse_replies(read_table(spark, folder, "model_replies"))


def reply_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict row per accepted reply entry."""
    return replies.reply_verdicts(parsed_replies(spark, folder), _vocab(spark, folder))


def reply_rejects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write rejected replies and entries, with the reason, to their own
    quarantine table and return it as read back.

    ``output`` defaults to a fresh folder under the shared checkpoint folder."""
    path = output or scratch_path(spark, "reply_rejects")
    replies.reply_rejects(parsed_replies(spark, folder), _vocab(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reply_counts(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    vocab = _vocab(spark, folder)
    return matrix.confusion_counts(replies.reply_verdicts(parsed_replies(spark, folder), vocab, strict=strict), vocab)


def reply_confusion_matrix(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    """The model-scoring confusion matrix over every accepted entry.

    ``compat=True`` fails the job on a reply or entry that cannot be
    counted, as the legacy scorer did, instead of quarantining it."""
    return matrix.model_layout(reply_counts(spark, folder, strict=compat))


def preview_matrix(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """The first ``rows`` rows of the reply matrix in vocabulary order, as a
    scorer shows before saving."""
    return reply_confusion_matrix(spark, folder).orderBy("ordinal").limit(rows)


def write_matrix(spark: SparkSession, folder: str, output: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Save the reply matrix as values at ``output`` (by default a fresh
    folder under the shared checkpoint folder), replacing the target, and
    return it as read back."""
    from labelscore.sources.sinks import read_matrix
    from labelscore.sources.sinks import write_matrix as save

    path = output or scratch_path(spark, "reply_matrix")
    save(reply_confusion_matrix(spark, folder), path, fmt)
    return read_matrix(spark, path, fmt)


def body_system_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Reply-matrix counts pooled per body system of the vocabulary, with
    sensitivity, specificity and agreement as fractions (0 when undefined),
    to see which organ systems a model judges best.  The per-condition
    counts (one row per condition) meet the size-checked vocabulary."""
    from labelscore.functions.metrics import agreement, sensitivity, specificity

    systems = vocabulary.bounded(read_table(spark, folder, "finding_vocab", "ordinal", "body_system"), "finding_vocab")
    counts = reply_counts(spark, folder).join(F.broadcast(systems), "ordinal")
    pooled = counts.groupBy("body_system").agg(
        F.count(F.lit(1)).alias("conditions"), *[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fn", "tn", "fp")]
    )
    tp, fn, tn, fp = (F.col(c) for c in ("tp", "fn", "tn", "fp"))
    return pooled.select(
        "body_system", "conditions", "tp", "fn", "tn", "fp",
        sensitivity(tp, fn).alias("sensitivity"), specificity(tn, fp).alias("specificity"),
        agreement(tp, fn, tn, fp).alias("agreement"),
    )


def micro_macro_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled and averaged totals of the reply matrix."""
    return matrix.micro_macro_totals(reply_counts(spark, folder))


def per_case_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts per case and condition across all runs."""
    verdicts = reply_verdicts(spark, folder)
    counts = matrix.outcome_counts(verdicts.withColumnRenamed("case_id", "Case_ID"), ["Case_ID", "condition"])
    return counts.select(
        "Case_ID", "ordinal", "condition", "tp", "fn", "tn", "fp",
        (F.col("tp") + F.col("fn") + F.col("tn") + F.col("fp")).alias("total"),
    )


def reply_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary coverage of each used reply."""
    return replies.reply_coverage(parsed_replies(spark, folder), _vocab(spark, folder))


def reply_parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, replies by parse result."""
    return replies.reply_parse_quality(
        parsed_replies(spark, folder), _vocab(spark, folder), read_table(spark, folder, "scoring_runs")
    )


def contradicting_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Entries whose own truth and prediction contradict their classification."""
    return replies.contradicting_verdicts(parsed_replies(spark, folder), _vocab(spark, folder))


def duplicate_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Identical replies delivered more than once."""
    return replies.duplicate_replies(read_table(spark, folder, "model_replies"))


def late_replies(spark: SparkSession, folder: str, hours: float = 1.0) -> DataFrame:
    """Replies that arrived more than ``hours`` after the request."""
    return replies.late_replies(read_table(spark, folder, "model_replies"), hours)


def count_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per scoring run: requests, cases, errors, answered, used, scored cases."""
    return replies.count_run_totals(
        replies.run_case_totals(parsed_replies(spark, folder)), read_table(spark, folder, "scoring_runs")
    )
