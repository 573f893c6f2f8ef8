"""Scoring jobs: report pairs to requests, a scorer, saved replies and the
model confusion matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscore.operators import matrix, profiles, prompts, replies, scoring, upserts, vocabulary
from labelscore.sources.tables import read_table
from labelscore.storage import scratch_path


def prompt_runs(prompt_configs: DataFrame, backend: str, prompt_id: int | None = None) -> DataFrame:
    """A one-off run per chosen prompt configuration, using its model
    settings (one run for every configuration when none is given)."""
    chosen = prompt_configs if prompt_id is None else prompt_configs.filter(F.col("prompt_id") == prompt_id)
    return chosen.select(
        F.concat(F.lit(f"adhoc-{backend}-"), F.col("prompt_id").cast("string")).alias("run_id"),
        "prompt_id", F.col("model_config.model").alias("model"), F.lit(backend).alias("backend"),
        F.col("model_config.temperature").alias("temperature"),
    )


def case_requests(cases: DataFrame, configs: DataFrame, vocab: DataFrame, backend: str, prompt_id: int | None = None) -> DataFrame:
    """Requests for every case under the chosen prompt configurations."""
    # every case goes to each chosen prompt: a few rows of a table of checked size
    runs = F.broadcast(vocabulary.bounded(prompt_runs(configs, backend, prompt_id), "prompt_configs"))
    return prompts.build_requests(cases.crossJoin(runs), configs, vocabulary.vocabulary_size(vocab))


def score_cases(spark: SparkSession, folder: str, factory: scoring.ScorerFactory, backend: str,
                output: str | None = None, prompt_id: int | None = None, partitions: int | None = None) -> DataFrame:
    """Score every current case and return the saved replies."""
    cases = upserts.current_cases(read_table(spark, folder, "report_pairs"))
    requests = case_requests(cases, read_table(spark, folder, "prompt_configs"), read_table(spark, folder, "finding_vocab"), backend, prompt_id)
    return scoring.score_and_save(requests, factory, output or scratch_path(spark, f"replies-{backend}"), partitions)


def saved_matrix(saved: DataFrame, runs: DataFrame, finding_vocab: DataFrame) -> DataFrame:
    """The matrix of the saved replies that belong to ``runs``."""
    vocab = vocabulary.vocabulary_table(finding_vocab)
    own = saved.join(runs.select("run_id"), "run_id", "left_semi")
    verdicts = replies.reply_verdicts(replies.parse_replies(own), vocab)
    return matrix.model_layout(matrix.confusion_counts(verdicts, vocab))


def model_confusion_matrix(spark: SparkSession, folder: str, factory: scoring.ScorerFactory, backend: str = "messages",
                           output: str | None = None, prompt_id: int | None = None, partitions: int | None = None) -> DataFrame:
    """Score every current case, save the replies, then count those of the
    chosen prompt's run into the model-layout matrix (of all prompts' runs when
    none is chosen).  Other runs saved in ``output`` do not count."""
    saved = score_cases(spark, folder, factory, backend, output, prompt_id, partitions)
    runs = prompt_runs(read_table(spark, folder, "prompt_configs"), backend, prompt_id)
    return saved_matrix(saved, runs, read_table(spark, folder, "finding_vocab"))


def _send_owed(spark: SparkSession, folder: str, owed: DataFrame, factory: scoring.ScorerFactory, output: str, partitions: int | None) -> DataFrame:
    """Append the replies to what is owed to ``output``; returns all replies there."""
    cases = upserts.current_cases(read_table(spark, folder, "report_pairs"))
    n = vocabulary.vocabulary_size(read_table(spark, folder, "finding_vocab"))
    requests = prompts.owed_requests(owed, cases, read_table(spark, folder, "scoring_runs"), read_table(spark, folder, "prompt_configs"), n)
    scoring.send_in_waves(requests, factory, output, partitions)
    found = scoring.saved_replies(spark, output)
    return scoring.score_requests(requests.limit(0), factory, 1) if found is None else found


def _all_replies(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The stored replies and those that earlier calls appended to ``output``."""
    stored = read_table(spark, folder, "model_replies").select(*scoring.REPLY_OUTPUT_SCHEMA_COLUMNS)
    later = scoring.saved_replies(spark, output)
    return stored if later is None else stored.unionByName(later)


def resume_scoring(spark: SparkSession, folder: str, factory: scoring.ScorerFactory, output: str, partitions: int | None = None) -> DataFrame:
    """Restart unfinished runs: send only their unanswered cases, as the next
    attempt, and append the replies to ``output``."""
    owed = profiles.resume_scoring_run(_all_replies(spark, folder, output), read_table(spark, folder, "scoring_runs"))
    return _send_owed(spark, folder, owed.withColumnRenamed("next_attempt", "attempt"), factory, output, partitions)


def rescore_failed_cases(spark: SparkSession, folder: str, factory: scoring.ScorerFactory, output: str,
                         partitions: int | None = None) -> DataFrame:
    """Re-send failed or rejected cases of the scoring runs as further attempts
    and append the new replies to ``output``.  Stored replies are not copied."""
    owed = scoring.failed_cases(replies.parse_replies(_all_replies(spark, folder, output)))
    return _send_owed(spark, folder, owed, factory, output, partitions)
