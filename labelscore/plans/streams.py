"""Streaming jobs run over a folder of reply files until it is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelscore.operators import vocabulary
from labelscore.sources.tables import read_table
from labelscore.storage import scratch_path
from labelscore.streaming import replies as S


def _paths(spark, name) -> S.StreamPaths:
    root = scratch_path(spark, name)
    return S.StreamPaths(output=f"{root}/out", checkpoint=f"{root}/checkpoint")


def _stream(spark, folder):
    # the table may be one file or a folder of them; only a pattern takes both
    return S.read_reply_stream(spark, f"{folder.rstrip('/')}/{{model_replies}}.parquet")


def stream_ingest_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze table of replies, each once, with its parse flag."""
    paths = _paths(spark, "bronze_replies")
    S.ingest_replies(_stream(spark, folder), paths)
    return spark.read.parquet(paths.output)


def streaming_reply_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of rejected replies and entries, filled by a stream."""
    paths = _paths(spark, "reply_quarantine")
    vocab = vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))
    S.quarantine_rejects(_stream(spark, folder), vocab, paths)
    return spark.read.parquet(paths.output)


def streaming_run_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run totals kept current by a stream."""
    paths = _paths(spark, "run_progress")
    S.track_run_progress(_stream(spark, folder), paths)
    return S.run_progress(spark, paths.output, read_table(spark, folder, "scoring_runs"))


def streaming_daily_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts per arrival day and condition kept by a stream."""
    paths = _paths(spark, "daily_outcomes")
    vocab = vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))
    S.track_daily_outcomes(_stream(spark, folder), vocab, paths)
    return S.daily_outcomes(spark, paths.output)
