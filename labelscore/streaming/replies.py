"""Streaming ingest, quarantine, run progress and daily outcome counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscore.operators import replies

REPLY_SCHEMA = (
    "reply_id bigint, run_id string, case_id string, clinic_id string, model string, attempt int, "
    "requested_at timestamp_ntz, received_at timestamp_ntz, reply string, error string, latency_ms int"
)


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str


def read_reply_stream(spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replies arriving as Parquet files under ``source``, schema declared."""
    reader = spark.readStream.schema(REPLY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _once_per_reply(stream: DataFrame) -> DataFrame:
    """Drop rows whose ``reply_id`` was already seen by this query."""
    return stream.dropDuplicates(["reply_id"])


def _run(writer, paths: StreamPaths, trigger_once: bool = True):
    q = writer.option("checkpointLocation", paths.checkpoint)
    q = q.trigger(availableNow=True) if trigger_once else q
    query = q.start()
    if trigger_once:
        query.awaitTermination()
    return query


def ingest_replies(stream: DataFrame, paths: StreamPaths, trigger_once: bool = True):
    """Append each reply once to a bronze Parquet table with ``parsed_ok``."""
    parsed = replies.parse_replies(_once_per_reply(stream))
    bronze = parsed.select(*replies.REPLY_COLUMNS, F.col("used").alias("parsed_ok"))
    return _run(bronze.writeStream.format("parquet").outputMode("append").option("path", paths.output), paths, trigger_once)


def quarantine_rejects(stream: DataFrame, vocab: DataFrame, paths: StreamPaths, trigger_once: bool = True):
    """Append rejected replies and entries to a quarantine Parquet table."""
    rejects = replies.reply_rejects(replies.parse_replies(_once_per_reply(stream)), vocab)
    return _run(rejects.writeStream.format("parquet").outputMode("append").option("path", paths.output), paths, trigger_once)


def _batch_writer(output: str, build):
    """foreachBatch function writing ``build(batch)`` to ``output/batch=<id>``.

    A replayed batch id overwrites its own folder, so replays never double
    count."""

    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return write


def track_run_progress(stream: DataFrame, paths: StreamPaths, trigger_once: bool = True):
    """Per batch, partial request/error/answer/use counts per (run, case)."""
    parsed = replies.parse_replies(_once_per_reply(stream))
    writer = parsed.writeStream.foreachBatch(_batch_writer(paths.output, replies.run_case_totals))
    return _run(writer, paths, trigger_once)


def run_progress(spark: SparkSession, output: str, scoring_runs: DataFrame) -> DataFrame:
    """Current per-run totals from the partial counts written so far."""
    partials = spark.read.parquet(output)
    per_case = partials.groupBy("run_id", "case_id").agg(*[F.sum(c).alias(c) for c in ("requests", "errors", "answered", "used")])
    totals = replies.count_run_totals(per_case, scoring_runs)
    return totals.join(per_case.select("run_id").distinct(), "run_id", "left_semi")


def track_daily_outcomes(stream: DataFrame, vocab: DataFrame, paths: StreamPaths, trigger_once: bool = True):
    """Per batch, partial outcome counts per day of arrival and condition.

    Late rows land in whichever batch brings them and are added to their
    day's total when read, so no arrival is dropped."""
    parsed = replies.parse_replies(_once_per_reply(stream))

    def counts(batch: DataFrame) -> DataFrame:
        v = replies.reply_verdicts(batch.filter("received_at is not null"), vocab, "received_at")
        return v.withColumn("day", F.to_date("received_at")).groupBy("day", "ordinal", "condition").agg(
            *[F.count_if(F.col("outcome") == o).alias(o.lower()) for o in ("TP", "FN", "TN", "FP")]
        )

    writer = parsed.writeStream.foreachBatch(_batch_writer(paths.output, counts))
    return _run(writer, paths, trigger_once)


def daily_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Outcome counts per day and condition from the partials written so far."""
    return spark.read.parquet(output).groupBy("day", "ordinal", "condition").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fn", "tn", "fp")]
    )
