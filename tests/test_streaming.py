"""Streaming jobs equal their batch counterparts whatever the batching,
across restarts and replayed files."""

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from labelscore.operators import replies, vocabulary
from labelscore.plans import streams
from labelscore.sources.tables import read_table
from labelscore.streaming import replies as S


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    """The tables at sf0.01, and the small tables with nulls and repeats."""
    for base in (data_dir, os.path.dirname(data_dir.rstrip("/"))):
        path = os.path.join(base, request.param)
        if os.path.isdir(path):
            return path
    pytest.skip(f"no {request.param} tables")


@pytest.fixture(scope="module")
def reply_files(spark, folder, tmp_path_factory):
    """The reply table split into several Parquet files."""
    parts = str(tmp_path_factory.mktemp("reply-files") / "parts")
    read_table(spark, folder, "model_replies").repartition(5, "reply_id").write.parquet(parts)
    return [os.path.join(parts, f) for f in sorted(os.listdir(parts)) if f.endswith(".parquet")]


class Arrivals:
    """A folder that receives reply files in two deliveries; the second
    repeats one file of the first under a new name."""

    def __init__(self, files, folder):
        self.files, self.folder = files, folder
        os.makedirs(folder)
        for f in files[:2]:
            shutil.copy(f, folder)

    def deliver_rest(self):
        for f in self.files[2:]:
            shutil.copy(f, self.folder)
        shutil.copy(self.files[0], os.path.join(self.folder, "replayed-" + os.path.basename(self.files[0])))


def _drain_in_two_deliveries(spark, reply_files, tmp_path, start):
    """Run ``start(stream)`` to completion, deliver more files, restart from
    the same checkpoint and run again."""
    arrivals = Arrivals(reply_files, str(tmp_path / "incoming"))
    start(S.read_reply_stream(spark, arrivals.folder, max_files_per_trigger=1))
    arrivals.deliver_rest()
    start(S.read_reply_stream(spark, arrivals.folder, max_files_per_trigger=1))


def _paths(tmp_path, name):
    return S.StreamPaths(str(tmp_path / name / "out"), str(tmp_path / name / "chk"))


def test_bronze_holds_each_reply_once(spark, folder, reply_files, tmp_path):
    paths = _paths(tmp_path, "bronze")
    _drain_in_two_deliveries(spark, reply_files, tmp_path, lambda st: S.ingest_replies(st, paths))
    bronze = spark.read.parquet(paths.output)
    table = read_table(spark, folder, "model_replies")
    expected = replies.parse_replies(table).select(*replies.REPLY_COLUMNS, F.col("used").alias("parsed_ok"))
    assert _rows(bronze, expected.columns) == _rows(expected, expected.columns)


def test_quarantine_equals_batch_rejects(spark, folder, reply_files, tmp_path):
    vocab = vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))
    paths = _paths(tmp_path, "quarantine")
    _drain_in_two_deliveries(spark, reply_files, tmp_path, lambda st: S.quarantine_rejects(st, vocab, paths))
    cols = ["reply_id", "run_id", "case_id", "condition", "reason", "reply"]
    expected = replies.reply_rejects(replies.parse_replies(read_table(spark, folder, "model_replies")), vocab)
    assert _rows(spark.read.parquet(paths.output), cols) == _rows(expected, cols)


def test_run_progress_equals_run_totals(spark, folder, reply_files, tmp_path):
    paths = _paths(tmp_path, "progress")
    _drain_in_two_deliveries(spark, reply_files, tmp_path, lambda st: S.track_run_progress(st, paths))
    runs = read_table(spark, folder, "scoring_runs")
    got = S.run_progress(spark, paths.output, runs)
    table = read_table(spark, folder, "model_replies")
    expected = replies.count_run_totals(replies.run_case_totals(replies.parse_replies(table)), runs).join(
        table.select("run_id").distinct(), "run_id", "left_semi"
    )
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_daily_outcomes_equal_batch_counts(spark, folder, reply_files, tmp_path):
    vocab = vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))
    paths = _paths(tmp_path, "daily")
    _drain_in_two_deliveries(spark, reply_files, tmp_path, lambda st: S.track_daily_outcomes(st, vocab, paths))
    got = S.daily_outcomes(spark, paths.output)
    answered = read_table(spark, folder, "model_replies").filter("received_at is not null")
    v = replies.reply_verdicts(replies.parse_replies(answered), vocab, "received_at")
    expected = v.groupBy(F.to_date("received_at").alias("day"), "ordinal", "condition").agg(
        *[F.count_if(F.col("outcome") == o).alias(o.lower()) for o in ("TP", "FN", "TN", "FP")]
    )
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


@pytest.fixture(scope="module")
def tables_of_many_files(spark, tmp_path_factory):
    """Tables whose replies lie in a folder of several files.  The replies are made
    up for this test."""
    root = str(tmp_path_factory.mktemp("tables"))
    at = datetime(2026, 3, 1, 12)
    texts = ['{"conditions": {"pneumonia": {"classification": "TP"}}}', '{"conditions": {"pneumonia": {"classification": "FN"}}}', "no JSON"]
    rows = [(i, "r1", f"c{i}", "k", "m", 1, at, at, text, None, 5) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, S.REPLY_SCHEMA).repartition(3, "reply_id").write.parquet(f"{root}/model_replies.parquet")
    spark.createDataFrame([(0, "pneumonia", "lung")], "ordinal int, condition string, body_system string").write.parquet(f"{root}/finding_vocab.parquet")
    spark.createDataFrame([("r1", "m", "finished")], "run_id string, model string, status string").write.parquet(f"{root}/scoring_runs.parquet")
    return root


def test_ingest_reads_a_table_of_many_files(spark, tables_of_many_files):
    bronze = streams.stream_ingest_replies(spark, tables_of_many_files)
    assert _rows(bronze, ["reply_id", "parsed_ok"]) == [(0, True), (1, True), (2, False)]


def test_daily_outcomes_read_a_table_of_many_files(spark, tables_of_many_files):
    daily = streams.streaming_daily_outcomes(spark, tables_of_many_files)
    assert _rows(daily, ["condition", "tp", "fn", "tn", "fp"]) == [("pneumonia", 1, 1, 0, 0)]


def test_run_progress_reads_a_table_of_many_files(spark, tables_of_many_files):
    progress = streams.streaming_run_progress(spark, tables_of_many_files)
    assert _rows(progress, ["run_id", "requests", "answered", "used"]) == [("r1", 3, 3, 2)]


def test_rejects_read_a_table_of_many_files(spark, tables_of_many_files):
    rejects = streams.streaming_reply_rejects(spark, tables_of_many_files)
    assert _rows(rejects, ["reply_id", "reason"]) == [(2, "not_json")]
