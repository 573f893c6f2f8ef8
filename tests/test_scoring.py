"""Batch scoring with a scorer supplied by the caller."""

import json
import os
import sys
import time
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from labelscore.operators import scoring
from labelscore.operators.replies import parse_replies
from labelscore.plans import prompts, quality, scoring as jobs
from labelscore.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EchoScorer:
    """Answers with the request body; fails for case ids ending in 'x'."""

    def __call__(self, request):
        if request["case_id"].endswith("x"):
            raise ConnectionError("refused")
        return request["wire"]


def echo_factory():
    return EchoScorer()


@pytest.fixture
def requests(spark):
    # scorer requests made up for the test
    rows = [
        ("run-1", "A", "messages", "m1", 0.1, True, ["system", "user"], ["sys", "user A"]),
        ("run-1", "Bx", "messages", "m1", 0.1, True, ["system", "user"], ["sys", "user B"]),
        ("run-2", "A", "parts", "m2", 0.0, True, ["system", "user"], ["", "user A2"]),
    ]
    return spark.createDataFrame(
        rows, "run_id string, case_id string, backend string, model string, temperature double, json_mode boolean, roles array<string>, texts array<string>"
    )


def test_wire_shapes(requests):
    wires = {r["run_id"] + r["case_id"]: json.loads(r["wire"]) for r in scoring.with_wire(requests).collect()}
    assert wires["run-1A"] == {
        "model": "m1", "temperature": 0.1,
        "messages": [{"role": "system", "content": "sys"}, {"role": "user", "content": "user A"}],
        "response_format": {"type": "json_object"},
    }
    assert wires["run-2A"]["contents"] == [{"role": "system", "parts": [""]}, {"role": "user", "parts": ["user A2"]}]
    assert wires["run-2A"]["generation_config"] == {"temperature": 0.0, "response_mime_type": "application/json"}


def test_score_keeps_reply_or_error(requests):
    out = {(r["run_id"], r["case_id"]): r for r in scoring.score_requests(requests, echo_factory, partitions=2).collect()}
    assert len(out) == 3
    assert out[("run-1", "Bx")]["reply"] is None and out[("run-1", "Bx")]["error"].startswith("ConnectionError")
    assert json.loads(out[("run-1", "A")]["reply"])["model"] == "m1"
    assert out[("run-1", "A")]["error"] is None and out[("run-1", "A")]["attempt"] == 1


def test_resume_sends_only_unanswered(spark, requests, tmp_path):
    out = str(tmp_path / "replies")
    scoring.score_and_save(requests, echo_factory, out, partitions=2)
    first = spark.read.parquet(out).count()
    saved = scoring.score_and_save(requests, echo_factory, out, partitions=2)
    # only the failed request is sent again
    assert first == 3 and saved.count() == 4
    assert saved.filter(F.col("case_id") == "A").count() == 2
    # and its answer would not be mistaken for the failed attempt
    again = saved.filter(F.col("case_id") == "Bx").collect()
    assert sorted(r["attempt"] for r in again) == [1, 2] and len({r["reply_id"] for r in again}) == 2


def test_failed_cases_get_next_attempt(spark):
    parsed = spark.createDataFrame(
        [("r", "A", 1, False), ("r", "A", 2, False), ("r", "B", 1, True), ("r", "B", 2, False)],
        "run_id string, case_id string, attempt int, used boolean",
    )
    assert [tuple(r) for r in scoring.failed_cases(parsed).collect()] == [("r", "A", 3)]


def test_restart_sends_only_what_is_owed(spark, sf001, tmp_path):
    for name in ("report_pairs", "finding_vocab", "prompt_configs", "scoring_runs"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    # a service made up to fail for a third of all cases
    lost = F.crc32(F.col("case_id").cast("binary")) % 3 == 0
    replies = spark.read.parquet(f"{sf001}/model_replies.parquet").withColumns(
        {"reply": F.when(~lost, F.col("reply")), "error": F.when(lost, "timeout").otherwise(F.col("error"))})
    replies.write.parquet(str(tmp_path / "model_replies.parquet"))
    owed = {(r["run_id"], r["case_id"]): r["next_attempt"] for r in quality.resume_scoring_run(spark, str(tmp_path)).collect()}
    out = jobs.resume_scoring(spark, str(tmp_path), echo_factory, str(tmp_path / "new"), partitions=2).collect()
    assert owed and {(r["run_id"], r["case_id"]): r["attempt"] for r in out} == owed and len(out) == len(owed)
    assert all(r["clinic_id"] is not None for r in out)
    again = jobs.resume_scoring(spark, str(tmp_path), echo_factory, str(tmp_path / "new"), partitions=2)
    assert again.count() == len(out)


def test_owed_requests_cover_cases_without_a_usable_reply(spark, sf01):
    parsed = parse_replies(read_table(spark, sf01, "model_replies")).select("run_id", "case_id", "used").collect()
    used = {(r["run_id"], r["case_id"]) for r in parsed if r["used"]}
    cases = {r["case_id"] for r in read_table(spark, sf01, "report_pairs").select("case_id").collect()}
    found = prompts.owed_requests(spark, sf01).collect()
    assert found and sorted((r["run_id"], r["case_id"]) for r in found) == sorted(
        {(r["run_id"], r["case_id"]) for r in parsed if r["case_id"] in cases} - used)


def test_a_run_that_dies_keeps_its_replies(spark, tmp_path):
    calls, output = tmp_path / "calls", str(tmp_path / "replies")
    calls.mkdir()
    rows = [("r", f"c{i}", "messages", "m", 0.1, True, ["user"], [f"text {i}"]) for i in range(60)]  # made up
    requests = spark.createDataFrame(
        rows, "run_id string, case_id string, backend string, model string, temperature double, json_mode boolean, roles array<string>, texts array<string>"
    )

    def dying(after):
        def factory():
            def scorer(request):
                if len(list(calls.iterdir())) >= after:
                    os._exit(1)  # the worker dies, as when its executor is lost
                (calls / f"{request['case_id']}-{uuid.uuid4().hex}").touch()
                return "{}"

            return scorer

        return factory

    with pytest.raises(Exception, match="crashed|exited|EOF|Job aborted"):
        scoring.score_and_save(requests, dying(0), output, 1, wave=10)
    assert scoring.saved_replies(spark, output) is None
    with pytest.raises(Exception, match="crashed|exited|EOF|Job aborted"):
        scoring.score_and_save(requests, dying(35), output, 1, wave=10)
    kept = {r.case_id for r in spark.read.parquet(output).collect()}
    assert 10 < len(kept) <= 35
    before = set(calls.iterdir())
    every = scoring.score_and_save(requests, dying(1000), output, 1, wave=10)
    sent = {f.name.split("-")[0] for f in set(calls.iterdir()) - before}
    assert sent == {f"c{i}" for i in range(60)} - kept
    assert every.count() == 60 and every.select("case_id").distinct().count() == 60


def test_finished_tasks_keep_their_replies(spark, tmp_path):
    output = tmp_path / "replies"
    rows = [("r", f"c{i}", "messages", "m", 0.1, True, ["user"], [f"text {i}"]) for i in range(60)]  # made up
    requests = spark.createDataFrame(
        rows, "run_id string, case_id string, backend string, model string, temperature double, json_mode boolean, roles array<string>, texts array<string>"
    )

    def factory():
        def scorer(request):
            if request["case_id"] == "c7":
                end = time.monotonic() + 60
                while not list(output.glob("*.parquet")) and time.monotonic() < end:
                    time.sleep(0.1)
                os._exit(1)  # the worker dies after other tasks have ended
            return "{}"

        return scorer

    with pytest.raises(Exception, match="crashed|exited|EOF|Job aborted"):
        scoring.score_and_save(requests, factory, str(output))
    kept = {r.case_id for r in scoring.saved_replies(spark, str(output)).collect()}
    assert kept and "c7" not in kept
    every = scoring.score_and_save(requests, echo_factory, str(output))
    assert every.count() == 60 and every.select("case_id").distinct().count() == 60


def test_request_bodies_are_built_by_all_tasks(requests):
    plan = scoring.score_requests(requests, echo_factory, partitions=2)._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.index("to_json") < plan.index("RepartitionByExpression")
