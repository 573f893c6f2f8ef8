"""Work that every reply or request costs stays small, whatever the settings."""

from datetime import datetime

from labelscore.operators import evidence, replies, scoring, upserts, vocabulary
from labelscore.streaming.replies import REPLY_SCHEMA


def _vocab(spark):
    return vocabulary.vocabulary_table(spark.createDataFrame([(0, "pneumonia"), (1, "lung_mass")], "ordinal int, condition string"))


def _parsed(spark, *entries):
    """Replies made up for this test, each with one entry for pneumonia."""
    at = datetime(2026, 3, 1, 12)
    rows = [(i, "r1", f"c{i}", "k", "m", 1, at, at, '{"conditions": {"pneumonia": %s}}' % e, None, 5) for i, e in enumerate(entries)]
    return replies.parse_replies(spark.createDataFrame(rows, REPLY_SCHEMA))


def test_vocabulary_is_one_constant_when_verdicts_are_read(spark):
    sets = upserts.reply_verdict_sets(_parsed(spark, '{"classification": "TP"}'), _vocab(spark))
    assert "map_from" not in sets._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(v) for v in sets.first()["verdicts"]] == [("pneumonia", 0, "TP")]


def test_only_numbers_contradict_a_classification(spark):
    parsed = _parsed(
        spark,
        '{"ground_truth": 1, "prediction": 0, "classification": "TP"}', '{"ground_truth": 1, "prediction": 1, "classification": "TP"}',
        '{"ground_truth": "1", "prediction": 0, "classification": "TP"}', '{"ground_truth": true, "prediction": 0, "classification": "TP"}',
        '{"ground_truth": 1.0, "prediction": 0}', '{"prediction": 0, "classification": "TP"}', '{"ground_truth": 2, "prediction": 0, "classification": "TP"}',
    )
    found = replies.contradicting_verdicts(parsed, _vocab(spark)).collect()
    assert sorted(tuple(r) for r in found) == [(0, "pneumonia", "TP", "FN"), (4, "pneumonia", "TN", "FN")]


def test_quotes_are_found_once_for_each_reply(spark):
    plan = evidence.quotes(_parsed(spark, '{"evidence": "a mass"}'), _vocab(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("map_entries(") == 1


def test_only_text_is_quoted(spark):
    parsed = _parsed(
        spark,
        '{"classification": "FP", "evidence": " A\\u00a0\\n Mass "}', '{"evidence": "1"}', '{"evidence": 1}', '{"evidence": null}', '{"evidence": ["a mass"]}',
        '{"evidence": {"text": "a mass"}}', '{"evidence": true}', '{"evidence": " \\u00a0 "}', '{"evidence": ""}', '{}', 'null', '"a mass"',
        '{"classification": "none", "evidence": "a mass"}', '{"evidence": "first", "evidence": "last"}', '{"evidence": "last", "evidence": 1}',
    )
    found = evidence.quotes(parsed, _vocab(spark)).collect()
    assert sorted((r["reply_id"], *[tuple(q) for q in r["quotes"]]) for r in found) == [
        (0, ("pneumonia", "FP", " A\u00a0\n Mass ", "a mass")), (1, ("pneumonia", "TN", "1", "1")), (13, ("pneumonia", "TN", "last", "last")),
    ]


def test_requests_go_out_in_one_task_for_each_core(spark):
    row = ("r1", "c1", "messages", "m", 0.0, True, ["user"], ["Is it there?"])
    requests = spark.createDataFrame([row], "run_id string, case_id string, backend string, model string, temperature double, json_mode boolean, roles array<string>, texts array<string>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        assert scoring.score_requests(requests, lambda: lambda r: "{}").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
