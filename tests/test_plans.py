"""Physical-plan checks: core jobs stay in JVM expressions, small dimensions
are broadcast, scans are pruned and filtered at the source, and every text
column is read once per job."""

import re

import pytest

from labelscore.plans import compare, manual, quality, replies, rules


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan):
    return re.findall(r"FileScan parquet \[([^\]]*)\]", plan)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

CORE_JOBS = {
    "manual_confusion_matrix": manual.manual_confusion_matrix,
    "clean_label_lists": manual.clean_label_lists,
    "reply_confusion_matrix": replies.reply_confusion_matrix,
    "reply_verdicts": replies.reply_verdicts,
    "find_mentions": rules.find_mentions,
    "rule_verdicts": rules.rule_verdicts,
}


@pytest.mark.parametrize("name", sorted(CORE_JOBS))
def test_core_jobs_run_no_python(spark, sf01, name):
    plan = _plan(CORE_JOBS[name](spark, sf01))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("job", [manual.manual_verdicts, replies.reply_verdicts, rules.find_mentions])
def test_small_dimensions_are_broadcast(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scans_read_only_needed_columns(spark, sf01):
    scans = _scans(_plan(replies.reply_verdicts(spark, sf01)))
    assert scans and all("latency_ms" not in s and "clinic_id" not in s for s in scans)


def test_filters_reach_the_scan(spark, sf01):
    plan = _plan(replies.late_replies(spark, sf01))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(received_at\)", plan)


JOBS_READING_TEXT = {
    "reply_confusion_matrix": replies.reply_confusion_matrix,
    "micro_macro_totals": replies.micro_macro_totals,
    "per_case_matrix": replies.per_case_matrix,
    "reply_parse_quality": replies.reply_parse_quality,
    "case_history": quality.case_history,
    "model_comparison": compare.model_comparison,
    "reply_matrix_by_month": compare.reply_matrix_by_month,
    "manual_model_agreement": compare.manual_model_agreement,
    "rule_verdicts": rules.rule_verdicts,
    "extract_evidence": rules.extract_evidence,
    "rule_matrix_by_species": rules.rule_matrix_by_species,
    "rule_vs_model_disagreements": rules.rule_vs_model_disagreements,
    "rule_confusion_matrix": rules.rule_confusion_matrix,
    "run_confusion_matrix": compare.run_confusion_matrix,
}


@pytest.mark.parametrize("name", sorted(JOBS_READING_TEXT))
def test_text_columns_are_read_once(spark, sf01, name):
    scans = _scans(_plan(JOBS_READING_TEXT[name](spark, sf01)))
    assert sum(1 for s in scans if re.search(r"\breply#", s)) <= 1
    assert sum(1 for s in scans if re.search(r"radiologist_report#|ai_report#", s)) <= 1
