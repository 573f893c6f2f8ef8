"""Whole-table results of the jobs against a plain-Python reading, at sf0.01
and on the small tables with nulls, repeated rows and repeated keys."""

import datetime
import math
import os

import pytest

from labelscore.plans import compare, current, errors, manual, quality, replies, review, rules
from tests import brute_force

JOBS = {
    "clean_label_lists": manual.clean_label_lists,
    "manual_verdicts": manual.manual_verdicts,
    "unmatched_label_tokens": manual.unmatched_label_tokens,
    "top_unmatched_tokens": manual.top_unmatched_tokens,
    "reply_verdicts": replies.reply_verdicts,
    "reply_rejects": replies.reply_rejects,
    "reply_coverage": replies.reply_coverage,
    "reply_parse_quality": replies.reply_parse_quality,
    "contradicting_verdicts": replies.contradicting_verdicts,
    "count_run_totals": replies.count_run_totals,
    "upsert_verdicts": current.upsert_verdicts,
    "per_case_matrix": replies.per_case_matrix,
    "reply_confusion_matrix": replies.reply_confusion_matrix,
    "manual_confusion_matrix": manual.manual_confusion_matrix,
    "run_confusion_matrix": compare.run_confusion_matrix,
    "rule_confusion_matrix": rules.rule_confusion_matrix,
    "micro_macro_totals": replies.micro_macro_totals,
    "body_system_matrix": replies.body_system_matrix,
    "case_history": quality.case_history,
    "model_comparison": compare.model_comparison,
    "reply_matrix_by_month": compare.reply_matrix_by_month,
    "manual_vs_model_disagreements": compare.manual_vs_model_disagreements,
    "manual_model_agreement": compare.manual_model_agreement,
    "find_mentions": rules.find_mentions,
    "mention_polarity": rules.mention_polarity,
    "misspelling_candidates": rules.misspelling_candidates,
    "extract_evidence": rules.extract_evidence,
    "rule_verdicts": rules.rule_verdicts,
    "condition_prevalence": rules.condition_prevalence,
    "condition_cooccurrence": rules.condition_cooccurrence,
    "rule_matrix_by_species": rules.rule_matrix_by_species,
    "rule_vs_model_disagreements": rules.rule_vs_model_disagreements,
    "consensus_verdicts": review.consensus_verdicts,
    "compare_runs_on_shared_cases": review.compare_runs_on_shared_cases,
    "check_quoted_evidence": review.check_quoted_evidence,
    "cases_for_next_run": review.cases_for_next_run,
    "mistaken_findings": errors.mistaken_findings,
    "clinic_error_ratios": errors.clinic_error_ratios,
    "accuracy_change_points": errors.accuracy_change_points,
    "wordings_of_false_alarms": errors.wordings_of_false_alarms,
    "repair_manual_sheets": manual.repair_manual_sheets,
}

FOLDERS = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def tables(data_dir):
    cache = {}

    def get(name):
        folder = os.path.join(data_dir, name)
        if not os.path.isdir(folder):
            # the odd-row tables sit beside the scale folders
            folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
            if not os.path.isdir(folder):
                pytest.skip(f"no {name} tables")
        if name not in cache:
            cache[name] = (folder, brute_force.Tables(folder))
        return cache[name]

    return get


def test_every_statement_has_a_job():
    assert set(brute_force.STATEMENTS) == set(JOBS)


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_python_reading(spark, tables, name, folder_name):
    folder, t = tables(folder_name)
    expected_fn, cols = brute_force.STATEMENTS[name]
    got = [tuple(_norm(v) for v in r) for r in JOBS[name](spark, folder).select(*cols).collect()]
    expected = {tuple(_norm(v) for v in r) for r in expected_fn(t)}
    assert len(got) == len(set(got)), "repeated result rows"
    missing = expected - set(got)
    extra = set(got) - expected
    assert not missing and not extra, (sorted(missing, key=repr)[:5], sorted(extra, key=repr)[:5])


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_latency_percentiles_within_one_percent_of_rank(spark, tables, folder_name):
    folder, t = tables(folder_name)
    by_model = {}
    for r in t.get("model_replies"):
        if r["latency_ms"] is not None:
            by_model.setdefault(r["model"], []).append(int(r["latency_ms"]))
    got = {r["model"]: r for r in quality.latency_percentiles_by_model(spark, folder).collect()}
    assert set(got) == set(by_model)
    for model, values in by_model.items():
        values.sort()
        n = len(values)
        assert got[model]["replies"] == n
        for col, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            v = got[model][col]
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (model, col, v)
            assert min(abs(i - exact_rank) for i in ranks) <= 0.01 * n, (model, col)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_cases_within_five_percent(spark, tables, folder_name):
    folder, t = tables(folder_name)
    cases, requests = {}, {}
    for r in t.get("model_replies"):
        requests[r["clinic_id"]] = requests.get(r["clinic_id"], 0) + 1
        cases.setdefault(r["clinic_id"], set()).add(r["case_id"])
    got = {r["clinic_id"]: r for r in quality.approx_cases_by_clinic(spark, folder).collect()}
    assert set(got) == set(requests)
    for clinic, n in requests.items():
        assert got[clinic]["requests"] == n
        assert abs(got[clinic]["approx_cases"] - len(cases[clinic])) <= 0.05 * len(cases[clinic])


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_review_sample_takes_five_per_condition_and_repeats(spark, tables, folder_name):
    folder, t = tables(folder_name)
    cols = ["run_id", "case_id", "ordinal", "condition", "manual_outcome", "model_outcome"]
    all_rows = brute_force.manual_vs_model_disagreements(t)
    per_condition = {}
    for r in all_rows:
        per_condition[r[2]] = per_condition.get(r[2], 0) + 1
    first = [tuple(r) for r in compare.review_sample_disagreements(spark, folder, seed=7).select(*cols).collect()]
    again = [tuple(r) for r in compare.review_sample_disagreements(spark, folder, seed=7).select(*cols).collect()]
    assert sorted(first) == sorted(again)
    assert len(set(first)) == len(first) and set(first) <= all_rows
    taken = {}
    for r in first:
        taken[r[2]] = taken.get(r[2], 0) + 1
    assert taken == {o: min(5, n) for o, n in per_condition.items()}
