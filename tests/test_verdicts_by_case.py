"""Verdicts meet what else is known of their case while replies are whole rows, and
odd rows count as they do in a join of single verdicts."""

import re
from datetime import datetime

import pytest

from labelscore.plans import compare, review, rules
from labelscore.streaming.replies import REPLY_SCHEMA

AT = datetime(2026, 3, 1, 12)
PAIR_SCHEMA = (
    "pair_id long, case_id string, clinic_id string, species string, study_ts timestamp_ntz, received_at timestamp_ntz,"
    " radiologist_report string, ai_report string"
)
SHEET_SCHEMA = (
    "sheet_row_id long, source_file string, row_number int, case_id string, clinic_id string,"
    " True_Pos string, True_Neg string, False_Pos string, False_Neg string, loaded_at timestamp_ntz"
)


def _pair(pair_id, case_id, truth, generated):
    return pair_id, case_id, "k", "dog", AT, AT, truth, generated


def _reply(reply_id, run_id, case_id, **outcomes):
    entries = ", ".join(f'"{c}": {{"classification": "{o}"}}' for c, o in outcomes.items())
    return reply_id, run_id, case_id, "k", "m", 1, AT, AT, f'{{"conditions": {{{entries}}}}}', None, 5


@pytest.fixture(scope="module")
def odd_cases(spark, tmp_path_factory):
    """Reports, replies and readers' sheets made up for this test: repeated, empty and
    null ones, and cases that only one side has."""
    root = str(tmp_path_factory.mktemp("odd"))
    seen, absent = "Pneumonia is seen.", "No pneumonia."
    tables = {
        "finding_vocab": ([(0, "pneumonia", "lung"), (1, "lung_mass", "lung")], "ordinal int, condition string, body_system string"),
        "finding_aliases": ([("lung infection", "pneumonia")], "alias string, condition string"),
        "report_pairs": (
            [_pair(1, "replaced", seen, seen), _pair(2, "replaced", seen, absent), _pair(3, "twice", absent, seen), _pair(3, "twice", absent, seen),
             _pair(4, "no text", None, ""), _pair(5, None, seen, seen), _pair(6, "no reply", seen, seen), _pair(None, "no pair", seen, seen)],
            PAIR_SCHEMA,
        ),
        "model_replies": (
            [_reply(1, "r1", "replaced", pneumonia="TP", lung_mass="TN"), _reply(2, "r2", "replaced", pneumonia="FN", lung_mass="FP"),
             _reply(3, "r1", "twice", pneumonia="TN"), _reply(4, "r1", "no text", pneumonia="TP", unknown="TP"), _reply(5, "r1", None, pneumonia="FN"),
             _reply(6, None, "replaced", pneumonia="TN"), _reply(7, "r1", "no report", pneumonia="FN"), _reply(8, "r2", "twice"),
             _reply(9, "r1", "no pair", pneumonia="FN")],
            REPLY_SCHEMA,
        ),
        "scoring_sheets": (
            [(1, "f", 1, "replaced", "k", "pneumonia", "lung_mass", None, "", AT), (2, "f", 2, "twice", "k", "", "", "", "pneumonia, pneumonia", AT),
             (3, "f", 3, "twice", "k", "", "", "", "lung infection", AT), (4, "f", 4, "no text", "k", "pneumonia", "pneumonia", "", "", AT),
             (5, "f", 5, None, "k", "pneumonia", "", "", "", AT), (6, "f", 6, "no reply", "k", "pneumonia", "", "", "", AT)],
            SHEET_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _plan(found):
    return found._jdf.queryExecution().executedPlan().toString()


def test_rule_labeller_meets_whole_replies(spark, odd_cases):
    found = rules.rule_vs_model_disagreements(spark, odd_cases)
    assert not re.search(r"hashpartitioning\([^)]*ordinal#", _plan(found))


def test_rule_labeller_against_odd_replies(spark, odd_cases):
    found = rules.rule_vs_model_disagreements(spark, odd_cases).collect()
    assert sorted((r["case_id"], r["run_id"] or "", r["condition"], r["ordinal"], r["rule_outcome"], r["model_outcome"]) for r in found) == [
        ("no text", "r1", "pneumonia", 0, "TN", "TP"),
        ("replaced", "", "pneumonia", 0, "FN", "TN"),
        ("replaced", "r1", "pneumonia", 0, "FN", "TP"),
        ("replaced", "r2", "lung_mass", 1, "TN", "FP"),
        ("twice", "r1", "pneumonia", 0, "FP", "TN"),
        ("twice", "r1", "pneumonia", 0, "FP", "TN"),
    ]


def test_reader_meets_whole_replies(spark, odd_cases):
    plan = _plan(compare.manual_vs_model_disagreements(spark, odd_cases))
    assert re.search(r"SortMergeJoin \[case_id#\d+L?\], ", plan)


def test_reader_against_odd_replies(spark, odd_cases):
    found = compare.manual_vs_model_disagreements(spark, odd_cases).collect()
    assert sorted((r["case_id"], r["run_id"] or "", r["ordinal"], r["condition"], r["manual_outcome"], r["model_outcome"]) for r in found) == [
        ("replaced", "", 0, "pneumonia", "TP", "TN"),
        ("replaced", "r2", 0, "pneumonia", "TP", "FN"),
        ("replaced", "r2", 1, "lung_mass", "TN", "FP"),
        ("twice", "r1", 0, "pneumonia", "FN", "TN"),
    ]


def test_runs_compare_on_odd_replies(spark, odd_cases):
    found = review.compare_runs_on_shared_cases(spark, odd_cases).select(
        "run_a", "run_b", "ordinal", "condition", "items", "both_right", "only_a_right", "only_b_right", "both_wrong", "mcnemar"
    ).collect()
    assert sorted(tuple(r) for r in found) == [("r1", "r2", 0, "pneumonia", 1, 0, 1, 0, 0, 1.0), ("r1", "r2", 1, "lung_mass", 1, 0, 1, 0, 0, 1.0)]
