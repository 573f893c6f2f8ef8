"""Tables that grow with the data meet by key in a shuffle, never through the
driver's memory, however small Spark takes them to be."""

import re
from datetime import datetime

import pytest

from labelscore.operators import errors as error_counts
from labelscore.operators import vocabulary
from labelscore.plans import compare, errors, manual, review, rules
from labelscore.streaming.replies import REPLY_SCHEMA

BY_KEY = {
    "compare_runs_on_shared_cases": review.compare_runs_on_shared_cases,
    "manual_model_agreement": compare.manual_model_agreement,
    "manual_vs_model_disagreements": compare.manual_vs_model_disagreements,
    "review_sample_disagreements": compare.review_sample_disagreements,
    "group_unmatched_tokens": manual.group_unmatched_tokens,
    "reply_matrix_by_month": compare.reply_matrix_by_month,
    "rule_vs_model_disagreements": rules.rule_vs_model_disagreements,
    "prelabel_cases": review.prelabel_cases,
    "wordings_of_false_alarms": errors.wordings_of_false_alarms,
    "accuracy_change_points": errors.accuracy_change_points,
    "clinic_error_ratios": errors.clinic_error_ratios,
    "check_quoted_evidence": review.check_quoted_evidence,
}


@pytest.fixture(scope="module")
def few_rows(spark, tmp_path_factory):
    """Tables of one or two rows, which Spark would rather broadcast.  Reports and
    replies are made up for this test."""
    root = str(tmp_path_factory.mktemp("few"))
    at = datetime(2026, 3, 1, 12)
    reply = '{"conditions": {"pneumonia": {"classification": "FP", "evidence": "pneumonia"}}}'
    tables = {
        "finding_vocab": ([(0, "pneumonia", "lung")], "ordinal int, condition string, body_system string"),
        "finding_aliases": ([("lung infection", "pneumonia")], "alias string, condition string"),
        "model_replies": ([(1, "r1", "c1", "k", "m", 1, at, at, reply, None, 5), (2, "r2", "c1", "k", "m", 1, at, at, reply, None, 5)], REPLY_SCHEMA),
        "report_pairs": ([(1, "c1", "k", "dog", at, at, "Pneumonia is seen.", "No pneumonia.")],
                         "pair_id long, case_id string, clinic_id string, species string, study_ts timestamp_ntz, received_at timestamp_ntz, radiologist_report string, ai_report string"),
        "scoring_sheets": ([(1, "f", 1, "c1", "k", "pneumonia", "", "pnumonia, pnumonias", "", at)],
                           "sheet_row_id long, source_file string, row_number int, case_id string, clinic_id string, True_Pos string, True_Neg string, False_Pos string, False_Neg string, loaded_at timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", BY_KEY)
def test_no_growing_table_is_broadcast(spark, few_rows, name):
    found = BY_KEY[name](spark, few_rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert not re.search(r"BroadcastHashJoin \[(case_id|pair_id|cluster)#", plan)
    found.collect()


def test_clinics_and_their_mix_are_counted_in_one_pass(spark, few_rows):
    plan = errors.clinic_error_ratios(spark, few_rows)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[reply_id#", plan)) == 1


def test_complete_cases_are_not_spread_over_pairs_of_conditions(spark):
    vocab = vocabulary.vocabulary_table(spark.createDataFrame([(i, f"finding {i}") for i in range(10)], "ordinal int, condition string"))

    def case(name, outcomes):
        return name, [(i, f"finding {i}", None, outcome) for i, outcome in enumerate(outcomes) if outcome]

    # made up: two complete cases, and one that lacks the fourth condition
    cases = [case("a", ["FN", "FP"] + ["TN"] * 8), case("b", ["FN", "TN", "FP"] + ["TN"] * 7), case("c", ["FN", "FP", "TN", None] + ["TN"] * 6)]
    judged = spark.createDataFrame(cases, "case_id string, verdicts array<struct<ordinal:int,condition:string,truth:int,outcome:string>>")
    assert error_counts.error_rows(judged.filter("case_id < 'c'"), vocab).count() == 2 * (10 + 1)
    found = error_counts.mistaken_findings(judged, vocab).select("missed", "reported", "cases", "judged", "misses", "false_alarms").collect()
    assert sorted(tuple(r) for r in found) == [("finding 0", "finding 1", 2, 3, 3, 2), ("finding 0", "finding 2", 1, 3, 3, 1)]
