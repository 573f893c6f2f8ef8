"""Jobs against their plain SQL statements, run by DuckDB at sf0.01."""

import os

import pytest

from labelscore.plans import current, manual, prompts, quality, replies
from labelscore.plans.sql import statements
from tests.sql_compare import same_rows

JOBS = {
    "vocabulary_table": manual.vocabulary_table,
    "alias_table": manual.alias_table,
    "unpivot_outcomes": manual.unpivot_outcomes,
    "clean_label_lists": manual.clean_label_lists,
    "manual_verdicts": manual.manual_verdicts,
    "unmatched_label_tokens": manual.unmatched_label_tokens,
    "top_unmatched_tokens": manual.top_unmatched_tokens,
    "manual_confusion_matrix": manual.manual_confusion_matrix,
    "render_schema_prompts": prompts.render_schema_prompts,
    "dedupe_scoring_sheets": manual.dedupe_scoring_sheets,
    "duplicate_replies": replies.duplicate_replies,
    "late_replies": replies.late_replies,
    "report_text_profile": quality.report_text_profile,
    "sheet_case_coverage": quality.sheet_case_coverage,
    "resume_scoring_run": quality.resume_scoring_run,
    "upsert_report_pairs": current.upsert_report_pairs,
    "project_report_pairs": prompts.project_report_pairs,
    "scan_prompt_table": prompts.scan_prompt_table,
    "render_prompts": prompts.render_prompts,
}


def test_every_statement_has_a_job():
    assert set(statements()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, sf01, name):
    got, expected = same_rows(JOBS[name](spark, sf01), sf01, statements()[name])
    assert got == expected


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement_on_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    got, expected = same_rows(JOBS[name](spark, folder), folder, statements()[name])
    assert got == expected
