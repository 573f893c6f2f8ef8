"""Steps jobs must take beyond their result: merges that ignore batch order
and repeats, written tables, and failures on unusable input."""

import json
import os

import pytest
from pyspark.sql import functions as F

from labelscore.operators import manual as manual_ops
from labelscore.operators import prompts as prompt_ops
from labelscore.operators import vocabulary
from labelscore.plans import current, replies
from labelscore.plans.prompts import select_report_pairs
from labelscore.sources.cases import MissingColumn
from labelscore.sources.tables import read_table


def _rows(df, order):
    return sorted(tuple(r) for r in df.select(*order).collect())


def _batches(df, key, n=3):
    return [df.filter(F.pmod(F.col(key), F.lit(n)) == i) for i in range(n)]


def test_case_merges_ignore_batch_order_and_repeats(spark, sf01, tmp_path):
    pairs = read_table(spark, sf01, "report_pairs")
    once = current.upsert_report_pairs(spark, sf01, str(tmp_path / "once"))
    table = current.CaseTable(spark, str(tmp_path / "batched"))
    b = _batches(pairs, "pair_id")
    assert table.read() is None
    for batch in (b[2], b[0], b[2]):
        table.merge(batch)
    table.compact()
    for batch in (b[1], b[0]):
        table.merge(batch)
    cols = current.CASE_TABLE_COLUMNS
    assert _rows(table.read(), cols) == _rows(once, cols)


def test_verdict_merges_ignore_batch_order_and_repeats(spark, sf01, tmp_path):
    model_replies = read_table(spark, sf01, "model_replies")
    vocab = vocabulary.vocabulary_table(read_table(spark, sf01, "finding_vocab"))
    once = current.upsert_verdicts(spark, sf01, str(tmp_path / "once"))
    table = current.VerdictTable(spark, str(tmp_path / "batched"), vocab)
    b = _batches(model_replies, "reply_id")
    for batch in (b[1], b[1], b[2]):
        table.merge(batch)
    table.compact()
    for batch in (b[0], b[2]):
        table.merge(batch)
    cols = ["run_id", "case_id", "condition", "ordinal", "outcome", "reply_id"]
    assert _rows(table.read(), cols) == _rows(once, cols)


def test_a_merge_writes_only_its_batch(spark, sf01, tmp_path):
    pairs = read_table(spark, sf01, "report_pairs")
    table = current.CaseTable(spark, str(tmp_path / "cases"))
    table.merge(pairs)
    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    table.merge(pairs.limit(3))
    after = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    assert before.items() <= after.items()
    assert spark.read.parquet(*[str(f) for f in after.keys() - before.keys()]).count() == 3


def test_rejects_are_written_to_their_own_table(spark, sf01, tmp_path):
    out = str(tmp_path / "rejects")
    got = replies.reply_rejects(spark, sf01, out)
    assert os.path.isdir(out)
    assert got.count() == spark.read.parquet(out).count() > 0


def test_missing_report_column_is_named(spark):
    both = spark.createDataFrame([(1, "C1", "a", "b")], "pair_id long, case_id string, radiologist_report string, ai_report string")
    assert select_report_pairs(both).columns == ["pair_id", "case_id", "truth_text", "predicted_text"]
    with pytest.raises(MissingColumn, match="ai_report"):
        select_report_pairs(both.drop("ai_report"))
    with pytest.raises(MissingColumn, match="radiologist_report"):
        select_report_pairs(both.drop("ai_report", "radiologist_report"))


def test_prompt_configs_fail_when_missing_or_invalid(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.json").write_text(json.dumps({
        "prompt_id": 1, "name": "plain", "user_prompt_template": "{ai_report}",
        "model_config": {"model": "m", "temperature": 0.1, "response_format": "json_object"},
    }))
    rows = prompt_ops.scan_prompt_table(prompt_ops.read_prompt_config_files(spark, str(good))).collect()
    assert [(r["prompt_id"], r["system_prompt"], r["model"]) for r in rows] == [(1, "", "m")]
    with pytest.raises(Exception):
        prompt_ops.read_prompt_config_files(spark, str(tmp_path / "absent")).collect()
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "a.json").write_text('{"prompt_id": 1, "system_prompt": "cut short')
    with pytest.raises(Exception):
        prompt_ops.read_prompt_config_files(spark, str(bad)).collect()


def test_missing_outcome_columns_are_backfilled_with_a_warning(spark):
    sheets = spark.createDataFrame(
        [(1, "f.xlsx", 1, "C1", "CL-1", "rtm", "pneumonia", None, "2026-01-01 00:00:00")],
        "sheet_row_id long, source_file string, row_number int, case_id string, clinic_id string, "
        "True_Pos string, True_Neg string, False_Pos string, loaded_at string",
    ).withColumn("loaded_at", F.to_timestamp_ntz("loaded_at"))
    with pytest.warns(UserWarning, match="False_Neg"):
        out = manual_ops.dedupe_scoring_sheets(sheets)
    row = out.collect()[0]
    assert row["False_Neg"] == "" and row["False_Pos"] is None and row["loads"] == 1


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_matrix_round_trips_as_values_and_replaces_the_target(spark, sf01, tmp_path, fmt):
    from labelscore.sources.sinks import read_matrix, write_matrix

    matrix = replies.reply_confusion_matrix(spark, sf01)
    out = str(tmp_path / "matrix")
    write_matrix(matrix.limit(3), out, fmt)
    write_matrix(matrix, out, fmt)
    back = read_matrix(spark, out, fmt)
    cols = ["ordinal", "condition", "tp_Positive", "fn_Positive", "tn_Positive", "fp_Positive", "Sensitivity", "Radiologist Agreement"]
    assert [tuple(r) for r in back.select(*cols).collect()] == [tuple(r) for r in matrix.select(*cols).collect()]


def test_preview_is_the_first_five_rows(spark, sf01):
    matrix = [tuple(r) for r in replies.reply_confusion_matrix(spark, sf01).collect()]
    assert [tuple(r) for r in replies.preview_matrix(spark, sf01).collect()] == matrix[:5]


def test_compat_mode_reproduces_the_legacy_workflow(spark, tmp_path):
    from labelscore.operators import matrix
    from labelscore.operators import prompts as prompt_ops
    from labelscore.operators import replies as reply_ops

    # made-up dimension rows and a sheet row naming a condition by its alias
    vocab = vocabulary.vocabulary_table(spark.createDataFrame(
        [(0, "Lx_Alveolar", "lung"), (1, "rtm", "lung")], "ordinal int, condition string, body_system string"))
    aliases = spark.createDataFrame([("alveolar pattern", "Lx_Alveolar")], "alias string, condition string")
    sheets = spark.createDataFrame(
        [(1, "C1", "Alveolar pattern, rtm", None, None, None)],
        "sheet_row_id long, case_id string, True_Pos string, True_Neg string, False_Pos string, False_Neg string")

    def tp(compat):
        verdicts = manual_ops.manual_verdicts(manual_ops.clean_label_lists(sheets, aliases, compat), vocab)
        counts = matrix.confusion_counts(verdicts, vocab)
        return {r["Condition"]: (r["tp_Positive"], r["Radiologist Agreement Rate"])
                for r in matrix.manual_layout(counts, compat).collect()}

    assert tp(False) == {"Lx_Alveolar": (1, 1.0), "rtm": (1, 1.0)}
    assert tp(True) == {"Lx_Alveolar": (0, 0.0), "rtm": (1, 0.0)}

    # a lower-case code is quarantined normally and ends a strict run
    raw = spark.createDataFrame(
        [(1, "r", "C1", '{"conditions": {"rtm": {"classification": "tp"}}}', None), (2, "r", "C2", "not json", None)],
        "reply_id long, run_id string, case_id string, reply string, error string")
    parsed = reply_ops.parse_replies(raw)
    assert reply_ops.reply_verdicts(parsed, vocab).count() == 0
    assert matrix.confusion_counts(reply_ops.reply_verdicts(parsed, vocab), vocab).count() == 2
    with pytest.raises(Exception, match="cannot be counted"):
        matrix.confusion_counts(reply_ops.reply_verdicts(parsed, vocab, strict=True), vocab).collect()
    skipped = reply_ops.parse_replies(raw.filter("reply_id = 2"))
    assert matrix.confusion_counts(reply_ops.reply_verdicts(skipped, vocab, strict=True), vocab).count() == 2

    # a missing report is sent as empty text, or as nan in compat mode
    pairs = spark.createDataFrame([(1, "C1", None, "x")], "pair_id long, case_id string, truth_text string, predicted_text string")
    configs = spark.createDataFrame([(1, None, "[{radiologist_report}|{ai_report}]")],
                                    "prompt_id long, system_prompt string, user_prompt_template string") \
        .withColumn("model_config", F.lit(None).cast("struct<model:string,temperature:double,response_format:string>"))
    assert prompt_ops.render_prompts(pairs, configs, 2).first()["user_prompt"] == "[|x]"
    assert prompt_ops.render_prompts(pairs, configs, 2, compat=True).first()["user_prompt"] == "[nan|x]"
