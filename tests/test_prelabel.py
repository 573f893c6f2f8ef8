"""The classifier that labels cases before a run does."""

import pytest
from pyspark.sql import functions as F

from labelscore.operators import prelabel, rules, vocabulary
from labelscore.plans import current, review


def test_scores_agree_with_runs_and_repeat(spark, sf01):
    found = {(r.case_id, r.ordinal): r for r in review.prelabel_cases(spark, sf01).collect()}
    again = review.prelabel_cases(spark, sf01).collect()
    assert {(r.case_id, r.ordinal): r for r in again} == found and len(again) == len(found)
    runs = current.current_verdicts(spark, sf01).collect()
    for other in ("FN", "FP"):
        said = [(r.outcome in ("TP", other), found[r.case_id, r.ordinal].outcome in ("TP", other)) for r in runs if (r.case_id, r.ordinal) in found]
        both, either = sum(a and b for a, b in said), sum(a + b for a, b in said)
        assert 2 * both / either > 0.8


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up reports: runs find what "is seen" and not what is "ruled out"."""
    names = ["effusion", "hernia"]
    cases, verdicts = [], []
    for i in range(300):
        seen = i % 2
        said = f"{names[i % 3 % 2]} is seen" if seen else f"{names[i % 3 % 2]} ruled out"
        cases.append((f"c{i}", i, said, said if i % 5 else None))
        verdicts += [("run", f"c{i}", n, o, "TP" if seen and o == i % 3 % 2 else "TN") for o, n in enumerate(names)]
    cases += [("new", 1000, " \n", "hernia is seen"), ("other", 1001, "hernia ruled out", "clear")]
    vocab = vocabulary.vocabulary_table(spark.createDataFrame(list(enumerate(names)), "ordinal int, condition string"))
    return (
        spark.createDataFrame(cases, "case_id string, pair_id long, truth_text string, predicted_text string"),
        spark.createDataFrame(verdicts, "run_id string, case_id string, condition string, ordinal int, outcome string"), vocab,
    )


def labels(spark, cases, verdicts, vocab):
    mentions = rules.analyse(cases, vocab, spark.createDataFrame([], "alias string, condition string"))
    return {(r.case_id, r.condition): r for r in prelabel.prelabel(cases, mentions, verdicts, vocab).collect()}


def test_wordings_decide(spark, made_up):
    found = labels(spark, *made_up)
    assert len(found) == 2 * 302
    assert found["new", "hernia"].outcome == "FP" and found["new", "hernia"].truth_score == 0
    assert found["other", "hernia"].outcome == "TN" and found["other", "effusion"].outcome == "TN"


def test_own_verdicts_do_not_count(spark, made_up):
    cases, verdicts, vocab = made_up
    before = labels(spark, cases, verdicts, vocab)
    turned = verdicts.withColumn("outcome", F.when(F.col("case_id") == "c7", "FN").otherwise(F.col("outcome")))
    after = labels(spark, cases, turned, vocab)
    assert all(before["c7", n] == after["c7", n] for n in ("effusion", "hernia"))
    assert before != after
