"""The rule labeller against a direct Python reading of its rules."""

import os

import pytest
from pyspark.sql import functions as F

from labelscore.operators import rules, vocabulary
from labelscore.sources.tables import read_table
from tests.rule_reading import build_lexicon, mentions

VOCAB = [
    (0, "lung_mass"), (1, "megaesophagus"), (2, "pneumonia"), (3, "bronchitis"),
    (4, "interstitial"), (5, "tracheal_collapse"), (6, "cardiomegaly"), (7, "pleural_effusion"),
    (8, "lae"), (9, "right_sided_cardiomegaly"), (10, "bronchiectasis"), (11, "Lx_Alveolar"),
]
ALIASES = [("enlarged heart", "cardiomegaly"), ("pleural fluid", "pleural_effusion"), ("alveolar pattern", "Lx_Alveolar")]

# Report sentences made up for the test.
SENTENCES = {
    "Pneumonia is present.": [("pneumonia", "affirmed")],
    "No evidence of pneumonia.": [("pneumonia", "negated")],
    "No pneumonia.": [("pneumonia", "negated")],
    "Cardiomegaly without pleural effusion.": [("cardiomegaly", "affirmed"), ("pleural_effusion", "negated")],
    "Negative for pneumonia or bronchitis.": [("pneumonia", "negated"), ("bronchitis", "negated")],
    "No evidence of pneumonia but possible bronchitis.": [("pneumonia", "negated"), ("bronchitis", "hedged")],
    "No evidence of pneumonia. Suspicious for pneumonia.": [("pneumonia", "negated"), ("pneumonia", "hedged")],
    "Cannot exclude lung mass.": [("lung_mass", "hedged")],
    "Consistent with pneumonia.": [("pneumonia", "hedged")],
    "Right-sided cardiomegaly.": [("right_sided_cardiomegaly", "affirmed")],
    "Rigt sided cardiomegaly.": [("right_sided_cardiomegaly", "affirmed")],
    "Mild cardio-megaly.": [("cardiomegaly", "affirmed")],
    "Enlarged heart.": [("cardiomegaly", "affirmed")],
    "Trachealcollapse.": [("tracheal_collapse", "affirmed")],
    "Bronchitasis.": [("bronchitis", "affirmed")],
    "Sent to the department.": [],
    "Pneumonia is absent.": [("pneumonia", "affirmed")],
    "PNEUMONIA\nno\xa0pneumonia – 15° lae": [("pneumonia", "affirmed"), ("pneumonia", "negated"), ("lae", "negated")],
    "nan": [],
    "": [],
}


@pytest.fixture(scope="module")
def small(spark):
    vocab = vocabulary.vocabulary_table(spark.createDataFrame([(o, c, "x") for o, c in VOCAB], "ordinal int, condition string, body_system string"))
    aliases = spark.createDataFrame(ALIASES, "alias string, condition string")
    return vocab, aliases


def _run(spark, small, texts):
    vocab, aliases = small
    pairs = spark.createDataFrame(
        [(i, f"C{i}", t, t) for i, t in enumerate(texts)], "pair_id long, case_id string, truth_text string, predicted_text string"
    )
    return rules.analyse(pairs, vocab, aliases)


def test_golden_sentences(spark, small):
    texts = list(SENTENCES)
    got = _run(spark, small, texts).filter("side = 'truth'").orderBy("pair_id", "clause", "start_word").collect()
    by_pair = {}
    for r in got:
        by_pair.setdefault(r["pair_id"], []).append((r["condition"], r["polarity"]))
    for i, t in enumerate(texts):
        assert by_pair.get(i, []) == SENTENCES[t], t


def test_matches_python_reading_on_report_text(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    vocab_rows = [(r["ordinal"], r["condition"]) for r in read_table(spark, folder, "finding_vocab").collect()]
    alias_rows = [(r["alias"], r["condition"]) for r in read_table(spark, folder, "finding_aliases").collect()]
    pairs = read_table(spark, folder, "report_pairs").orderBy("pair_id").limit(300)
    vocab = vocabulary.vocabulary_table(read_table(spark, folder, "finding_vocab"))
    aliases = read_table(spark, folder, "finding_aliases")
    local = pairs.select("pair_id", "radiologist_report", "ai_report").collect()
    sample = pairs.select(
        "pair_id", "case_id", F.col("radiologist_report").alias("truth_text"), F.col("ai_report").alias("predicted_text")
    )
    got = {
        (r["pair_id"], r["side"], r["clause"], r["start_word"], r["end_word"]): (r["ordinal"], r["distance"], r["polarity"], r["evidence"])
        for r in rules.analyse(sample, vocab, aliases).collect()
    }
    lex = build_lexicon(vocab_rows, alias_rows)
    expected = {}
    for r in local:
        for side, text in (("truth", r["radiologist_report"]), ("ai", r["ai_report"])):
            for ci, s, e, o, c, d, pol, ev, _ in mentions(text, lex):
                expected[(r["pair_id"], side, ci, s, e)] = (o, d, pol, ev)
    assert got == expected


def test_verdicts_cover_every_pair_and_condition(spark, small):
    vocab, aliases = small
    # report pairs made up for the test
    pairs = spark.createDataFrame(
        [(1, "A", "Pneumonia. Possible lae.", "Possible pneumonia. No lae. Possible bronchitis."), (2, "B", None, "nan")],
        "pair_id long, case_id string, truth_text string, predicted_text string",
    )
    found = rules.analyse(pairs, vocab, aliases)
    verdicts = rules.rule_verdicts(pairs.select("pair_id", "case_id"), rules.pair_flags(found, with_evidence=True), vocab, with_evidence=True)
    rows = {(r["pair_id"], r["condition"]): r["outcome"] for r in verdicts.collect()}
    assert len(rows) == 2 * len(VOCAB)
    assert rows[(1, "pneumonia")] == "TP"
    assert rows[(1, "lae")] == "TN"
    assert rows[(1, "bronchitis")] == "FP"
    assert all(v == "TN" for (p, _), v in rows.items() if p == 2)
    ev = {(r["pair_id"], r["condition"]): r["evidence"] for r in rules.extract_evidence(verdicts).collect()}
    assert ev == {(1, "bronchitis"): "bronchitis"}
