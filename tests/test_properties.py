"""Properties over generated inputs: label cleaning against the plain-Python
reading, outcome symmetry, and results that do not depend on partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelscore.functions.labels import clean_label_cell
from labelscore.functions.metrics import classify
from labelscore.operators import replies, vocabulary
from labelscore.plans.replies import parsed_replies
from labelscore.sources.tables import read_table
from tests.brute_force import clean_cell

ALIASES = [("alveolar pattern", "Lx_Alveolar"), ("rtm", "right_sided_cardiomegaly")]

# Pieces of made-up label cells: names, aliases, separators and the spaces
# and case changes readers type.
PIECES = st.sampled_from([
    "Pneumonia", "pneumonia", "RTM", "rtm", "alveolar pattern", "Alveolar  Pattern", "lx_alveolar",
    ",", ";", "|", "/", "\\", "&", " and ", "and", "\n", "\r", "\t", " ", "  ", "   ", " ",
    " ", "\x1c", ",,", "N/A", "None", "-", "?", "é", "İ", "bronchitis.", "see notes",
])
CELLS = st.one_of(st.none(), st.lists(PIECES, max_size=12).map("".join))


@settings(max_examples=20, deadline=None)
@given(st.lists(CELLS, min_size=1, max_size=60))
def test_cell_cleaning_matches_python_reading(spark, cells):
    alias_map = F.create_map(*[x for a, c in ALIASES for x in (F.lit(a), F.lit(c.lower()))])
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    got = {r["i"]: r["tokens"] for r in df.select("i", clean_label_cell(F.col("cell"), alias_map).alias("tokens")).collect()}
    for i, cell in enumerate(cells):
        assert got[i] == clean_cell(cell, ALIASES), repr(cell)


def test_swapping_truth_and_prediction_swaps_fp_and_fn(spark):
    bits = [None, 0, 1]
    df = spark.createDataFrame([(t, p) for t in bits for p in bits], "t int, p int")
    rows = df.select("t", "p", classify(F.col("t"), F.col("p")).alias("a"), classify(F.col("p"), F.col("t")).alias("b")).collect()
    swap = {"FP": "FN", "FN": "FP", "TP": "TP", "TN": "TN", None: None}
    for r in rows:
        assert swap[r["a"]] == r["b"]
        assert (r["a"] is None) == (r["t"] is None or r["p"] is None)


def test_reply_verdicts_ignore_partitioning(spark, sf01):
    raw = read_table(spark, sf01, "model_replies")
    vocab = vocabulary.vocabulary_table(read_table(spark, sf01, "finding_vocab"))
    base = sorted(tuple(r) for r in replies.reply_verdicts(parsed_replies(spark, sf01), vocab).collect())
    for n in (1, 7):
        again = replies.reply_verdicts(replies.parse_replies(raw.repartition(n)), vocab)
        assert sorted(tuple(r) for r in again.collect()) == base


def test_counts_add_across_disjoint_inputs(spark, sf01):
    from labelscore.operators import matrix

    raw = read_table(spark, sf01, "model_replies")
    vocab = vocabulary.vocabulary_table(read_table(spark, sf01, "finding_vocab"))

    def counts(df):
        c = matrix.confusion_counts(replies.reply_verdicts(replies.parse_replies(df), vocab), vocab)
        return {r["ordinal"]: (r["tp"], r["fn"], r["tn"], r["fp"]) for r in c.collect()}

    whole = counts(raw)
    odd, even = counts(raw.filter("reply_id % 2 = 1")), counts(raw.filter("reply_id % 2 = 0"))
    assert whole == {o: tuple(a + b for a, b in zip(odd[o], even[o])) for o in whole}
