"""Confusion-matrix metrics and their rounding."""

import pytest
from pyspark.sql import functions as F

from labelscore.functions.metrics import classify, map_truth_label, percent_2dp, percent_label, ratio

ROWS = [
    (2, 1, 3, 1, 66.67, 75.0, "71.0%"),
    (0, 0, 0, 0, 0.0, 0.0, "0%"),
    (0, 2, 0, 3, 0.0, 0.0, "0.0%"),
    (0, 0, 5, 0, 0.0, 100.0, "100.0%"),
    (1, 7, 0, 0, 12.5, 0.0, "12.0%"),
    (3, 5, 0, 0, 37.5, 0.0, "38.0%"),
    (1, 31, 0, 0, 3.12, 0.0, "3.0%"),
    (1, 3999, 3, 3997, 0.03, 0.07, "0.0%"),
]


@pytest.mark.parametrize("tp,fn,tn,fp,sens,spec,agree", ROWS)
def test_model_layout_metrics(spark, tp, fn, tn, fp, sens, spec, agree):
    df = spark.createDataFrame([(tp, fn, tn, fp)], "tp long, fn long, tn long, fp long")
    tp_, fn_, tn_, fp_ = (F.col(c) for c in ("tp", "fn", "tn", "fp"))
    r = df.select(
        percent_2dp(ratio(tp_, tp_ + fn_)).alias("s"),
        percent_2dp(ratio(tn_, tn_ + fp_)).alias("p"),
        percent_label(tp_, fn_, tn_, fp_).alias("a"),
    ).first()
    assert (r["s"], r["p"], r["a"]) == (sens, spec, agree)


def test_classify_and_truth_labels(spark):
    df = spark.createDataFrame(
        [(1, 1, "Abnormal"), (1, 0, "Normal"), (0, 1, "abnormal"), (0, 0, None), (None, 1, "")],
        "t int, p int, label string",
    )
    got = [tuple(r) for r in df.select(classify(F.col("t"), F.col("p")), map_truth_label(F.col("label"))).collect()]
    assert got == [("TP", 1), ("FN", 0), ("FP", None), ("TN", None), (None, None)]
    swapped = [r[0] for r in df.select(classify(F.col("p"), F.col("t"))).collect()]
    assert swapped == ["TP", "FP", "FN", "TN", None]
