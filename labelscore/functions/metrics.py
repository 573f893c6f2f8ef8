"""Confusion-matrix metrics as null-safe Column expressions.

Ratios use ``try_divide`` so an empty denominator never raises under ANSI
mode; callers choose whether an undefined ratio reads 0 or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column, undefined: float | None = 0.0) -> Column:
    """num / den as a double; ``undefined`` when den is 0 or null."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    return value if undefined is None else F.coalesce(value, F.lit(undefined))


def sensitivity(tp: Column, fn: Column, undefined: float | None = 0.0) -> Column:
    """TP / (TP + FN)."""
    return ratio(tp, tp + fn, undefined)


def specificity(tn: Column, fp: Column, undefined: float | None = 0.0) -> Column:
    """TN / (TN + FP)."""
    return ratio(tn, tn + fp, undefined)


def agreement(tp: Column, fn: Column, tn: Column, fp: Column, undefined: float | None = 0.0) -> Column:
    """(TP + TN) / (TP + FN + TN + FP)."""
    return ratio(tp + tn, tp + fn + tn + fp, undefined)


def percent_2dp(fraction: Column) -> Column:
    """A fraction as a percentage rounded half-even on its exact binary value
    to two decimals (``1/32`` gives 3.12).  ``format_number`` rounds the exact
    double, unlike ``round``/``bround``; a percentage never reaches a
    thousands separator, so the text casts straight back."""
    return F.format_number(fraction * F.lit(100.0), 2).cast("double")


def percent_label(tp: Column, fn: Column, tn: Column, fp: Column) -> Column:
    """Agreement as text, rounded half-even to a whole percent: ``71.0%``.

    With no verdicts at all the ratio is the integer 0 and reads ``0%``."""
    total = tp + fn + tn + fp
    pct = F.rint(ratio(tp + tn, total) * F.lit(100.0))
    return F.when(total == 0, F.lit("0%")).otherwise(F.concat(pct.cast("string"), F.lit("%")))


def classify(truth: Column, prediction: Column) -> Column:
    """Outcome code from binary truth and prediction: TP, FN, FP or TN.

    A null input gives null."""
    return (
        F.when(truth.isNull() | prediction.isNull(), F.lit(None).cast("string"))
        .when((truth == 1) & (prediction == 1), F.lit("TP"))
        .when((truth == 1) & (prediction == 0), F.lit("FN"))
        .when((truth == 0) & (prediction == 1), F.lit("FP"))
        .when((truth == 0) & (prediction == 0), F.lit("TN"))
    )


def map_truth_label(c: Column) -> Column:
    """``Abnormal`` -> 1 and ``Normal`` -> 0; any other value -> null."""
    return F.when(c == "Abnormal", F.lit(1)).when(c == "Normal", F.lit(0)).otherwise(F.lit(None).cast("int"))
