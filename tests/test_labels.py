"""Cell cleaning of manual scoring sheets."""

import pytest
from pyspark.sql import functions as F

from labelscore.functions.labels import clean_label_cell, split_label_cell

# Sheet cells made up for the test.
SPLIT_CASES = [
    (None, []),
    ("", []),
    (" Pneumonia ", ["pneumonia"]),
    ("a;b|c/d\\e\nf\rg&h and i", list("abcdefghi")),
    ("rtm,,,RTM, ,", ["rtm"]),
    ("pneumonia AND rtm", ["pneumonia", "rtm"]),
    ("pneumonia, and rtm", ["pneumonia", "rtm"]),
    (" and rtm", ["and rtm"]),
    ("pneumonia\nand rtm", ["pneumonia", "and rtm"]),
    ("a and and b", ["a", "and b"]),
    ("a and  and b", ["a", "b"]),
    ("pleural  fluid", ["pleural fluid"]),
    ("pleural   fluid", ["pleural  fluid"]),
    ("pleural\xa0fluid", ["pleural\xa0fluid"]),
    ("\xa0rtm\t;\tpneumonia", ["rtm", "pneumonia"]),
    ("rtm.", ["rtm."]),
    ("N/A", ["n", "a"]),
    ("\x1crtm\x1f", ["rtm"]),
]


@pytest.mark.parametrize("cell,expected", SPLIT_CASES)
def test_split_and_dedupe(spark, cell, expected):
    df = spark.createDataFrame([(cell,)], "cell string")
    got = df.select(clean_label_cell(F.col("cell"), None).alias("t")).first()["t"]
    assert got == expected


def test_aliases_resolve_once_and_dedupe(spark):
    amap = F.create_map(
        F.lit("alveolar pattern"), F.lit("lx_alveolar"),
        F.lit("pleural fluid"), F.lit("pleural_effusion"),
        F.lit("fissure lines"), F.lit("pleural fluid"),
    )
    df = spark.createDataFrame([("Pleural fluid / pleural_effusion; alveolar pattern & fissure lines",)], "cell string")
    got = df.select(clean_label_cell(F.col("cell"), amap).alias("t")).first()["t"]
    # "fissure lines" maps to "pleural fluid" and is not resolved a second time
    assert got == ["pleural_effusion", "lx_alveolar", "pleural fluid"]


def test_split_keeps_order_before_dedupe(spark):
    df = spark.createDataFrame([("b, a, b, c",)], "cell string")
    assert df.select(split_label_cell(F.col("cell")).alias("t")).first()["t"] == ["b", "a", "b", "c"]
