"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def partition_starts(spark: SparkSession, table: DataFrame, part: str, count: str) -> DataFrame:
    """``(part, base)``: what all lower-numbered partitions hold together.

    The driver sees one total for each partition, never a row of the data."""
    totals = sorted((r[0], r[1]) for r in table.groupBy(part).agg(F.sum(count)).collect())
    bases = accumulate((n for _, n in totals), initial=0)
    return spark.createDataFrame([(p, b) for (p, _), b in zip(totals, bases)], f"{part} int, base long")
