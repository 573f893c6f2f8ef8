"""Writing result tables: a confusion matrix saved as values.

A matrix is written with its column names as the header and replaces what
was at the target.  Rows are sorted by vocabulary order before writing, so
the part files read back in that order; no single-file funnel is imposed,
since a per-case matrix grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

FORMATS = ("parquet", "csv", "json")


def write_matrix(matrix: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save ``matrix`` at ``path`` as Parquet, CSV with a header row, or
    JSON lines, replacing the target."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown matrix format {fmt!r}; use one of {FORMATS}")
    ordered = matrix.orderBy("ordinal") if "ordinal" in matrix.columns else matrix
    writer = ordered.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def read_matrix(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a matrix written by :func:`write_matrix`, in vocabulary order."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    df = reader.load(path)
    return df.orderBy("ordinal") if "ordinal" in df.columns else df
