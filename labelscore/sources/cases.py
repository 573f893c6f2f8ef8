"""Case files: folders of CSV files, spreadsheet workbooks or Parquet.

Every reader returns one row per data row with ``source_file``, a 1-based
``row_number`` within that file and ``file_time``, and every header column as text.  Cells
that spreadsheet tools write for "no value" read as null.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelscore.sources import workbooks

# Cell texts read as null: the empty cell and common spellings of "no value".
NULL_TEXTS = ("", "N/A", "NA", "null", "None", "nan")
# In workbooks an empty cell is no text at all, so fewer spellings stand for it.
WORKBOOK_NULL_TEXTS = ("", "N/A", "None", "nan")

REPORT_COLUMNS = ("radiologist_report", "ai_report")
CASE_COLUMNS = ("case_id", *REPORT_COLUMNS)


def _null_texts(c: str, texts: Iterable[str]) -> Column:
    return F.when(F.col(c).isin(*texts), F.lit(None).cast("string")).otherwise(F.col(c).cast("string")).alias(c)


class MissingColumn(ValueError):
    """A table or case file lacks a column that the job needs."""


def require_columns(found: Iterable[str], required: Iterable[str]) -> None:
    """Fail naming the first of ``required`` that is missing (exact names)."""
    found = set(found)
    for c in required:
        if c not in found:
            raise MissingColumn(f"Missing required column: {c}")


def csv_headers(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """The header row of each CSV file, which is one line of it."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        "value", F.monotonically_increasing_id().alias("n"),
    ).filter("start = 0 and value <> ''")
    first = lines.groupBy("file").agg(F.min_by("value", "n").alias("header"))
    return {unquote(r["file"]): next(csv.reader([r["header"].lstrip("\ufeff")])) for r in first.collect()}


def read_csv_cases(spark: SparkSession, path: str | list[str], null_texts: Iterable[str] = NULL_TEXTS,
                   columns: Iterable[str] | None = None, required: Iterable[str] = ()) -> DataFrame:
    """Read CSV files with a header row; quoted fields may hold line breaks
    and doubled quotes.  Each file's own header names its columns, so files
    may order them differently or lack some; a file without a ``required``
    column fails the job, and so does a row with more or fewer cells than its
    file's header.  ``columns`` defaults to all that any file has.

    A multi-line CSV cannot be split, so each file is read by one task;
    ``row_number`` follows the order within the file.  The driver holds one
    header for each file, as it holds the list of files."""
    headers = csv_headers(spark, path)
    for header in headers.values():
        require_columns(header, required)
    if columns is None:
        columns = dict.fromkeys(c for header in sorted(headers.values(), key=len, reverse=True) for c in header if c)
    columns, null_texts = list(columns), tuple(null_texts)
    if not headers:
        return spark.createDataFrame([], ", ".join(["source_file string", "row_number long", "file_time timestamp", *(f"`{c}` string" for c in columns)]))
    by_width: dict[int, list[str]] = {}
    for file, header in headers.items():
        by_width.setdefault(len(header), []).append(file)
    parts = [_csv_rows(spark, files, width) for width, files in sorted(by_width.items())]
    rows = reduce(DataFrame.unionByName, parts)
    order = Window.partitionBy("file").orderBy("_seq")
    rows = rows.select("source_file", "file_time", "cells", F.first("cells").over(order).alias("header"), F.row_number().over(order).alias("line"))
    cells = {c: F.get("cells", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c) for c in columns}
    named = rows.filter("line > 1").select("source_file", (F.col("line") - 1).cast("bigint").alias("row_number"), "file_time", *cells.values())
    return named.select("source_file", "row_number", "file_time", *[_null_texts(c, null_texts) for c in cells])


def _csv_rows(spark: SparkSession, files: list[str], width: int) -> DataFrame:
    """All lines of CSV files that have ``width`` columns, in order of ``_seq`` within a file."""
    names = [f"cell_{i}" for i in range(width)]
    rows = (
        spark.read.schema(", ".join(f"{n} string" for n in names)).option("multiLine", True)
        .option("quote", '"').option("escape", '"').option("mode", "FAILFAST").csv(files)
    )
    return rows.select(
        F.array(*names).alias("cells"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_time"), F.monotonically_increasing_id().alias("_seq"),
    )


def read_workbook_cases(spark: SparkSession, path: str | list[str], sheet: str | None = None, columns: Iterable[str] | None = None,
                        null_texts: Iterable[str] = WORKBOOK_NULL_TEXTS, glob: str | None = None, required: Iterable[str] = ()) -> DataFrame:
    """Read ``.xlsx`` workbooks: every file under a folder ``path`` (its
    subfolders too), or a list of files.  The first sheet is read, or the one
    named by ``sheet``; a workbook without that sheet fails the job, and so does
    one without a ``required`` column.  ``columns`` fixes the output columns, null
    where a workbook lacks them; without it every header is scanned first.  ``source_file`` is the path below the folder,
    or the file name for a list."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        files = files.option("pathGlobFilter", glob)
    files = files.load(path).select("path", "content", "modificationTime")
    if columns is None:
        columns = workbooks.header_columns(files, sheet)
    columns = list(columns)
    cells = workbooks.decode(files, sheet, columns, list(required))
    if isinstance(path, str):
        base = path.rstrip("/").split("://")[-1].lstrip("/")
        rel = F.regexp_replace(F.col("path"), "^.*?/" + _escape_regex(base) + "/", "")
    else:
        rel = F.element_at(F.split(F.col("path"), "/"), -1)
    null_texts = tuple(null_texts)
    return cells.select(
        rel.alias("source_file"), F.col("row_number").cast("bigint").alias("row_number"), "file_time",
        *[_null_texts(c, null_texts) for c in columns],
    )


def _escape_regex(s: str) -> str:
    import re

    return re.escape(s)


def read_parquet_cases(spark: SparkSession, path: str | list[str], null_texts: Iterable[str] = NULL_TEXTS) -> DataFrame:
    """Parquet case files, with the file name and 1-based row position."""
    null_texts = tuple(null_texts)
    df = spark.read.parquet(*path) if isinstance(path, list) else spark.read.parquet(path)
    return df.select(
        F.col("_metadata.file_name").alias("source_file"),
        (F.col("_metadata.row_index") + 1).cast("bigint").alias("row_number"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        *[_null_texts(c, null_texts) for c in df.columns],
    )


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path``, subfolders included (or ``path`` itself),
    skipping files and folders whose names start with ``_`` or ``.``."""
    sc = spark.sparkContext
    jvm = sc._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.getFileStatus(p).isDirectory():
        return [str(p)]
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out += [str(st.getPath())] if st.isFile() else list_files(spark, str(st.getPath()))
    return sorted(out)


def read_cases(spark: SparkSession, path: str, sheet: str | None = None, columns: Iterable[str] = CASE_COLUMNS,
               required: Iterable[str] = REPORT_COLUMNS) -> DataFrame:
    """Read case files chosen by suffix: ``.csv`` (exact case) as CSV,
    ``.parquet`` as Parquet, anything else as a workbook.  Returns
    ``source_file``, ``row_number``, ``file_time`` (when the file was last written)
    and ``columns`` as text, null where a file lacks one.  A file that lacks one
    of the ``required`` columns fails the job."""
    columns, required = list(columns), list(required)
    files = list_files(spark, path)
    csv_files = [f for f in files if f.endswith(".csv")]
    parquet = [f for f in files if f.endswith(".parquet")]
    other = [f for f in files if not f.endswith((".csv", ".parquet"))]
    parts = []
    if csv_files:
        parts.append(read_csv_cases(spark, csv_files, columns=columns, required=required))
    if parquet:
        found = read_parquet_cases(spark, parquet)
        require_columns(found.columns, required)
        parts.append(found.withColumns({c: F.lit(None).cast("string") for c in columns if c not in found.columns}))
    if other:
        parts.append(read_workbook_cases(spark, other, sheet, columns, NULL_TEXTS, required=required))
    if not parts:
        raise FileNotFoundError(f"no case files under {path}")
    return reduce(DataFrame.unionByName, (p.select("source_file", "row_number", "file_time", *columns) for p in parts))
