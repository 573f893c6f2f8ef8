"""Named Parquet tables in one folder (``{folder}/{name}.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read one named table; ``columns`` prunes the scan to those columns."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
