"""Run one job from the command line and show or save its result.

    spark-submit --py-files labelscore.zip -m labelscore manual_confusion_matrix s3://bucket/scoring \\
        --output s3://bucket/results/manual_matrix --format parquet

Every job here takes ``(spark, folder)`` and reads ``{folder}/{table}.parquet``.
Scoring jobs need a scorer supplied in code and are not listed.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from labelscore.plans import compare, current, errors, manual, prompts, quality, replies, review, rules, streams


def _jobs(*modules) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``modules`` that take a session and a folder."""
    found = {}
    for module in modules:
        for name, job in vars(module).items():
            own = inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_")
            if own and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]:
                found[name] = job
    return found


JOBS = _jobs(manual, replies, current, rules, compare, review, errors, quality, prompts, streams)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="labelscore", description="Run one labelscore job over a folder of tables.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("folder", help="folder holding the input tables as {table}.parquet")
    p.add_argument("--output", help="save the result here, replacing what is there")
    p.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    p.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    return p.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"labelscore-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.output is None:
        result.show(args.show, truncate=False)
        return
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
