"""Data-quality and operational profiles of the case tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.functions.labels import strip_text
from labelscore.operators.vocabulary import small_side

LONG_TEXT_CHARS = 4000


def report_text_profile(report_pairs: DataFrame, long_chars: int = LONG_TEXT_CHARS) -> DataFrame:
    """Per clinic and side: rows, null, empty, ``nan`` placeholder and very
    long texts, and the longest text in characters."""
    sides = report_pairs.select(
        "clinic_id",
        F.explode(F.array(
            F.struct(F.lit("truth").alias("side"), F.col("radiologist_report").alias("text")),
            F.struct(F.lit("ai").alias("side"), F.col("ai_report").alias("text")),
        )).alias("t"),
    ).select("clinic_id", "t.side", "t.text")
    stripped = strip_text(F.col("text"))
    return sides.groupBy("clinic_id", "side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("text").isNull()).alias("nulls"),
        F.count_if(stripped == "").alias("empties"),
        F.count_if(F.lower(stripped) == "nan").alias("placeholders"),
        F.count_if(F.length("text") > long_chars).alias("long"),
        F.max(F.length("text")).cast("int").alias("max_chars"),
    )


def sheet_case_coverage(scoring_sheets: DataFrame, report_pairs: DataFrame) -> DataFrame:
    """Per clinic: reported cases, those with a sheet row, and sheet rows
    whose case id is null or unknown to the report table."""
    reported = report_pairs.select("clinic_id", "case_id").distinct()
    sheeted_ids = scoring_sheets.filter(F.col("case_id").isNotNull()).select("case_id").distinct()
    known_ids = report_pairs.select("case_id").distinct()
    cases = reported.join(sheeted_ids.withColumn("_s", F.lit(True)), "case_id", "left").groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("_s").isNotNull()).alias("sheeted_cases")
    )
    # rows without a case id are orphans outright; keeping them out of the
    # join stops them all hashing to the one partition of the null key
    with_id = scoring_sheets.filter(F.col("case_id").isNotNull()).select("clinic_id", "case_id").join(
        known_ids.withColumn("_k", F.lit(True)), "case_id", "left"
    ).select("clinic_id", F.col("_k").isNull().alias("orphan"))
    without_id = scoring_sheets.filter(F.col("case_id").isNull()).select("clinic_id", F.lit(True).alias("orphan"))
    orphans = with_id.unionByName(without_id).groupBy("clinic_id").agg(
        F.count_if("orphan").alias("orphan_sheet_rows")
    )
    return cases.join(orphans, "clinic_id", "full").select(
        "clinic_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("cases", "sheeted_cases", "orphan_sheet_rows")],
    )


def case_history(report_pairs: DataFrame, scoring_sheets: DataFrame, parsed_replies: DataFrame) -> DataFrame:
    """One line per case id seen in any table: submissions, sheet rows,
    requests, used replies, runs and the last arrival."""
    subs = report_pairs.filter(F.col("case_id").isNotNull()).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("submissions"), F.max("received_at").alias("r1")
    )
    sheets = scoring_sheets.filter(F.col("case_id").isNotNull()).groupBy("case_id").agg(F.count(F.lit(1)).alias("sheet_rows"))
    per_run = parsed_replies.filter(F.col("case_id").isNotNull()).groupBy("case_id", "run_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("used").alias("u"), F.max("received_at").alias("r")
    )
    reqs = per_run.groupBy("case_id").agg(
        F.sum("n").cast("bigint").alias("requests"), F.sum("u").cast("bigint").alias("used_replies"),
        F.count(F.col("run_id")).alias("runs"), F.max("r").alias("r2"),
    )
    joined = subs.join(sheets, "case_id", "full").join(reqs, "case_id", "full")
    counts = ["submissions", "sheet_rows", "requests", "used_replies", "runs"]
    return joined.select(
        "case_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.greatest("r1", "r2").alias("last_received_at"),
    )


def latency_percentiles(model_replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per model: exact reply count and approximate p50, p95, p99 latency.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most count / ``accuracy``."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return model_replies.filter(F.col("latency_ms").isNotNull()).groupBy("model").agg(
        F.count(F.lit(1)).alias("replies"), q.alias("q")
    ).select("model", "replies", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def approx_cases_by_clinic(model_replies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per clinic: exact requests and a HyperLogLog++ estimate of distinct
    cases (relative standard deviation ``rsd``)."""
    return model_replies.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("case_id", rsd).alias("approx_cases")
    )


def resume_scoring_run(model_replies: DataFrame, scoring_runs: DataFrame) -> DataFrame:
    """Cases of unfinished runs that were requested but never answered:
    attempts so far, the latest error and the next attempt number."""
    open_runs = scoring_runs.filter(F.col("status") != "finished").select("run_id")
    # one run may hold a large share of all replies: broadcast the runs
    rows = model_replies.join(small_side(open_runs), "run_id", "left_semi")
    answered = F.col("error").isNull() & F.col("reply").isNotNull()
    per_case = rows.groupBy("run_id", "case_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(answered).alias("_answered"),
        F.max_by("error", F.struct("requested_at", "reply_id")).alias("last_error"),
        (F.max("attempt") + 1).cast("int").alias("next_attempt"),
    )
    return per_case.filter(F.col("_answered") == 0).drop("_answered")
