"""Stored model replies to verdicts, rejects and per-reply facts.

``parse_replies`` classifies every ``model_replies`` row once; the other
operators read its output.  All parsing is VARIANT expressions evaluated in
place: no Python workers and no shuffle until a caller groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.functions import replies as R
from labelscore.operators.vocabulary import bounded, ordinal_map, vocabulary_literal
from labelscore.storage import evaluate_once, spread

REPLY_COLUMNS = [
    "reply_id", "run_id", "case_id", "clinic_id", "model", "attempt",
    "requested_at", "received_at", "reply", "error", "latency_ms",
]


def parse_replies(model_replies: DataFrame) -> DataFrame:
    """One row per ``model_replies`` row with its parse result.

    Adds ``is_reply`` (null error and non-null text), ``reject_reason`` (why a
    reply is rejected as a whole, else null), ``used`` (a reply not rejected),
    ``has_conditions`` and ``conditions`` (``map<string, variant>``, null when
    absent or not usable)."""
    R.enable_duplicate_keys(model_replies.sparkSession)
    is_reply = F.col("error").isNull() & F.col("reply").isNotNull()
    rows = spread(model_replies).withColumn("is_reply", is_reply)
    # the JSON parse is evaluated once per row, then only read from
    rows = evaluate_once(rows, "_elements", F.when(F.col("is_reply"), R.wrapped_values(F.col("reply"))))
    parsed = evaluate_once(rows, "_v", R.single_json_value(F.col("reply"), F.col("_elements"))).drop("_elements")
    raw_conditions = F.variant_get(F.col("_v"), "$.conditions", "variant")
    conditions_map = F.try_variant_get(F.col("_v"), "$.conditions", "map<string,variant>")
    reason = (
        F.when(~F.col("is_reply"), F.lit(None).cast("string"))
        .when(F.col("_v").isNull(), F.lit(R.NOT_JSON))
        .when(~R.is_object(F.col("_v")), F.lit(R.NOT_OBJECT))
        .when(raw_conditions.isNotNull() & conditions_map.isNull(), F.lit(R.CONDITIONS_NOT_OBJECT))
    )
    return parsed.withColumns(
        {
            "reject_reason": reason,
            "has_conditions": raw_conditions.isNotNull(),
            "conditions": conditions_map,
        }
    ).withColumn("used", F.col("is_reply") & F.col("reject_reason").isNull()).drop("_v")


def _known_entries(parsed: DataFrame, vocab: DataFrame) -> DataFrame:
    """Entries of used replies whose key is a vocabulary condition (exact
    case), with their status (an outcome code or ``reject:<reason>``)."""
    v = F.broadcast(bounded(vocab, "vocabulary").select("condition", "ordinal"))
    carried = [c for c in ("reply_id", "run_id", "case_id", "reply", "received_at") if c in parsed.columns]
    entries = parsed.filter("used").select(
        *carried, F.explode("conditions").alias("condition", "entry"),
    )
    return entries.join(v, "condition").withColumn("status", R.entry_status(F.col("entry")))


# Rejections that end a strict run: unparseable text is skipped even then.
STRICT_FAILURES = (R.NOT_OBJECT, R.CONDITIONS_NOT_OBJECT, R.ENTRY_NOT_OBJECT, R.BAD_CLASSIFICATION)


class UncountableReply(ValueError):
    """A strict run met a reply or entry that cannot be counted."""


def reply_verdicts(parsed: DataFrame, vocab: DataFrame, *extra: str, strict: bool = False) -> DataFrame:
    """One verdict per accepted entry: ``(reply_id, run_id, case_id,
    condition, ordinal, outcome, *extra)``; ``case_id`` is the row's, never
    the reply text's.

    With ``strict=True``, as in the legacy scorer, a reply that is not an
    object, a ``conditions`` that is not an object, or a vocabulary entry
    that cannot be counted raises :class:`UncountableReply` (one bounded
    action finds the first) instead of being quarantined; text that is not
    JSON is still skipped."""
    if strict:
        first = reply_rejects(parsed, vocab).filter(F.col("reason").isin(*STRICT_FAILURES)).limit(1).collect()
        if first:
            r = first[0]
            where = f" entry {r['condition']!r}" if r["condition"] is not None else ""
            raise UncountableReply(f"reply {r['reply_id']}{where} cannot be counted: {r['reason']}")
    known = _known_entries(parsed, vocab)
    return known.filter(~R.is_rejected(F.col("status"))).select(
        "reply_id", "run_id", "case_id", "condition", "ordinal",
        F.col("status").alias("outcome"), *extra,
    )


def reply_rejects(parsed: DataFrame, vocab: DataFrame) -> DataFrame:
    """Rejected replies (``condition`` null) and rejected entries of used
    replies, with the reason and the stored text unchanged."""
    whole = F.array(F.struct(F.lit(None).cast("string").alias("condition"), F.col("reject_reason").alias("reason")))
    entries = F.transform(
        _rejected_entries(vocab),
        lambda e: F.struct(e["key"].alias("condition"), R.reject_reason(R.entry_status(e["value"])).alias("reason")),
    )
    rejects = F.when(F.col("reject_reason").isNotNull(), whole).when(F.col("used"), entries)
    found = parsed.select("reply_id", "run_id", "case_id", "reply", F.explode(rejects).alias("r"))
    return found.select("reply_id", "run_id", "case_id", "r.condition", "r.reason", "reply")


def vocabulary_entries(vocab: DataFrame):
    """Column: a row's entries for vocabulary conditions, as ``key`` and ``value``."""
    ordinals = ordinal_map(vocab)
    return F.filter(F.map_entries("conditions"), lambda e: F.map_contains_key(ordinals, e["key"]))


def _rejected_entries(vocab: DataFrame):
    """Column: a row's entries for vocabulary conditions that cannot be counted."""
    return F.filter(vocabulary_entries(vocab), lambda e: R.is_rejected(R.entry_status(e["value"])))


def entry_reject_count(vocab: DataFrame):
    """Column: number of rejected vocabulary entries in a row's conditions."""
    return F.coalesce(F.size(_rejected_entries(vocab)), F.lit(0))


def reply_coverage(parsed: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per used reply: vocabulary conditions covered and missing, and keys
    naming no condition (compared case-sensitively)."""
    names = F.transform(vocabulary_literal(vocab), lambda s: s["condition"])
    keys = F.coalesce(F.map_keys("conditions"), F.array().cast("array<string>"))
    covered = F.size(F.array_intersect(keys, names))
    return parsed.filter("used").select(
        "reply_id", "run_id", "case_id",
        covered.cast("int").alias("covered"),
        (F.size(names) - covered).cast("int").alias("missing"),
        F.size(F.array_except(keys, names)).cast("int").alias("unknown_keys"),
    )


def reply_parse_quality(parsed: DataFrame, vocab: DataFrame, scoring_runs: DataFrame) -> DataFrame:
    """Per run and parse result: replies and rejected entries."""
    result = (
        F.when(F.col("error").isNotNull(), F.lit("error"))
        .when(F.col("reply").isNull(), F.lit("empty"))
        .when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(~F.col("has_conditions"), F.lit("no_conditions"))
        .otherwise(F.lit("ok"))
    )
    per_row = parsed.select(
        "run_id", result.alias("result"),
        F.when(F.col("used"), entry_reject_count(vocab)).otherwise(F.lit(0)).alias("entry_rejects"),
    )
    counts = per_row.groupBy("run_id", "result").agg(
        F.count(F.lit(1)).alias("replies"), F.sum("entry_rejects").cast("bigint").alias("entry_rejects")
    )
    return counts.join(scoring_runs.select("run_id"), "run_id", "left_semi")


def contradicting_verdicts(parsed: DataFrame, vocab: DataFrame) -> DataFrame:
    """Accepted entries whose 0/1 ``ground_truth`` and ``prediction`` imply
    another outcome than the counted classification."""
    verdicts = _known_entries(parsed, vocab).filter(~R.is_rejected(F.col("status")))
    # most entries agree with their classification, which their plain values tell at once
    truth, prediction = (F.try_variant_get(F.col("entry"), path, "double") for path in ("$.ground_truth", "$.prediction"))
    agrees = (truth == F.col("status").isin("TP", "FN").cast("double")) & (prediction == F.col("status").isin("TP", "FP").cast("double"))
    verdicts = verdicts.filter(~agrees)

    def bit(path: str):
        v = F.variant_get(F.col("entry"), path, "variant")
        is_number = F.expr(f"schema_of_variant(variant_get(entry, '{path}'))").isin(
            "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"
        ) | F.expr(f"schema_of_variant(variant_get(entry, '{path}'))").startswith("DECIMAL")
        num = F.try_variant_get(F.col("entry"), path, "double")
        return F.when(v.isNotNull() & is_number & num.isin(0.0, 1.0), num.cast("int"))

    gt, pred = bit("$.ground_truth"), bit("$.prediction")
    implied = (
        F.when((gt == 1) & (pred == 1), "TP").when((gt == 1) & (pred == 0), "FN")
        .when((gt == 0) & (pred == 1), "FP").when((gt == 0) & (pred == 0), "TN")
    )
    return (
        verdicts.select("reply_id", "condition", F.col("status").alias("outcome"), implied.alias("implied_outcome"))
        .filter(F.col("implied_outcome").isNotNull() & (F.col("implied_outcome") != F.col("outcome")))
    )


def duplicate_replies(model_replies: DataFrame) -> DataFrame:
    """Groups of identical reply text for the same run and case, delivered
    two or more times; texts compare exactly."""
    rows = model_replies.filter(F.col("reply").isNotNull()).select("run_id", "case_id", "reply", "reply_id")
    grouped = rows.groupBy("run_id", "case_id", "reply").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("reply_id").alias("first_reply_id"),
        F.array_sort(F.collect_list("reply_id")).alias("reply_ids"),
    )
    return grouped.filter(F.col("copies") >= 2).select("run_id", "case_id", "copies", "first_reply_id", "reply_ids")


def late_replies(model_replies: DataFrame, hours: float = 1.0) -> DataFrame:
    """Replies received more than ``hours`` after they were requested."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("received_at"))
    return (
        model_replies.filter(F.col("received_at").isNotNull())
        .select("reply_id", "run_id", "case_id", delay_us.alias("_us"))
        .filter(F.col("_us") > F.lit(int(hours * 3_600_000_000)))
        .select("reply_id", "run_id", "case_id", F.floor(F.col("_us") / 1_000_000).cast("bigint").alias("delay_seconds"))
    )


def run_case_totals(parsed: DataFrame) -> DataFrame:
    """Per (run, case): requests, errors, answered and used replies.

    The first level of the per-run totals; a run holding a third of all rows
    is spread over its cases here."""
    return parsed.groupBy("run_id", "case_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.count_if(F.col("is_reply")).alias("answered"),
        F.count_if(F.col("used")).alias("used"),
    )


def count_run_totals(case_totals: DataFrame, scoring_runs: DataFrame) -> DataFrame:
    """One row per scoring run: requests, cases, errors, answered, used and
    scored cases; zeros for a run without replies."""
    per_run = case_totals.groupBy("run_id").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count(F.col("case_id")).alias("cases"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.sum("answered").cast("bigint").alias("answered"),
        F.sum("used").cast("bigint").alias("used"),
        F.count_if((F.col("used") > 0) & F.col("case_id").isNotNull()).alias("scored_cases"),
    )
    cols = ["requests", "cases", "errors", "answered", "used", "scored_cases"]
    return scoring_runs.select("run_id", "model", "status").join(per_run, "run_id", "left").select(
        "run_id", "model", "status", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
