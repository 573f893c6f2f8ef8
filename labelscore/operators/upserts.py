"""Merges that keep one current row per key.

Both merges are idempotent and order-independent: applying batches in any
order, or one batch twice, gives the table that one pass over all rows gives.
Each picks a winner with ``max_by`` on a unique ordering key, which Spark
aggregates partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscore.functions import replies as R
from labelscore.operators.vocabulary import ordinal_map
from labelscore.storage import by_key

CASE_COLUMNS = ["pair_id", "clinic_id", "species", "study_ts", "received_at", "truth_text", "predicted_text"]


def case_submissions(report_pairs: DataFrame) -> DataFrame:
    """Submissions renamed to the case-table columns."""
    return report_pairs.select(
        "case_id", "pair_id", "clinic_id", "species", "study_ts", "received_at",
        F.col("radiologist_report").alias("truth_text"), F.col("ai_report").alias("predicted_text"),
    )


def _summarise(subs: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*CASE_COLUMNS), F.struct("received_at", "pair_id"))
    return subs.groupBy("case_id").agg(
        latest.alias("s"),
        F.count(F.lit(1)).alias("submissions"),
        F.min("received_at").alias("first_received_at"),
    ).select("case_id", *[F.col(f"s.{c}").alias(c) for c in CASE_COLUMNS], "submissions", "first_received_at")


def current_cases(report_pairs: DataFrame) -> DataFrame:
    """One row per case: its latest submission (greatest ``received_at``,
    then ``pair_id``), the number of submissions and the first arrival."""
    return _summarise(case_submissions(report_pairs))


def merged_cases(submissions: DataFrame) -> DataFrame:
    """The current row of each case out of all appended submissions, each counted once."""
    return _summarise(submissions.dropDuplicates(["pair_id"]))


def superseded_without_texts(submissions: DataFrame) -> DataFrame:
    """Each submission once.  Those that a later one replaced lose their texts, and
    still count."""
    each = submissions.dropDuplicates(["pair_id"])
    last = each.groupBy("case_id").agg(F.max(F.struct("received_at", "pair_id"))["pair_id"].alias("current"))
    is_current = F.col("pair_id") == F.col("current")
    texts = {c: F.when(is_current, F.col(c)) for c in ("truth_text", "predicted_text")}
    return each.join(by_key(last), "case_id").withColumns(texts).select(submissions.columns)


def reply_verdict_sets(parsed: DataFrame, vocab: DataFrame) -> DataFrame:
    """Each used reply as one row carrying its accepted verdicts as an array,
    computed in place from the parsed conditions (no shuffle)."""
    ordinals = ordinal_map(vocab)
    conditions = F.coalesce(F.col("conditions"), F.create_map().cast("map<string,variant>"))
    statuses = F.transform(
        F.filter(F.map_entries(conditions), lambda e: F.map_contains_key(ordinals, e["key"])),
        lambda e: F.struct(
            e["key"].alias("condition"),
            F.element_at(ordinals, e["key"]).alias("ordinal"),
            R.entry_status(e["value"]).alias("outcome"),
        ),
    )
    accepted = F.filter(statuses, lambda s: ~R.is_rejected(s["outcome"]))
    return parsed.filter("used").select("run_id", "case_id", "reply_id", "received_at", accepted.alias("verdicts"))


def merge_verdicts(sets: DataFrame) -> DataFrame:
    """Keep, per ``(run_id, case_id)``, the reply with the greatest
    ``received_at`` (ties: greatest ``reply_id``) and its verdicts.  A newer
    reply without verdicts still replaces an older one.

    Replies are placed and sorted by case, as whole rows, so that later steps that
    group or join them by case find them in place."""
    latest = F.max_by(F.struct("reply_id", "received_at", "verdicts"), F.struct("received_at", "reply_id"))
    return sets.repartition("case_id").groupBy("case_id", "run_id").agg(latest.alias("r")).select(
        "run_id", "case_id", "r.reply_id", "r.received_at", "r.verdicts"
    )


def explode_verdicts(sets: DataFrame, *carry: str) -> DataFrame:
    """The verdict table: one row per run, case and condition, and the columns to carry."""
    return sets.select(
        "run_id", "case_id", "reply_id", *carry, F.explode("verdicts").alias("v")
    ).select("run_id", "case_id", "v.condition", "v.ordinal", "v.outcome", "reply_id", *carry)
