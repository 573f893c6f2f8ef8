"""Which cases does the next scoring run have to send?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def report_key(*texts: str):
    """A hash that two submissions share only when all their texts are equal, null to null."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def cases_for_next_run(parsed: DataFrame, report_pairs: DataFrame) -> DataFrame:
    """Cases whose current reports no used reply has judged: ``unanswered`` ones
    without any, and ``corrected`` ones whose replies read other reports.

    A reply judged the latest submission received by the time it was asked for, or
    the first one if none was.  Submissions and replies of a case are put in order
    of time, and each reply looks back to the last submission before it: one sort on
    narrow rows, with no join between times."""
    submission = F.struct("pair_id", report_key("radiologist_report", "ai_report").alias("reports"))
    sent = report_pairs.select("case_id", F.col("received_at").alias("at"), F.lit(0).alias("kind"), submission.alias("submission"))
    asked = parsed.filter("used").select("case_id", F.col("requested_at").alias("at"), F.lit(1).alias("kind"))
    events = sent.unionByName(asked, allowMissingColumns=True)
    by_time = Window.partitionBy("case_id").orderBy("at", "kind", "submission.pair_id")
    whole = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    read = F.coalesce(F.last("submission", ignorenulls=True).over(so_far), F.first("submission", ignorenulls=True).over(whole))
    now = F.last("submission", ignorenulls=True).over(whole)
    judged = events.select("case_id", "kind", now.alias("now"), (read["reports"] == now["reports"]).alias("same"))
    cases = judged.groupBy("case_id").agg(
        F.first("now.pair_id").alias("pair_id"), F.count_if(F.col("kind") == 1).alias("used_replies"), F.count_if((F.col("kind") == 1) & F.col("same")).alias("current")
    )
    reason = F.when(F.col("used_replies") == 0, "unanswered").otherwise("corrected")
    return cases.filter("pair_id is not null and current = 0").select("case_id", "pair_id", reason.alias("reason"), "used_replies")
