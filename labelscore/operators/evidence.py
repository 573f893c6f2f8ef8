"""Do the quotes that a model gives as evidence stand in the report?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscore.functions.replies import entry_status, is_rejected
from labelscore.operators.replies import vocabulary_entries
from labelscore.storage import by_key, evaluate_once

#: White space as Unicode defines it, which the plain ``\\s`` does not.
SPACE = r"\p{IsWhite_Space}+"


def plain(text: Column) -> Column:
    """Lower case, with one space for each run of white space."""
    return F.regexp_replace(F.lower(text), SPACE, " ")


def quotes(parsed: DataFrame, vocab: DataFrame) -> DataFrame:
    """Used replies with their ``quotes``: the accepted entries whose evidence is a
    string that is not blank.  Nothing is shuffled."""

    def entry(e: Column) -> Column:
        evidence = F.variant_get(e["value"], "$.evidence", "variant")
        text = F.when(F.schema_of_variant(evidence) == "STRING", F.try_variant_get(evidence, "$", "string"))
        return F.struct(
            e["key"].alias("condition"), entry_status(e["value"]).alias("outcome"), text.alias("evidence"), F.trim(plain(text)).alias("quote")
        )

    # most entries have no evidence, which one look tells
    with_evidence = F.filter(vocabulary_entries(vocab), lambda e: F.try_variant_get(e["value"], "$.evidence", "string").isNotNull())
    found = F.filter(F.transform(with_evidence, entry), lambda q: (F.length(q["quote"]) > 0) & ~is_rejected(q["outcome"]))
    quoted = evaluate_once(parsed.filter("used"), "quotes", found)
    return quoted.select("reply_id", "run_id", "case_id", "quotes").filter(F.size("quotes") > 0)


def check_quotes(quoted: DataFrame, reports: DataFrame, most_words: int = 10) -> DataFrame:
    """``in_report``: the quote stands in a generated report of its case, white space
    and case aside; ``valid``: it also has at most ``most_words`` words.

    ``reports`` has ``case_id`` and ``text``.  Each different text of a case is
    brought into plain form once.  A reply's quotes meet it as one row, so the rows
    of a case with thousands of replies can be split over tasks."""
    row = ["reply_id", "run_id", "case_id"]
    texts = reports.filter("case_id is not null and text is not null").select("case_id", plain(F.col("text")).alias("text")).distinct()
    met = quoted.join(by_key(texts), "case_id", "left").select(
        *row, F.explode(F.transform("quotes", lambda q: F.struct(q.alias("q"), F.coalesce(F.contains("text", q["quote"]), F.lit(False)).alias("found")))).alias("e")
    )
    found = met.groupBy(*row, "e.q").agg(F.max("e.found").alias("in_report"))
    words = F.size(F.split("q.quote", " ")).alias("words")
    return found.select(*row, "q.condition", "q.outcome", "q.evidence", words, "in_report").withColumn(
        "valid", F.col("in_report") & (F.col("words") <= most_words)
    )
