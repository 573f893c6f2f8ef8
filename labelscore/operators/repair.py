"""Resolving what readers typed in scoring sheets to vocabulary conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscore.functions.text import MAX_TYPO_DISTANCE, MIN_TYPO_LETTERS
from labelscore.operators.vocabulary import bounded, small_side


def bare(c: str | Column) -> Column:
    """Lower case, letters and digits only."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]+", "")


def spellings(vocab: DataFrame, finding_aliases: DataFrame) -> DataFrame:
    """``(ordinal, condition, name, edits, n)``: every condition name and alias,
    the edits it allows, and each length ``n`` that a spelling of it can have."""
    names = vocab.select("ordinal", "condition", bare("condition").alias("name"))
    targets = vocab.select("ordinal", "condition", "key")
    aliases = finding_aliases.select(bare("alias").alias("name"), F.lower("condition").alias("key")).join(targets, "key")
    edits = F.when(F.length("name") >= MIN_TYPO_LETTERS, MAX_TYPO_DISTANCE).otherwise(0)
    known = names.unionByName(aliases.select(names.columns)).filter("name != ''").distinct().withColumn("edits", edits)
    return known.withColumn("n", F.explode(F.sequence(F.length("name") - F.col("edits"), F.length("name") + F.col("edits"))))


def meanings(tokens: DataFrame, vocab: DataFrame, finding_aliases: DataFrame) -> DataFrame:
    """``(token, means)``: the conditions that each different token stands for.

    A condition's own key means that condition.  Any other token means the
    condition with the nearest name or alias; the lowest ordinal wins ties.
    Tokens that mean nothing have no row."""
    keys = F.broadcast(bounded(vocab, "vocabulary").select(F.col("key").alias("token"), "ordinal", "condition"))
    different = tokens.select("token").distinct()
    exact = different.join(keys, "token").groupBy("token").agg(F.array_sort(F.collect_list(F.struct("ordinal", "condition"))).alias("means"))
    others = different.join(keys, "token", "left_anti").withColumn("typed", bare("token")).withColumn("n", F.length("typed"))
    distance = F.levenshtein("typed", "name", MAX_TYPO_DISTANCE)
    near = others.join(F.broadcast(bounded(spellings(vocab, finding_aliases), "spellings")), "n").withColumn("distance", distance)
    nearest = near.filter("distance between 0 and edits").groupBy("token").agg(F.min(F.struct("distance", "ordinal", "condition")).alias("m"))
    return exact.union(nearest.select("token", F.array(F.struct("m.ordinal", "m.condition"))))


def repair_label_lists(label_lists: DataFrame, vocab: DataFrame, finding_aliases: DataFrame) -> DataFrame:
    """``(sheet_row_id, case_id, outcome, conditions, unresolved)`` per cell.

    ``label_lists`` has each cell's ``tokens``.  Each different token is looked up
    once, however many cells hold it.  Both arrays keep the order of the cell."""
    cell = ["sheet_row_id", "case_id", "outcome"]
    placed = label_lists.select(*cell, F.posexplode_outer("tokens").alias("at", "token"))
    found = meanings(placed.filter("token is not null"), vocab, finding_aliases)
    read = placed.join(small_side(found), "token", "left")
    token = F.when(F.col("token").isNotNull(), F.struct("at", "token", "means"))
    whole = read.groupBy(*cell).agg(F.array_sort(F.collect_list(token)).alias("read"))
    meant = F.flatten(F.transform(F.filter("read", lambda t: t["means"].isNotNull()), lambda t: t["means"]["condition"]))
    left = F.transform(F.filter("read", lambda t: t["means"].isNull()), lambda t: t["token"])
    return whole.select(*cell, F.array_distinct(meant).alias("conditions"), left.alias("unresolved"))
