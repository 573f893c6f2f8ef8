"""Mixes sources to target weights by Pareto order sampling.

A source's target is its share of all words, at most a fixed multiple of what
it has.  Every document gets the whole copies that the target holds for sure.
The rest is a sample: documents are ranked by random odds over inclusion odds,
and the lowest ranks are taken until the source's words are reached.

Ranks are never sorted as a whole.  A histogram of words by rank finds the
narrow band where a source's sample ends, and only that band is looked at row
by row, so a source with a third of all documents costs no single task.  What the
first document that no longer fits leaves open is filled the same way from later
ranks, with documents of at most half the gap.  Each such round at least halves
the gap or runs out of them; then one larger document may close it.
Draws come from a hash of the row, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelscore.storage import stored
from labelscore.llm.rows import text_or_empty

WORDS = r"[^\x20\x09-\x0D]+"
BANDS = 4096


def word_count(column: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(WORDS)).cast("long")


def draw(seed: int) -> Column:
    """A number between 0 and 1 that depends on the row's id and text only."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12) + 0.5) / float(1 << 52)


def source_targets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``(source, source_size, target)``: words per source and words wanted.

    Sources in code-point order, null last, take ``weights`` in turn.  A target
    above ``most`` times its source's size stops there, and the others share
    the excess by weight.  With sources in order of size over weight, the level
    that all others reach is the highest of the levels tried.  The windows run
    over one row per source."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most)
    rows = sources.withColumn("weight", weight).withColumn("cap", cap)
    below = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(below), F.lit(0.0))
    levels = rows.withColumn("level", left / F.sum("weight").over(rest))
    target = F.least("cap", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def rank(share: Column) -> Column:
    """Random odds over inclusion odds, brought to the range from 0 to 1."""
    odds = F.col("draw") * (1 - share)
    return odds / (odds + (1 - F.col("draw")) * share)


def ranked(sized: DataFrame, state: DataFrame) -> DataFrame:
    """Documents that may still fill a gap: those after the rank where their source stopped."""
    rows = sized.join(state, sized.source.eqNullSafe(state.source))
    return rows.select(state.source, "size", "after", "gap", "most", rank(F.col("share")).alias("rank")).filter("rank > after")


def fill(sized: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` after one more stretch of ranks for each ``open`` source: documents
    of at most ``most`` words, up to the first that no longer fits the ``gap``."""
    rest = ranked(sized, state.filter("open")).filter("size <= most").withColumn("band", F.floor(F.col("rank") * BANDS))
    words = rest.groupBy("source", "band").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
    words = words.withColumn("through", F.sum("words").over(Window.partitionBy("source").orderBy("band")))
    end = F.when(F.col("through") > F.col("gap"), F.struct("band", (F.col("gap") - F.col("through") + F.col("words")).alias("missing")))
    ends = words.groupBy("source").agg(F.min(end).alias("end"), (F.first("gap") - F.max("through")).alias("spare"))
    ends = stored(ends.select(F.col("source").alias("of"), F.col("end.band").alias("end"), "end.missing", "spare"), "mix-bands")
    # the band where the stretch ends, row by row; equal rows count together
    band = rest.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("band") == F.col("end")))
    band = band.withColumn("taken", F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    fits = F.col("taken") <= F.col("missing")
    stops = band.groupBy(F.col("source").alias("stopped")).agg(
        F.min(F.when(~fits, F.col("rank"))).alias("before"), F.min(F.when(fits, F.col("missing") - F.col("taken")).otherwise(F.col("missing"))).alias("left"))
    found = ends.join(stops, F.col("of").eqNullSafe(F.col("stopped")), "left").select(
        "of", F.coalesce("before", F.lit(2.0)).alias("before"), F.coalesce("left", "spare").alias("left"))
    stretch = F.array_append("stretches", F.struct("after", "before", "most"))
    going = F.coalesce((F.col("before") < 2) & (F.col("left") >= 1), F.lit(False))
    return state.join(found, state.source.eqNullSafe(found.of), "left").select(
        "source", "source_size", "target", "whole", "share",
        F.when(F.col("left").isNotNull(), stretch).otherwise(F.col("stretches")).alias("stretches"),
        F.when(going, F.col("before")).otherwise(F.col("after")).alias("after"),
        F.when(going, F.col("left") / 2).otherwise(F.col("most")).alias("most"),
        F.coalesce("left", "gap").alias("gap"), going.alias("open"))


def sample_limits(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source: ``source_size``, ``target``, certain ``whole`` copies, the
    inclusion ``share`` of one more, the ``stretches`` of ranks that get it, with
    the most words a document may have there, and the ``closing`` rank that gets
    it as well.

    ``sized`` has ``source``, ``size`` and ``draw``."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sized, weights, most).withColumn("whole", F.floor(ratio)).withColumn("share", ratio - F.col("whole"))
    gap = F.col("share") * F.col("source_size")
    state = stored(targets.select(
        "*", F.array().cast("array<struct<after:double,before:double,most:double>>").alias("stretches"),
        F.lit(-1.0).alias("after"), F.lit(float("inf")).alias("most"), gap.alias("gap"), (gap > 0).alias("open")), "mix-targets")
    while not state.filter("open").isEmpty():
        state = stored(fill(sized, state), "mix-stretches")
    # smaller documents have run out, so at most one of the others fits
    larger = ranked(sized, state).filter("size > most and size <= gap").groupBy("source", "rank").agg(F.sum("size").alias("size"), F.first("gap").alias("gap"))
    closing = larger.filter("size <= gap").groupBy(F.col("source").alias("closed")).agg(F.min("rank").alias("closing"))
    return state.join(closing, F.col("source").eqNullSafe(F.col("closed")), "left").select(
        "source", "source_size", "target", "whole", "share", "stretches", F.coalesce("closing", F.lit(-1.0)).alias("closing"))


def copies() -> Column:
    """How often the mix takes a row joined to its source's limits."""
    own = rank(F.col("share"))
    inside = F.exists("stretches", lambda s: (own > s.after) & (own < s.before) & (F.col("size") <= s.most))
    return (F.col("whole") + (inside | (own == F.col("closing"))).cast("long")).cast("long")


def measured(docs: DataFrame, seed: int = 17) -> DataFrame:
    return docs.select("doc_id", "source", word_count().alias("size"), draw(seed).alias("draw"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``source``, ``size`` in
    words, ``source_size``, ``target``, ``copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; a null source is one
    source, null or empty text has no words.  Equal rows are taken alike."""
    sized = stored(measured(docs), "mix-sizes")
    limits = stored(sample_limits(sized, weights, most), "mix-limits").withColumnRenamed("source", "of")
    return sized.join(limits, sized.source.eqNullSafe(limits.of)).select("doc_id", "source", "size", "source_size", "target", copies().alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: ``docs`` with all its columns, each row as often as the
    mix takes it."""
    sized = stored(measured(docs, seed), "mix-sizes")
    limits = stored(sample_limits(sized, weights, most), "mix-limits").withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"), word_count().alias("size"), draw(seed).alias("draw"))
    taken = rows.join(limits, F.col("from").eqNullSafe(F.col("of"))).select("row", copies().alias("copies"))
    return taken.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
