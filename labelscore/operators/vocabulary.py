"""The condition vocabulary and the alias dictionary.

Both are small dimension tables.  Before they are shipped to every task (as a
broadcast join side or as a literal), their row count is checked against a
bound; a larger dictionary takes a join path instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table inlined into expressions or broadcast.
MAX_INLINE_ROWS = 100_000


class DimensionTooLarge(ValueError):
    """A dimension table exceeded the inline bound."""


def vocabulary_table(finding_vocab: DataFrame) -> DataFrame:
    """Ordered vocabulary ``(ordinal, condition, key)``; ``key`` is the
    condition lower-cased, the form every label is matched on."""
    return finding_vocab.select(
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("condition"),
        F.lower("condition").alias("key"),
    )


def alias_table(finding_aliases: DataFrame, finding_vocab: DataFrame) -> DataFrame:
    """Alias dictionary ``(alias, condition, condition_key, ordinal)``.

    ``ordinal`` is that of the target condition, null when the vocabulary
    lacks it.  The vocabulary side is a checked-size broadcast."""
    vocab = bounded(vocabulary_table(finding_vocab), "finding_vocab")
    return finding_aliases.alias("a").join(
        F.broadcast(vocab.select("condition", "ordinal")).alias("v"),
        F.col("a.condition") == F.col("v.condition"),
        "left",
    ).select(
        F.col("a.alias").alias("alias"),
        F.col("a.condition").alias("condition"),
        F.lower(F.col("a.condition")).alias("condition_key"),
        F.col("v.ordinal").alias("ordinal"),
    )


def bounded_rows(df: DataFrame, name: str, limit: int = MAX_INLINE_ROWS) -> list:
    """The rows of a small table, collected with one job that also checks
    it holds at most ``limit`` rows.  They are kept on the DataFrame, so
    checking and inlining the same table again launches no further job."""
    cache = df.__dict__.setdefault("_labelscore_rows", {})
    if limit not in cache:
        rows = df.limit(limit + 1).collect()
        if len(rows) > limit:
            raise DimensionTooLarge(f"{name} has more than {limit} rows; it cannot be broadcast")
        cache[limit] = rows
    return cache[limit]


def bounded(df: DataFrame, name: str, limit: int = MAX_INLINE_ROWS) -> DataFrame:
    """Return ``df`` after checking it holds at most ``limit`` rows."""
    bounded_rows(df, name, limit)
    return df


def small_side(df: DataFrame, limit: int = MAX_INLINE_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``limit`` rows.

    A larger table is returned unmarked and meets the other side in a
    shuffle join, where adaptive execution splits skewed keys."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def vocabulary_size(vocab: DataFrame) -> int:
    return len(bounded_rows(vocab, "vocabulary"))


def alias_map(finding_aliases: DataFrame, limit: int = MAX_INLINE_ROWS, lower_targets: bool = True) -> Column | None:
    """The alias dictionary as a ``map<alias, lower(condition)>`` literal
    (``map<alias, condition>`` with ``lower_targets=False``).

    Returns ``None`` when the dictionary exceeds ``limit`` rows; callers then
    resolve aliases with a join instead."""
    target = F.lower("condition") if lower_targets else F.col("condition")
    rows = finding_aliases.select("alias", target.alias("target")).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    if not rows:
        return F.create_map().cast("map<string,string>")
    return F.map_from_arrays(
        F.array(*[F.lit(r["alias"]) for r in rows]),
        F.array(*[F.lit(r["target"]) for r in rows]),
    )


def ordinal_map(vocab: DataFrame) -> Column:
    """The vocabulary as a ``map<condition, ordinal>`` literal.

    Spark folds it into one constant, so looking up a key builds nothing."""
    rows = bounded_rows(vocab, "vocabulary")
    if not rows:
        return F.create_map().cast("map<string,int>")
    return F.map_from_arrays(F.array(*[F.lit(r["condition"]) for r in rows]), F.array(*[F.lit(r["ordinal"]) for r in rows]))


def vocabulary_literal(vocab: DataFrame, limit: int = MAX_INLINE_ROWS) -> Column:
    """The vocabulary as an array literal of ``struct(ordinal, condition, key)``.

    Exploding it gives every row one copy per condition without a join."""
    rows = sorted(bounded_rows(vocab, "vocabulary", limit), key=lambda r: r["ordinal"])
    return F.array(
        *[
            F.struct(
                F.lit(r["ordinal"]).cast("int").alias("ordinal"),
                F.lit(r["condition"]).alias("condition"),
                F.lit(r["key"]).alias("key"),
            )
            for r in rows
        ]
    ).cast("array<struct<ordinal:int,condition:string,key:string>>")
