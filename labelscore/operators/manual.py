"""Manual scoring sheets: one row per sheet row, four free-text outcome cells.

A reader types the findings they scored under True_Pos, True_Neg, False_Pos
and False_Neg.  These operators dedupe repeated loads, pair each cell with its
outcome code, clean the cells into token lists and match tokens to the
vocabulary.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelscore.functions.labels import SEPARATOR_PATTERN, clean_label_cell, split_label_cell
from labelscore.operators.vocabulary import alias_map, bounded

# Outcome code of each sheet column, in sheet order.
OUTCOME_COLUMNS = {"TP": "True_Pos", "TN": "True_Neg", "FP": "False_Pos", "FN": "False_Neg"}


def backfill_outcome_columns(sheets: DataFrame) -> DataFrame:
    """Add any missing outcome column as empty text, with a warning."""
    missing = [c for c in OUTCOME_COLUMNS.values() if c not in sheets.columns]
    for c in missing:
        warnings.warn(f"outcome column {c!r} not found; treating it as empty", stacklevel=2)
    return sheets.withColumns({c: F.lit("") for c in missing}) if missing else sheets


def dedupe_scoring_sheets(sheets: DataFrame) -> DataFrame:
    """One row per workbook row ``(source_file, row_number)``.

    Keeps the load with the greatest ``loaded_at`` (ties: greatest
    ``sheet_row_id``) and counts the loads.  ``max_by`` is a partial
    aggregate, so a workbook loaded many times is combined map-side."""
    sheets = backfill_outcome_columns(sheets)
    kept = [
        "sheet_row_id", "case_id", "clinic_id",
        *OUTCOME_COLUMNS.values(), "loaded_at",
    ]
    latest = F.max_by(F.struct(*kept), F.struct("loaded_at", "sheet_row_id"))
    return (
        sheets.groupBy("source_file", "row_number")
        .agg(latest.alias("r"), F.count(F.lit(1)).alias("loads"))
        .select("source_file", "row_number", *[F.col(f"r.{c}").alias(c) for c in kept], "loads")
    )


def unpivot_outcomes(sheets: DataFrame) -> DataFrame:
    """Four rows per sheet row: ``(sheet_row_id, case_id, outcome, cell)``.

    Null cells are kept."""
    sheets = backfill_outcome_columns(sheets)
    renamed = sheets.select(
        "sheet_row_id", "case_id", *[F.col(col).alias(code) for code, col in OUTCOME_COLUMNS.items()]
    )
    return renamed.unpivot(["sheet_row_id", "case_id"], list(OUTCOME_COLUMNS), "outcome", "cell")


def clean_label_lists(sheets: DataFrame, finding_aliases: DataFrame, compat: bool = False) -> DataFrame:
    """Each outcome cell as an ordered, duplicate-free token list with aliases
    resolved: ``(sheet_row_id, case_id, outcome, tokens)``.

    An alias becomes its condition in lower case, so it matches the
    condition's key.  ``compat=True`` keeps the condition as spelled, the
    legacy workflow's behaviour, under which an alias of a condition with
    capitals never matches.

    A dictionary within the inline bound becomes a map literal evaluated in
    place; a larger one is joined on the exploded tokens instead."""
    cells = unpivot_outcomes(sheets)
    amap = alias_map(finding_aliases, lower_targets=not compat)
    if amap is not None:
        return cells.select("sheet_row_id", "case_id", "outcome", clean_label_cell(F.col("cell"), amap).alias("tokens"))
    return _clean_with_alias_join(cells, finding_aliases, compat)


def _clean_with_alias_join(cells: DataFrame, finding_aliases: DataFrame, compat: bool = False) -> DataFrame:
    """Alias resolution for dictionaries too large to inline."""
    target = F.col("condition") if compat else F.lower("condition")
    aliases = finding_aliases.select(F.col("alias").alias("token"), target.alias("target"))
    exploded = cells.select(
        "sheet_row_id", "case_id", "outcome",
        F.posexplode_outer(split_label_cell(F.col("cell"))).alias("pos", "token"),
    )
    resolved = exploded.join(aliases, "token", "left").select(
        "sheet_row_id", "case_id", "outcome", "pos", F.coalesce("target", "token").alias("token")
    )
    ordered = F.array_sort(F.collect_list(F.when(F.col("token").isNotNull(), F.struct("pos", "token"))))
    return resolved.groupBy("sheet_row_id", "case_id", "outcome").agg(
        F.array_distinct(F.transform(ordered, lambda s: s["token"])).alias("tokens")
    )


def manual_verdicts(label_lists: DataFrame, vocab: DataFrame) -> DataFrame:
    """One verdict per sheet row, outcome and vocabulary condition named in
    that cell: ``(sheet_row_id, case_id, ordinal, condition, outcome)``."""
    v = F.broadcast(bounded(vocab, "vocabulary").select("ordinal", "condition", F.col("key").alias("token")))
    tokens = label_lists.select("sheet_row_id", "case_id", "outcome", F.explode("tokens").alias("token"))
    return tokens.join(v, "token").select("sheet_row_id", "case_id", "ordinal", "condition", "outcome")


def unmatched_label_tokens(label_lists: DataFrame, vocab: DataFrame) -> DataFrame:
    """Tokens naming no vocabulary condition: ``(token, cells, sheet_rows)``.

    Two-level aggregation: per (token, sheet row) first, then per token, so a
    token found in a third of all cells is combined map-side."""
    keys = F.broadcast(bounded(vocab, "vocabulary").select(F.col("key").alias("token")))
    tokens = label_lists.select("sheet_row_id", F.explode("tokens").alias("token"))
    unmatched = tokens.join(keys, "token", "left_anti")
    per_row = unmatched.groupBy("token", "sheet_row_id").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("token").agg(
        F.sum("n").cast("bigint").alias("cells"), F.count(F.lit(1)).alias("sheet_rows")
    )


def top_unmatched_tokens(unmatched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent unmatched tokens, ranked from 1 by cells
    descending, then token by code point."""
    top = unmatched.orderBy(F.col("cells").desc(), F.col("token").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("cells").desc(), F.col("token").asc()))
    return top.select(rank.cast("int").alias("rank"), "token", "cells")


__all__ = [
    "OUTCOME_COLUMNS", "SEPARATOR_PATTERN", "backfill_outcome_columns", "dedupe_scoring_sheets",
    "unpivot_outcomes", "clean_label_lists", "manual_verdicts", "unmatched_label_tokens",
    "top_unmatched_tokens",
]
