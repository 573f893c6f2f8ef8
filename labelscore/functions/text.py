"""Splitting report text into clauses and words, as the rule labeller reads it.

Text is lower-cased; clauses are the pieces between ``.``, ``;``, ``!``,
``?``, line breaks and the whole word ``but``; words are maximal runs of
Unicode letters, so ``cardio-megaly`` is two words and ``6th`` is ``th``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLAUSE_PATTERN = r"[.;!?\n\r]|(?<!\p{L})but(?!\p{L})"
WORD_PATTERN = r"\p{L}+"

# Longest word sequence that can match a lexicon entry.
MAX_SPAN_WORDS = 4

# Keys of at least this many letters may match with up to MAX_TYPO_DISTANCE edits.
MIN_TYPO_LETTERS = 8
MAX_TYPO_DISTANCE = 2

# Cue phrases deciding a mention's polarity, by kind.
NEGATION_CUES = ("no", "no evidence of", "without", "negative for")
HEDGE_CUES = ("possible", "cannot exclude", "suspicious for", "consistent with")


def clauses(text: Column) -> Column:
    """Array of clause strings of the lower-cased text."""
    return F.split(F.lower(text), CLAUSE_PATTERN, -1)


def words(s: Column) -> Column:
    """Array of letter runs."""
    return F.regexp_extract_all(s, F.lit(WORD_PATTERN), 0)


def is_placeholder(text: Column) -> Column:
    """Null, blank or the literal ``nan`` (any case, surrounding space)."""
    t = F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
    return text.isNull() | (t == "") | (t == "nan")
