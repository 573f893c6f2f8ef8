"""Cleaning of free-text label cells typed into manual scoring sheets.

A cell such as ``" Pneumonia; bronchial pattern & RTM "`` becomes the ordered,
duplicate-free token list ``['pneumonia', 'bronchial_disease', 'rtm']``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a cell and of every piece: Unicode
# white space plus the four information separators U+001C..U+001F, the same
# set Python's ``str.strip()`` removes.
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Label separators: , ; | / \ line feed, carriage return, & and the word
# " and " with one space on each side, matched left to right.
SEPARATOR_PATTERN = r"[,;|/\\\n\r&]| and "


def strip_text(c: Column) -> Column:
    """Remove Unicode white space and U+001C..U+001F from both ends."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def split_label_cell(cell: Column) -> Column:
    """Strip, lower-case and split a cell into cleaned, non-empty pieces.

    A null cell gives an empty array.  Inside each piece, pairs of spaces are
    replaced by one space in a single left-to-right pass (three spaces leave
    two), then the piece is stripped again and dropped when empty.
    """
    pieces = F.split(F.lower(strip_text(cell)), SEPARATOR_PATTERN, -1)
    cleaned = F.transform(pieces, lambda p: strip_text(F.replace(p, F.lit("  "), F.lit(" "))))
    return F.when(cell.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(cleaned, lambda t: F.length(t) > 0)
    )


def resolve_aliases(tokens: Column, alias_map: Column) -> Column:
    """Replace each token equal to an alias by its lower-case condition, once."""
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(alias_map, t), t))


def clean_label_cell(cell: Column, alias_map: Column | None) -> Column:
    """Full cell cleaning: split, resolve aliases, keep first occurrences."""
    tokens = split_label_cell(cell)
    if alias_map is not None:
        tokens = resolve_aliases(tokens, alias_map)
    return F.array_distinct(tokens)
