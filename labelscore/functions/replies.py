"""Parsing of stored model replies with Spark's VARIANT type.

A reply counts only when its text is exactly one JSON value (surrounding
white space allowed) that is an object.  Its ``conditions`` member, when
present, must be an object; each entry for a vocabulary condition must be an
object whose ``classification`` is exactly ``TP``, ``FN``, ``TN`` or ``FP``,
or absent, which reads ``TN``.

Duplicate keys keep the last value, as JSON readers commonly do; this needs
``spark.sql.variant.allowDuplicateKeys`` (see :func:`enable_duplicate_keys`).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

OUTCOME_CODES = ("TP", "FN", "TN", "FP")

# Reasons a reply or an entry is rejected.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
CONDITIONS_NOT_OBJECT = "conditions_not_object"
ENTRY_NOT_OBJECT = "entry_not_object"
BAD_CLASSIFICATION = "bad_classification"


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let JSON objects with a repeated key parse, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrapped_size(text: Column, suffix: str) -> Column:
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(suffix)))
    return F.size(F.try_variant_get(wrapped, "$", "array<variant>"))


def wrapped_values(text: Column) -> Column:
    """``text`` parsed inside brackets as an array of JSON values, or null.

    The JSON reader stops after the first complete value, so the text is
    parsed as ``[text]``; a single JSON value gives one element."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.try_variant_get(wrapped, "$", "array<variant>")


def single_json_value(text: Column, elements: Column) -> Column:
    """The one JSON value of ``text`` given its :func:`wrapped_values`, or
    null when the text holds anything else.  A closing bracket inside the
    text could end the wrapper early, so texts containing ``]`` must also
    give two elements as ``[text,0]``."""
    exact = (F.size(elements) == 1) & ((F.instr(text, "]") == 0) | (_wrapped_size(text, ",0]") == 2))
    return F.when(exact, F.element_at(elements, 1))


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def entry_status(entry: Column) -> Column:
    """Outcome code of one condition entry, or ``reject:<reason>``.

    Only a JSON string can read as one of the four codes; a missing
    ``classification`` reads ``TN``; a present one of any other value, JSON
    null included, is rejected."""
    cls = F.variant_get(entry, "$.classification", "variant")
    code = F.try_variant_get(entry, "$.classification", "string")
    # almost all entries have a code, which only an object can have
    return (
        F.when(code.isin(*OUTCOME_CODES), code)
        .when(~is_object(entry), F.lit(f"reject:{ENTRY_NOT_OBJECT}"))
        .when(cls.isNull(), F.lit("TN"))
        .otherwise(F.lit(f"reject:{BAD_CLASSIFICATION}"))
    )


def is_rejected(status: Column) -> Column:
    return status.startswith("reject:")


def reject_reason(status: Column) -> Column:
    return F.substring(status, len("reject:") + 1, 64)
