"""Typing of JSON values taken from ``from_json(..., 'map<string,variant>')``.

The schema-free extraction jobs coerce numbers leniently: a JSON number, a
string holding a decimal number (surrounding whitespace ignored), or a
boolean (true 1, false 0) counts; anything else is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation with optional exponent; excludes NaN and infinities.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Leading or trailing whitespace, including Unicode spaces.
EDGE_SPACE = r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def json_kind(v: Column) -> Column:
    """Kind of a variant value: object, array, string, number, boolean, null.

    NULL (SQL) for an absent value. The object test is a constant-time cast
    to an empty struct; other kinds come from the first character of the
    value's JSON text.
    """
    head = F.substring(F.to_json(v), 1, 1)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit("object"))
            .when(head == "[", F.lit("array"))
            .when(head == '"', F.lit("string"))
            .when(head.isin("t", "f"), F.lit("boolean"))
            .when(head == "n", F.lit("null"))
            .otherwise(F.lit("number")))


def lenient_number(v: Column, kind: Column) -> Column:
    """Number of a JSON value under the lenient rules, else NULL."""
    text = strip_text(F.try_variant_get(v, "$", "string"))
    return (F.when(kind == "number", F.try_variant_get(v, "$", "double"))
            .when((kind == "string") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
            .when(kind == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), 1.0).otherwise(0.0)))


def is_truthy(v: Column, kind: Column) -> Column:
    """Whether a value is present and not false, 0, empty text/array/object."""
    text = F.try_variant_get(v, "$", "string")
    return (F.when(kind.isNull() | (kind == "null"), F.lit(False))
            .when(kind == "boolean", F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False)))
            .when(kind == "number", F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True)))
            .when(kind == "string", text != "")
            .otherwise(~F.to_json(v).isin("[]", "{}")))


def plain_text(v: Column, kind: Column, null_text: str | None = None) -> Column:
    """Text of a value: the string itself, or the JSON text of anything else."""
    return (F.when(kind == "string", F.try_variant_get(v, "$", "string"))
            .when(kind == "null", F.lit(null_text))
            .when(kind.isNotNull(), F.to_json(v)))
