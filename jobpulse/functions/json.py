"""Column functions that read irregular JSON held as VARIANT.

Search responses mix shapes for the same field (a list, an object, a bare string
or number, JSON null or nothing at all). These helpers reduce each shape to text
the way the extract expects, entirely with Spark's variant expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def is_list(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def kind(v: Column) -> Column:
    """Type name of a scalar variant: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID."""
    return F.schema_of_variant(v)


def is_text_or_number(v: Column) -> Column:
    k = kind(v)
    return (k == F.lit("STRING")) | k.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")


def scalar_text(v: Column) -> Column:
    """A scalar as text. Numbers written with an exponent become plain decimals (``6.5E4``: ``65000``)
    as long as they fit 20 digits before and 18 after the point."""
    text = F.try_variant_get(v, "$", "string")
    plain = F.try_variant_get(v, "$", "double").try_cast("decimal(38,18)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"[.]$", "")
    return F.when(kind(v).isin("DOUBLE", "FLOAT"), F.coalesce(plain, text)).otherwise(text)


def as_text(v: Column) -> Column:
    """A scalar as text (numbers in plain decimal form); objects and lists give null."""
    return F.when(~is_list(v) & ~is_object(v), scalar_text(v))


def nested_text_default(v: Column, path: str, default: str = "") -> Column:
    """Text at ``path``; the default when any level is absent or a parent is null, null for JSON null."""
    leaf = get(v, path)
    return (F.when(leaf.isNull(), F.lit(default))
            .when(F.is_variant_null(leaf), F.lit(None).cast("string"))
            .otherwise(as_text(leaf)))


def text_if_string(v: Column) -> Column:
    return F.when(kind(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def grade_code(v: Column) -> Column:
    """Pay plan: a bare string as is, Code of the first element of a non-empty list, else null."""
    return (F.when(is_list(v), as_text(get(v, "$[0].Code")))
            .otherwise(text_if_string(v)))


def first_element_field(v: Column, field: str) -> Column:
    """``field`` of the first list element as text; absent, null or an empty list give null."""
    return F.when(is_list(v), as_text(get(v, f"$[0].{field}")))


def schedule_code(v: Column) -> Column:
    """Work schedule: first element of a list (empty list: null), Code of an object, a scalar as text."""
    first = F.when(is_list(v), get(v, "$[0]")).otherwise(v)
    return (F.when(is_object(first), as_text(get(first, "$.Code")))
            .when(is_text_or_number(first), scalar_text(first)))


def remote_flag(v: Column) -> Column:
    """True only for boolean true or text equal to 'true' ignoring case."""
    k = kind(v)
    text = F.try_variant_get(v, "$", "string")
    return F.coalesce(((k == F.lit("BOOLEAN")) | (k == F.lit("STRING"))) & (F.lower(text) == F.lit("true")),
                      F.lit(False))
