"""Strict JSON parsing and typed access on top of Spark's VARIANT type.

``try_parse_json`` already rejects single quotes, bare names, NaN and leading
zeros, but it stops after the first value, so text after it would pass.  The
line is therefore parsed inside a two-element array whose second element is a
fixed marker string: a line is one JSON value exactly when the array has two
elements and the second is the marker.  Surrounding JSON white space is allowed.
Objects with a repeated member name are valid JSON; the last occurrence wins.
Spark rejects them unless a setting is on while the plan is built, which
``with_parsed`` sees to (for a stream, while the query starts).

Member kinds come from ``schema_of_variant``.  VARIANT stores ``2`` as BIGINT
but ``2.0`` as DECIMAL(1,0), so a decimal of scale 0 counts as an integer only
when it is too long for BIGINT (19 digits or more).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.session import setting

# Marker placed after the value; a line would have to hold this exact escaped
# text to be mistaken for a single value.
_END_MARKER = "\\u0000kestrel:end-of-value\\u0000"
_END_MARKER_TEXT = "\u0000kestrel:end-of-value\u0000"

KINDS = ("object", "array", "string", "integer", "fraction", "boolean", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with_marker(text: Column | str) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END_MARKER}"]')))


def _only_value(wrapped: Column) -> Column:
    """The value before the marker, when it is the only one."""
    one_value = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER_TEXT)) & \
        F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(one_value, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_strict(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is exactly one strict JSON value, else null."""
    return _only_value(_with_marker(text))


def repeated_names_allowed(spark):
    """Within the block, plans are built and streams started that take objects with a repeated member name."""
    return setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def member(v: Column, path: str) -> Column:
    """VARIANT at a JSON path (``$.a.b``, ``$.a[0]``); SQL null when a step is missing."""
    return F.try_variant_get(v, path, "variant")


# schema_of_variant names -> kinds.  Object and array schemas are cut to their
# first word, and decimals of scale 0 with 19 or more digits become BIGINT, so
# one lookup decides the kind from a single schema_of_variant call.
_KIND_OF_TYPE = {
    "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null",
    "BIGINT": "integer", "INT": "integer", "SMALLINT": "integer", "TINYINT": "integer",
    "DOUBLE": "fraction", "FLOAT": "fraction", "DECIMAL": "fraction",
}


def kind(v: Column) -> Column:
    """One of object, array, string, integer, fraction, boolean, null; SQL null when ``v`` is."""
    s = F.schema_of_variant(v)
    s = F.regexp_replace(s, r"(?s)^(OBJECT|ARRAY)<.*\z", "$1")
    s = F.regexp_replace(s, r"^DECIMAL\((19|[2-9][0-9]),0\)\z", "BIGINT")
    s = F.regexp_replace(s, r"^DECIMAL\(.*\z", "DECIMAL")
    kinds = F.create_map(*[F.lit(x) for kv in _KIND_OF_TYPE.items() for x in kv])
    return F.try_element_at(kinds, s)


def top_kind(text: Column | str, v: Column) -> Column:
    """Kind of a whole parsed line from its first non-blank character (no schema walk); null if ``v`` is."""
    first = F.substring(F.regexp_replace(_col(text), r"^[ \t\r\n]+", ""), 1, 1)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean").when(first == "n", "null")
            .otherwise("number"))


def with_parsed(df, text: str, out: str = "v"):
    """``df`` with ``out``, the strict parse of ``text``, computed once per row.

    Catalyst substitutes a column's expression into every later reference, so
    the text would be parsed again for each of them.  A one-element generator
    makes its result an attribute instead.  The first holds nothing but the
    parse, which the second then takes apart.
    """
    held = f"_{out}_and_marker"
    with repeated_names_allowed(df.sparkSession):
        parsed = df.select("*", F.explode(F.array(_with_marker(text))).alias(held))
        return parsed.select("*", F.explode(F.array(_only_value(F.col(held)))).alias(out)).drop(held)


def as_integer(v: Column, path: str, sql_type: str = "bigint", strict: bool = False) -> Column:
    """Value at ``path`` when it is a JSON integer (within ``sql_type``), else null; never converts.

    With ``strict`` a member of another kind fails the job instead.
    """
    m = member(v, path)
    return _strict_or_null(m, kind(m) == "integer", F.try_variant_get(m, "$", sql_type),
                           path, "an integer", strict, sql_type)


def as_string(v: Column, path: str, strict: bool = False) -> Column:
    """Value at ``path`` when it is a JSON string, else null (with ``strict``, a failure)."""
    m = member(v, path)
    return _strict_or_null(m, kind(m) == "string", F.try_variant_get(m, "$", "string"),
                           path, "a string", strict, "string")


def as_double(v: Column, path: str, strict: bool = False) -> Column:
    """Value at ``path`` when it is a JSON number (integers widened), else null (with ``strict``, a failure)."""
    m = member(v, path)
    return _strict_or_null(m, kind(m).isin("integer", "fraction"), F.try_variant_get(m, "$", "double"),
                           path, "a number", strict, "double")


def _strict_or_null(m: Column, ok: Column, value: Column, path: str, expected: str, strict: bool,
                    sql_type: str) -> Column:
    if not strict:
        return F.when(ok, value)
    k = kind(m)
    bad = F.raise_error(F.concat(F.lit(f"JSON member {path} is not {expected}: "), F.to_json(m)))
    return F.when(ok, value).when(k.isNotNull() & (k != "null"), bad.cast(sql_type))


def as_decimal_number(v: Column, path: str) -> Column:
    """A JSON number, or a string holding a decimal number, as a double; else null."""
    m = member(v, path)
    k = kind(m)
    text = F.trim(F.try_variant_get(m, "$", "string"))
    return (F.when(k.isin("integer", "fraction"), F.try_variant_get(m, "$", "double"))
            .when((k == "string") & text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"),
                  text.try_cast("double")))


def array_size(v: Column, path: str) -> Column:
    """Number of elements of the array at ``path``; null when missing or not an array."""
    m = member(v, path)
    return F.when(kind(m) == "array", F.size(F.try_variant_get(m, "$", "array<variant>")))


def object_size(v: Column) -> Column:
    """Number of members of an object (null for other kinds)."""
    return F.size(F.try_variant_get(v, "$", "map<string,variant>"))
