"""Typed access to fields of raw JSON text.

Raw dumps and messages hold loosely typed JSON: numbers arrive bare or quoted,
ids may be missing or of the wrong type, lines may be truncated.  Each line is
parsed once into a VARIANT (``try_parse_json``), and every field is then read
with an explicit type rule, so a bad field rejects only its own row and the
JSON type of a value (string versus number) can be told apart.  All of this
stays inside the JVM as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three characters backslash, backslash, n that some dump lines carry.
ESCAPED_NEWLINE = "\\\\n"

END_MARK = "end of text"

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), blanks allowed around it.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
DIGITS_TEXT = r"^[0-9]+$"
_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def strip_escaped_newlines(line: Column) -> Column:
    """Delete every backslash-backslash-n triple (left to right, no overlap)."""
    return F.replace(line, F.lit(ESCAPED_NEWLINE), F.lit(""))


def parse_json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is one complete JSON object, else null.

    ``try_parse_json`` ignores what follows the first value, so the text is
    parsed as the first element of an array whose second one is ``END_MARK``:
    anything after the object breaks the array or takes the mark's place.
    Objects that repeat a key are read if the session sets
    ``spark.sql.variant.allowDuplicateKeys`` (the last value counts).
    """
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    ok = trimmed.startswith("{") & trimmed.endswith("}")
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    alone = lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == END_MARK, F.try_variant_get(v, "$[0]", "variant"))
    return F.when(ok, F.get(F.transform(F.array(marked), alone), F.lit(0)))


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (STRING, BIGINT, DECIMAL(2,1), VOID...),
    null when the key is absent."""
    return F.schema_of_variant(_field(v, path))


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_bool(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON boolean, else null."""
    return F.when(json_type(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def decimal_text_to_double(s: Column) -> Column:
    """Double of a string holding a decimal number (blanks allowed), else null."""
    m = F.regexp_extract(s, DECIMAL_TEXT, 1)
    return F.when(s.rlike(DECIMAL_TEXT), m.try_cast("double"))


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def json_number(v: Column, path: str) -> Column:
    """A bare JSON number, or a string holding a decimal; finite; else null."""
    t = json_type(v, path)
    is_num = t.isin(*_INTEGRAL_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    num = F.when(is_num, F.try_variant_get(v, path, "double"))
    txt = F.when(t == "STRING", decimal_text_to_double(F.try_variant_get(v, path, "string")))
    return _finite(F.coalesce(num, txt))


def json_integer(v: Column, path: str, raw: Column | None = None) -> Column:
    """A bare JSON integer or a string of digits, as bigint; else null.

    The VARIANT form of ``5.0`` is an integral decimal; with the ``raw`` JSON
    text given, such values are accepted only when written as digits (looked
    up in the text for these rare values alone)."""
    t = json_type(v, path)
    dec0 = t.rlike(r"^DECIMAL\(\d+,0\)$")
    if raw is not None:
        dec0 = F.when(dec0, F.get_json_object(raw, path).rlike(r"^-?[0-9]+$")).otherwise(F.lit(False))
    whole = t.isin(*_INTEGRAL_TYPES) | dec0
    num = F.when(whole, F.try_variant_get(v, path, "bigint"))
    s = F.try_variant_get(v, path, "string")
    txt = F.when((t == "STRING") & s.rlike(DIGITS_TEXT), s.try_cast("bigint"))
    return F.coalesce(num, txt)


def json_string_array(v: Column, path: str) -> Column:
    """The value at ``path`` as array<string> when it is a JSON array, else null.
    Null elements are kept."""
    return F.when(json_type(v, path).startswith("ARRAY"),
                  F.try_variant_get(v, path, "array<string>"))


def parse_record(text: Column, fields) -> Column:
    """Generator of one row holding the typed fields of one parse of ``text``.

    ``fields(v)`` returns the field columns (aliased) for a VARIANT ``v``.
    The parsed value is bound once as a lambda variable, and the fields come
    out of a generator (``inline``), which the optimizer treats as a barrier:
    filters on the fields stay above it and never re-run the parse.  Use it
    as a select item: ``df.select("key", parse_record(F.col("line"), f))``."""
    return F.inline(F.transform(F.array(parse_json_object(text)), lambda v: F.struct(*fields(v))))


def utc_timestamp(s: Column) -> Column:
    """Timestamp of an ISO date-time string; a string without a zone is read
    as UTC whatever the session time zone; unparsable text gives null."""
    zoned = s.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return F.when(zoned, s).otherwise(F.concat(s, F.lit("Z"))).try_cast("timestamp")
