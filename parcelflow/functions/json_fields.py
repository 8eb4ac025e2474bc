"""Strict reading of JSON message fields with Spark's variant type.

A message value is parsed once with ``try_parse_json`` (strict JSON: NaN and truncated text give
NULL; of a repeated key the last value counts, see ``session.prepare``). Fields are then read from the parsed object and converted by kind:

  text       any JSON scalar, as text (strings unchanged; numbers as written, 7.50 gives '7.50')
  id         a JSON number or string, as text (7 gives '7')
  double     a JSON number or numeric text
  int        a JSON number or numeric text, truncated toward zero (3.0 gives 3, 2.7 gives 2)
  long       as int, for 64-bit integers
  timestamp  ISO local date-time text, read as a UTC instant; seconds and their fraction are
             optional, digits beyond microseconds are cut

Each conversion returns the value and a flag that is false when a present, non-null field
does not convert; missing and JSON-null fields are "absent".
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Variant type names of JSON numbers as produced by parse_json.
_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")

# Numeric text: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
# ISO local date-time without zone: 2026-03-01T08:15, 2026-03-01T08:15:00, 2026-03-01T08:15:00.123456789.
ISO_LOCAL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"

# From one number of a JSON text to the next, stepping over strings.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Follows each value while it is parsed; no message holds it.
_END = "end of message 5d1c7a"


def parse(value: Column) -> Column:
    """Strictly parse JSON text into a variant; NULL when the text is not one valid JSON value.

    The parser ignores what follows the first value, so the text is parsed as the first of two
    array elements: anything after the value then breaks the array or moves the second element.
    The lambda keeps the parse from being repeated for each check.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))
    return F.get(F.transform(F.array(pair), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant"))), F.lit(0))


def as_object(parsed: Column) -> Column:
    """The parsed value as ``map<string, variant>`` when it is a JSON object, else NULL."""
    return F.try_variant_get(parsed, "$", "map<string,variant>")


def field(obj: Column, name: str) -> Column:
    """One field of an object map as a variant; NULL when the key is absent."""
    return F.try_element_at(obj, F.lit(name))


def written(value: Column, path: str) -> Column:
    """The number at ``path`` of the JSON text ``value`` as it is written there.

    Parsed numbers lose their notation (1.50 becomes 1.5), so all numbers are put in quotes and the
    text is parsed again. Use it only where a number with a fraction or an exponent was found.
    """
    return F.try_variant_get(F.try_parse_json(F.regexp_replace(value, _NEXT_NUMBER, '$1"$2"')), path, "string")


def kind_of(raw: Column) -> Column:
    """The JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(raw)


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGRAL_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def is_present(raw: Column) -> Column:
    """True when the field exists and is not JSON null."""
    return raw.isNotNull() & ~F.is_variant_null(raw)


def _text_of(raw: Column) -> Column:
    return F.try_variant_get(raw, "$", "string")


def scalar_text(raw: Column, t: Column, as_written: Column) -> Column:
    """A JSON scalar as text; ``as_written`` is read for numbers with a fraction or an exponent."""
    return F.when(t.isin(*_FLOAT_TYPES) | t.startswith("DECIMAL"), as_written).otherwise(_text_of(raw))


def _number_of(raw: Column, t: Column) -> Column:
    s = _text_of(raw)
    return (F.when(_is_number(t), F.try_variant_get(raw, "$", "double"))
            .when((t == "STRING") & s.rlike(NUMERIC_TEXT), s.try_cast("double")))


def convert(raw: Column, kind: str, as_written: Column | None = None, t: Column | None = None) -> tuple[Column, Column]:
    """Convert one raw field; returns ``(value, converts)``.

    ``value`` is NULL for absent fields and for fields that do not convert; ``converts`` is
    false only for a present field that does not convert. ``as_written`` is the field's number text
    (``written``), which text and ids need; ``t`` is the field's JSON type when
    already computed (``kind_of(raw)``).
    """
    t = kind_of(raw) if t is None else t
    if kind == "text":
        val = F.when(t.isin("STRING", "BOOLEAN") | _is_number(t), scalar_text(raw, t, as_written))
    elif kind == "id":
        val = F.when((t == "STRING") | _is_number(t), scalar_text(raw, t, as_written))
    elif kind == "double":
        val = _number_of(raw, t)
    elif kind in ("int", "long"):
        s = _text_of(raw)
        # Whole numbers are read as such: a double would change those beyond 2^53.
        whole = (F.when(t.isin(*_INTEGRAL_TYPES), F.try_variant_get(raw, "$", "bigint"))
                 .when((t == "STRING") & s.rlike(r"^\s*[-+]?[0-9]+\s*$"), s.try_cast("bigint"))
                 .otherwise(_number_of(raw, t).try_cast("bigint")))
        val = whole.try_cast("int") if kind == "int" else whole
    elif kind == "timestamp":
        s = _text_of(raw)
        val = F.when((t == "STRING") & s.rlike(ISO_LOCAL_DATETIME), s.try_cast("timestamp"))
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    present = raw.isNotNull() & (t != "VOID")
    converts = ~present | val.isNotNull()
    return F.when(present, val), converts
