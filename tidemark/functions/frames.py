"""Reading the fifteen ticker fields out of a frame's JSON text.

A frame is valid when its text, trimmed of JSON white space (space, tab, CR,
LF), is exactly one JSON object.  Spark's ``from_json`` stops after the first
value and tolerates single quotes, so the text is wrapped in ``[...]`` and read
as an array: a second object, trailing text or a syntax error makes the whole
array unreadable, and the array must hold exactly one element.  Every field is
read as text; numbers, quoted or bare, are converted later, which keeps all
64 bits of a long and lets a quoted "1.5" count as a number.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from tidemark.schema import TICK_FIELDS

JSON_WHITESPACE = " \t\r\n"

FIELDS_STRUCT = T.StructType([T.StructField(n, T.StringType(), True) for n in TICK_FIELDS])

# Strict JSON: no single quotes, no bare NaN/Infinity, no unquoted names.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def frame_fields(value: Column | str, fields: T.StructType = FIELDS_STRUCT) -> Column:
    """Struct ``(ok boolean, f struct)`` for a frame text; ``fields`` are the text fields to read.

    ``ok`` is false for anything that is not one JSON object; ``f`` is then null.
    A JSON string gives its content, a number its text, JSON null or an absent
    field gives null.
    """
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.btrim(v, F.lit(JSON_WHITESPACE))
    parsed = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), T.ArrayType(fields), STRICT_JSON)
    ok = (
        trimmed.startswith("{")
        & trimmed.endswith("}")
        & parsed.isNotNull()
        & (F.size(parsed) == 1)
    )
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(ok.alias("ok"), F.when(ok, parsed.getItem(0)).alias("f"))


# An innermost object or array, in text without brackets inside quotes.
NESTED = r'[{\[][^{}\[\]]*+[}\]]'
# A quoted text, a bracket, or what lies between them.
TOKEN = r'"(?:[^"\\]|\\.)*+"|[{}\[\]]|[^"{}\[\]]++'
# A bare number of so many digits that a double may not hold it.
LONG_NUMBER = r':\s*-?[0-9.eE+-]{17,}'


def top_level(value: Column) -> Column:
    """The frame's text between its outer braces, with null for every object and array in it, however deep."""
    inner = F.regexp_replace(value, r"^[ \t\r\n]*\{|\}[ \t\r\n]*\z", "")
    # Quoted texts with brackets in them are emptied, so that the remaining brackets pair up.
    plain = F.array_join(F.transform(F.regexp_extract_all(inner, F.lit(TOKEN), F.lit(0)),
                                     lambda t: F.when(t.startswith('"') & t.rlike(r"[{}\[\]]"), F.lit('""')).otherwise(t)), "")
    opened = F.length(plain) - F.length(F.translate(plain, "{[", ""))
    flat = F.aggregate(F.sequence(F.lit(1), F.greatest(opened, F.lit(1))), plain,
                       lambda text, _: F.when(text.rlike(r"[{\[]"), F.regexp_replace(text, NESTED, "null")).otherwise(text))
    return F.when(inner.rlike(r"[{\[]"), flat).otherwise(inner)


def literal_number(top: Column, name: Column, parsed_text: Column) -> Column:
    """The field's number exactly as written in the frame, when it is a bare number.

    ``from_json`` renders a bare number through a double (``200.250`` becomes
    ``200.25``, and ``1e400`` a quoted infinity).  When the field holds a bare number, its
    literal is cut from ``top`` (see ``top_level``) and used instead, provided it denotes
    the same value as the parsed text.
    """
    pattern = F.concat(F.lit('"'), name, F.lit(r'"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    raw = F.call_function("regexp_extract", top, pattern, F.lit(1))
    infinite = parsed_text.isin('"Infinity"', '"-Infinity"')
    same = (raw != "") & (infinite | (raw.try_cast("double") == parsed_text.try_cast("double")))
    # Only numeric-looking fields pay for the search through the raw text.
    looks_numeric = F.coalesce(parsed_text.rlike(r"^-?[0-9]") | infinite, F.lit(False))
    return F.when(looks_numeric, F.when(same, raw).otherwise(parsed_text)).otherwise(parsed_text)
