"""Strict field access on JSON text parsed once into a VARIANT.

A payload is parsed a single time with try_parse_json; every field is then a
cheap path lookup.  These helpers tell an absent key from a JSON null and a
JSON boolean from text that merely looks like one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_WHITESPACE_THEN_BRACE = r"^[ \t\r\n]*\{"


def parse_json(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value and nothing else; null otherwise.

    The parser stops after the first value it can read, so the text is parsed as
    the first element of an array.  Its second and last element is the text's
    hash, which the text itself can't hold: it is reached only when the text is
    one whole value.  Repeated keys are accepted where the session sets
    spark.sql.variant.allowDuplicateKeys, as the table readers do.
    """
    end = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    # Filtering an array of one names the parsed value, so it is parsed once.
    ended = F.get(F.filter(F.array(whole), lambda v: (F.try_variant_get(v, "$[1]", "bigint") == end)
                           & F.try_variant_get(v, "$[2]", "variant").isNull()), 0)
    return F.try_variant_get(ended, "$[0]", "variant")


def parse_object(text: Column) -> Column:
    """The VARIANT of a JSON object, or null for null text, bad JSON or a non-object."""
    return F.when(text.rlike(JSON_WHITESPACE_THEN_BRACE), parse_json(text))


def field(v: Column, path: str) -> Column:
    """The raw VARIANT at a path; SQL null when the key is absent."""
    return F.try_variant_get(v, path, "variant")


def is_absent(v: Column, path: str) -> Column:
    return field(v, path).isNull()


def is_absent_or_null(v: Column, path: str) -> Column:
    f = field(v, path)
    return f.isNull() | F.is_variant_null(f)


def json_kind(v: Column, path: str) -> Column:
    """Type name of the value at a path: BOOLEAN, STRING, BIGINT, OBJECT<...>, VOID ..."""
    return F.schema_of_variant(field(v, path))


def is_boolean(v: Column, path: str) -> Column:
    return json_kind(v, path) == "BOOLEAN"


def text(v: Column, path: str) -> Column:
    """The value as text: a JSON string as is, other scalars in their JSON form; JSON null as null."""
    return F.try_variant_get(v, path, "string")


def boolean(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "boolean")


def text_or_json(v: Column, raw: Column, path: str) -> Column:
    """A string value as is; an object or array as its JSON text in the order sent; else null.

    Objects are rendered from the original text so that key order survives.
    """
    kind = json_kind(v, path)
    f = field(v, path)
    return (
        F.when(f.isNull() | F.is_variant_null(f), F.lit(None).cast("string"))
        .when(kind == "STRING", text(v, path))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.get_json_object(raw, path))
        .otherwise(F.to_json(f))
    )
