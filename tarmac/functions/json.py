"""JSON access on text columns, using Spark's VARIANT type.

Text is parsed once into a VARIANT value; fields are then read by path without
re-parsing. ``from_json(..., 'variant')`` is used instead of
``try_parse_json`` because it accepts ``NaN`` and ``Infinity`` as numbers, as
the loaded files require.

Both Spark JSON parsers stop at the end of the first value and ignore anything
after it. To require *exactly one* value, the text becomes the first element of
an array whose second and last element is an end marker: trailing content
breaks the JSON, adds an element or closes the array before the marker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARKER = "#end#"

# A VARIANT holds integers of up to 38 digits exactly. Longer ones are parsed as
# text behind this marker, whose first character no text uses for itself.
LONG_INTEGER = "\ue000integer:"

# Text of an optionally signed ASCII integer, nothing else.
CLEAN_INTEGER = r"\A[+-]?[0-9]+\z"


def null_safe_size(array: Column) -> Column:
    """Number of elements, NULL for a NULL array whatever the session's ANSI setting."""
    return F.when(array.isNotNull(), F.size(array))


def mark_long_integers(text: Column) -> Column:
    """JSON text in which integers of more than 38 digits are marked strings, so that they keep every digit.

    Almost no text has so long a run of digits; all others stay as they are.
    """
    pieces = F.regexp_extract_all(text, F.lit(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++|"'), F.lit(0))
    integer = r"(?<![\d.eE+-])(-?[1-9]\d{38,})(?![\d.eE])"
    marked = F.transform(
        pieces, lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, integer, f'"{LONG_INTEGER}$1"'))
    )
    return F.when(text.rlike(r"\d{39}"), F.array_join(marked, "")).otherwise(text)


def is_long_integer(text: Column) -> Column:
    """Whether a parsed string stands for an integer of more than 38 digits."""
    return F.coalesce(text.startswith(LONG_INTEGER), F.lit(False))


def unmarked(json: Column) -> Column:
    """JSON text written from a VARIANT, with its long integers as numbers again."""
    return F.when(json.contains(LONG_INTEGER), F.regexp_replace(json, f'"{LONG_INTEGER}(-?\\d+)"', "$1")).otherwise(json)


def parse_json_value(text: Column) -> Column:
    """Parse text that must hold exactly one JSON value; NULL otherwise.

    Returns a VARIANT. Blank text, invalid JSON and text with content after
    the first value all give NULL.
    """
    ended = F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]'))
    as_array = F.from_json(ended, "array<variant>", {"allowSingleQuotes": "false"})

    def only_value(values: Column) -> Column:
        marked = F.try_variant_get(F.get(values, F.lit(1)), "$", "string") == END_MARKER
        return F.when((null_safe_size(values) == 2) & marked, F.get(values, F.lit(0)))

    # Inside transform the parsed array is a variable; written out, each use would parse the text again.
    return F.get(F.transform(F.array(as_array), only_value), F.lit(0))


def parse_json_array(text: Column) -> Column:
    """Elements of text that holds exactly one JSON array, as ``array<variant>``; NULL otherwise.

    Every element becomes a value of its own, so the size limit of a VARIANT
    holds for an element and not for the whole text.
    """
    body = F.regexp_extract(text, r"(?s)\A\s*\[(.*)\]\s*\z", 1)
    ended = F.concat(F.lit("["), body, F.lit(f',"{END_MARKER}"]'))
    elements = F.from_json(ended, "array<variant>", {"allowSingleQuotes": "false"})
    size = null_safe_size(elements)
    complete = F.try_variant_get(F.try_element_at(elements, size), "$", "string") == END_MARKER
    return (
        F.when(~text.rlike(r"\A\s*\[") | ~text.rlike(r"\]\s*\z"), F.lit(None).cast("array<variant>"))
        .when(body.rlike(r"\A\s*\z"), F.array().cast("array<variant>"))
        .when(complete, F.slice(elements, 1, size - 1))
    )


def variant_kind(value: Column) -> Column:
    """Name of the top-level kind of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, ...

    NULL input gives NULL; a JSON null gives 'VOID'.
    """
    return schema_kind(F.schema_of_variant(value))


def schema_kind(schema: Column) -> Column:
    """The top-level kind in a VARIANT's schema text."""
    return F.substring_index(F.substring_index(schema, "<", 1), "(", 1)


def json_elements(text: Column) -> Column:
    """Elements of JSON array text as ``array<variant>``.

    NULL, invalid JSON and any value that is not an array give an empty array,
    so that ``explode`` drops the row and ``size`` gives 0. Elements are built
    as values of their own right away, not copied out of the whole array's value.
    """
    ended = F.concat(F.lit("["), text, F.lit(f',["{END_MARKER}"]]'))
    arrays = F.from_json(ended, "array<array<variant>>", {"allowSingleQuotes": "false"})

    def only_array(values: Column) -> Column:
        marked = F.try_variant_get(F.get(F.get(values, F.lit(1)), F.lit(0)), "$", "string") == END_MARKER
        return F.when((null_safe_size(values) == 2) & marked, F.get(values, F.lit(0)))

    return F.coalesce(F.get(F.transform(F.array(arrays), only_array), F.lit(0)), F.array().cast("array<variant>"))


def field(element: Column, key: str) -> Column:
    """The VARIANT under ``key`` of an object element; NULL when absent or not an object."""
    return F.try_variant_get(element, f"$.{key}", "variant")


def json_string_field(element: Column, key: str) -> Column:
    """String value of ``key`` in an object element, ``''`` when the key is absent,
    null, not a string, or the element is not an object. Never NULL."""
    value = field(element, key)
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string")).otherwise(
        F.lit("")
    )


def json_int_field(element: Column, key: str) -> Column:
    """32-bit integer under ``key``: a JSON integer, or a string holding only an
    optional sign and ASCII digits. Out-of-range, fractional, blank-padded or
    other values give NULL."""
    value = field(element, key)
    kind = F.schema_of_variant(value)
    text = F.variant_get(value, "$", "string")
    return (
        F.when((kind == "STRING") & text.rlike(CLEAN_INTEGER), text.try_cast("int"))
        .when(kind == "BIGINT", text.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def element_text(element: Column) -> Column:
    """A VARIANT element written back as JSON text."""
    return F.to_json(element)
