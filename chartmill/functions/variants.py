"""Strictly typed accessors for parsed JSON (``VARIANT``) values.

Spark's getters coerce types, so the number 7 can be read as the string "7". These accessors return null
unless the value has the requested JSON type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    is_variant_null,
    left,
    length,
    lit,
    regexp_replace,
    split,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    unbase64,
    when,
)

from chartmill.sources.json_fallback import VERBATIM_KEY

_VERBATIM_PREFIX = f'{{"{VERBATIM_KEY}":"'


def value_at(document: Column, path: str) -> Column:
    """Return the value at a path such as ``$.meta.versionId``, or SQL null if missing. JSON null is preserved."""
    return try_variant_get(document, path, "variant")


def _restore_verbatim_parts(text: Column) -> Column:
    """Replace each base64-encoded verbatim placeholder in serialized JSON with its original text."""

    def restore_segment(segment: Column, index: Column) -> Column:
        encoded = substring_index(segment, '"', 1)
        rest = substr(segment, length(encoded) + len('"}') + 1)
        return when(index == 0, segment).otherwise(
            concat(unbase64(encoded).cast("string"), rest)
        )

    segments = transform(split(text, rf"\Q{_VERBATIM_PREFIX}\E"), restore_segment)
    return when(text.contains(_VERBATIM_PREFIX), array_join(segments, "")).otherwise(
        text
    )


def _lowercase_unicode_escapes(text: Column) -> Column:
    normalized = text
    for letter in "ABCDEF":
        normalized = regexp_replace(
            normalized, rf"((?<!\\)(?:\\\\)*+\\u00[01]){letter}", f"$1{letter.lower()}"
        )
    return when(text.contains(r"\u00"), normalized).otherwise(text)


def json_at(document: Column, path: str = "$") -> Column:
    r"""Serialize the value at a path as JSON text. Strings keep their quotes.

    Control characters use lowercase escapes such as ``\u001f`` to match database output.
    """
    # Wrap in an array so the value is serialized only once, however often the next step references it.
    serialized = array(to_json(value_at(document, path)))
    return transform(
        transform(serialized, _lowercase_unicode_escapes), _restore_verbatim_parts
    )[0]


def string_at(document: Column, path: str = "$") -> Column:
    """Return the unescaped string at a path."""
    # Strings are the only JSON values that can be cast to binary.
    return try_variant_get(document, path, "binary").cast("string")


def boolean_at(document: Column, path: str = "$") -> Column:
    """Return the boolean at a path."""
    text = try_variant_get(document, path, "string")
    return when(
        text.isin("true", "false") & string_at(document, path).isNull(), text == "true"
    )


def elements_at(document: Column, path: str = "$") -> Column:
    """Return the elements of the array at a path."""
    return try_variant_get(document, path, "array<variant>")


def members_at(document: Column, path: str = "$") -> Column:
    """Return the members of the object at a path as a map."""
    return try_variant_get(document, path, "map<string,variant>")


def get_member(value: Column, key: str) -> Column:
    """Look up an object member by key, including keys that a JSON path cannot express."""
    if key.isidentifier():
        return value_at(value, f"$.{key}")
    return try_element_at(members_at(value), lit(key))


def json_type(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``, or SQL null if missing."""
    first_char = left(
        unbase64(string_at(value, f'$["{VERBATIM_KEY}"]')).cast("string"), lit(1)
    )
    return (
        when(string_at(value).isNotNull(), "string")
        .when(first_char != "{", when(first_char == "[", "array").otherwise("number"))
        .when(members_at(value).isNotNull(), "object")
        .when(elements_at(value).isNotNull(), "array")
        .when(is_variant_null(value), "null")
        .when(boolean_at(value).isNotNull(), "boolean")
        .when(value.isNotNull(), "number")
    )
