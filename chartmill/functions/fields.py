"""Strict splitting and type conversion of delimited fields.

Spark's CSV reader tolerates stray quotes and parses ``NaN`` or ``1d`` as numbers. A validating load
must reject these with a reason, so these expressions return null for any invalid input.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *\z"
_ISO_DATE = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_SLASHED_DATE = r"\A *([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) *\z"
_TIMESTAMP = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6}0*)? *\z"
_BOOLEAN = r"(?i)\A *(?:true|false|t|f) *\z"
_NOT_FINITE = r"\A *(?:NaN|[+-]?Inf(?:inity)?) *\z"
_FIXED_POINT_TYPE = re.compile(r"decimal\([0-9]+, ?([0-9]+)\)")
_SLASHED_TO_ISO = {"MDY": "$3-$1-$2", "DMY": "$3-$2-$1"}


def split_raw_fields(line: Column, separator: str) -> Column:
    """Split a line into raw fields, preserving quotes. Returns null if the quoting is malformed."""
    if len(separator) != 1 or separator == '"':
        raise ValueError(f"{separator!r} cannot separate fields")
    sep_regex = re.escape(separator)
    field_regex = f'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{sep_regex}]*+)'
    is_well_formed = line.rlike(rf"\A{field_regex}(?:{sep_regex}{field_regex})*+\z")
    quoted_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(f"({field_regex}){sep_regex}"), 1
    )
    return when(~line.contains('"'), split(line, sep_regex)).when(
        is_well_formed, quoted_fields
    )


def field_text(raw: Column) -> Column:
    """Unquote a raw field. An empty, unquoted field becomes null."""
    unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    return when(raw.startswith('"'), unquoted).when(raw != "", raw)


def parse_date(text: Column, date_style: str = "ISO") -> Column:
    """Parse a date as ``yyyy-MM-dd`` (ISO), ``M/d/yyyy`` (MDY) or ``d/M/yyyy`` (DMY). Returns null if invalid."""
    if date_style == "ISO":
        return when(text.rlike(_ISO_DATE), text).try_cast("date")
    reordered = regexp_replace(text, _SLASHED_DATE, _SLASHED_TO_ISO[date_style])
    return when(text.rlike(_SLASHED_DATE), reordered).try_cast("date")


def parse_as(
    text: Column, type_name: str, date_style: str = "ISO", finite_only: bool = True
) -> Column:
    """Parse text as the given type, returning null if invalid. Only strings keep their surrounding spaces.

    Decimals and timestamps are never rounded. ``NaN`` and ``Infinity`` are accepted only if ``finite_only`` is false.
    """
    if type_name == "string":
        return text
    if type_name == "date":
        return parse_date(text, date_style)
    if type_name in ("float", "double"):
        number = text.try_cast(type_name)
        is_finite = text.rlike(_DECIMAL) & (F.abs(number) < float("inf"))
        return when(
            is_finite if finite_only else is_finite | text.rlike(_NOT_FINITE), number
        )
    patterns = dict.fromkeys(("tinyint", "smallint", "int", "bigint"), _INTEGER)
    patterns |= {"timestamp_ntz": _TIMESTAMP, "boolean": _BOOLEAN}
    if decimal_match := _FIXED_POINT_TYPE.fullmatch(type_name):
        patterns[type_name] = (
            rf"\A *[+-]?[0-9]*+(?:\.[0-9]{{0,{decimal_match[1]}}}0*)? *\z"
        )
    if type_name not in patterns:
        raise ValueError(f"delimited fields cannot be read as {type_name}")
    return when(text.rlike(patterns[type_name]), text).try_cast(type_name)


def has_leading_zero(text: Column) -> Column:
    """Return whether the text is a digit string with a leading zero that a numeric cast would drop."""
    return text.rlike(r"\A0[0-9]+\z")
