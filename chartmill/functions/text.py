"""Code page decoding, line splitting, single-line JSON, bulk-loader escaping and name normalization."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    element_at,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    translate,
    trim,
)

# Escape sequences that a text-format bulk loader expects for field and row delimiters.
_LOADER_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_LOADER_NULL = r"\N"

# Lowercase Latin letters that Unicode does not decompose into a base letter and an accent.
_STROKED_LETTERS = {"ø": "o", "đ": "d", "ħ": "h", "ı": "i", "ł": "l"}


def decode(content: Column, code_page: str) -> Column:
    """Decode bytes in a single-byte code page such as ``windows-1251``; undefined bytes become U+FFFD.

    Spark decodes only a few character sets, so the bytes are read as Latin-1 and then translated.
    """
    all_bytes = bytes(range(256))
    characters = all_bytes.decode(code_page, errors="replace")
    if (
        len(characters) != len(all_bytes)
        or len("я".encode(code_page, errors="replace")) != 1
    ):
        raise ValueError(f"{code_page} is not a single-byte code page")
    translations = {
        chr(byte): character
        for byte, character in enumerate(characters)
        if character != chr(byte)
    }
    return translate(
        F.decode(content, "ISO-8859-1"),
        "".join(translations),
        "".join(translations.values()),
    )


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR. A trailing line terminator does not produce an extra empty line."""
    lines = split(text, r"\r\n|\r|\n")
    return F.slice(lines, 1, size(lines) - (element_at(lines, -1) == "").cast("int"))


def one_line_json(text: Column) -> Column:
    """Remove line breaks and indentation from valid JSON text.

    Line breaks and tabs are always escaped inside JSON strings, so no parsing is needed and numbers stay exact.
    """
    return trim(regexp_replace(text, r"[\t\n\r][ \t\n\r]*+", ""))


def escape_for_loader(text: Column) -> Column:
    r"""Escape backslashes, tabs and line breaks in a field for a text-format bulk load. Null becomes ``\N``."""
    escaped = replace(text, lit("\\"), lit("\\\\"))
    for character, sequence in _LOADER_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(sequence))
    return coalesce(escaped, lit(_LOADER_NULL))


def unescape_from_loader(field: Column) -> Column:
    """Reverse :func:`escape_for_loader`."""
    # Swap escaped backslashes for a placeholder so they cannot form an escape sequence with the next letter.
    placeholder = lit(r"\_")
    text = replace(nullif(field, lit(_LOADER_NULL)), lit("\\\\"), placeholder)
    for character, sequence in _LOADER_ESCAPES.items():
        text = replace(text, lit(sequence), lit(character))
    return replace(text, placeholder, lit("\\"))


def fold(text: Column) -> Column:
    """Lowercase text, strip accents and keep only letters and digits. Returns null if nothing remains."""
    latin_chars = (chr(code) for code in range(0xC0, 0x250))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in latin_chars
        if letter.islower()
    }
    base_letters.update(_STROKED_LETTERS)
    unaccented = translate(
        lower(text), "".join(base_letters), "".join(base_letters.values())
    )
    return nullif(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""), lit(""))


def levenshtein_similarity(left: Column, right: Column) -> Column:
    """Return 1 minus the edit distance normalized by the longer string's length. Equal strings score 1."""
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))
