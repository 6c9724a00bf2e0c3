"""Fallback parser for the rare JSON documents that exceed Spark's parser limits or would lose precision.

Spark's parser fails on strings of 20 million characters, 1,000 levels of nesting and numbers of 1,000 digits, and it
converts long numbers to doubles. This parser preserves any value a VARIANT cannot hold verbatim, in an object with
the single key ``VERBATIM_KEY``. The module imports nothing from the package and is pickled by value for executors.
"""

import base64
import json
import re
from collections.abc import Iterator

from pyspark.sql.types import VariantVal
from pyspark.sql.variant_utils import VariantBuilder

VERBATIM_KEY = "verbatim JSON in base64 5c1f7e02"
MAX_DEPTH = 200
# Spark's size limit for a single VARIANT value. A larger document fails the job.
MAX_VARIANT_BYTES = 128 * 1024**2

_TOKEN = re.compile(
    r'[ \t\r\n]*+("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null|[][{}:,])"
)
_PLAIN_NUMBER = re.compile(r"-?[0-9.]{1,38}")
_VALUE = '"0[{'


class _LargeVariantBuilder(VariantBuilder):
    def _get_integer_size(self, value: int) -> int:
        """Allow four-byte offsets, which the format supports but PySpark's builder caps at three bytes."""
        return max(1, (value.bit_length() + 7) // 8)


def _tokenize(text: str) -> Iterator[tuple[str, int]]:
    """Tokenize exactly one JSON object without recursion, yielding each token and the nesting depth after it."""
    stack: list[str] = []
    position, expected, is_key = 0, "{", False
    while expected:
        token = (match := _TOKEN.match(text, position)) and match[1]
        if (
            not token
            or (kind := token[0] if token[0] in '"[]{}:,' else "0") not in expected
        ):
            raise ValueError(f"no JSON at {position}")
        if kind in "[{":
            stack.append("]" if kind == "[" else "}")
        elif kind in "]}":
            stack.pop()
        was_key = is_key and kind == '"'
        is_key = kind in "{," and stack[-1] == "}"
        if kind in "[{,:":
            expected = ('"' if is_key else _VALUE) + (stack[-1] if kind in "[{" else "")
        else:
            expected = ":" if was_key else f",{stack[-1]}" if stack else ""
        position = match.end()
        yield token, len(stack)
    if text[position:].strip(" \t\r\n"):
        raise ValueError(f"more text at {position}")


def _encode_verbatim(text: str) -> str:
    return json.dumps({VERBATIM_KEY: base64.b64encode(text.encode()).decode()})


def parse_leniently(text: str | None) -> VariantVal | None:
    """Parse one strict JSON object into a VARIANT without Spark's parser limits. Return None for invalid input."""
    output_tokens, overflow_tokens = [], []
    try:
        for token, depth in _tokenize(text or ""):
            if depth > MAX_DEPTH:
                overflow_tokens.append(token)
            elif overflow_tokens:
                output_tokens.append(_encode_verbatim("".join(overflow_tokens) + token))
                overflow_tokens.clear()
            elif token[-1].isdigit() and not _PLAIN_NUMBER.fullmatch(token):
                output_tokens.append(_encode_verbatim(token))
            elif "\\u" in token:
                # Replace unpaired surrogates with a question mark to match Spark's parser.
                output_tokens.append(
                    json.dumps(json.loads(token).encode(errors="replace").decode())
                )
            else:
                output_tokens.append(token)
    except ValueError:
        return None
    return VariantVal(
        *_LargeVariantBuilder(MAX_VARIANT_BYTES).build("".join(output_tokens))
    )
