"""Executor-side JSON path profiling: count the paths in a batch of JSON strings.

Spark expressions cannot recurse, and using them to traverse a document level by level takes about four
times as long. This module imports nothing from the package and is shipped to executors by value.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date
from decimal import Decimal

import pyarrow as pa

# The keys on the path to a value, with None as the array wildcard.
PathSteps = tuple[str | None, ...]

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
_MAX_EXACT_NUMBER_LENGTH = 400
_COUNTS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "json_type": pa.string(),
        "n_values": pa.int64(),
        "n_documents": pa.int64(),
    }
)


def json_type(value: object) -> str:
    """Return the JSON type of a parsed value."""
    return _JSON_TYPES.get(type(value), "number")


def storage_type(value: object) -> str:
    """Like :func:`json_type`, but infer the narrowest lossless column type for scalars.

    A bigint that a double could round is a ``wide bigint``. A number that fits neither type stays ``number``.
    """
    if isinstance(value, str) and len(value) == len("yyyy-MM-dd"):
        try:
            return (
                "date" if date.fromisoformat(value).isoformat() == value else "string"
            )
        except ValueError:
            return "string"
    if (kind := json_type(value)) != "number" or len(value) > _MAX_EXACT_NUMBER_LENGTH:
        return kind
    if value.lstrip(b"-").isdigit():
        return (
            "bigint"
            if abs(int(value)) <= 2**53
            else "wide bigint" if -(2**63) <= int(value) < 2**63 else kind
        )
    try:
        return (
            "double" if Decimal(repr(float(value))) == Decimal(value.decode()) else kind
        )
    except ArithmeticError:
        return kind


def dotted(steps: PathSteps) -> str:
    """Format a path in dot notation, e.g. ``$.name[].given[]``."""
    path = "$" + "".join("[]" if step is None else f".{step}" for step in steps)
    return path.encode(errors="replace").decode()


def _collect_path_types(
    document: object, type_of: Callable[[object], str], max_steps: int | None
) -> tuple[tuple[PathSteps, str], ...]:
    path_types, stack = [], [((), document)]
    while stack:
        steps, value = stack.pop()
        path_types.append((steps, type_of(value)))
        if len(steps) == max_steps:
            continue
        if isinstance(value, dict):
            stack += [((*steps, key), member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [((*steps, None), element) for element in value]
    return tuple(path_types)


def count_paths(
    batches: Iterator[pa.RecordBatch],
    spell: Callable[[PathSteps], str],
    type_of: Callable[[object], str],
    max_steps: int | None,
) -> Iterator[pa.RecordBatch]:
    """Count values and documents by path and type in each batch of JSON strings, to a depth of ``max_steps``."""
    # Keep numeric literals as raw bytes to avoid rounding and integer conversion length limits.
    parse = json.JSONDecoder(parse_int=str.encode, parse_float=str.encode).decode
    for batch in batches:
        value_counts, doc_counts = Counter(), Counter()
        shapes = Counter(
            _collect_path_types(parse(text), type_of, max_steps)
            for text in batch.column(0).to_pylist()
        )
        for shape, n_docs in shapes.items():
            for key, occurrences in Counter(
                (spell(steps), kind) for steps, kind in shape
            ).items():
                value_counts[key] += occurrences * n_docs
                doc_counts[key] += n_docs
        rows = [
            dict(
                zip(
                    _COUNTS_SCHEMA.names,
                    (*key, value_counts[key], doc_counts[key]),
                    strict=True,
                )
            )
            for key in value_counts
        ]
        yield pa.RecordBatch.from_pylist(rows, _COUNTS_SCHEMA)
