"""Executor-side decoding for the XPORT reader: convert fixed-width bytes to Arrow columns.

This module imports nothing from the package and is pickled by value, so executors need only NumPy and PyArrow.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUMBER_BYTES = 8
# Leading bytes that mark a SAS missing value when all remaining bytes are zero.
MISSING_MARKERS = np.frombuffer(b"._ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)


def decode_numbers(field_bytes: np.ndarray) -> pa.Array:
    """Decode 8-byte IBM floats (sign bit, excess-64 base-16 exponent, 56-bit fraction) to doubles."""
    first_byte = field_bytes[:, 0]
    fraction = field_bytes.view(">u8").ravel() & np.uint64(2**56 - 1)
    magnitude = np.ldexp(
        fraction.astype(np.float64),
        4 * ((first_byte & 0x7F).astype(np.int32) - 64) - 56,
    )
    is_zero = fraction == 0
    values = np.where((first_byte >= 0x80) & ~is_zero, -magnitude, magnitude)
    return pa.array(values, mask=is_zero & np.isin(first_byte, MISSING_MARKERS))


def decode_strings(field_bytes: np.ndarray, encoding: str) -> pa.Array:
    """Decode rows of space-padded bytes to strings."""
    padded = field_bytes.view(f"S{field_bytes.shape[1]}").ravel()
    return pa.array(
        np.strings.decode(np.strings.rstrip(padded, b" "), encoding, "replace"),
        pa.string(),
    )


def _decode_uniform_blocks(
    blocks: Sequence[dict], numeric: Sequence[bool], encoding: str
) -> pa.RecordBatch:
    offsets = blocks[0]["offsets"]
    widths = blocks[0]["widths"]
    rows = np.frombuffer(
        b"".join(block["bytes"] for block in blocks), np.uint8
    ).reshape(-1, sum(widths))
    obs_nos = [
        block["first_obs"] + np.arange(len(block["bytes"]) // sum(widths))
        for block in blocks
    ]
    block_idx = np.repeat(np.arange(len(blocks)), list(map(len, obs_nos)))
    columns = [
        pa.array([block["file_name"] for block in blocks]).take(block_idx),
        pa.array(np.concatenate(obs_nos)),
    ]
    for is_numeric, offset, width in zip(numeric, offsets, widths, strict=True):
        field_bytes = np.zeros(
            (len(rows), NUMBER_BYTES if is_numeric else width), np.uint8
        )
        field_bytes[:, :width] = rows[:, offset : offset + width]
        columns.append(
            decode_numbers(field_bytes)
            if is_numeric
            else decode_strings(field_bytes, encoding)
        )
    return pa.RecordBatch.from_arrays(
        columns, [str(position) for position in range(len(columns))]
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], step_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy chunks whose blocks start within ``step_bytes`` of each other."""
    for batch in batches:
        sizes = pc.binary_length(batch["bytes"]).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes, dtype=np.int64) - sizes) // step_bytes, return_index=True
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def decode_blocks(
    batches: Iterator[pa.RecordBatch],
    numeric: Sequence[bool],
    encoding: str,
    step_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Decode blocks of complete observations into ``file_name``, ``obs_no`` and one column per variable.

    Decoding needs several times the memory of its input, so it runs in chunks of about ``step_bytes``. Within a
    chunk, blocks with the same layout are decoded together, so many small files cost no more than one large file.
    """
    for chunk in _chunk_batches(batches, step_bytes):
        blocks_by_layout: dict[tuple, list[dict]] = {}
        for block in chunk.to_pylist():
            blocks_by_layout.setdefault(
                (*block["offsets"], *block["widths"]), []
            ).append(block)
        for blocks in blocks_by_layout.values():
            yield _decode_uniform_blocks(blocks, numeric, encoding)
