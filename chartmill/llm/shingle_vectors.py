"""TF-IDF vectors over word shingles, with exact document frequencies from the whole corpus.

A corpus has about as many distinct shingles as words, so they are shuffled as packed arrays instead of one row each.
Texts are grouped into shards and shingle hashes into ranges. Both have a fixed size, so their number grows with the
corpus while per-task memory stays constant. Each shard pre-aggregates its document counts to one per shingle and
partitions them by range. Each range sums the counts and returns only shingles that occur in more than one text.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from chartmill.llm.python_steps import iter_batch_rows
from chartmill.llm.weighted_minhash import WeightedMinHash
from chartmill.scratch import Materializer
from chartmill.session import limit_arrow_batches, get_shuffle_parallelism

# Target bytes of input text per shard and per shingle hash range.
SHARD_BYTES = 6 << 20

VECTOR_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "total": pa.float64(),
        "own_share": pa.float64(),
        "n_shared": pa.int64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)


def unpack_arrays(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate a binary column of packed arrays into a single NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _pack_by_owner(
    keys: np.ndarray, key_col: str, shingles: np.ndarray, counts: np.ndarray
) -> dict[str, pa.Array]:
    """Pack shingles and counts into binary arrays, with one row per run of consecutive equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))

    def pack(values: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    return {
        key_col: pa.array(keys[starts]),
        "shingles": pack(shingles),
        "counts": pack(counts),
    }


def _find_shared_shingles(
    sharded: DataFrame, minhash: WeightedMinHash, n_ranges: int
) -> DataFrame:
    """Return ``shingles`` found in multiple texts and their document ``counts``, packed by ``shard`` and hash range."""

    def count_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(iter_batch_rows(batches), itemgetter(0)):
            shard_shingles = np.concatenate(
                [minhash.shingles(text)[0] for _, text in rows]
            )
            shingles, counts = np.unique(shard_shingles, return_counts=True)
            ranges = ((shingles >> 32) * n_ranges >> 32).view(np.int64)
            packed = _pack_by_owner(ranges, "range", shingles, counts.astype(np.uint32))
            yield pa.record_batch(
                {**packed, "shard": np.full(len(packed["range"]), shard, np.int64)}
            )

    def merge_partial_counts(partials: pa.Table) -> pa.Table:
        shingles = unpack_arrays(partials["shingles"], np.uint64)
        inverse = np.unique(shingles, return_inverse=True)[1]
        doc_freqs = np.bincount(
            inverse, unpack_arrays(partials["counts"], np.uint32)
        ).astype(np.float32)[inverse]
        shards = np.repeat(
            partials["shard"].to_numpy(),
            pc.binary_length(partials["shingles"]).to_numpy() // 8,
        )
        is_shared = doc_freqs > 1
        return pa.table(
            _pack_by_owner(
                shards[is_shared], "shard", shingles[is_shared], doc_freqs[is_shared]
            )
        )

    partial_schema = "range bigint, shingles binary, counts binary, shard bigint"
    counts_df = sharded.select("shard", "text").mapInArrow(
        count_per_shard, partial_schema
    )
    return counts_df.groupBy("range").applyInArrow(
        merge_partial_counts, "shard bigint, shingles binary, counts binary"
    )


def build_shingle_vectors(
    texts: DataFrame, minhash: WeightedMinHash, store: Materializer
) -> DataFrame:
    """Build TF-IDF vectors as ``VECTOR_SCHEMA`` rows.

    ``texts`` must be materialized and deduplicated, with ``n_bytes`` and a ``node`` id assigned in storage order.
    ``total`` is the sum of all shingle weights, and ``own_share`` is the fraction from shingles unique to the text;
    only the ``n_shared`` shared shingles are stored. Texts with no words, or whose ``own_share`` alone rules out
    reaching the similarity threshold, cannot have a near duplicate and are omitted.
    """

    def vectorize_shard(shard: pa.Table, frequencies: pa.Table) -> pa.Table:
        # Append a sentinel so that searchsorted always returns an in-bounds index.
        hashes = np.append(
            unpack_arrays(frequencies["shingles"], np.uint64), np.uint64(2**64 - 1)
        )
        order = hashes.argsort()
        hashes = hashes[order]
        counts = np.append(unpack_arrays(frequencies["counts"], np.float32), 1)[order]
        vectors = []
        for node, text in iter_batch_rows(shard.select(["node", "text"]).to_batches()):
            shingles, term_freqs = minhash.shingles(text)
            indices = hashes.searchsorted(shingles)
            doc_freqs = np.where(hashes[indices] == shingles, counts[indices], 1)
            weights = minhash.weights(term_freqs, doc_freqs, n_texts)
            is_shared = doc_freqs > 1
            total = weights.sum(dtype=np.float64)
            shared_weight = weights[is_shared].sum(dtype=np.float64)
            if shared_weight and minhash.alike(shared_weight, total + shared_weight):
                shared_fields = (
                    is_shared.sum(),
                    shingles[is_shared].tobytes(),
                    weights[is_shared].tobytes(),
                )
                values = (
                    node,
                    total,
                    1 - shared_weight / total,
                    *shared_fields,
                    minhash.buckets(shingles, weights),
                )
                vectors.append(dict(zip(VECTOR_SCHEMA.names, values, strict=True)))
        return pa.Table.from_pylist(vectors, VECTOR_SCHEMA)

    limit_arrow_batches(texts.sparkSession)
    n_texts, n_bytes = texts.agg(
        count("*"), coalesce(F.sum(col("n_bytes") + 1), lit(1))
    ).first()
    n_shards = math.ceil(n_bytes / SHARD_BYTES)
    sharded = texts.select(
        expr(f"node div {n_texts // n_shards + 1}").alias("shard"), "node", "text"
    )
    shared_df = store(
        _find_shared_shingles(
            sharded, minhash, max(n_shards, get_shuffle_parallelism(texts.sparkSession))
        )
    )
    cogrouped = sharded.groupBy("shard").cogroup(shared_df.groupBy("shard"))
    return store(
        cogrouped.applyInArrow(vectorize_shard, from_arrow_schema(VECTOR_SCHEMA))
    )
