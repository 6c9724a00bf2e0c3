"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Identical texts are deduplicated first. Texts that share an LSH bucket are candidates, and are linked only after their
weighted Jaccard similarity is verified. Buckets are neither exploded into pairs nor capped: each text is first compared
with one pivot per bucket, which resolves a duplicate group of any size in linear time. Texts still unmatched are then
compared with the rest of their bucket, in tiles of bounded size. The resulting classes are identical to those from
verifying every candidate pair.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from chartmill.llm.corpus import with_result_columns, null_to_empty
from chartmill.llm.shingle_vectors import build_shingle_vectors, unpack_arrays
from chartmill.llm.weighted_minhash import Tile, WeightedMinHash
from chartmill.operators.frames import unique_column_name
from chartmill.operators.graphs import connected_components
from chartmill.operators.joins import lookup_join
from chartmill.scratch import Materializer, intermediates, materialize

DEFAULT_SCHEME = WeightedMinHash()
# Approximate number of shingles on each side (probe and target) of a tile.
TILE_SHINGLES = 250_000
# Fixed overhead of each text in a tile, measured in shingles.
_ROW_OVERHEAD = 25


def _verify_candidate_pairs(
    candidates: DataFrame,
    vectors: DataFrame,
    scheme: WeightedMinHash,
    store: Materializer,
) -> DataFrame:
    """Compare each ``probe`` with every ``node`` in its ``group`` that has a different ``label``.

    Returns edges from ``a`` (the probe) to ``b``, with the probe's ``rank``. Large groups are split into a grid of
    tiles, with probes hash-partitioned across the rows and all texts across the columns.
    """

    def verify_tile(table: pa.Table) -> pa.Table:
        buckets = pc.list_flatten(table["buckets"]).to_numpy().reshape(-1, scheme.bands)
        vector_arrays = unpack_arrays(table["shingles"], np.uint64), unpack_arrays(
            table["weights"], np.float32
        )
        tile = Tile(
            table["n_shared"].to_numpy(),
            *vector_arrays,
            table["total"].to_numpy(),
            buckets,
        )
        roles = (table[name].to_numpy() for name in ("probe", "target", "label"))
        a, b = np.array(list(tile.links(scheme, *roles)), np.int64).reshape(-1, 2).T
        nodes = table["node"].to_numpy()
        return pa.table(
            {"a": nodes[a], "b": nodes[b], "rank": table["rank"].to_numpy()[a]}
        )

    def count_tiles(condition: Column) -> Column:
        return ceil(
            greatest(F.sum(when(condition, col("size"))), lit(1)) / TILE_SHINGLES
        )

    candidates = store(candidates)
    grid_sizes = candidates.groupBy("group").agg(
        count_tiles(col("probe")).alias("height"), count_tiles(lit(True)).alias("width")
    )
    joined = lookup_join(
        candidates,
        store(grid_sizes.filter("width > 1")),
        ["group"],
        "left",
        spread_by=["node"],
    )
    joined = joined.fillna(1, ["height", "width"]).drop("size").join(vectors, "node")

    height, width = col("height"), col("width")
    grid_row = pmod(xxhash64("node"), height)
    grid_column = pmod(xxhash64("node"), width)
    column_tiles = sequence(grid_column, height * width - 1, width)
    row_tiles = sequence(grid_row * width, (grid_row + 1) * width - 1)
    tiled = joined.withColumn(
        "tile",
        explode(
            when(col("probe"), array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    in_row = floor(col("tile") / width) == grid_row
    in_column = col("tile") % width == grid_column
    tiles = tiled.withColumns(
        {"probe": col("probe") & in_row, "target": in_column}
    ).groupBy("group", "tile")
    return store(tiles.applyInArrow(verify_tile, "a bigint, b bigint, rank double"))


def _find_duplicate_edges(
    vectors: DataFrame, scheme: WeightedMinHash, store: Materializer
) -> DataFrame:
    """Return verified edges (``a``, ``b``) connecting all near-duplicates that share a bucket."""
    # Prefer the text with the least unique content as pivot, since it is most likely the original.
    rank = col("own_share") + xxhash64("node") / 2.0**93
    vectors = vectors.withColumns(
        {"rank": rank, "size": col("n_shared") + _ROW_OVERHEAD}
    )
    bucket_entries = vectors.select(
        "node", "rank", "size", explode("buckets").alias("bucket")
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        min_by("node", "rank").alias("pivot"), count("*").alias("n_texts")
    )
    shared_buckets = store(buckets.filter("n_texts > 1"))
    members = store(
        lookup_join(
            bucket_entries.drop("rank"), shared_buckets, ["bucket"], spread_by=["node"]
        )
    )

    pivot_groups = members.select(
        col("pivot").alias("group"), "node", "size"
    ).distinct()
    pivot_candidates = pivot_groups.withColumns(
        {"label": col("node"), "probe": col("node") == col("group")}
    )
    pivot_edges = _verify_candidate_pairs(pivot_candidates, vectors, scheme, store)

    labels = store(
        pivot_edges.groupBy(col("b").alias("node")).agg(
            min_by("a", "rank").alias("label")
        )
    )
    labelled = lookup_join(
        members.filter("n_texts > 2"), labels, ["node"], "left", spread_by=["bucket"]
    )
    labelled = labelled.withColumn("label", coalesce("label", "node"))
    # Group buckets whose pivots share a label, so a text is shuffled once rather than once per band.
    pivot_label = F.max(when(col("node") == col("pivot"), col("label"))).alias("group")
    bucket_summary = labelled.groupBy("bucket").agg(
        pivot_label, (F.min("label") < F.max("label")).alias("divided")
    )
    unresolved_buckets = store(bucket_summary.filter("divided").drop("divided"))
    unresolved_members = lookup_join(
        labelled, unresolved_buckets, ["bucket"], spread_by=["node"]
    ).select("group", "node", "size", "label")
    remaining_candidates = unresolved_members.distinct().withColumn(
        "probe", col("label") != col("group")
    )
    return pivot_edges.union(
        _verify_candidate_pairs(remaining_candidates, vectors, scheme, store)
    ).select("a", "b")


def _text() -> Column:
    return make_valid_utf8(null_to_empty("text"))


def _text_digest() -> Column:
    return unhex(sha2(_text(), 256))


def _build_duplicate_classes(docs: DataFrame, scheme: WeightedMinHash) -> DataFrame:
    """Return one row per text ``digest`` whose duplicate class contains multiple documents.

    Each row has ``class_id``, ``class_size`` and ``leads``, which is true only for the class's representative text.
    """
    with intermediates(docs.sparkSession) as store:
        distinct_texts = docs.groupBy(_text().alias("text")).agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_docs")
        )
        metadata_cols = {
            "digest": _text_digest(),
            "n_bytes": octet_length("text"),
            "node": monotonically_increasing_id(),
        }
        texts = store(distinct_texts.withColumns(metadata_cols))
        components = connected_components(
            _find_duplicate_edges(
                build_shingle_vectors(texts, scheme, store), scheme, store
            )
        )

        joined = lookup_join(
            texts.drop("text"), components, ["node"], "left", spread_by=["node"]
        )
        duplicates = joined.filter(col("component").isNotNull() | (col("n_docs") > 1))
        duplicates = duplicates.withColumn("component", coalesce("component", "node"))
        representative = F.min(
            struct(isnull("doc_id").alias("unnumbered"), "doc_id", "digest")
        ).alias("first")
        classes = store(
            duplicates.groupBy("component").agg(
                representative, F.sum("n_docs").alias("class_size")
            )
        )
        members = lookup_join(duplicates, classes, ["component"], spread_by=["node"])
        is_representative = (col("digest") == col("first.digest")).alias("leads")
        return materialize(
            members.select(
                "digest",
                col("first.doc_id").alias("class_id"),
                "class_size",
                is_representative,
            )
        )


def _join_duplicate_classes(
    docs: DataFrame, scheme: WeightedMinHash
) -> tuple[DataFrame, str]:
    digest_col = unique_column_name(docs, "digest")
    class_col = unique_column_name(docs, "found")
    classes = _build_duplicate_classes(docs, scheme).select(
        col("digest").alias(digest_col), struct("*").alias(class_col)
    )
    return (
        lookup_join(
            docs.withColumn(digest_col, _text_digest()),
            classes,
            [digest_col],
            "left",
            spread_by=["doc_id"],
        ),
        class_col,
    )


def near_duplicate_classes(
    docs: DataFrame, scheme: WeightedMinHash = DEFAULT_SCHEME
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each connected component of duplicates, and ``class_size``.

    Identical texts always share a class, as do null and empty texts; other texts without words match only
    themselves. Duplicate rows count towards the size. ``class_id`` is null only if every id in the class is null.
    All rows and other columns are preserved, and the result does not depend on partitioning.
    """
    joined, class_col = _join_duplicate_classes(docs, scheme)
    class_id = when(isnull(class_col), col("doc_id")).otherwise(
        col(class_col)["class_id"]
    )
    class_size = coalesce(col(class_col)["class_size"], lit(1))
    return with_result_columns(
        joined, docs.columns, {"class_id": class_id, "class_size": class_size}
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: WeightedMinHash = DEFAULT_SCHEME
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id``, unchanged, from each class of :func:`near_duplicate_classes`.

    Null ids sort last and the text digest breaks ties. If rows have the same id and digest, an arbitrary one is kept.
    """
    joined, class_col = _join_duplicate_classes(docs, scheme)
    representatives = joined.filter(
        col(class_col)["leads"] & col("doc_id").eqNullSafe(col(class_col)["class_id"])
    )
    return with_result_columns(
        joined.filter(isnull(class_col)).unionByName(
            representatives.dropDuplicates([class_col])
        ),
        docs.columns,
        {},
    )
