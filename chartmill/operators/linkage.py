"""Probabilistic record linkage.

Records with identical comparison fields share a profile. Distinct profiles are scored pairwise within blocks, and
the records of matching profiles are then linked through pivot records, so duplicates do not cause a quadratic blowup.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    min_by,
    overlay,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from chartmill.operators.joins import join_parent
from chartmill.operators.keys import has_null
from chartmill.scratch import materialize

# Large blocks are compared in tiles of roughly this many profiles per side.
PROFILES_PER_TILE = 1000


@dataclass(frozen=True)
class MatchKey:
    """A near-unique blocking key. The ``equal`` columns must match exactly; ``nearly`` may differ by one typo."""

    equal: Sequence[str]
    nearly: str | None = None

    def blocks(self) -> Column:
        """Return blocking hashes, or null if any key column is null. Records share a hash iff they match on this key.

        Strings that differ by one typo become equal after deleting at most one character from each.
        """
        key_label = lit(repr(self))
        if not self.nearly:
            return when(~has_null(self.equal), array(xxhash64(key_label, *self.equal)))
        text = col(self.nearly)

        def hash_deletion(position: Column) -> Column:
            return xxhash64(key_label, *self.equal, overlay(text, lit(""), position, 1))

        positions = sequence(lit(1), length(text) + 1)
        return when(
            ~has_null([*self.equal, self.nearly]),
            array_distinct(transform(positions, hash_deletion)),
        )


@dataclass(frozen=True)
class Comparison:
    """A single-column comparison in the Fellegi-Sunter (1969) model.

    ``same`` and ``different`` are the m and u probabilities: that the column agrees for a match and a non-match.
    ``agreement`` scores the similarity of two values from 0 to 1. Missing values have zero weight.
    """

    column: str
    agreement: Callable[[Column, Column], Column]
    same: float
    different: float

    def weight(self) -> Column:
        """Return this column's match weight, in bits, for the ``left`` and ``right`` structs."""
        agree_weight = math.log2(self.same / self.different)
        disagree_weight = math.log2((1 - self.same) / (1 - self.different))
        similarity = self.agreement(
            col("left")[self.column], col("right")[self.column]
        ).cast("double")
        return coalesce(
            disagree_weight + similarity * (agree_weight - disagree_weight), lit(0.0)
        )


def generate_candidate_pairs(
    profiles: DataFrame, identity: str, match_keys: Sequence[MatchKey]
) -> DataFrame:
    """Return all pairs of the distinct profiles that agree on any match key, as ``left`` and ``right`` structs.

    A profile that has a match key is also paired with itself, since several records may share it.
    """
    hashes = flatten(array_compact(array(*(key.blocks() for key in match_keys))))
    blocks = materialize(
        profiles.select(col(identity).alias("id"), explode(hashes).alias("block"))
    )
    block_sizes = blocks.groupBy("block").count().filter(col("count") > 1)
    members = materialize(
        join_parent(blocks, materialize(block_sizes), ["block"], spread_by=["id"])
    )

    n_tiles = ceil(col("count") / PROFILES_PER_TILE)
    tile = pmod(xxhash64("id"), n_tiles)
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    left = members.select(
        "block",
        col("id").alias("left_id"),
        tile.alias("row"),
        all_tiles.alias("column"),
    )
    right = members.select(
        "block",
        col("id").alias("right_id"),
        all_tiles.alias("row"),
        tile.alias("column"),
    )
    block_pairs = left.join(right, ["block", "row", "column"]).filter(
        col("left_id") < col("right_id")
    )
    pairs = materialize(
        block_pairs.select("left_id", "right_id")
        .union(blocks.select("id", "id"))
        .distinct()
    )

    enriched = pairs
    for side in ("left", "right"):
        attributes = profiles.select(
            col(identity).alias(f"{side}_id"), struct("*").alias(side)
        )
        enriched = join_parent(
            enriched,
            attributes,
            [f"{side}_id"],
            spread_by=pairs.columns,
            keys_like=pairs,
        )
    return enriched.select("left", "right")


def link_records(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Expand profile matches into links (``id``, ``other_id``, ``evidence``) between records with disjoint ``marks``.

    ``members`` has a record's ``id``, its sorted, non-empty ``marks`` and one of its ``profile``s; ``matches`` has
    ``profile``, ``other_profile`` and ``evidence``. Every record with a valid match appears in a link, and the links
    form the same connected components as the full set of pairs.

    Records with the same profile and marks are interchangeable, so the smallest ID represents them. Each
    representative is paired with the pivot record of a matching profile. It is compared with all of that profile's
    representatives only if its marks overlap the pivot's, or if the two pivots' marks overlap.
    """
    representatives = materialize(
        members.groupBy("profile", "marks").agg(F.min("id").alias("id"))
    )
    record = struct("id", "marks")
    pivots = materialize(
        representatives.groupBy("profile").agg(
            min_by(record, xxhash64("id")).alias("pivot")
        )
    )

    reverse_edges = matches.filter("profile != other_profile").select(
        "other_profile", "profile", "evidence"
    )
    edges = matches.select("profile", "other_profile", "evidence").union(reverse_edges)
    edges = materialize(
        edges.join(pivots, "profile").join(
            pivots.toDF("other_profile", "other"), "other_profile"
        )
    )
    candidates = join_parent(representatives, edges, ["profile"], spread_by=["id"])
    has_conflict = arrays_overlap("marks", "other.marks")
    has_pivot_conflict = (col("pivot.id") != col("other.id")) & arrays_overlap(
        "pivot.marks", "other.marks"
    )

    other_records = representatives.select(
        col("profile").alias("other_profile"), record.alias("other")
    )
    unresolved = materialize(
        candidates.filter(has_conflict | has_pivot_conflict).drop("pivot", "other")
    )
    fallback_links = join_parent(
        other_records, unresolved, ["other_profile"], spread_by=["other"]
    ).filter(~has_conflict)
    columns = ["id", col("other.id").alias("other_id"), "evidence", "profile", "marks"]
    links = materialize(
        candidates.filter(~has_conflict)
        .select(*columns)
        .union(fallback_links.select(*columns))
    )

    best_links = links.groupBy("profile", "marks").agg(
        F.max(struct("evidence", "other_id")).alias("best")
    )
    member_links = join_parent(
        members, materialize(best_links), ["profile", "marks"], spread_by=["id"]
    )
    all_links = links.drop("profile", "marks").union(
        member_links.select("id", "best.other_id", "best.evidence")
    )
    ordered_ids = least("id", "other_id").alias("id"), greatest("id", "other_id").alias(
        "other_id"
    )
    return all_links.groupBy(*ordered_ids).agg(F.max("evidence").alias("evidence"))


def match_probability(weight: Column, n_records: int) -> Column:
    """Convert a match weight to a probability, assuming a prior of about one true match per record.

    Larger datasets produce more chance agreements, so a match requires a higher weight.
    """
    return 1 / (1 + n_records * F.pow(lit(2.0), -weight))
