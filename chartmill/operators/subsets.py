"""Schema subsetting that preserves referential integrity."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, shiftrightunsigned, when, xxhash64

from chartmill.operators.frames import union_all
from chartmill.operators.joins import parents_with_children
from chartmill.operators.keys import ForeignKey
from chartmill.session import run_concurrently


def _find_reachable_tables(
    start_tables: set[str], edges: Sequence[tuple[str, str]]
) -> set[str]:
    visited = set(start_tables)
    while (
        frontier := {target for source, target in edges if source in visited} - visited
    ):
        visited |= frontier
    return visited


def build_referential_subset(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    root: str,
    condition: Column,
    store: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
) -> dict[str, DataFrame]:
    """Build a referentially consistent subset, starting from the ``root`` rows that match ``condition``.

    Descendants of the root retain the rows that reference selected rows. Ancestor tables retain the rows that
    any selected row references, so every foreign key that resolved before still does. Unrelated tables are
    omitted. ``store`` may persist each table and return the stored copy; subsequent tables are then filtered
    against that smaller copy.
    """
    applicable_fks = [
        fk for fk in foreign_keys if fk.child in tables and fk.parent in tables
    ]
    root_and_descendants = _find_reachable_tables(
        {root}, [(fk.parent, fk.child) for fk in applicable_fks]
    )
    included_tables = _find_reachable_tables(
        root_and_descendants, [(fk.child, fk.parent) for fk in applicable_fks]
    )
    descendant_fks = [fk for fk in applicable_fks if fk.parent in root_and_descendants]
    ancestor_fks = [
        fk
        for fk in applicable_fks
        if fk.child in included_tables and fk.parent not in root_and_descendants
    ]
    subsets: dict[str, DataFrame] = {}

    def subset_table(name: str) -> DataFrame:
        df = tables[name].filter(condition) if name == root else tables[name]
        for fk in descendant_fks:
            if fk.child == name:
                df = fk.resolved(df, subsets[fk.parent])
        if referencing_fks := [fk for fk in ancestor_fks if fk.parent == name]:
            key = referencing_fks[0].parent_column
            referenced_keys_df = union_all(
                subsets[fk.child].select(col(fk.column).alias(key))
                for fk in referencing_fks
            )
            df = parents_with_children(df, referenced_keys_df, [key])
        return store(name, df.select(*tables[name].columns))

    sorter = TopologicalSorter({root: ()})
    for fk in descendant_fks:
        sorter.add(fk.child, fk.parent)
    for fk in ancestor_fks:
        sorter.add(fk.parent, fk.child)
    sorter.prepare()
    while ready := sorter.get_ready():
        results = run_concurrently(
            tables[root].sparkSession, [partial(subset_table, name) for name in ready]
        )
        subsets.update(zip(ready, results, strict=True))
        sorter.done(*ready)
    return subsets


def sample_tier(key: str, tiers: Sequence[int], seed: int) -> Column:
    """Return the largest ``k`` in ``tiers`` whose one-in-``k`` sample contains the row, or 1 if none does.

    Sampling uses a hash of the key, so the samples are nested and deterministic for a given seed.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    return greatest(lit(1), *(when(key_hash <= (2**63 - 1) // k, k) for k in tiers))
