"""Infer the schema of a JSON collection and shred its documents into relational tables."""

import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    from_json,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from chartmill.functions.variants import (
    elements_at,
    json_at,
    json_type,
    get_member,
    members_at,
    string_at,
)
from chartmill.operators import json_paths
from chartmill.operators.json_paths import PathSteps
from chartmill.scratch import materialized

cloudpickle.register_pickle_by_value(json_paths)

# An object with more distinct keys than this is treated as a map and stored in a key-value table. The threshold is
# lowered until at most MAX_PATHS paths remain to become columns.
MAX_MEMBERS = 256
MAX_PATHS = 10_000
# Objects and arrays at this nesting depth are stored as JSON strings.
MAX_STEPS = 24
# Catalogs and file systems limit identifier length.
MAX_NAME_LENGTH = 100


def _count_paths(
    texts: DataFrame, spell: Callable, type_of: Callable, max_steps: int | None = None
) -> DataFrame:
    count_fn = partial(
        json_paths.count_paths, spell=spell, type_of=type_of, max_steps=max_steps
    )
    batch_counts_df = texts.mapInArrow(
        count_fn, "path string, json_type string, n_values bigint, n_documents bigint"
    )
    return batch_counts_df.groupBy("path", "json_type").agg(
        *(F.sum(n).alias(n) for n in ("n_values", "n_documents"))
    )


def path_profile(documents: DataFrame, text: str) -> DataFrame:
    """Compute ``n_values`` and ``n_documents`` for each ``path`` and ``json_type`` in a column of valid JSON strings.

    Paths look like ``$.name[].given[]``. Only per-batch counts are shuffled.
    """
    return _count_paths(documents.select(text), json_paths.dotted, json_paths.json_type)


@dataclass
class _Shape:
    """The schema inferred for one JSON path across all documents."""

    scalar_types: set[str] = field(default_factory=set)
    members: dict[str, "_Shape"] = field(default_factory=dict)
    element: "_Shape | None" = None
    is_map: bool = False

    def at(self, steps: Iterable[str | None]) -> "_Shape":
        shape = self
        for step in steps:
            if step is None:
                shape.element = shape.element or _Shape()
            shape = (
                shape.element
                if step is None
                else shape.members.setdefault(step, _Shape())
            )
        return shape

    def flattened(
        self, value: Column, keys: PathSteps = ()
    ) -> Iterator[tuple[PathSteps, Column, "_Shape"]]:
        """Yield ``(keys, value, shape)`` for this node and all nested object fields, without descending into arrays."""
        yield keys, value, self
        for key, shape in sorted(self.members.items()):
            yield from shape.flattened(get_member(value, key), (*keys, key))

    def scalar(self, value: Column) -> Column:
        """Cast to the narrowest lossless type for all scalars seen at this path; objects and arrays become null."""
        types = self.scalar_types
        if "json" in types:
            return json_at(value)
        if types == {"string"}:
            return string_at(value)
        if types in ({"date"}, {"boolean"}):
            return try_variant_get(value, "$", *types)
        if types <= {"bigint", "wide bigint"}:
            return try_variant_get(value, "$", "bigint")
        value_type = json_type(value)
        if types <= {"bigint", "double"}:
            return when(value_type == "number", json_at(value).cast("double"))
        return coalesce(
            string_at(value), when(value_type.isin("number", "boolean"), json_at(value))
        )


def _collapse_map_paths(paths_df: DataFrame, max_members: int) -> DataFrame:
    """Mark objects with more than ``max_members`` distinct keys as ``map`` and drop the paths nested under them."""
    steps = col("steps")
    member_paths_df = paths_df.filter(try_element_at(steps, lit(-1)).isNotNull())
    by_parent = member_paths_df.groupBy(
        F.slice(steps, 1, size(steps) - 1).alias("prefix")
    )
    maps_df = by_parent.agg(count_distinct(steps).alias("n_members")).filter(
        col("n_members") > max_members
    )

    prefixes = transform(
        sequence(lit(0), size(steps)), lambda length: F.slice(steps, 1, length)
    )
    joined_df = paths_df.withColumn("prefix", explode(prefixes)).join(
        maps_df, "prefix", "left"
    )
    min_map_depth = F.min(when(isnotnull("n_members"), size("prefix"))).alias(
        "first_map"
    )
    pruned_df = (
        joined_df.groupBy("steps", "json_type")
        .agg(min_map_depth)
        .filter("first_map IS NULL OR first_map = size(steps)")
    )
    is_map = isnotnull("first_map") & (col("json_type") == "object")
    return pruned_df.select(steps, when(is_map, "map").otherwise(col("json_type")))


def _infer_shape(texts: DataFrame) -> _Shape:
    counts_df = _count_paths(texts, json.dumps, json_paths.storage_type, MAX_STEPS)
    with materialized(
        counts_df.select(from_json("path", "array<string>").alias("steps"), "json_type")
    ) as paths_df:
        max_members = MAX_MEMBERS
        while (
            len(
                path_types := _collapse_map_paths(paths_df, max_members)
                .limit(MAX_PATHS + 1)
                .collect()
            )
            > MAX_PATHS
        ):
            max_members //= 4
    root = _Shape()
    for steps, value_type in path_types:
        shape = root.at(steps)
        if value_type == "map":
            shape.is_map = True
        elif value_type not in ("object", "array", "null"):
            shape.scalar_types.add(value_type)
        elif value_type != "null" and len(steps) == MAX_STEPS:
            shape.scalar_types.add("json")
    return root


def _unique_snake_case_name(
    keys: Collection[str], existing_names: Collection[str]
) -> str:
    """Build a snake_case name from the keys, adding a numeric suffix on collision."""
    joined_keys = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", "_".join(keys)).lower()
    name = base = (
        re.sub(r"[^a-z0-9]+", "_", joined_keys).strip("_")[:MAX_NAME_LENGTH] or "item"
    )
    suffix = 1
    while name in existing_names:
        suffix += 1
        name = f"{base}_{suffix}"
    return name


@dataclass(frozen=True)
class ShreddedTable:
    """One table of a shredded collection, with the source JSON path of each non-key column.

    A child table's key is its parent's key plus either the 1-based array position or the map key.
    """

    name: str
    parent: str | None
    key: list[str]
    paths: dict[str, str]
    rows: DataFrame


def shred(documents: DataFrame, key: str, text: str, name: str) -> list[ShreddedTable]:
    """Shred the ``document`` column, parsed from ``text``, into a root table and one child table per nested array.

    Nested object fields are flattened into columns, with types inferred from all their values. Map-like objects
    become tables of keys and JSON values instead. A path that holds an array in some documents and another type in
    others produces both a table and columns, so no value is lost.
    """
    tables: dict[str, ShreddedTable] = {}

    def add_table(
        table: str,
        parent: str | None,
        table_key: list[str],
        df: DataFrame,
        shape: _Shape,
        path: PathSteps,
    ) -> None:
        flat_fields = list(shape.flattened(col("_item")))
        columns = {column: col(column) for column in table_key}
        paths = {}
        for keys, value, field_shape in flat_fields:
            if field_shape.scalar_types:
                column = _unique_snake_case_name(keys, columns)
                columns[column], paths[column] = field_shape.scalar(
                    value
                ), json_paths.dotted((*path, *keys))
        table_df = df.select(
            *(value.alias(column) for column, value in columns.items())
        )
        tables[table] = ShreddedTable(table, parent, table_key, paths, table_df)

        for keys, value, field_shape in flat_fields:
            if field_shape.element:
                position_col = _unique_snake_case_name(
                    [*(keys or ["item"]), "no"], table_key
                )
                elements_df = df.select(
                    *table_key,
                    posexplode(elements_at(value)).alias(position_col, "_item"),
                )
                numbered_df = elements_df.withColumn(
                    position_col, col(position_col) + 1
                )
                child = _unique_snake_case_name([table, *(keys or ["item"])], tables)
                add_table(
                    child,
                    table,
                    [*table_key, position_col],
                    numbered_df,
                    field_shape.element,
                    (*path, *keys, None),
                )
            if field_shape.is_map:
                map_key_col = _unique_snake_case_name([*keys, "key"], table_key)
                entries_df = df.select(
                    *table_key, explode(members_at(value)).alias(map_key_col, "_item")
                )
                child = _unique_snake_case_name([table, *keys, "entry"], tables)
                add_table(
                    child,
                    table,
                    [*table_key, map_key_col],
                    entries_df,
                    _Shape({"json"}),
                    (*path, *keys, "*"),
                )

    root_df = documents.select(key, col("document").alias("_item"))
    add_table(name, None, [key], root_df, _infer_shape(documents.select(text)), ())
    return list(tables.values())
