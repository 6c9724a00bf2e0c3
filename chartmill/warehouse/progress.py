"""Durable progress tracking, so that an interrupted job can resume instead of starting over."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from chartmill.filesystem import (
    list_child_names,
    is_committed,
    read_text,
    write_text_atomic,
)
from chartmill.warehouse.table import Table

log = logging.getLogger(__name__)


class Journal:
    """An append-only log of numbered JSON entries in a folder, where the latest entry is the current state.

    Unlike the default catalog, it persists across sessions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._n_notes = sum(
            name.endswith(".json") for name in list_child_names(spark, folder)
        )

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:06d}.json"

    def last(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        return (
            json.loads(read_text(self._spark, self._path(self._n_notes - 1)))
            if self._n_notes
            else None
        )

    def add(self, entry: dict) -> None:
        """Append an entry atomically."""
        write_text_atomic(self._spark, self._path(self._n_notes), json.dumps(entry))
        self._n_notes += 1


def load_once(
    table: Table, inputs: Sequence[str], load_fn: Callable[[], object]
) -> Table:
    """Call ``load_fn``, which must replace the table, unless the last completed load had the same ``inputs``.

    A load is complete only once it is recorded in the journal. The entry is stored alongside the table's data
    and includes its definition, so a new session with an empty catalog can restore the table from it.
    """
    inputs = [table.full_name, *inputs]
    journal = Journal(table.spark, f"{table.folder}/_loads")
    if (
        (entry := journal.last())
        and entry["inputs"] == inputs
        and is_committed(table.spark, entry["location"])
    ):
        log.info("%s is up to date", table.name)
        if not table.exists() or table.location() != entry["location"]:
            table.restore(entry)
        return table

    load_fn()
    journal.add({"inputs": inputs, **table.definition()})
    return table
