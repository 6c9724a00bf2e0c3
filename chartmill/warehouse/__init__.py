"""Catalog tables with key constraints, date partitioning and crash-safe overwrites."""

from chartmill.warehouse.buffered import BufferedTable
from chartmill.warehouse.layout import Layout, Partitioning
from chartmill.warehouse.progress import Journal, load_once
from chartmill.warehouse.schema import WorkSchema
from chartmill.warehouse.table import ConstraintViolation, Table, TableExists

__all__ = [
    "BufferedTable",
    "ConstraintViolation",
    "Journal",
    "Layout",
    "Partitioning",
    "Table",
    "TableExists",
    "WorkSchema",
    "load_once",
]
