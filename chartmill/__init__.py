"""Migrate, denormalize, load and profile health records on Spark."""

from chartmill.session import build_session
from chartmill.warehouse import (
    ConstraintViolation,
    Layout,
    Partitioning,
    Table,
    TableExists,
    WorkSchema,
)

__all__ = [
    "ConstraintViolation",
    "Layout",
    "Partitioning",
    "Table",
    "TableExists",
    "WorkSchema",
    "build_session",
]
