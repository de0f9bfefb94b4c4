"""Versioned tables backed by immutable Parquet folders and a commit log."""

from cartlake.tables.lake import Lake
from cartlake.tables.table import Staged, Table
from cartlake.tables.versions import (
    ConcurrentWriteError,
    DuplicateKeyError,
    SchemaMismatchError,
    TableNotFoundError,
    UnknownVersionError,
    Version,
)

__all__ = [
    "ConcurrentWriteError",
    "DuplicateKeyError",
    "Lake",
    "SchemaMismatchError",
    "Staged",
    "Table",
    "TableNotFoundError",
    "UnknownVersionError",
    "Version",
]
