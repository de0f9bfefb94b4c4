"""Table version metadata, schema validation, and read and write errors."""

import json
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql.types import LongType, StructType

from cartlake.schemas import TEXT, TIMESTAMP, make_schema

# Version metadata fields that make up the audit trail.
HISTORY_SCHEMA = make_schema(
    version_no=LongType(),
    committed_at=TIMESTAMP,
    user_name=TEXT,
    operation=TEXT,
    parameters=TEXT,
    row_count=LongType(),
    restored_version=LongType(),
)


class TableNotFoundError(LookupError):
    """The table has no committed versions."""


class UnknownVersionError(LookupError):
    """The requested table version does not exist."""


class SchemaMismatchError(ValueError):
    """Columns or types don't match the expected schema."""


class DuplicateKeyError(ValueError):
    """A key that must be unique occurs more than once."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a version during this write."""


def is_metadata_column(column: str) -> bool:
    """Return whether a column is internal job metadata: prefixed with an underscore and hidden from readers."""
    return column.startswith("_")


def column_types(schema: StructType) -> dict[str, str]:
    """Map column names to SQL type strings, ignoring nullability and metadata."""
    return {field.name: field.dataType.simpleString() for field in schema}


def require_columns(
    actual: StructType, expected: StructType | dict[str, str], context: str
) -> None:
    """Raise ``SchemaMismatchError`` if an expected column is missing or has the wrong type."""
    actual_types = column_types(actual)
    expected_types = expected if isinstance(expected, dict) else column_types(expected)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{context}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class Part:
    """An immutable Parquet folder, with a path relative to the lake root.

    ``key`` is the partition value shared by all its rows, as a string. If None, the part is unpartitioned.
    """

    folder: str
    row_count: int
    columns: list[str]
    key: str | None = None


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot after one commit.

    ``marks`` holds job progress checkpoints. They are committed atomically with the data, so the two
    are always in sync. Later versions inherit them.

    ``layout`` is the name of the partition column.
    """

    version_no: int
    committed_at: datetime
    user_name: str
    operation: str
    parameters: str
    restored_version: int | None
    schema: StructType
    parts: list[Part]
    marks: dict[str, Any]
    layout: str | None = None

    @property
    def row_count(self) -> int:
        """The number of rows in the table at this version."""
        return sum(part.row_count for part in self.parts)

    @property
    def public_schema(self) -> StructType:
        """The schema without internal metadata columns."""
        return StructType(
            [field for field in self.schema if not is_metadata_column(field.name)]
        )

    def to_json(self) -> str:
        """Serialize the version metadata as a single line of JSON."""
        return json.dumps(
            vars(self)
            | {
                "committed_at": self.committed_at.isoformat(timespec="microseconds"),
                "row_count": self.row_count,
                "schema": self.schema.jsonValue(),
                "parts": [asdict(part) for part in self.parts],
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Version":
        """Deserialize version metadata produced by ``to_json``."""
        record = json.loads(text)
        del record["row_count"]
        record["committed_at"] = datetime.fromisoformat(record["committed_at"])
        record["schema"] = StructType.fromJson(record["schema"])
        record["parts"] = [
            Part(p["folder"], p["row_count"], p["columns"], p.get("key"))
            for p in record["parts"]
        ]
        return cls(**record)
