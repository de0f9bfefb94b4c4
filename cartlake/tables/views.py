"""Build the catalog view that exposes a table's current version to SQL users."""

from collections import defaultdict

from pyspark.sql.types import StructType

from cartlake.tables.versions import Version


def quote_identifier(identifier: str) -> str:
    """Quote and escape an identifier for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def _build_select_list(schema: StructType, stored_columns: tuple[str, ...]) -> str:
    return ", ".join(
        (
            quote_identifier(field.name)
            if field.name in stored_columns
            else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        )
        for field in schema
    )


def _build_parquet_source(root: str, folders: list[str]) -> str:
    pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
    return "parquet." + quote_identifier(f"{root}/{pattern}")


def build_view_query(root: str, version: Version) -> str:
    """Build the SQL query for a table version. Columns missing from older folders are read as null."""
    folders_by_columns = defaultdict(list)
    for part in version.parts:
        folders_by_columns[tuple(part.columns)].append(part.folder)
    scans = [
        f"SELECT {_build_select_list(version.public_schema, columns)} FROM {_build_parquet_source(root, folders)}"
        for columns, folders in folders_by_columns.items()
    ]
    return (
        " UNION ALL ".join(scans)
        or f"SELECT {_build_select_list(version.public_schema, ())} WHERE false"
    )
