"""A data lake of versioned tables in three medallion layers, optionally registered in Spark's catalog."""

import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.session import create_small_dataframe, new_work_folder
from cartlake.sources.folders import Folder
from cartlake.tables.table import Table

LAYERS = ("bronze", "silver", "gold")

# Tables may use custom namespaces besides the layers, except for names reserved for the lake's other folders.
_TABLE_NAME = re.compile(
    r"(?!(?:models|checkpoints|namespaces)\.)[a-z][a-z0-9_]*\._?[a-z][a-z0-9_]*"
)


class Lake:
    """The tables, models and streaming checkpoints under one root folder.

    With ``in_catalog``, each layer is registered as a namespace in Spark's catalog and each table as a view in it,
    so that ``spark.table("gold.gold_events")`` and plain SQL work. ``prefix`` is prepended to namespace
    names so that multiple lakes can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        in_catalog: bool = True,
        prefix: str = "",
    ):
        if not re.fullmatch(r"([a-z][a-z0-9_]*)?", prefix):
            raise ValueError(
                f"a prefix takes lower-case letters, digits and underscores, not {prefix!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root)
        self._in_catalog = in_catalog
        self._prefix = prefix
        if in_catalog:
            self.create_layers()

    @classmethod
    def scratch(cls, spark: SparkSession, *, in_catalog: bool = False) -> "Lake":
        """Create an empty lake in the shared work area, with a unique prefix to avoid name collisions."""
        prefix = f"scratch_{uuid.uuid4().hex[:8]}_"
        return cls(
            spark, new_work_folder(spark, "lake"), in_catalog=in_catalog, prefix=prefix
        )

    def path(self, *segments: str) -> str:
        """Join path segments onto the lake's root path."""
        return "/".join([self.root.path, *segments])

    def create_layers(self, layers: Sequence[str] = LAYERS) -> list[str]:
        """Create each layer's namespace if it does not exist, and return the namespace names."""
        for layer in layers:
            # Keep the namespace location separate from table data, so dropping a namespace can't delete the data.
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._prefix}{layer} LOCATION :location",
                {"location": self.path("namespaces", layer)},
            )
        return [self._prefix + layer for layer in layers]

    def table(self, name: str) -> Table:
        """Return a handle to the table ``layer.name``, which need not exist yet. Custom namespaces are also supported."""
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(
                f"a table is named like 'gold.daily_revenue', not {name!r}"
            )
        namespace = name.partition(".")[0]
        if self._in_catalog and namespace not in LAYERS:
            self.create_layers([namespace])
        return Table(
            self.spark,
            self.root,
            name,
            self._prefix + name if self._in_catalog else None,
        )

    def tables(self) -> list[Table]:
        """List existing tables, medallion layers first. Internal tables, prefixed with ``_``, are excluded."""
        namespaces = dict.fromkeys([*LAYERS, *self.root.find("*")])
        names = [
            table_dir.replace("/", ".")
            for namespace in namespaces
            for table_dir in self.root.find(f"{namespace}/[a-z]*")
        ]
        tables = [self.table(name) for name in names if _TABLE_NAME.fullmatch(name)]
        return [table for table in tables if table.exists()]

    def attach(self, name: str, path: str, schema: StructType) -> str:
        """Register Parquet data outside the lake as an external table, without copying it. Return its SQL name."""
        sql_name = self._sql_name(self.table(name))
        self.spark.catalog.createTable(
            sql_name, Folder(self.spark, path).path, "parquet", schema
        )
        return sql_name

    def publish(self) -> None:
        """Register all existing tables in the catalog. Needed when a new session starts with an empty catalog."""
        for table in self.tables():
            table.publish()

    def describe(self) -> DataFrame:
        """Return one row per table column: ``layer``, ``table_name``, ``column_no``, ``col_name`` and ``data_type``."""
        columns = [
            (*table.name.split("."), column_no, col_name, data_type)
            for table in self.tables()
            for column_no, (col_name, data_type) in enumerate(
                table.read().dtypes, start=1
            )
        ]
        ddl = "layer string, table_name string, column_no int, col_name string, data_type string"
        return create_small_dataframe(self.spark, columns, ddl)

    def sql(self, text: str, **parameters: Any) -> DataFrame:
        """Run SQL with named parameters, which are bound rather than interpolated into the query.

        A literal value binds to ``:name``. A ``Table`` binds its current version to ``IDENTIFIER(:name)``. A DataFrame,
        such as ``table.read(0)`` for an earlier version, binds its rows the same way.
        """
        temp_views = {}
        for name, value in parameters.items():
            if isinstance(value, Table | DataFrame):
                temp_views[name] = f"{name}_{uuid.uuid4().hex}"
                (value.read() if isinstance(value, Table) else value).createTempView(
                    temp_views[name]
                )
        try:
            return self.spark.sql(text, parameters | temp_views)
        finally:
            for view_name in temp_views.values():
                self.spark.catalog.dropTempView(view_name)

    @staticmethod
    def _sql_name(table: Table) -> str:
        if not table.sql_name:
            raise ValueError(
                f"{table.name} has no name in SQL; open its lake with in_catalog=True"
            )
        return table.sql_name
