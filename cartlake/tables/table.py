"""A versioned table where every write commits a new version.

A write first saves its rows to a new Parquet folder, then commits a small metadata record listing the folders of
the new version. As a result, failed writes are invisible to readers, a table can be overwritten by a query on
itself, appends rewrite no data and restores copy no data. Files are never deleted. A table supports only one
writer at a time.

A table can be partitioned by a low-cardinality column. Each write then creates one folder per value, so a job can
read or overwrite specific days or buckets without touching the others.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial
from itertools import chain, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when
from pyspark.sql.types import StructType

from cartlake.operators.diff import diff_rows
from cartlake.operators.merge import find_duplicate_keys, upsert_rows
from cartlake.schemas import select_fields
from cartlake.session import run_concurrently, create_small_dataframe
from cartlake.sources.folders import Folder, Journal
from cartlake.tables.versions import (
    HISTORY_SCHEMA,
    ConcurrentWriteError,
    DuplicateKeyError,
    Part,
    SchemaMismatchError,
    TableNotFoundError,
    UnknownVersionError,
    Version,
    require_columns,
)
from cartlake.tables.views import build_view_query

Marks = dict[str, Any]

# Compact a partition once it has MERGE_FAN_IN similarly sized parts. Parts that reach FULL_PART_ROWS are skipped.
MERGE_FAN_IN = 8
FULL_PART_ROWS = 10_000_000

# Partitions with at least SEPARATE_JOB_MIN_ROWS rows to compact get their own shuffle-free job,
# which writes files of about MERGED_FILE_ROWS rows.
SEPARATE_JOB_MIN_ROWS = 10_000
MERGED_FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class Staged:
    """Written but uncommitted data, invisible to readers until passed to ``replace`` or ``append``."""

    schema: StructType
    parts: list[Part]
    layout: str | None = None

    @property
    def row_count(self) -> int:
        """The number of staged rows."""
        return sum(part.row_count for part in self.parts)

    @property
    def keys(self) -> set[str | None]:
        """The partition keys of the staged parts."""
        return {part.key for part in self.parts}

    def select(self, *columns: str) -> "Staged":
        """Project the staged data onto the given columns."""
        parts = [replace(part, columns=list(columns)) for part in self.parts]
        return replace(self, schema=select_fields(self.schema, *columns), parts=parts)


def collect_part_keys(rows: DataFrame, layout: str) -> set[str]:
    """Collect the distinct partition keys for a low-cardinality column, such as a day or bucket."""
    return {key for (key,) in rows.select(part_key_column(layout)).distinct().collect()}


def part_key_column(layout: str) -> Column:
    """Return an expression for a row's partition key."""
    return coalesce(col(layout).cast("string"), lit("null"))


def _select_parts_to_compact(parts: list[Part]) -> list[Part]:
    tiers = defaultdict(list)
    for part in parts:
        if part.row_count < FULL_PART_ROWS:
            tiers[part.key, int(math.log(part.row_count, MERGE_FAN_IN))].append(part)
    return [
        part for tier in tiers.values() if len(tier) >= MERGE_FAN_IN for part in tier
    ]


def _find_large_key_groups(parts: list[Part]) -> list[list[Part]]:
    by_key = defaultdict(list)
    for part in parts:
        if part.key is not None:
            by_key[part.key].append(part)
    return [
        group
        for group in by_key.values()
        if sum(part.row_count for part in group) >= SEPARATE_JOB_MIN_ROWS
    ]


class Table:
    """A versioned table. Use ``Lake.table`` to get an instance.

    Write methods accept progress checkpoints as ``marks`` (see ``Version``) and record any extra keyword
    arguments in the table history as operation parameters.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, name: str, sql_name: str | None = None
    ):
        self.spark = spark
        self.name = name
        self.sql_name = sql_name
        self._root = root
        self._home = name.replace(".", "/")
        self._journal = Journal(root, f"{self._home}/history")

    def version_count(self) -> int:
        """Return the number of versions. Versions are numbered consecutively from 0."""
        return self._journal.count()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version_count() > 0

    def version(self, version_no: int | None = None) -> Version:
        """Return the metadata for a version, defaulting to the current one."""
        count = self.version_count()
        if count == 0:
            raise TableNotFoundError(f"{self.name} doesn't exist in {self._root.path}")
        if version_no is None:
            version_no = count - 1
        if not 0 <= version_no < count:
            raise UnknownVersionError(
                f"{self.name} has versions 0 to {count - 1}, not {version_no}"
            )
        return Version.from_json(self._journal.read(version_no))

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the current value of a progress checkpoint."""
        current = self._current()
        return current.marks.get(name, default) if current else default

    def read(
        self,
        version: int | None = None,
        *,
        bookkeeping: bool = False,
        keys: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot using that version's schema. Later writes don't affect the result.

        If ``keys`` is given, parts with other partition keys are pruned. Unpartitioned parts are always read.
        """
        snapshot = self.version(version)
        parts = [
            part
            for part in snapshot.parts
            if keys is None or part.key is None or part.key in keys
        ]
        return self._scan(
            parts, snapshot.schema if bookkeeping else snapshot.public_schema
        )

    def read_added(
        self, since: int, until: int | None = None, *, bookkeeping: bool = False
    ) -> DataFrame | None:
        """Return the rows appended after version ``since``, or None if a later write updated or deleted rows."""
        end_version = self.version(until)
        versions = [
            *map(self.version, range(since, end_version.version_no)),
            end_version,
        ]
        added_parts = []
        for previous, current in pairwise(versions):
            if current.operation == "compact":
                continue
            if current.parts[: len(previous.parts)] != previous.parts:
                return None
            added_parts += current.parts[len(previous.parts) :]
        return self._scan(
            added_parts,
            end_version.schema if bookkeeping else end_version.public_schema,
        )

    def is_unchanged_since(self, version: int) -> bool:
        """Return whether all commits after this version were compactions, which leave the data unchanged."""
        return all(
            self.version(n).operation == "compact"
            for n in range(version + 1, self.version_count())
        )

    def file_count(self, version: int | None = None) -> int:
        """Count the data files in a version without opening them."""
        paths = self._paths(self.version(version).parts)
        return self.spark.read.format("binaryFile").load(paths).count() if paths else 0

    def history(self) -> DataFrame:
        """Return one row per commit, newest first, with its timestamp, user, operation and resulting row count."""
        self.version()
        history_df = self.spark.read.schema(HISTORY_SCHEMA).json(self._journal.path)
        return history_df.orderBy(desc("version_no"))

    def describe(self, version: int | None = None) -> DataFrame:
        """Return ``column_no``, ``col_name`` and ``data_type`` for each stored column, in schema order."""
        columns = [
            (position, *column)
            for position, column in enumerate(self.read(version).dtypes, start=1)
        ]
        return create_small_dataframe(
            self.spark, columns, "column_no int, col_name string, data_type string"
        )

    def diff(
        self, old_version: int, new_version: int, keys: Sequence[str]
    ) -> DataFrame:
        """Return the keys whose rows differ between two versions; see ``diff_rows``."""
        return diff_rows(self.read(old_version), self.read(new_version), keys)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't already exist."""
        if not self.exists():
            self._commit(None, "create", Staged(schema, []), None, {})

    def stage(self, rows: DataFrame, by: str | None = None) -> Staged:
        """Write rows without committing them, so they can be validated first.

        If ``by`` is given, partition by that column, writing one part per value.
        """
        folder = self._new_folder()
        path = f"{self._root.path}/{folder}"
        if by is None:
            rows.write.parquet(path)
            return Staged(rows.schema, self._parts_in(folder, rows))
        rows.withColumn("part_key", part_key_column(by)).write.partitionBy(
            "part_key"
        ).parquet(path)
        counts = (
            self.spark.read.schema("part_key string")
            .parquet(path)
            .groupBy("part_key")
            .count()
            .collect()
        )
        parts = [
            Part(f"{folder}/part_key={key}", count, rows.columns, key)
            for key, count in sorted(counts)
        ]
        return Staged(rows.schema, parts, by)

    def stage_split(self, rows: DataFrame, condition: Column) -> tuple[Staged, Staged]:
        """Stage the rows matching ``condition`` separately from all other rows, in a single pass."""
        folder = self._new_folder()
        tagged_df = rows.withColumn(
            "split_side", when(condition, "met").otherwise("unmet")
        )
        tagged_df.write.partitionBy("split_side").parquet(f"{self._root.path}/{folder}")
        subfolders = [f"{folder}/split_side={side}" for side in ("met", "unmet")]
        matched, unmatched = (
            Staged(rows.schema, self._parts_in(subfolder, rows))
            for subfolder in subfolders
        )
        return matched, unmatched

    def read_staged(self, staged: Staged) -> DataFrame:
        """Read staged rows back from storage."""
        return self._scan(staged.parts, staged.schema)

    def replace(
        self,
        rows: DataFrame | Staged,
        *,
        operation: str = "replace",
        marks: Marks | None = None,
        **parameters: Any,
    ) -> Version:
        """Overwrite the table's data and schema. ``rows`` may be a query on the table itself."""
        base = self._current()
        return self._commit(base, operation, self._staged(rows), marks, parameters)

    def replace_parts(
        self,
        keys: Collection[str],
        rows: DataFrame,
        by: str,
        *,
        marks: Marks | None = None,
        **parameters: Any,
    ) -> Version:
        """Overwrite the partitions in ``keys`` with ``rows``, first partitioning the table on ``by`` if needed."""
        self.lay_out(by)
        base = self._current()
        staged = self.stage(rows, by)
        if base:
            retained = [part for part in base.parts if part.key not in keys]
            staged = Staged(
                self._widen(base.schema, rows.schema, evolve_schema=False),
                retained + staged.parts,
                by,
            )
        return self._commit(
            base, "merge", staged, marks, parameters | {"replaced_keys": len(keys)}
        )

    def append(
        self,
        rows: DataFrame | Staged,
        *,
        evolve_schema: bool = False,
        marks: Marks | None = None,
        **parameters: Any,
    ) -> Version:
        """Append rows, creating the table if needed. Missing columns are read as null.

        New columns require ``evolve_schema``; they are added at the end of the schema and are null for
        existing rows. Type changes are always rejected.
        """
        base = self._current()
        if base is None:
            return self._commit(base, "append", self._staged(rows), marks, parameters)
        schema = self._widen(base.schema, rows.schema, evolve_schema)
        staged = self._staged(rows)
        if base.layout and staged.layout and base.layout != staged.layout:
            raise SchemaMismatchError(
                f"{self.name} is laid out by {base.layout}, not by {staged.layout}"
            )
        content = Staged(
            schema, base.parts + staged.parts, base.layout or staged.layout
        )
        return self._commit(base, "append", content, marks, parameters)

    def upsert(self, source: DataFrame, keys: Sequence[str]) -> Version:
        """Replace rows that match ``source`` on ``keys`` and insert the unmatched source rows.

        Null keys never match. Duplicate keys in ``source`` are rejected because the update would be ambiguous.
        """
        self._widen(self.version().schema, source.schema, evolve_schema=False)
        duplicate_key = find_duplicate_keys(source, keys).first()
        if duplicate_key:
            raise DuplicateKeyError(
                f"the source for {self.name} repeats a key: {duplicate_key.asDict()}"
            )
        merged_df = upsert_rows(self.read(bookkeeping=True), source, keys)
        return self.replace(merged_df, operation="merge", keys=list(keys))

    def delete(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        partitions: dict[str, set[str]] | None = None,
        **parameters: Any,
    ) -> Version:
        """Delete rows in one commit. ``filter_fn`` receives rows with metadata columns and returns those to keep.

        ``partitions`` maps a column to the partition keys that cover all rows to delete. If the table is
        partitioned by that column, other partitions are neither read nor rewritten.
        """
        base = self.version()
        keys = (partitions or {}).get(base.layout)
        affected, retained = [], []
        for part in base.parts:
            (
                affected
                if keys is None or part.key is None or part.key in keys
                else retained
            ).append(part)
        staged = self.stage(filter_fn(self._scan(affected, base.schema)), base.layout)
        require_columns(staged.schema, base.schema, self.name)
        return self._commit(
            base,
            "delete",
            Staged(base.schema, retained + staged.parts, base.layout),
            None,
            parameters,
        )

    def restore(self, version: int) -> Version:
        """Restore the data, schema and checkpoints of an earlier version as a new version."""
        target = self.version(version)
        base = replace(self.version(), marks=target.marks)
        content = Staged(target.schema, target.parts, target.layout)
        return self._commit(
            base, "restore", content, None, {"version": version}, version
        )

    def compact(self) -> Version:
        """Compact small files from repeated appends into fewer, larger files without changing the data.

        Full parts are skipped, so the cost scales with the appended data rather than the table size.
        """
        base = self.version()
        return self._rewrite(
            base,
            [part for part in base.parts if part.row_count < FULL_PART_ROWS],
            base.layout,
        )

    def compact_small_parts(self) -> None:
        """Run size-tiered compaction on any accumulated small parts without changing the data.

        Merging only similarly sized parts limits write amplification while keeping few parts per partition.
        """
        base = self._current()
        while base and (parts_to_compact := _select_parts_to_compact(base.parts)):
            base = self._rewrite(base, parts_to_compact, base.layout)

    def lay_out(self, by: str) -> None:
        """Rewrite any parts not yet partitioned by the given column without changing the data."""
        base = self._current()
        if base and (
            parts_to_rewrite := [
                part for part in base.parts if part.key is None or base.layout != by
            ]
        ):
            self._rewrite(base, parts_to_rewrite, by)

    def publish(self) -> None:
        """Point the table's catalog view, if it has one, at the current version."""
        if self.sql_name:
            query = build_view_query(self._root.path, self.version())
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name} AS {query}")

    def _rewrite(self, base: Version, parts: list[Part], by: str | None) -> Version:
        large_groups = _find_large_key_groups(parts) if by == base.layout else []
        jobs = [partial(self._merge, group, base.schema) for group in large_groups]
        merged_keys = {group[0].key for group in large_groups}
        if remaining_parts := [part for part in parts if part.key not in merged_keys]:
            rows = self._scan(remaining_parts, base.schema).hint(
                "rebalance", *filter(None, [by])
            )
            jobs.insert(0, lambda: self.stage(rows, by).parts)
        job_results = run_concurrently(
            self.spark, *jobs, at_most=self.spark.sparkContext.defaultParallelism
        )
        rewritten_folders = {part.folder for part in parts}
        retained = [part for part in base.parts if part.folder not in rewritten_folders]
        content = Staged(
            base.schema, [*retained, *chain.from_iterable(job_results)], by
        )
        return self._commit(base, "compact", content, None, {"folders": len(parts)})

    def _merge(self, parts: list[Part], schema: StructType) -> list[Part]:
        file_count = min(
            len(parts),
            math.ceil(sum(part.row_count for part in parts) / MERGED_FILE_ROWS),
        )
        staged = self.stage(self._scan(parts, schema).coalesce(file_count))
        return [replace(part, key=parts[0].key) for part in staged.parts]

    def _parts_in(self, folder: str, rows: DataFrame) -> list[Part]:
        row_count = self._root.parquet_rows(folder)
        return [Part(folder, row_count, rows.columns)] if row_count else []

    def _new_folder(self) -> str:
        return f"{self._home}/data/{uuid.uuid4().hex}"

    def _current(self) -> Version | None:
        try:
            return self.version()
        except TableNotFoundError:
            return None

    def _staged(self, rows: DataFrame | Staged) -> Staged:
        return rows if isinstance(rows, Staged) else self.stage(rows)

    def _scan(self, parts: list[Part], schema: StructType) -> DataFrame:
        if not parts:
            return self.spark.range(0).select(
                [lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        return self.spark.read.schema(schema).parquet(*self._paths(parts))

    def _paths(self, parts: list[Part]) -> list[str]:
        return [f"{self._root.path}/{part.folder}" for part in parts]

    def _widen(
        self, existing: StructType, incoming: StructType, evolve_schema: bool
    ) -> StructType:
        require_columns(
            incoming,
            StructType([f for f in existing if f.name in incoming.names]),
            self.name,
        )
        new_fields = [field for field in incoming if field.name not in existing.names]
        existing_names = {name.lower() for name in existing.names}
        for field in new_fields:
            if field.name.lower() in existing_names:
                raise SchemaMismatchError(
                    f"{self.name}: {field.name} differs from a column only in case"
                )
            if not evolve_schema:
                raise SchemaMismatchError(
                    f"{self.name}: {field.name} is new, and evolution wasn't asked for"
                )
        return StructType([*existing, *new_fields])

    def _commit(
        self,
        base: Version | None,
        operation: str,
        content: Staged,
        marks: Marks | None,
        parameters: dict[str, Any],
        restored_version: int | None = None,
    ) -> Version:
        now = datetime.now(timezone.utc)
        version = Version(
            version_no=base.version_no + 1 if base else 0,
            committed_at=max(now, base.committed_at) if base else now,
            user_name=self.spark.sparkContext.sparkUser(),
            operation=operation,
            parameters=json.dumps(parameters, default=str, ensure_ascii=False),
            restored_version=restored_version,
            schema=content.schema,
            parts=content.parts,
            marks=(base.marks if base else {}) | (marks or {}),
            layout=content.layout,
        )
        try:
            self._journal.add(version.version_no, version.to_json())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.name} already has a version {version.version_no}"
            ) from error
        self.publish()
        return version
