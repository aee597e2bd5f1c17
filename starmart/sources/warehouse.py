"""Versioned Parquet tables updated with the write-audit-publish pattern.

A load writes each table to a new directory, ``<layer>/<table>/table_version=<id>``, and validates
it there. Publishing then commits a small manifest to ``_catalog`` listing every table's active
directories. Readers use the latest manifest, so loads are atomic and a table can be overwritten
from its own rows. A load is rejected if a table it used was replaced concurrently. Superseded
directories remain until ``sources.retention`` expires them.
"""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import BooleanType, StructType

from starmart.operators.changes import (
    upsert_layers,
    replace_and_repartition,
    replace_by_key,
)
from starmart.operators.constraints import Constraints, enforce_constraints
from starmart.operators.sizing import repartition_for_write
from starmart.parallel import run_concurrently
from starmart.scratch import new_scratch_path, scratch_scope
from starmart.sources.files import Folder

_log = logging.getLogger(__name__)
_publish_lock = threading.Lock()

VERSION_PREFIX = "table_version="
CATALOG, RUNS = "_catalog", "_runs"
COMPLETION_MARKER = "finished.json"

# Marks a key as deleted in a delta layer.
TOMBSTONE_COLUMN = "_deleted"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``name`` is '<layer>.<table>'. Rows are cast to the DDL schema in ``columns``, if given.
    ``partition_by`` names a low-cardinality integer column, such as the year. Each file in a
    partition is sorted by ``sort_by``, which enables data skipping for filters on those columns.

    ``referenced_by`` names a table with foreign keys to this one. Unless both are published
    together, every existing combination of the ``identity`` columns must be preserved.
    """

    name: str
    columns: str | None = None
    constraints: Constraints | None = None
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    identity: tuple[str, ...] = ()
    referenced_by: str | None = None


class LoadRejectedError(RuntimeError):
    """Raised when publishing a load would leave the warehouse's tables inconsistent."""


class TablePart(NamedTuple):
    """A directory of active data files: a whole table version or one of its partitions."""

    version: str
    column: str | None = None
    value: int | None = None

    @property
    def path(self) -> str:
        """The path relative to the table directory."""
        value = _NULL_PARTITION if self.value is None else self.value
        return f"{self.version}/{self.column}={value}" if self.column else self.version


class CatalogEntry(NamedTuple):
    """Catalog metadata for a table, or for a non-table artifact if there is no schema.

    If ``keys`` is set, the parts are delta layers: later rows supersede earlier ones by key.
    ``batch`` is the ID of the last micro-batch applied by a stream.
    """

    parts: list[TablePart]
    schema: dict | None = None
    keys: list[str] | None = None
    batch: int | None = None


class TableReader(ABC):
    """Read access to the tables of a warehouse or an in-progress load."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = folder
        self.location = folder.root

    @abstractmethod
    def _entries(self) -> dict[str, CatalogEntry]:
        """Return the catalog entries, keyed by name."""

    def __contains__(self, table: Table) -> bool:
        return table.name in self._entries()

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(name for name, entry in self._entries().items() if entry.schema)

    def read(
        self, table: Table, partitions: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later loads."""
        entry = self.entry(table.name)
        selected_parts = [
            part
            for part in entry.parts
            if partitions is None or part.value in partitions
        ]
        return self._rows(table.name, entry._replace(parts=selected_parts))

    def schema(self, table: Table) -> StructType:
        """Return the table's schema without reading its data files."""
        return StructType.fromJson(self.entry(table.name).schema)

    def parts(self, table: Table) -> list[TablePart]:
        """Return the table's directories and partition values without reading its data files."""
        return self.entry(table.name).parts

    def path(self, name: str) -> str:
        """Return the directory containing the current files saved under ``name``."""
        (part,) = self.entry(name).parts
        return self.url(name, part.path)

    def url(self, name: str, path: str = "") -> str:
        """Return the full URL of a path relative to a table or artifact directory."""
        return self.folder.url(f"{table_dir(name)}/{path}")

    def entry(self, name: str) -> CatalogEntry:
        """Return the catalog entry for ``name``."""
        entries = self._entries()
        if name not in entries:
            raise LookupError(f"Nothing is published as {name} in {self.location}")
        return entries[name]

    def _rows(self, name: str, entry: CatalogEntry) -> DataFrame:
        if entry.keys:
            return (
                self._overlaid(name, entry)
                .where(isnull(TOMBSTONE_COLUMN))
                .drop(TOMBSTONE_COLUMN)
            )
        return self._scan(name, entry.parts, StructType.fromJson(entry.schema))

    def _overlaid(self, name: str, entry: CatalogEntry) -> DataFrame:
        schema = StructType.fromJson(entry.schema).add(TOMBSTONE_COLUMN, BooleanType())
        return upsert_layers(
            [self._scan(name, [part], schema) for part in entry.parts], entry.keys
        )

    def _scan(self, name: str, parts: list[TablePart], schema: StructType) -> DataFrame:
        if not parts:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns)
        paths = [self.url(name, part.path) for part in parts]
        df = self.spark.read.load(paths, "parquet", schema, basePath=self.url(name))
        return df.selectExpr(*(f"`{column}`" for column in schema.names))


class Warehouse(TableReader):
    """The tables published at ``location``, by default a new directory on shared scratch storage."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(
            spark, Folder(spark, location or new_scratch_path(spark, "warehouse"))
        )

    def load(self, run_id: str | None = None) -> Load:
        """Begin a load. Passing the ``run_id`` of an earlier attempt resumes it."""
        return Load(self, run_id)

    def snapshot(self) -> TableReader:
        """Return a snapshot for consistent reads across multiple tables."""
        return Load(self)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write, validate and publish a single table, and return the stored rows."""
        load = self.load()
        load.write(table, rows)
        load.publish()
        return load.read(table)

    def attach(self, table: Table, schema: StructType) -> str:
        """Publish a table backed by a streaming file sink and return the sink's output path."""
        self._publish(
            {
                table.name: CatalogEntry(
                    [TablePart(f"{VERSION_PREFIX}stream")], schema.jsonValue()
                )
            },
            {},
        )
        return self.path(table.name)

    def progress_folder(self, run_id: str) -> str:
        """Return the directory where a resumable load records its completed steps."""
        return self.folder.url(f"{RUNS}/{run_id}")

    def in_use(self) -> list[str]:
        """Return the version directories referenced by the latest manifest."""
        entries = self._entries().items()
        return sorted(
            {self.url(name, p.version) for name, entry in entries for p in entry.parts}
        )

    def _entries(self) -> dict[str, CatalogEntry]:
        return self._catalog()[1]

    def _catalog(self) -> tuple[int, dict[str, CatalogEntry]]:
        latest_manifest = self.folder.last_name(f"{CATALOG}/*.json")
        if latest_manifest is None:
            return 0, {}
        content = self.folder.read_json(f"{CATALOG}/{latest_manifest}")
        return int(latest_manifest.removesuffix(".json")), parse_entries(content)

    def _publish(
        self,
        changes: dict[str, CatalogEntry],
        expected_entries: dict[str, CatalogEntry | None],
    ) -> None:
        """Commit the next manifest, retrying if another process commits that version first."""
        with _publish_lock:
            while True:
                version, entries = self._catalog()
                for name, expected in expected_entries.items():
                    if entries.get(name) not in (expected, changes.get(name)):
                        raise LoadRejectedError(
                            f"{name} was replaced while this load was using it"
                        )
                if self.folder.create_json(
                    f"{CATALOG}/{version + 1:012d}.json", entries | changes
                ):
                    return


class Load(TableReader):
    """An isolated warehouse transaction whose writes become visible atomically on publish."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        super().__init__(warehouse.spark, warehouse.folder)
        if run_id and "/" in run_id:
            raise ValueError(f"A run id names one folder, unlike {run_id!r}")
        self.warehouse = warehouse
        self._run_id = run_id
        self._before = warehouse._entries()
        self._used: dict[str, CatalogEntry] = {}
        self._written: dict[str, CatalogEntry] = {}
        self._referenced: set[Table] = set()
        self._scans: dict[tuple, DataFrame] = {}

    def write(self, table: Table, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite a table. Raises ``ConstraintViolation`` if the rows violate its constraints.

        Set ``gathered`` to skip the shuffle when each partition's rows are already co-located.
        """
        self._write(table, rows, [], gathered)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if it does not exist."""
        self._write(table, rows, kept=self._parts_if_any(table))
        self._compact(table)

    def upsert(
        self,
        table: Table,
        keys: Sequence[str],
        rows: DataFrame,
        deleted: DataFrame | None = None,
    ) -> None:
        """Upsert rows by their unique ``keys`` and delete the keys in ``deleted``.

        The table must be unpartitioned. Only the changes are written, as a merge-on-read delta layer.
        """
        existing_parts = self._parts_if_any(table)
        changes = rows
        if deleted is not None:
            tombstones = deleted.select(*keys, lit(True).alias(TOMBSTONE_COLUMN))
            changes = rows.unionByName(tombstones, allowMissingColumns=True)
        parts = [*existing_parts, *self._write_parts(table, changes)]
        self._accept(table, CatalogEntry(parts, rows.schema.jsonValue(), list(keys)))
        self._compact(table)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[int | None],
        gathered: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``rows``, keeping the other partitions' files."""
        retained_parts = [
            part for part in self._parts_if_any(table) if part.value not in partitions
        ]
        self._write(table, rows, retained_parts, gathered)

    def merge(
        self, table: Table, keys: DataFrame, replacements: DataFrame
    ) -> list[int | None]:
        """Replace the rows matching ``keys`` with ``replacements``, creating the table if needed.

        Unlike ``upsert``, this is copy-on-write, so it suits read-heavy tables. For a partitioned
        table, ``keys`` must include the partition column. Only the affected partitions are read
        and rewritten, and their values are returned.
        """
        affected_partitions = []
        if table.partition_by:
            affected_partitions = (
                keys.select(table.partition_by).distinct().toArrow()[0].to_pylist()
            )
        if table not in self:
            self.write(table, replacements)
        elif table.partition_by:
            existing_df = self.read(table, affected_partitions)
            merged_df = replace_and_repartition(
                existing_df, keys, replacements, table.partition_by
            )
            self.replace_partitions(
                table, merged_df, affected_partitions, gathered=True
            )
        else:
            self.write(table, replace_by_key(self.read(table), keys, replacements))
        return affected_partitions

    def save(self, name: str, write_files: Callable[[str], None]) -> None:
        """Overwrite a non-table artifact, such as a model. ``write_files`` takes the output path."""
        self._written[name] = CatalogEntry(
            [TablePart(self._new_version(name, write_files))]
        )

    def mark_batch(self, table: Table, batch_id: int) -> None:
        """Record ``batch_id`` as the last micro-batch applied to the table."""
        self._written[table.name] = self.entry(table.name)._replace(batch=batch_id)

    def step(self, name: str, *actions: Callable[[Load], object]) -> None:
        """Run the actions concurrently, unless an earlier attempt at this run completed them.

        A step is checkpointed only after all its tables are written and validated, so partial
        output from a failed step is never read. Scratch tables are scoped to the step.
        """
        checkpoint_path = f"{RUNS}/{self._run_id}/{name}.step"
        if self._run_id and self.folder.exists(checkpoint_path):
            _log.info("Step %s was finished by an earlier attempt", name)
            read_entries, written_entries = map(
                parse_entries, self.folder.read_json(checkpoint_path)
            )
            self._used.update(read_entries)
            self._written.update(written_entries)
            return
        _log.info("Running step %s", name)
        with scratch_scope():
            run_concurrently(self.spark, *(partial(action, self) for action in actions))
        if self._run_id and not self.folder.create_json(
            checkpoint_path, [self._used, self._written]
        ):
            raise RuntimeError(
                f"Another process is running {self._run_id} at the same time"
            )

    def publish(self) -> None:
        """Commit all writes atomically, or raise ``LoadRejectedError``."""
        for table in self._referenced:
            self._require_identities(table)
        replaced_entries = {name: self._before.get(name) for name in self._written}
        self.warehouse._publish(self._written, replaced_entries | self._used)
        self._before, self._used = self._entries(), {}

    def finish(self) -> None:
        """Mark this run as complete, so it no longer needs to be resumable."""
        if self._run_id:
            self.folder.create_json(f"{RUNS}/{self._run_id}/{COMPLETION_MARKER}", True)

    def is_finished(self) -> bool:
        """Return whether this run is already marked as complete."""
        return bool(self._run_id) and self.folder.exists(
            f"{RUNS}/{self._run_id}/{COMPLETION_MARKER}"
        )

    def entry(self, name: str) -> CatalogEntry:
        """Return the catalog entry for ``name`` and track it for conflict detection on publish."""
        catalog_entry = super().entry(name)
        if name not in self._written:
            self._used.setdefault(name, catalog_entry)
        return catalog_entry

    def _entries(self) -> dict[str, CatalogEntry]:
        return self._before | self._written

    def _rows(self, name: str, entry: CatalogEntry) -> DataFrame:
        # Opening a table lists all its files, so reuse the DataFrame within a load.
        cache_key = (name, *entry.parts)
        if cache_key not in self._scans or not entry.parts:
            self._scans[cache_key] = super()._rows(name, entry)
        return self._scans[cache_key]

    def _parts_if_any(self, table: Table) -> list[TablePart]:
        return self.parts(table) if table in self else []

    def _new_version(self, name: str, write_files: Callable[[str], None]) -> str:
        path = self.folder.claim(f"{table_dir(name)}/{VERSION_PREFIX}v")
        write_files(self.folder.url(path))
        return path.rpartition("/")[2]

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        kept: list[TablePart],
        gathered: bool = False,
    ) -> None:
        if table.columns:
            rows = _cast_to_schema(rows, StructType.fromDDL(table.columns))
        if table.partition_by and not gathered:
            rows = repartition_for_write(rows, table.partition_by)
        parts = [*kept, *self._write_parts(table, rows)]
        self._accept(table, CatalogEntry(parts, rows.schema.jsonValue()))

    def _accept(self, table: Table, entry: CatalogEntry) -> None:
        if table.constraints:
            enforce_constraints(
                table.name, self._rows(table.name, entry), table.constraints
            )
        if table.referenced_by:
            self._referenced.add(table)
        self._written[table.name] = entry

    def _write_parts(self, table: Table, rows: DataFrame) -> list[TablePart]:
        name, column = table.name, table.partition_by
        if not column:
            output_df = (
                rows.sortWithinPartitions(*table.sort_by) if table.sort_by else rows
            )
            return [TablePart(self._new_version(name, output_df.write.parquet))]
        output_df = rows.sortWithinPartitions(column, *table.sort_by)
        version = self._new_version(name, output_df.write.partitionBy(column).parquet)
        partition_dirs = self.folder.names(f"{table_dir(name)}/{version}/{column}=*")
        values = (dir_name.partition("=")[2] for dir_name in partition_dirs)
        return [
            TablePart(version, column, None if v == _NULL_PARTITION else int(v))
            for v in values
        ]

    def _compact(self, table: Table) -> None:
        """Compact the newest parts so that each part is larger than all later parts combined.

        This keeps both the part count and write amplification logarithmic in the table size.
        """
        entry = self._written[table.name]
        sizes = [
            self.folder.size(f"{table_dir(table.name)}/{part.path}")
            for part in entry.parts
        ]
        candidates = (
            i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        )
        if (start := next(candidates, None)) is None:
            return
        # Tombstones must be retained while an older layer may still contain their keys.
        read = self._overlaid if entry.keys and start else self._rows
        entry_to_compact = entry._replace(parts=entry.parts[start:])
        compacted_parts = self._write_parts(table, read(table.name, entry_to_compact))
        self._written[table.name] = entry._replace(
            parts=[*entry.parts[:start], *compacted_parts]
        )

    def _require_identities(self, table: Table) -> None:
        name, child_name = table.name, table.referenced_by
        if (
            name in self._before
            and child_name in self._before
            and child_name not in self._written
        ):
            previous_df = self._rows(name, self._before[name])
            if not previous_df.join(
                self.read(table), list(table.identity), "left_anti"
            ).isEmpty():
                raise LoadRejectedError(
                    f"{name} would change keys that {child_name} uses; load both together"
                )


def table_dir(name: str) -> str:
    """Return a table's directory relative to the warehouse root."""
    return name.replace(".", "/")


def parse_entries(content: dict) -> dict[str, CatalogEntry]:
    """Deserialize catalog entries from parsed JSON, keyed by name."""
    return {
        name: CatalogEntry([TablePart(*part) for part in parts], *rest)
        for name, (
            parts,
            *rest,
        ) in content.items()
    }


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.selectExpr(
        *(f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in schema)
    )
