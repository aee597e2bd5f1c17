"""CSV exports at stable paths, for tools that don't use the warehouse catalog.

A table is exported to ``exports/<layer>_<table>/part-<number>.csv``. A new export is written to a
staging directory and then replaces the old one file by file. If it has fewer files, the surplus
ones are overwritten with just a header, so no stale records remain once the export completes.
"""

import csv
import io
from collections.abc import Sequence
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc
from pyspark.sql.types import StructType

from starmart.parallel import run_concurrently
from starmart.sources.warehouse import TableReader, Table, Warehouse

_EXPORTS_DIR = "exports"

# Spark's defaults would trim whitespace and escape quotes with a backslash.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null is written as an empty field and the empty string as "". The reader distinguishes them only
# if its nullValue option is set to something else.
_UNUSED_NULL_MARKER = "\0null\0"


class Export(NamedTuple):
    """Export configuration for a table.

    Every file has a header. Rows are sorted by the ``order`` columns across files, in file name
    order; a leading '-' means descending. ``single_file`` writes with one task, so use it only for
    tables of bounded size.
    """

    table: Table
    order: Sequence[str] = ()
    single_file: bool = False


def export_name(table: Table) -> str:
    """Return the table's export name: <layer>_<table>."""
    return table.name.replace(".", "_")


def export_path(warehouse: TableReader, table: Table) -> str:
    """Return the table's export directory, which is stable across loads."""
    return warehouse.folder.url(f"{_EXPORTS_DIR}/{export_name(table)}")


def export_paths(warehouse: TableReader) -> list[str]:
    """List all export directories."""
    return list(
        map(warehouse.folder.url, warehouse.folder.modified(f"{_EXPORTS_DIR}/[^_]*"))
    )


def write_exports(warehouse: Warehouse, *exports: Export) -> None:
    """Overwrite the exports with their tables' published rows. Rerun to recover from a crash."""
    snapshot = warehouse.snapshot()
    run_concurrently(
        warehouse.spark, *(partial(_write, snapshot, export) for export in exports)
    )


def read_export(
    warehouse: TableReader, table: Table, schema: StructType | None = None
) -> DataFrame:
    """Read the table's export as strings, or with a ``schema`` that the headers must match."""
    reader = warehouse.spark.read.options(
        **CSV_OPTIONS,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(export_path(warehouse, table), schema=schema)


def _write(stored: TableReader, export: Export) -> None:
    folder = stored.folder
    df = stored.read(export.table)
    target = f"{_EXPORTS_DIR}/{export_name(export.table)}"
    staging = folder.claim(f"{_EXPORTS_DIR}/_draft-")
    try:
        _apply_export_layout(df, export).write.options(**CSV_OPTIONS).csv(
            folder.url(staging)
        )
        new_files, old_files = (
            folder.names(f"{path}/part-*.csv") for path in (staging, target)
        )
        new_files.sort(key=lambda name: int(name.split("-")[1]))
        for index, (name, _) in enumerate(zip_longest(new_files, old_files)):
            temp_path = (
                f"{staging}/{name}"
                if name
                else folder.draft(f"{staging}/", _format_header(df))
            )
            folder.put(temp_path, f"{target}/part-{index:07d}.csv")
    finally:
        folder.remove(staging)


def _apply_export_layout(df: DataFrame, export: Export) -> DataFrame:
    sort_keys = [
        desc(name[1:]) if name.startswith("-") else asc(name) for name in export.order
    ]
    if export.single_file:
        return (
            df.coalesce(1).sortWithinPartitions(*sort_keys)
            if sort_keys
            else df.coalesce(1)
        )
    return df.orderBy(*sort_keys) if sort_keys else df


def _format_header(df: DataFrame) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=CSV_OPTIONS["lineSep"]).writerow(df.columns)
    return buffer.getvalue()
