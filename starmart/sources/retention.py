"""Reclaim warehouse storage by expiring stale data and metadata from earlier loads."""

import math
import threading
import time
from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

from starmart.sources.files import Folder
from starmart.sources.warehouse import (
    CATALOG,
    COMPLETION_MARKER,
    RUNS,
    VERSION_PREFIX,
    Warehouse,
    table_dir,
    parse_entries,
)

DEFAULT_GRACE_PERIOD = timedelta(days=1)

_expiry_lock = threading.Lock()


class StalePath(NamedTuple):
    """A warehouse ``path`` that is no longer needed. ``table`` is None for metadata files."""

    path: str
    table: str | None
    bytes: int


def find_stale_paths(
    warehouse: Warehouse, grace_period: timedelta = DEFAULT_GRACE_PERIOD
) -> list[StalePath]:
    """List superseded data directories and metadata files not needed within the grace period.

    Paths needed to resume an interrupted run are never included. Active readers and loads are
    protected only by the grace period, so it must exceed their duration.
    """
    folder = warehouse.folder
    cutoff = time.time() - grace_period.total_seconds()
    referenced, stale = set(), []
    for metadata_path, obsolete_since in _records(folder):
        if obsolete_since <= cutoff:
            stale.append((metadata_path, None))
        else:
            referenced.update(_iter_referenced_folders(folder, metadata_path))
    referenced_parents = {path.rpartition("/")[0] for path in referenced}
    for version, mtime in folder.modified(f"*/*/{VERSION_PREFIX}v*").items():
        if version not in referenced and mtime <= cutoff:
            paths = (
                folder.modified(f"{version}/*=*")
                if version in referenced_parents
                else [version]
            )
            table = ".".join(version.split("/")[:2])
            stale += [(path, table) for path in paths if path not in referenced]
    return [StalePath(path, table, folder.size(path)) for path, table in stale]


def expire_stale_paths(
    warehouse: Warehouse, grace_period: timedelta = DEFAULT_GRACE_PERIOD
) -> list[StalePath]:
    """Delete and return the paths from ``find_stale_paths`` that this process created.

    Paths created by earlier processes are still reported as stale, for the storage owner to delete.
    """
    with _expiry_lock:
        owned = [
            stale
            for stale in find_stale_paths(warehouse, grace_period)
            if warehouse.folder.owns(stale.path)
        ]
        for stale in owned:
            warehouse.folder.remove(stale.path)
    return owned


def _records(folder: Folder) -> Iterator[tuple[str, float]]:
    """Yield each catalog and step file with the time it was superseded or its run completed."""
    catalog_mtimes = folder.modified(f"{CATALOG}/*.json")
    yield from zip(
        catalog_mtimes, [*catalog_mtimes.values(), math.inf][1:], strict=True
    )
    completion_times = folder.modified(f"{RUNS}/*/{COMPLETION_MARKER}")
    for step in folder.modified(f"{RUNS}/*/*.step"):
        yield step, completion_times.get(
            f"{step.rpartition('/')[0]}/{COMPLETION_MARKER}", math.inf
        )


def _iter_referenced_folders(folder: Folder, metadata_path: str) -> Iterator[str]:
    metadata = folder.read_json(metadata_path)
    for entries in metadata if isinstance(metadata, list) else [metadata]:
        for table_name, entry in parse_entries(entries).items():
            yield from (
                f"{table_dir(table_name)}/{partition.path}" for partition in entry.parts
            )
