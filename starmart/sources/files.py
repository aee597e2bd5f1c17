"""Small-file I/O and directory listings on any file system that Spark supports.

The library only deletes paths it created in the current process. These paths are registered here
on creation, and ``Folder.remove`` rejects all others.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

_created_paths: set[str] = set()


class Folder:
    """A root directory accessed through the Hadoop FileSystem API. Paths are relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsc.hadoopConfiguration()
        self._path_type = self._hadoop("Path")
        self._files = self._path("").getFileSystem(self._settings)

    def url(self, path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob, in path order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def modified(self, pattern: str) -> dict[str, float]:
        """Map each path matching a glob to its modification time in Unix seconds, in path order."""
        depth, mtimes = pattern.count("/") + 1, {}
        for status in self._matches(pattern):
            segments = status.getPath().toString().split("/")[-depth:]
            mtimes["/".join(segments)] = status.getModificationTime() / 1000
        return mtimes

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_json(self, path: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._path(path))
        try:
            io_utils = getattr(self._gateway.jvm, "org.apache.commons.io.IOUtils")
            return json.loads(io_utils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> bool:
        """Create a JSON file atomically. Return False if the path already exists."""
        temp_path = self.draft(f"{path}.", json.dumps(content))
        if not self.exists(path) and self._files.rename(
            self._path(temp_path), self._path(path)
        ):
            _created_paths.discard(self.url(temp_path))
            _created_paths.add(self.url(path))
            return True
        self.remove(temp_path)
        if not self.exists(path):
            raise OSError(f"Cannot create {self.url(path)}")
        return False

    def draft(self, prefix: str, text: str) -> str:
        """Write text to a new temporary file owned by this process and return its path."""
        path = self.claim(prefix)
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return path

    def put(self, temp_path: str, path: str) -> None:
        """Atomically rename a completed temporary file to ``path``, replacing any existing file."""
        self._require_own(temp_path)
        rename_enum = self._hadoop("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        self._files.mkdirs(self._path(path).getParent())
        context.rename(self._path(temp_path), self._path(path), options)
        _created_paths.discard(self.url(temp_path))

    def claim(self, prefix: str) -> str:
        """Return a unique path starting with ``prefix``, registered as owned by this process."""
        path = f"{prefix}{uuid.uuid4().hex}"
        _created_paths.add(self.url(path))
        return path

    def owns(self, path: str) -> bool:
        """Return whether this process created the path or one of its parent directories."""
        segments = path.split("/")
        prefixes = ("/".join(segments[: depth + 1]) for depth in range(len(segments)))
        return ".." not in segments and any(
            self.url(prefix) in _created_paths for prefix in prefixes
        )

    def remove(self, path: str) -> None:
        """Delete a file or directory that this process ``owns``."""
        self._require_own(path)
        self._files.delete(self._path(path), True)
        _created_paths.discard(self.url(path))

    def _require_own(self, path: str) -> None:
        if not self.owns(path):
            raise PermissionError(f"{self.url(path)} was not made by this process")

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def _path(self, path: str) -> Any:
        return self._path_type(self.url(path))

    def _matches(self, pattern: str) -> Any:
        return self._files.globStatus(self._path(pattern)) or []
