"""File utilities for any file system that Spark is configured to access."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop object store URI schemes to their PyArrow equivalents.
_OBJECT_STORES = {"s3": "s3", "s3a": "s3", "gs": "gs"}


def timestamp() -> str:
    """Return the current UTC time as a sortable, filename-safe string."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")


def unique_name(label: str) -> str:
    """Return a unique file name prefixed with ``label``."""
    return f"{label}-{timestamp()}-{uuid4().hex[:8]}"


def write_and_read(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    spark: SparkSession | None = None,
) -> DataFrame:
    """Write a new Parquet table and read it back, using the ``spark`` session if given."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


class Folder:
    """A local, HDFS or object-store folder. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.root).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without scheme or host."""
        return self._uri().getPath()

    def arrow_path(self) -> str:
        """Return the folder's PyArrow path, which starts with the bucket on object stores."""
        uri = self._uri()
        return (
            uri.getAuthority() if uri.getScheme() in _OBJECT_STORES else ""
        ) + uri.getPath()

    def arrow_store(self, probe_name: str) -> FileSystem | None:
        """Return the PyArrow file system, or None if it cannot find the existing ``probe_name``."""
        scheme = self._uri().getScheme()
        host = self._uri().getAuthority() or ""
        try:
            arrow_fs, _ = FileSystem.from_uri(
                f"{_OBJECT_STORES.get(scheme, scheme)}://{host}/"
            )
            file_info = arrow_fs.get_file_info(f"{self.arrow_path()}/{probe_name}")
        except (OSError, ImportError, ArrowException):
            return None
        return None if file_info.type == FileType.NotFound else arrow_fs

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching ``pattern``, which may include subfolders."""
        matches = self._files.globStatus(self._locate(pattern)) or ()
        paths = (match.getPath().toString() for match in matches)
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def make_folder(self, name: str) -> None:
        if not self._files.mkdirs(self._locate(name)):
            raise OSError(f"could not create {self.path(name)}")

    def rename(self, name: str, new_name: str, into: Folder | None = None) -> None:
        """Move a file within this folder, or ``into`` another folder on the same file system."""
        into = into or self
        if not self._files.rename(self._locate(name), into._locate(new_name)):
            raise OSError(f"could not move {self.path(name)} to {into.path(new_name)}")

    def write_json(self, name: str, record: dict) -> None:
        """Create a new JSON file atomically."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(json.dumps(record, indent=2).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
        self._made.add(name)

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def reserve(self, label: str) -> str:
        """Reserve a unique name for the caller to write to. :meth:`discard` can later delete it."""
        name = unique_name(label)
        self._made.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete ``name`` only if this instance created or reserved it."""
        if name in self._made:
            self._files.delete(self._locate(name), True)
            self._made.remove(name)

    def is_local(self) -> bool:
        """Return True if the folder is on a local disk or a network mount."""
        return self._files.getUri().getScheme() == "file"

    def takes_unicode_names(self) -> bool:
        """Return True unless the folder is local and the JVM uses a non-UTF-8 locale."""
        encoding = self._jvm.java.lang.System.getProperty("sun.jnu.encoding")
        return encoding == "UTF-8" or not self.is_local()

    def _uri(self):
        return self._files.makeQualified(self._hadoop_path(self.root)).toUri()

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
