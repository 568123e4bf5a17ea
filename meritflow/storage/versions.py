"""Versioned outputs with atomic overwrites and appends, even if a job fails.

Each attempt writes to a new folder and then creates a small commit file. Readers only load
committed versions, so they never see partial output, and a failed rebuild leaves the last good
version available. Version folders are never renamed, which matters on object stores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meritflow.errors import MissingTableError
from meritflow.storage.files import Folder, write_and_read

_COMMITS_DIR = "_commits"

# Version numbers per commit folder. Paging keeps listing recent commits fast.
PAGE_SIZE = 256


@dataclass(frozen=True)
class Version:
    """A single write attempt for a given version number."""

    number: int
    name: str
    path: str

    def store(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table under this version and read it back."""
        return write_and_read(rows, f"{self.path}/{table}", partition_by)


class Versions:
    """Manages the numbered versions of one output. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = Folder(spark, root)
        self._written: list[Version] = []

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first, listing commit folders lazily."""
        for page in reversed(self._folder.glob(f"{_COMMITS_DIR}*")):
            yield from reversed(self._complete(f"{page}/*.json"))

    def committed(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(self.newest_first())[::-1]

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def find(self, number: int) -> Version | None:
        return next(
            iter(self._complete(f"{self._page(number)}/{number:010d}-*.json")), None
        )

    def begin(self, number: int | None = None) -> Version:
        """Start an uncommitted version. ``number`` defaults to the next in sequence."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        return self._version(self._folder.reserve(f"{number:010d}"))

    def commit(self, version: Version, metadata: dict | None = None) -> None:
        """Make ``version`` visible to readers, storing ``metadata`` in its commit file."""
        self._folder.write_json(self._commit_file(version), metadata or {})
        self._written.append(version)

    def record(self, version: Version) -> dict:
        return self._folder.read_json(self._commit_file(version))

    def write(self, rows: DataFrame, number: int | None = None) -> Version:
        """Write and commit a version that consists of one Parquet table."""
        version = self.begin(number)
        rows.write.parquet(version.path)
        self.commit(version)
        return version

    def discard_before(self, number: int) -> None:
        """Delete this instance's versions before ``number``. Those from earlier runs are kept."""
        self.discard_except(
            [version for version in self._written if version.number >= number]
        )

    def discard_except(self, retained: Sequence[Version]) -> None:
        """Delete the versions written by this instance, except those in ``retained``."""
        for version in [
            version for version in self._written if version not in retained
        ]:
            self._folder.discard(self._commit_file(version))
            self._folder.discard(version.name)
            self._written.remove(version)

    def _complete(self, pattern: str) -> list[Version]:
        """Return the latest attempt per version number among commit files matching ``pattern``."""
        files = self._folder.glob(pattern)
        attempts = (
            self._version(file.split("/")[1].removesuffix(".json")) for file in files
        )
        return list({attempt.number: attempt for attempt in attempts}.values())

    def _version(self, name: str) -> Version:
        return Version(int(name.partition("-")[0]), name, self._folder.path(name))

    def _commit_file(self, version: Version) -> str:
        return f"{self._page(version.number)}/{version.name}.json"

    @staticmethod
    def _page(number: int) -> str:
        return (
            f"{_COMMITS_DIR}-{number // PAGE_SIZE:08d}"
            if number >= PAGE_SIZE
            else _COMMITS_DIR
        )


def replace_table(rows: DataFrame, root: str) -> DataFrame:
    """Commit ``rows`` as the current version of the table at ``root`` and read it back."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(
        Versions(spark, root).write(rows).path
    )


def read_current_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of a table written by :func:`replace_table`."""
    version = Versions(spark, root).latest()
    if version is None:
        raise MissingTableError(f"no table has been written to {root}")
    return spark.read.parquet(version.path)
