"""Detect whether an exam's input has changed since a stored result was computed.

A *fingerprint* is a checksum of the rules and of selected table columns. It depends only on row
content, so copied or rewritten input still matches. Computing it requires a scan, so each checksum
is cached in the output folder, keyed by the names, sizes and timestamps of the table's files. No
rows are read while that metadata is unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.concurrency import run_concurrently
from meritflow.exam import Exam
from meritflow.functions.checksums import checksum
from meritflow.storage.files import Folder

ColumnsByTable = Mapping[str, Sequence[str]]


class Fingerprints:
    """The fingerprints of one exam, cached in ``<output>/_checksums``."""

    def __init__(self, exam: Exam, output: str) -> None:
        self._exam = exam
        self._memory = Folder(exam.spark, f"{output}/_checksums")

    def of(self, columns: ColumnsByTable) -> dict[str, str]:
        """Return checksums for each table and the ``rules``, scanning only on a cache miss."""
        exam = self._exam
        paths, scheme = run_concurrently(
            exam.spark, lambda: self._notes(columns), lambda: exam.scheme
        )
        checksums = {
            table: self._memory.read_json(path)["checksum"]
            for table, path in paths.items()
            if self._memory.exists(path)
        }
        if uncached := {
            table: columns[table] for table in columns if table not in checksums
        }:
            exam.prefetch(*uncached)
            checksum_dfs = (
                exam.table(t).select(F.lit(t), checksum(uncached[t])) for t in uncached
            )
            checksums |= dict(reduce(DataFrame.union, checksum_dfs).collect())
            self.remember(uncached, checksums)
        return {"rules": scheme.fingerprint()} | {
            table: checksums[table] for table in columns
        }

    def remember(self, columns: ColumnsByTable, checksums: Mapping[str, str]) -> None:
        """Cache the checksums of tables that were loaded after :meth:`Exam.list_files`."""
        for table, path in self._notes(columns).items():
            if not self._memory.exists(path):
                record = {
                    "table": table,
                    "columns": columns[table],
                    "checksum": checksums[table],
                }
                # A concurrent job may have just written the same cache entry.
                with suppress(OSError):
                    self._memory.write_json(path, record)

    def _notes(self, columns: ColumnsByTable) -> dict[str, str]:
        """Return each table's cache file name, omitting tables that are not file-backed."""
        return {
            table: f"{table}-{sha256(' '.join([digest, *columns[table]]).encode()).hexdigest()}.json"
            for table, digest in self._exam.file_stamps(*columns).items()
        }
