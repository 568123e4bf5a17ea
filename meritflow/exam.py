"""The shared interface that jobs use to read their input."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial, reduce
from os import PathLike
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.concurrency import run_concurrently
from meritflow.functions.checksums import checksum
from meritflow.scheme import Curriculum, Scheme, read_curriculum, read_subjects
from meritflow.sources.tables import (
    FILE_COLUMNS,
    DataFrameSource,
    Source,
    resolve_source,
    conform_to_schema,
)


class Exam:
    """The tables and rules of one exam, each loaded and validated on first use.

    ``source`` is a folder of Parquet tables, ``catalog:<database>``, a mapping of table names to
    DataFrames, or any :class:`~meritflow.sources.tables.Source`. If provided, ``scheme`` overrides
    the source's rule tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | PathLike | Mapping[str, DataFrame] | Source,
        scheme: Scheme | None = None,
    ) -> None:
        self.spark = spark
        self.source = resolve_source(source)
        self._given_scheme = scheme
        self._tables: dict[tuple[str, bool], DataFrame] = {}
        self._listings: dict[str, DataFrame | None] = {}
        self._stamps: dict[str, str] = {}
        self._stamping = Lock()

    @classmethod
    def open(cls, spark: SparkSession, source: ExamSource) -> Exam:
        """Return ``source`` if it is already an :class:`Exam`, otherwise create one from it."""
        return source if isinstance(source, Exam) else cls(spark, source)

    def table(self, name: str) -> DataFrame:
        """Return an input table conformed to its declared schema."""
        # A table loaded before its files were listed may be stale relative to their checksum.
        key = name, self._listings.get(name) is not None
        if key not in self._tables:
            self._tables.setdefault(
                key, conform_to_schema(self.source.read(self.spark, name), name)
            )
        return self._tables[key]

    def with_table(self, name: str, df: DataFrame) -> Exam:
        """Return a copy of this exam with one table replaced by ``df``."""
        return Exam(
            self.spark, DataFrameSource({name: df}, self.source), self._given_scheme
        )

    def prefetch(self, *tables: str) -> None:
        """Load several tables concurrently, since file listing is slow."""
        run_concurrently(self.spark, *(partial(self.table, name) for name in tables))

    def list_files(self, *tables: str) -> None:
        """Cache each table's current file listing, unless one is already cached."""
        for name in tables:
            if name not in self._listings:
                self._listings.setdefault(name, self.source.files(self.spark, name))

    def file_stamps(self, *tables: str) -> dict[str, str]:
        """Return a checksum of file names, sizes and timestamps for each file-backed table."""
        self.list_files(*tables)
        with self._stamping:
            pending = {
                name: files.withColumn("table", F.lit(name))
                for name, files in self._listings.copy().items()
                if files is not None and name not in self._stamps
            }
            if pending:
                by_table = reduce(DataFrame.union, pending.values()).groupBy("table")
                self._stamps.update(by_table.agg(checksum(FILE_COLUMNS)).collect())
        return {name: self._stamps[name] for name in tables if name in self._stamps}

    @property
    def roster(self) -> DataFrame:
        """The students table, with ``subject_group_id`` renamed to ``stream``."""
        return as_roster(self.table("students"))

    @cached_property
    def curriculum(self) -> Curriculum:
        if self._given_scheme:
            return self._given_scheme.curriculum
        return read_curriculum(self.table("stream_rules"))

    @cached_property
    def scheme(self) -> Scheme:
        if self._given_scheme:
            return self._given_scheme
        parts = run_concurrently(
            self.spark,
            lambda: self.curriculum,
            lambda: read_subjects(self.table("subject_rules")),
        )
        return Scheme(*parts)


def as_roster(students: DataFrame) -> DataFrame:
    """Rename ``subject_group_id`` to ``stream``, as the scoring plans expect."""
    return students.withColumnRenamed("subject_group_id", "stream")


ExamSource = str | PathLike | Mapping[str, DataFrame] | Source | Exam
