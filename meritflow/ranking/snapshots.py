"""Immutable snapshots of an exam's input tables, each with the ranking computed from it.

Exports that include both inputs and results read from a snapshot, so concurrent mark corrections
cannot make the two inconsistent. Snapshots are versioned under ``<output>/snapshots``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meritflow.concurrency import run_concurrently
from meritflow.errors import InputError
from meritflow.exam import Exam
from meritflow.ranking.run import Ranking, rank_exam
from meritflow.schemas import INPUT_TABLES, schema_ddl
from meritflow.storage.versions import Version, Versions


@dataclass(frozen=True)
class Snapshot:
    """An immutable copy of the input tables and the ``ranking`` computed from it."""

    version: Version
    ranking: Ranking

    @classmethod
    def take(cls, exam: Exam, output: str) -> Snapshot:
        """Copy the input tables, rank the copy and commit the result as the current ranking."""
        version_store = _snapshot_versions(exam.spark, output)
        version = version_store.begin()

        def copy_table(table: str) -> DataFrame:
            return version.store(table, exam.table(table))

        copy_tasks = (partial(copy_table, table) for table in INPUT_TABLES)
        scheme, *copied_dfs = run_concurrently(
            exam.spark, lambda: exam.scheme, *copy_tasks
        )
        ranking = rank_exam(
            Exam(exam.spark, dict(zip(INPUT_TABLES, copied_dfs)), scheme), output
        )
        version_store.commit(version, {"ranking": ranking.version.number})
        return cls(version, ranking)

    @classmethod
    def open(cls, spark: SparkSession, output: str, number: int) -> Snapshot:
        """Load snapshot version ``number`` from ``output``."""
        version_store = _snapshot_versions(spark, output)
        if (version := version_store.find(number)) is None:
            raise InputError(f"snapshot {number} is no longer stored in {output}")
        return cls(
            version,
            Ranking.open(spark, output, version_store.record(version)["ranking"]),
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table from the snapshot."""
        return self.ranking.spark.read.schema(schema_ddl(name)).parquet(
            f"{self.version.path}/{name}"
        )


def _snapshot_versions(spark: SparkSession, output: str) -> Versions:
    return Versions(spark, f"{output}/snapshots")
