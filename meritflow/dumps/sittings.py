"""Load exam tables from SQL dumps using this library's schemas, and compute their results.

Each dump file contains the database of one exam sitting and is independent of the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.concurrency import run_concurrently
from meritflow.dumps.keys import PRIMARY_KEYS, Replay, enforces_all_keys, with_keys
from meritflow.dumps.outline import build_outline, parse_table_definitions
from meritflow.dumps.tuples import (
    KeyConflicts,
    validate_tuples,
    quarantined,
    to_typed_rows,
)
from meritflow.exam import Exam, ExamSource, as_roster
from meritflow.functions.constants import lookup
from meritflow.plans.marks import candidate_marks
from meritflow.plans.scoring import results_by_cohort
from meritflow.schemas import DATABASE_PREFIX, INPUT_TABLES, RESULT_COLUMNS, TABLES
from meritflow.storage.scratch import materialize, resolve_output_folder, scratch_scope
from meritflow.storage.versions import Version, Versions, replace_table


def dump_typed_table(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    keys: str = PRIMARY_KEYS,
) -> DataFrame:
    """Return each dump's roster as typed columns, regardless of the source column order.

    Values that are invalid for their column type become null. Truncated lines and tuples with the
    wrong field count go to ``<output>/dump_quarantine``. See ``dump_replace_latest`` for ``keys``.
    """
    return _load_with_quarantine(spark, source, output, "students", keys).table(
        "students"
    )


def dump_replace_latest(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    keys: str = PRIMARY_KEYS,
) -> DataFrame:
    """Return each candidate's marks after applying a dump's ``INSERT`` and ``REPLACE`` statements.

    ``REPLACE`` overwrites the whole row, including columns it omits. ``line_no`` is the source line
    of the retained tuple, and ``n_versions`` counts the tuples with that key. Malformed lines and
    tuples go to ``<output>/dump_quarantine``.

    Only the primary key is enforced by default. If ``keys`` is ``all``, a unique key conflict also
    causes an ``INSERT`` to be refused or a ``REPLACE`` to delete the conflicting rows, as in
    ``replay_dump_with_keys``.
    """
    tuples = _load_with_quarantine(spark, source, output, "marks", keys)
    lineage_cols = ["line_no", "n_versions"]
    return tuples.table("marks", lineage_cols).select(
        "dump_file", *TABLES["marks"], *lineage_cols
    )


def results_from_dump(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    keys: str = PRIMARY_KEYS,
) -> DataFrame:
    """Compute final results from dumps, standardising and ranking each sitting independently.

    All sittings share one query plan. Each run writes a new version under ``<output>/sittings``
    with the four input tables and ``final_results``, all partitioned by dump, plus a ``quarantine``
    table. See ``dump_replace_latest`` for ``keys``.
    """
    exam = Exam.open(spark, source)
    cohort = ["dump_file"]
    lines, scheme = run_concurrently(
        spark, lambda: exam.table("dump_lines"), lambda: exam.scheme
    )
    versions = Versions(spark, f"{resolve_output_folder(spark, output)}/sittings")
    version = versions.begin()
    with scratch_scope(spark):
        tuples = _ExamTuples(lines, INPUT_TABLES, keys)

        def store_input(table: str) -> DataFrame:
            return _store_by_dump(version, table, tuples.table(table))

        students, marks, *_ = run_concurrently(
            spark,
            *(partial(store_input, table) for table in INPUT_TABLES),
            lambda: version.store("quarantine", tuples.quarantined()),
        )
        joined = candidate_marks(
            as_roster(students), marks, ["district_id_ranking"], cohort=cohort
        )
        scored = results_by_cohort(materialize(joined), scheme, cohort)
        results = _store_by_dump(
            version, "final_results", scored.select(*cohort, *RESULT_COLUMNS)
        )
    versions.commit(version, {"rules": scheme.to_record()})
    return results


def load_dump_candidates(exam: Exam) -> DataFrame:
    """Load the students of every dumped sitting and join their marks using ``candidate_marks``."""
    tables = ("students", "marks")
    tuples = _ExamTuples(exam.table("dump_lines"), tables, PRIMARY_KEYS)
    students, marks = run_concurrently(
        exam.spark, *(partial(tuples.table, t) for t in tables)
    )
    return candidate_marks(as_roster(students), marks, cohort=["dump_file"])


def _store_by_dump(version: Version, table: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` partitioned by dump. The first two columns must be the dump file and a key.

    Range partitioning on both splits a large dump across tasks and writes a small one as one file.
    """
    dump_col, key_col = rows.columns[:2]
    return version.store(table, rows.repartitionByRange(dump_col, key_col), [dump_col])


def _load_with_quarantine(
    spark: SparkSession, source: ExamSource, output: str | None, table: str, keys: str
) -> _ExamTuples:
    tuples = _ExamTuples(Exam.open(spark, source).table("dump_lines"), [table], keys)
    replace_table(
        tuples.quarantined(), f"{resolve_output_folder(spark, output)}/dump_quarantine"
    )
    return tuples


class _ExamTuples:
    """Materialized tuples of the selected exam ``tables`` across all dumps."""

    def __init__(self, lines: DataFrame, tables: Sequence[str], keys: str) -> None:
        all_keys = enforces_all_keys(keys)
        outline = build_outline(lines)
        columns_by_table = {
            DATABASE_PREFIX + table: list(TABLES[table]) for table in tables
        }
        target_cols = lookup("table_name", columns_by_table, "array<string>")
        parsed_defs = parse_table_definitions(outline)
        definitions = materialize(
            with_keys(parsed_defs, outline) if all_keys else parsed_defs
        )
        self._checked = materialize(
            validate_tuples(lines, outline, definitions, target_cols)
        )
        self._replay = Replay(self._checked) if all_keys else None
        if self._replay:
            self._checked = materialize(self._replay.with_outcome(self._checked))

    def quarantined(self) -> DataFrame:
        return quarantined(
            self._replay.set_aside(self._checked) if self._replay else self._checked
        )

    def table(self, table: str, extra_cols: Sequence[str] = ()) -> DataFrame:
        tuples = self._checked.filter(F.col("table_name") == DATABASE_PREFIX + table)
        resolver = KeyConflicts(tuples)
        if self._replay:
            deduplicated = resolver.with_versions(self._replay.survivors(tuples))
        else:
            deduplicated = resolver.survivors(tuples)
        return to_typed_rows(
            deduplicated, TABLES[table], keep=["dump_file", *extra_cols]
        )
