"""Transform raw marks into one row per candidate, subject or paper.

Candidates stay in wide format for as long as possible. Per-candidate values are then computed
within a single row, and the roster join is the only shuffle before ranking.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritflow.functions.constants import lookup
from meritflow.functions.marks import in_range, total
from meritflow.operators.joins import lookup_join
from meritflow.schemas import (
    MARK_COLUMNS,
    PAPERS,
    SLOT_PAPERS,
    SLOTS,
    TIME_COLUMNS,
    TOTAL_COLUMNS,
    mark_column,
    time_column,
)
from meritflow.scheme import Curriculum

CANDIDATE_IDENTITY_COLUMNS = ("index_no", "name", "stream", "centre_id")


def deduplicate_marks(
    marks: DataFrame,
    cohort: Sequence[str] = (),
    *,
    varies: bool = False,
    figures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Deduplicate the marks table to one row per candidate and add a ``conflicting`` flag.

    Rows that match on all six marks are merged, keeping each paper's latest entry time. If they
    differ, the correct row cannot be determined, so the marks are set to null and the candidate is
    flagged. ``varies`` adds a flag for rows that differ in any value, including entry times.
    ``figures`` maps output column names to additional per-candidate aggregate expressions.

    Uses a single hash aggregate with fixed-width state, so duplicates collapse before the shuffle.
    """
    # Spark treats NaN as equal to itself, so filling nulls with NaN includes them in the comparison.
    filled = {column: f"coalesce({column}, double('NaN'))" for column in MARK_COLUMNS}
    marks_differ = " OR ".join(
        f"min({mark}) != max({mark})" for mark in filled.values()
    )
    mark_aggs = [
        f"nanvl(min({mark}), NULL) AS {column}" for column, mark in filled.items()
    ]
    time_aggs = [f"max({column}) AS {column}" for column in TIME_COLUMNS]
    extra_exprs = {"conflicting": marks_differ, **(figures or {})}
    if varies:
        times_differ = (
            f"min({time}) != max({time}) OR count({time}) NOT IN (0, count(1))"
            for time in TIME_COLUMNS
        )
        extra_exprs["varies"] = (
            f"({' OR '.join([marks_differ, *times_differ])}) IS TRUE"
        )
    extra_aggs = [f"{expr} AS {name}" for name, expr in extra_exprs.items()]
    return (
        marks.groupBy(*cohort, "index_no")
        .agg(*map(F.expr, [*extra_aggs, *mark_aggs, *time_aggs]))
        .selectExpr(
            *cohort,
            "index_no",
            *(
                f"if(conflicting, NULL, {name}) AS {name}"
                for name in MARK_COLUMNS + TIME_COLUMNS
            ),
            *extra_exprs,
        )
    )


def conflicting_rows(
    marks: DataFrame, settled: DataFrame, known_bytes: int | None = None
) -> DataFrame:
    """Return all raw rows for candidates flagged as conflicting in the materialized ``settled``."""
    conflicting_keys = settled.filter("conflicting").select("index_no")
    return lookup_join(
        marks, conflicting_keys, ["index_no"], "semi", known_bytes=known_bytes
    )


def candidate_marks(
    roster: DataFrame,
    marks: DataFrame,
    attributes: Sequence[str | Column] = (),
    *,
    cohort: Sequence[str] = (),
    orphans: bool = False,
    entry_times: bool = False,
    figures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each student's ``stream``, selected roster ``attributes`` and six deduplicated marks.

    ``orphans`` also keeps marks with no matching student, and adds the ``registered`` and
    ``conflicting`` flags. ``cohort`` lists the columns that identify an exam in multi-exam input.
    ``entry_times`` adds the entry time columns and ``varies``. Both ``varies`` and ``figures`` are
    described in :func:`deduplicate_marks`, and are null for students without a marks row.
    """
    join_keys = [*cohort, "index_no"]
    students = roster.select(*join_keys, "stream", *attributes)
    deduplicated = deduplicate_marks(marks, cohort, varies=entry_times, figures=figures)
    registered = students.selectExpr("*", "true AS registered")
    joined = registered.join(deduplicated, join_keys, "full" if orphans else "left")
    flags = [
        f"{flag} IS TRUE AS {flag}" for flag in ("registered", "conflicting") if orphans
    ]
    entry_cols = [*TIME_COLUMNS, "varies"] if entry_times else []
    return joined.selectExpr(
        *students.columns, *MARK_COLUMNS, *flags, *entry_cols, *figures or ()
    )


def with_totals(candidates: DataFrame, division: str = "real") -> DataFrame:
    """Add a total column for each slot."""
    return candidates.withColumns(
        {
            column: total(mark_column(slot, 1), mark_column(slot, 2), division)
            for slot, column in zip(SLOTS, TOTAL_COLUMNS)
        }
    )


def slot_subjects(curriculum: Curriculum) -> Column:
    """Return the subjects of a row's ``stream`` as an array by slot; null for an unknown stream."""
    slots_by_stream = {stream.name: stream.slots for stream in curriculum.streams}
    return lookup("stream", slots_by_stream, "array<string>")


def explode_subjects(totals: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Unpivot to one row per subject: ``subject``, ``slot``, ``part1``, ``part2`` and ``total``.

    Absent candidates keep their rows. Marks in a slot that the stream does not use are ignored.
    """
    stack_args = ", ".join(
        f"_subjects[{slot - 1}], {slot}, {mark_column(slot, 1)}, {mark_column(slot, 2)}, {column}"
        for slot, column in zip(SLOTS, TOTAL_COLUMNS)
    )
    return (
        totals.withColumn("_subjects", slot_subjects(curriculum))
        .selectExpr(
            f"* EXCEPT (_subjects, {', '.join(MARK_COLUMNS + TOTAL_COLUMNS)})",
            f"stack({len(SLOTS)}, {stack_args}) AS (subject, slot, part1, part2, total)",
        )
        .filter("subject IS NOT NULL")
    )


def valid_papers(subject_marks: DataFrame) -> DataFrame:
    """Return one row per ``paper`` whose ``mark`` is within range."""
    stack_args = ", ".join(f"{paper}, part{paper}" for paper in PAPERS)
    return subject_marks.selectExpr(
        "* EXCEPT (part1, part2, total)",
        f"stack({len(PAPERS)}, {stack_args}) AS (paper, mark)",
    ).filter(in_range("mark"))


def explode_raw_papers(marks: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Unpivot raw marks, already joined to a ``stream``, to one row per paper of a subject taken.

    Each row has ``subject``, ``slot``, ``paper``, ``mark`` and ``entered_on``. Values are not
    validated.
    """
    stack_args = ", ".join(
        f"_subjects[{slot - 1}], {slot}, {paper}, "
        f"{mark_column(slot, paper)}, {time_column(slot, paper)}"
        for slot, paper in SLOT_PAPERS
    )
    return (
        marks.withColumn("_subjects", slot_subjects(curriculum))
        .selectExpr(
            f"* EXCEPT (_subjects, {', '.join(MARK_COLUMNS + TIME_COLUMNS)})",
            f"stack({len(SLOT_PAPERS)}, {stack_args}) AS (subject, slot, paper, mark, entered_on)",
        )
        .filter("subject IS NOT NULL")
    )


def paper_versions(
    marks: DataFrame,
    candidates: DataFrame,
    curriculum: Curriculum,
    known_bytes: int | None = None,
) -> DataFrame:
    """Return the distinct :func:`explode_raw_papers` rows for students whose marks rows differ.

    ``candidates`` is the materialized output of :func:`candidate_marks`, including name, centre
    and entry times.
    """
    varying_candidates = candidates.filter("varies").select(*CANDIDATE_IDENTITY_COLUMNS)
    varying_marks = lookup_join(
        marks, varying_candidates, ["index_no"], known_bytes=known_bytes
    )
    return explode_raw_papers(varying_marks, curriculum).distinct()


def distinct_papers(
    candidates: DataFrame, versions: DataFrame, curriculum: Curriculum
) -> DataFrame:
    """Union the materialized :func:`paper_versions` with the papers of other students with marks.

    Nearly all students have one version of their marks row, so their papers are already unique.
    Excluding them from deduplication avoids shuffling six rows per student.
    """
    single_version = candidates.filter("NOT varies").select(
        *CANDIDATE_IDENTITY_COLUMNS, *MARK_COLUMNS, *TIME_COLUMNS
    )
    return explode_raw_papers(single_version, curriculum).unionByName(versions)
