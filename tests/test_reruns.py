"""Tests for reusing an output directory after the input changes: archives, merges and reissues."""

import json
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meritflow import Exam, InputError, jobs
from meritflow.ranking.run import STAGE_COLUMNS
from tests.compare import assert_matches_reference, assert_same_rows, get_reference_rows
from tests.exams import START, golden_tables, tuples_to_rows, write_exam


@pytest.fixture(scope="module")
def corrected_exam(tmp_path_factory) -> str:
    """Write the golden cohort with a late-arriving mark that ranks candidate 4 above candidate 3."""
    late_entries = tuples_to_rows("mark_entries", (1, 4, 1, 2, 100, 5, 7, START, START))
    return write_exam(
        tmp_path_factory.mktemp("corrected"),
        **golden_tables(),
        mark_entries=late_entries
    )


def with_full_physics_marks(spark, exam_dir: str) -> Exam:
    exam = Exam(spark, exam_dir)
    full_marks = dict.fromkeys(("subject2_part1", "subject2_part2"), F.lit(100))
    return exam.with_table("marks", exam.table("marks").withColumns(full_marks))


def test_archive_round_trip_preserves_stage_totals(spark, awkward_exam, output):
    expected = []
    for stage, columns in STAGE_COLUMNS.items():
        rows = get_reference_rows(awkward_exam, stage)
        for column in columns:
            values = [row[column] for row in rows if row[column] is not None]
            total = sum(
                len(value) if isinstance(value, str) else abs(value) for value in values
            )
            expected.append((stage, column, len(rows), len(rows) - len(values), total))
    assert_same_rows(
        jobs.archive_ranking_run(spark, awkward_exam, output).collect(), expected
    )

    assert (
        jobs.archive_ranking_run(
            spark, awkward_exam, output, stages="stream_ranks"
        ).count()
        == 4
    )
    metadata_paths = sorted(Path(output, "json").glob("archive-*/ranking.json"))
    stages = [json.loads(path.read_text())["stages"] for path in metadata_paths]
    assert stages == [list(STAGE_COLUMNS), ["stream_ranks"]]
    stage_df = jobs.export_stage_json(
        spark, awkward_exam, output, stage="subject_scores"
    )
    assert_matches_reference(stage_df, awkward_exam, "subject_scores")


def test_archive_summarizes_empty_stage_and_rejects_unknown_stage(spark, empty_exam):
    totals = jobs.archive_ranking_run(
        spark, empty_exam, stages=["stream_ranks"]
    ).collect()
    assert [row[2:] for row in totals] == [(0, 0, 0)] * 4
    with pytest.raises(InputError, match="unknown stage"):
        jobs.archive_ranking_run(spark, empty_exam, stages=["marks"])
