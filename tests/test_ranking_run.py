"""Tests for persisted ranking outputs and rerun behavior."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from meritflow import STANDARD_SCHEME, Exam, InputError, jobs
from meritflow.ranking import run
from meritflow.ranking.run import Ranking
from tests.compare import assert_matches_reference, get_reference_rows


@pytest.fixture(scope="module")
def ranked(spark, awkward_exam, tmp_path_factory) -> str:
    output = str(tmp_path_factory.mktemp("ranked"))
    jobs.final_results(spark, awkward_exam, output)
    return output


def test_registers_every_persisted_stage_as_a_view(spark, awkward_exam, ranked):
    spark.range(1).createOrReplaceTempView("subject_scores")
    Ranking.open(spark, ranked).register_stages()
    for stage in run.STAGE_COLUMNS:
        assert_matches_reference(spark.table(stage), awkward_exam, stage)


def test_all_rows_of_conflicting_candidates_are_quarantined(
    spark, awkward_exam, ranked
):
    findings = get_reference_rows(awkward_exam, "validate_marks")
    conflicting_ids = [
        row["index_no"] for row in findings if row["problem"] == "conflict"
    ]
    marks_df = Exam(spark, awkward_exam).table("marks")
    expected = marks_df.filter(marks_df.index_no.isin(conflicting_ids)).collect()
    quarantined = Ranking.open(spark, ranked).table("conflicting_marks").collect()
    assert len(expected) > 300
    assert sorted(quarantined, key=repr) == sorted(expected, key=repr)


def test_run_log_records_scheme_norms_and_counts(spark, ranked):
    (log_path,) = Path(ranked, "logs").glob("ranking-2*.json")
    record = json.loads(log_path.read_text())
    assert record["counts"] == {
        "students": 600,
        "marks_without_student": 2,
        "with_conflicting_marks": 3,
    }
    assert sorted(record["subject_norms"]) == STANDARD_SCHEME.codes
    assert Ranking.open(spark, ranked).scheme.subjects == STANDARD_SCHEME.subjects


def test_failed_run_preserves_previous_results_and_rerun_replaces_them(
    spark, golden_exam, awkward_exam, output, monkeypatch
):
    jobs.final_results(spark, golden_exam, output)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(run, "conflicting_rows", lambda *_: 1 / 0)
        jobs.final_results(spark, awkward_exam, output)
    assert Ranking.open(spark, output).results.count() == 13

    jobs.final_results(spark, awkward_exam, output)
    current_df = Ranking.open(spark, output).stages()["final_results"]
    assert_matches_reference(current_df, awkward_exam, "final_results")
    assert Ranking.open(spark, output, number=1).results.count() == 13


def test_sql_query_binds_parameters_and_preserves_row_order(spark, golden_exam, output):
    result_df = jobs.sql_over_stages(
        spark,
        golden_exam,
        output,
        run_id="r1",
        label="north",
        sql="""SELECT index_no, zscore * 3 AS `z, summed` FROM stream_scores JOIN students
               USING (index_no) WHERE district_ranking = :district ORDER BY zscore DESC""",
        parameters={"district": "North"},
    )
    assert result_df.columns == ["index_no", "z, summed"]
    assert Path(output, "r1/questions/north.csv").read_text().splitlines() == [
        'index_no,"z, summed"',
        "7,2.5",
        "10,2.25",
        "3,-1",
        "12,-1.5",
        "11,",
    ]


def test_results_as_of_late_timestamp_match_final_results(spark, awkward_exam):
    snapshot_df = jobs.results_as_of(spark, awkward_exam, moment=datetime(2030, 1, 1))
    assert_matches_reference(snapshot_df, awkward_exam, "final_results")
    with pytest.raises(InputError, match="time zone"):
        jobs.results_as_of(spark, awkward_exam, moment=datetime(2030, 1, 1, tzinfo=UTC))
