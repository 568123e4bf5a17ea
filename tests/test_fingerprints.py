"""Fingerprinting exam inputs to detect unchanged data without rescanning it."""

import os
from pathlib import Path

import pytest

from meritflow import STANDARD_SCHEME, Exam, fingerprints
from meritflow.fingerprints import Fingerprints
from meritflow.ranking.run import RANKED_INPUT, RELEASED_INPUT, rank_exam
from tests.exams import golden_tables


def corrupt_input_files(exam: str) -> None:
    """Overwrite the roster and marks files with zeros, preserving their sizes and timestamps."""
    for table in RANKED_INPUT:
        path = Path(exam, f"{table}.parquet/part-0.parquet")
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def with_first_row(table: str, **overrides) -> dict[str, list[dict]]:
    tables = golden_tables()
    tables[table][0] |= overrides
    return tables


def test_fingerprint_depends_on_content_not_row_order_or_location(
    spark, golden_exam, output
):
    def get_fingerprint(exam: Exam) -> dict:
        return Fingerprints(exam, output).of({"marks": marks_df.columns})

    exam = Exam(spark, golden_exam)
    marks_df = exam.table("marks")
    repartitioned_exam = Exam(
        spark, {"marks": marks_df.repartition(3)}, STANDARD_SCHEME
    )
    assert get_fingerprint(repartitioned_exam) == get_fingerprint(exam)
    swapped_cols = {
        "subject1_part1": marks_df.subject1_part2,
        "subject1_part2": marks_df.subject1_part1,
    }
    one_paper_df = marks_df.filter("index_no = 4")
    duplicated_dfs = [
        df.union(df) for df in (one_paper_df, one_paper_df.withColumns(swapped_cols))
    ]
    first, second = (
        get_fingerprint(exam.with_table("marks", df)) for df in duplicated_dfs
    )
    assert first != second


@pytest.mark.parametrize("folder", ["awkward_exam", "empty_exam"])
def test_checksums_observed_during_ranking_match_full_scan(
    spark, tmp_path, request, folder
):
    exam = Exam(spark, request.getfixturevalue(folder))
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(fingerprints, "checksum")
        record = rank_exam(exam, str(tmp_path / "ranked"), for_release=True).record
    scan_fingerprints = Fingerprints(exam, str(tmp_path / "elsewhere"))
    assert record["inputs"] == scan_fingerprints.of(RANKED_INPUT)
    assert record["released_inputs"] == scan_fingerprints.of(RELEASED_INPUT)
