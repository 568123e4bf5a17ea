"""Data quality findings written by the input validation jobs."""

from meritflow import jobs
from meritflow.schemas import TABLES
from meritflow.storage.versions import read_current_table


def test_roster_findings_include_source_row(spark, golden_exam, output):
    jobs.validate_roster(spark, golden_exam, output)
    findings_df = read_current_table(spark, f"{output}/roster_findings")
    assert findings_df.columns == ["problem", *TABLES["students"]]
    assert findings_df.select("problem", "name", "medium").collect() == [
        ("unknown_medium", "Pupil 5", "English")
    ]


def test_marks_findings_include_source_row(spark, golden_exam, output):
    jobs.validate_marks(spark, golden_exam, output)
    findings_df = read_current_table(spark, f"{output}/marks_findings").filter(
        "problem != 'no_entry_time'"
    )
    actual = [
        (row.index_no, row.problem, row[row.column_name])
        for row in findings_df.collect()
    ]
    assert sorted(actual) == [
        (3, "out_of_range", 120),
        (4, "lone_paper", 60),
        (4, "lone_paper", 60),
        (10, "unused_slot", 99),
        (10, "unused_slot", 99),
        (11, "unused_slot", 88),
        (11, "unused_slot", 88),
        (99, "orphan", 99),
    ]
