"""Tests for dumps of full exam sittings: typed tables, results, column defaults and equating."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from meritflow import InputError, jobs
from meritflow.dumps import sittings
from meritflow.dumps.importing import read_imported_table
from meritflow.dumps.restoring import read_invalid_values
from meritflow.sources.text_dumps import TextDumpSource
from meritflow.storage.versions import Versions, read_current_table
from tests.compare import assert_matches_reference, assert_same_rows
from tests.exams import golden_tables, tuples_to_rows, write_exam

# Two synthetic dumps with deliberately truncated and malformed lines.
SITTING_DUMP = r"""CREATE TABLE `tbl_students` (
  `subject_group_id` text,
  `index_no` int,
  `name` text,
  `centre_id` int,
  PRIMARY KEY (`index_no`)
);
INSERT INTO `tbl_students` VALUES ('ICT ONLY',1,' O\'Neil ','12'),('ICT ONLY',2,'NULL','x');
INSERT INTO `tbl_students` (`index_no`,`subject_group_id`) VALUES (3,'ICT ONLY'),(4,'Agri (BIO)'),
(1,'too late'),(5);
CREATE TABLE `tbl_marks` (
  `index_no` int,
  `subject3_part1` double,
  `subject3_part2` double,
  `subject1_part1` double,
  PRIMARY KEY (`index_no`)
);
INSERT INTO `tbl_marks` VALUES (1,90,90,NULL),(2,'20','AB',NULL),(3,40,40,NULL),(4,NULL,NULL,8);
REPLACE INTO `tbl_marks` (`subject3_part2`,`index_no`) VALUES (20,1);
INSERT INTO `tbl_marks` VALUES (6,1,1,1),(7,1""".splitlines()

SHORT_TUPLE = (10, "field_count", "(5)")
CUT_LINE = (20, "cut_line", SITTING_DUMP[-1])

QUOTING_DUMP = """CREATE TABLE IF NOT EXISTS people (
  id int NOT NULL,
  "default" varchar(9) COMMENT 'no DEFAULT 5' DEFAULT 'it''s',
  key_count int DEFAULT '-3',
  `flags` bit(3) DEFAULT b'101',
  wealth decimal(40,2) DEFAULT (1 + 2),
  seen timestamp DEFAULT CURRENT_TIMESTAMP ON UPDATE CURRENT_TIMESTAMP,
  PRIMARY KEY ("id"),
  KEY by_count (key_count DESC, id)
);
INSERT INTO people (id) VALUES (1),
(2);
INSERT INTO "people" ("id", `default`, key_count, wealth) VALUES (3,NULL,'AB','AB');
INSERT INTO people SET id = 4,
(5);
REPLACE exam.people (wealth, seen, id) VALUES ({0}.25,'0000-00-00 00:00:00',2),({0}9,NULL,6);
CREATE TABLE "empty" (
  "a ""b"" c" text
);
INSERT INTO people (id)
VALUES (7);""".format("9" * 38)


@pytest.fixture(scope="module")
def exam(tmp_path_factory) -> str:
    lines = tuples_to_rows(
        "dump_lines", *(("old", *line) for line in enumerate(SITTING_DUMP, start=1))
    )
    current_tables = golden_tables()
    non_bio_students = [
        row
        for row in current_tables["students"]
        if "BIO" not in row["subject_group_id"]
    ]
    tables = current_tables | {"students": non_bio_students, "dump_lines": lines}
    return write_exam(tmp_path_factory.mktemp("sitting"), **tables)


@pytest.fixture(scope="module")
def restored(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("restored")
    (folder / "q.sql").write_text(QUOTING_DUMP)
    return (
        folder,
        jobs.restore_dump_files(spark, [folder / "q.sql"], f"{folder}/out").collect(),
    )


def collect_faults(quarantine_df) -> list[tuple]:
    return sorted(quarantine_df.select("line_no", "fault", "text").collect())


def test_student_table_is_typed_and_malformed_rows_are_quarantined(spark, exam, output):
    students_df = jobs.dump_typed_table(spark, exam, output)
    assert sorted(
        students_df.select(
            "index_no", "name", "subject_group_id", "centre_id"
        ).collect()
    ) == [
        (1, " O'Neil ", "ICT ONLY", 12),
        (2, "NULL", "ICT ONLY", None),
        (3, None, "ICT ONLY", None),
        (4, None, "Agri (BIO)", None),
    ]
    assert collect_faults(read_current_table(spark, f"{output}/dump_quarantine")) == [
        SHORT_TUPLE
    ]


def test_replace_overwrites_entire_row(spark, exam, output):
    marks_df = jobs.dump_replace_latest(spark, exam, output)
    columns = ("index_no", "subject3_part1", "subject3_part2", "line_no", "n_versions")
    assert sorted(marks_df.select(*columns).collect()) == [
        (1, None, 20, 19, 2),
        (2, 20, None, 18, 1),
        (3, 40, 40, 18, 1),
        (4, None, None, 18, 1),
    ]
    assert collect_faults(read_current_table(spark, f"{output}/dump_quarantine")) == [
        CUT_LINE
    ]


def test_truncated_line_yields_no_tuples_and_is_quarantined(spark, exam, output):
    assert jobs.dump_rows(spark, exam, output).count() == 11
    assert collect_faults(read_current_table(spark, f"{output}/dump_quarantine")) == [
        CUT_LINE
    ]


def test_dump_results_and_inputs_are_committed_once_after_retry(
    spark, exam, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(sittings, "results_by_cohort", lambda *_: 1 / 0)
        jobs.results_from_dump(spark, exam, output)
    results_df = jobs.results_from_dump(spark, exam, output)
    # The ICT totals 10, 10 and 40 have mean 20 and standard deviation sqrt(200).
    assert_same_rows(
        results_df.select("index_no", "zscore", "subject3_result").collect(),
        [
            (1, -(0.5**0.5), "W"),
            (2, -(0.5**0.5), "W"),
            (3, 2**0.5, "S"),
            (4, None, "AB"),
        ],
    )
    (version,) = Versions(spark, f"{output}/sittings").committed()
    stored_tables = {
        name: spark.read.parquet(f"{version.path}/{name}")
        for name in ("students", "marks")
    }
    assert [
        df.filter("dump_file = 'old'").count() for df in stored_tables.values()
    ] == [4, 4]
    quarantine_df = spark.read.parquet(f"{version.path}/quarantine")
    assert collect_faults(quarantine_df) == [SHORT_TUPLE, CUT_LINE]


def test_equating_maps_dump_total_to_current_total_at_same_percentile(spark, exam):
    # The current ICT totals are 45, 45, 65 and 65, so the positions are ceil(4/3) and ceil(10/3).
    assert_same_rows(
        jobs.equate_sittings(spark, exam).collect(),
        [
            ("old", 1, "ict", 10, 100 / 3, 45, "C"),
            ("old", 2, "ict", 10, 100 / 3, 45, "C"),
            ("old", 3, "ict", 40, 250 / 3, 65, "A"),
            ("old", 4, "bio", 4, 50, None, None),
        ],
    )


def test_equated_sample_sittings_match_reference(spark, sample_exam, as_if_large):
    assert_matches_reference(
        jobs.equate_sittings(spark, sample_exam), sample_exam, "equate_sittings"
    )


def test_restore_counts_every_value_regardless_of_identifier_quoting(restored):
    assert sorted(row[1:] for row in restored[1]) == [
        ("empty", 'a "b" c', 0, 0, 0, 0),
        ("people", "default", 4, 3, 0, 1),
        ("people", "flags", 4, 4, 0, 0),
        ("people", "id", 4, 0, 0, 0),
        ("people", "key_count", 4, 3, 1, 1),
        ("people", "seen", 4, 2, 1, 2),
        ("people", "wealth", 4, 1, 2, 3),
    ]


def test_defaults_apply_only_to_omitted_columns(spark, restored):
    rows = sorted(
        read_imported_table(spark, f"{restored[0]}/out", "q.sql", "people").collect()
    )
    assert [row[:-1] for row in rows] == [
        (1, "it's", -3, 5, None),
        (2, "it's", -3, 5, "9" * 38 + ".25"),
        (3, None, None, 5, None),
        (6, "it's", -3, 5, None),
    ]
    assert rows[1].seen is None and abs(rows[0].seen - datetime.now()) < timedelta(
        hours=1
    )


def test_invalid_values_and_unparseable_statements_are_recorded_with_line_numbers(
    spark, restored
):
    invalid_df = read_invalid_values(spark, f"{restored[0]}/out").select(
        "line_no", "column_name", "literal"
    )
    assert sorted(invalid_df.collect()) == [
        (13, "key_count", "'AB'"),
        (13, "wealth", "'AB'"),
        (16, "seen", "'0000-00-00 00:00:00'"),
        (16, "wealth", "9" * 39),
    ]
    (quarantine_path,) = Path(restored[0], "out/imports").glob("0*/quarantine")
    assert collect_faults(spark.read.parquet(str(quarantine_path))) == [
        (14, "unreadable_statement", "INSERT INTO people SET id = 4,"),
        (15, "unreadable_statement", "(5);"),
        (20, "unreadable_statement", "INSERT INTO people (id)"),
        (21, "unreadable_statement", "VALUES (7);"),
    ]


def test_restore_is_idempotent_and_rejects_modified_dump(spark, restored, tmp_path):
    folder, summary_rows = restored
    rerun_df = jobs.restore_dump_files(spark, str(folder / "q.sql"), f"{folder}/out")
    assert sorted(rerun_df.collect()) == sorted(summary_rows)
    (tmp_path / "q.sql").write_text(QUOTING_DUMP.replace("(2);", "(9);"))
    with pytest.raises(InputError, match="q.sql with other lines"):
        jobs.restore_dump_files(spark, tmp_path, f"{folder}/out")


def test_import_warns_when_decimal_is_stored_as_string(spark, restored, output, caplog):
    jobs.import_sql_dump(spark, TextDumpSource(str(restored[0] / "q.sql")), output)
    assert "wealth is decimal(40,2)" in caplog.text
    assert min(read_imported_table(spark, output, "q.sql", "people").collect()) == (
        1,
        *[None] * 5,
    )
    ledger_df = spark.read.parquet(*map(str, Path(output, "imports").glob("0*/ledger")))
    wealth_column = (
        ledger_df.selectExpr("inline(columns)").filter("name = 'wealth'").first()
    )
    assert (wealth_column.type, wealth_column.stored_type) == (
        "decimal(40,2)",
        "string",
    )
