"""SQL dump parsing: edge-case literals, non-data and malformed lines, text files and re-imports."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from meritflow import InputError, jobs
from meritflow.dumps import importing
from meritflow.dumps.importing import ImportedDump, read_imported_table
from meritflow.sources.tables import FolderSource
from meritflow.sources.text_dumps import TextDumpSource, read_numbered_lines
from tests.compare import assert_same_rows, get_reference_rows
from tests.exams import tuples_to_rows, write_exam

# A synthetic dump with deliberately truncated and malformed lines.
DUMP = r"""-- INSERT INTO `notes` VALUES (0,'in a comment');
(0,'before any statement'),
CREATE TABLE IF NOT EXISTS `notes` (
  `id` INT(11) UNSIGNED NOT NULL,
  `Text` enum('a','b) c') COMMENT 'not a DEFAULT b''11'', nor PRIMARY KEY (`Text`)',
  PRIMARY KEY (`id`) USING BTREE,
  UNIQUE KEY `once (only)` (`Text`(10))
) ENGINE=InnoDB
/*!50100 PARTITION BY RANGE (`id`)
(PARTITION p0 VALUES LESS THAN (10),
 PARTITION p1 VALUES LESS THAN MAXVALUE) */;
INSERT INTO `notes` VALUES (1,'a),(b'),(2,'NULL'),(3,NULL),( 4 , '' ),(5,'END */;;'),(1,'later');
insert into `notes` (`text`, `ID`) values
('it''s \'q\' \"d\" \n \r \\n \\\n \0 \Z', 6),
('one field too few'),
('a),(b', 11),
/*!50003 CREATE*/ /*!50003 TRIGGER `t` AFTER UPDATE ON `notes` FOR EACH ROW BEGIN
REPLACE INTO `scans` VALUES
(0,'in a trigger');
INSERT INTO `notes` VALUES (0,'on its closing line'); END */;;
('after the trigger', 7);
/*!50001 CREATE TABLE `view_stub` (
  `id` tinyint NOT NULL
) ENGINE=MyISAM */;
REPLACE INTO `notes` VALUES (8,'first'),(008,'last');
INSERT INTO `notes` VALUES (8,'an insert never beats a replace');
INSERT INTO `notes` VALUES (9,'whole'),(10,'cut (here), inside a string);
INSERT INTO `missing` VALUES (1);
CREATE TABLE `scans` (
  `code` bigint(20) DEFAULT NULL,
  `flags` bit(8) DEFAULT b'101',
  `grams` decimal(6, 2),
  `tilt` float,
  `day` date,
  `seen` datetime,
  `table_name` varbinary(16)
);
INSERT INTO `scans` VALUES (0x1F,'7',5.63,2.5e-1,'2025-03-14','2025-03-09 02:30:00','s1'),
(0xFFFFFFFFFFFFFFFFA,1.5,12345.6,'NaN','0000-00-00','2025-02-30 10:00:00',0x000102030405060708),
('0x1F',2.0,'AB',1e999,'2025',NULL,NULL);
""".splitlines()


def line_no(prefix: str) -> int:
    return next(
        number for number, line in enumerate(DUMP, start=1) if line.startswith(prefix)
    )


@pytest.fixture(scope="module")
def dump(tmp_path_factory) -> str:
    lines = tuples_to_rows(
        "dump_lines", *(("a.sql", *numbered) for numbered in enumerate(DUMP, start=1))
    )
    return write_exam(tmp_path_factory.mktemp("dump"), dump_lines=lines[::-1])


@pytest.fixture(scope="module")
def imported(spark, dump, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("imported"))
    return output, jobs.import_sql_dump(spark, dump, output).collect()


def stored(spark, output: str, table: str):
    return spark.read.parquet(*map(str, Path(output, "imports").glob(f"0*/{table}")))


def test_schema_ignores_keys_comments_and_view_stubs(spark, dump):
    assert sorted(jobs.dump_schema(spark, dump).drop("dump_file").collect()) == [
        ("notes", 1, "id", "bigint", True),
        ("notes", 2, "Text", "string", False),
        ("scans", 1, "code", "bigint", False),
        ("scans", 2, "flags", "bigint", False),
        ("scans", 3, "grams", "decimal(6,2)", False),
        ("scans", 4, "tilt", "double", False),
        ("scans", 5, "day", "date", False),
        ("scans", 6, "seen", "timestamp_ntz", False),
        ("scans", 7, "table_name", "binary", False),
    ]


def test_import_counts_account_for_every_tuple(imported):
    assert sorted(imported[1]) == [
        ("a.sql", "notes", 2, 13, 1, 1, 3, 9),
        ("a.sql", "scans", 7, 3, 0, 0, 0, 3),
    ]


def test_import_unescapes_strings_once_and_deduplicates_by_primary_key(spark, imported):
    assert dict(
        read_imported_table(spark, imported[0], "a.sql", "notes").collect()
    ) == {
        1: "a),(b",
        2: "NULL",
        3: None,
        4: "",
        5: "END */;;",
        6: "it's 'q' \"d\" \n \r \\n \\\n \\0 \\Z",
        7: "after the trigger",
        8: "last",
        11: "a),(b",
    }


def test_values_are_cast_to_declared_types_or_null(spark, imported):
    rows = (
        read_imported_table(spark, imported[0], "a.sql", "scans")
        .orderBy("code")
        .collect()
    )
    assert rows == [
        (None, 2, None, None, None, None, None),
        (-1, None, None, None, None, None, bytes(range(9))),
        (
            31,
            7,
            Decimal("5.63"),
            0.25,
            date(2025, 3, 14),
            datetime(2025, 3, 9, 2, 30),
            b"s1",
        ),
    ]


def test_malformed_lines_and_tuples_are_quarantined_with_line_numbers(spark, imported):
    actual = (
        stored(spark, imported[0], "quarantine")
        .select("line_no", "fault", "text")
        .collect()
    )
    truncated_line_no = line_no("INSERT INTO `notes` VALUES (9")
    assert sorted(actual) == [
        (2, "no_statement", DUMP[1]),
        (line_no("('one field"), "field_count", "('one field too few')"),
        (truncated_line_no, "cut_line", DUMP[truncated_line_no - 1]),
        (line_no("INSERT INTO `missing`"), "unknown_table", "(1)"),
    ]


def test_only_truncated_hex_values_are_reported(spark, imported):
    truncated_df = stored(spark, imported[0], "shortened_literals").select(
        "line_no", "column_name"
    )
    assert truncated_df.collect() == [(line_no("(0xFFFF"), "code")]


def test_literal_extraction_ignores_strings_and_comments(spark, dump):
    literals_df = jobs.dump_literals(spark, dump).orderBy("line_no", "ordinal")
    assert literals_df.drop("dump_file", "line_no").collect() == [
        (1, "bit", "b'101'", 5, False),
        (1, "hex", "0x1F", 31, False),
        (1, "hex", "0xFFFFFFFFFFFFFFFFA", -1, True),
        (2, "hex", "0x000102030405060708", 0x0001020304050607, True),
    ]


def test_multi_megabyte_line_is_fully_parsed(spark, tmp_path):
    line = (
        "INSERT INTO `t` VALUES ('"
        + r"x\'y''\\n" * 200_000
        + "')"
        + ",(1,'z')" * 100_000
        + ";"
    )
    exam = write_exam(
        tmp_path, dump_lines=tuples_to_rows("dump_lines", ("big.sql", 1, line))
    )
    assert jobs.dump_rows(spark, exam).count() == 100_001
    (row,) = jobs.dump_unescape(spark, exam).collect()
    assert row.decoded == "x'y'\\n" * 200_000


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    many_lines = [f"line {i}" * (i % 4) for i in range(3000)]
    files = {"a b+c.sql": many_lines, "d.sql": ["in\rside", "last"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    expected = [
        (name, *numbered)
        for name in files
        for numbered in enumerate(files[name], start=1)
    ]
    assert sorted(read_numbered_lines(session, str(tmp_path)).collect()) == expected


def test_duplicate_dump_file_names_are_rejected(spark, tmp_path):
    for year in ("2024", "2025"):
        (tmp_path / year).mkdir()
        (tmp_path / year / "exam.sql").write_text("-- empty")
    with pytest.raises(InputError, match="exam.sql"):
        read_numbered_lines(spark, f"{tmp_path}/*")


def test_import_is_idempotent_across_reruns_and_failures(
    spark, tmp_path, output, monkeypatch
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.sql").write_text("\n".join(DUMP))
    jobs.import_sql_dump(spark, TextDumpSource(str(input_dir)), output)

    reordered_ddl = "CREATE TABLE `notes` (\n  `Text` text,\n  `id` int\n);"
    (input_dir / "b.sql").write_text(
        f"{reordered_ddl}\nINSERT INTO `notes` VALUES ('b',1);"
    )
    (input_dir / "c.sql").write_text("\n".join(DUMP[:11]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(importing, "quarantined", lambda _: 1 / 0)
        jobs.import_sql_dump(spark, TextDumpSource(str(input_dir)), output)
    with pytest.raises(InputError, match="b.sql"):
        read_imported_table(spark, output, "b.sql", "notes")

    for _ in range(2):
        audit_df = jobs.import_sql_dump(spark, TextDumpSource(str(input_dir)), output)
    loaded_counts = sorted(
        audit_df.filter("table_name = 'notes'").select("dump_file", "loaded").collect()
    )
    assert loaded_counts == [("a.sql", 9), ("b.sql", 1), ("c.sql", 0)]
    notes = {
        name: read_imported_table(spark, output, name, "notes")
        for name, _ in loaded_counts
    }
    assert [(name, df.count()) for name, df in notes.items()] == loaded_counts
    assert notes["b.sql"].first().asDict() == {"Text": "b", "id": 1}


def test_duplicate_key_inserts_are_reported(spark, tmp_path):
    lines = [*DUMP, "INSERT INTO notes VALUES (007,'007'),(12,'7');"]
    (tmp_path / "a.sql").write_text("\n".join(lines))
    violations_df = jobs.dump_key_violations(spark, TextDumpSource(str(tmp_path)))
    counts_df = violations_df.select(
        "key_columns", "key_values", "n_inserts", "n_refused"
    )
    assert sorted(counts_df.collect()) == [
        (["Text"], ["a),(b"], 2, 1),
        (["id"], ["1"], 2, 1),
        (["id"], ["7"], 2, 1),
        (["id"], ["8"], 1, 1),
    ]


def test_ranking_an_imported_dump_matches_reference(spark, sample_exam, output):
    imported_file = jobs.import_sql_dump(spark, sample_exam, output).first().dump_file
    source = ImportedDump(output, imported_file, otherwise=FolderSource(sample_exam))
    results = [
        list(row.values())
        for row in get_reference_rows(sample_exam, "results_from_dump")
    ]
    expected = [result for dump_file, *result in results if dump_file == imported_file]
    assert_same_rows(jobs.final_results(spark, source).collect(), expected)
