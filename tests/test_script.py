"""Tests that run the exported SQL script against an in-process SQLite database."""

import sqlite3
from collections import Counter
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pytest

from meritflow import Exam, jobs
from meritflow.functions.sqlite import literal
from meritflow.ranking.run import Ranking
from meritflow.schemas import INPUT_TABLES, RESULT_COLUMNS
from meritflow.sinks import runs

TABLES = [f"tbl_{table}" for table in (*INPUT_TABLES, "final_results")]


def read_script_parts(output: str) -> list[str]:
    script_path = Path(output, "r/database.sql")
    files = sorted(script_path.glob("*.sql")) if script_path.is_dir() else [script_path]
    return [file.read_bytes().decode() for file in files]


def restore_from_script(script: str) -> dict[str, Counter]:
    """Run the script twice on a prepopulated database and return a Counter of rows per table."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(
            f"CREATE TABLE tbl_marks AS SELECT 1;\n{script}{script}"
        )
        assert not connection.in_transaction
        return {
            table: Counter(connection.execute(f"SELECT * FROM {table}"))
            for table in TABLES
        }


def count_normalized_rows(rows) -> Counter:
    return Counter(
        tuple(str(v) if isinstance(v, datetime) else v for v in row) for row in rows
    )


def test_multipart_script_restores_every_table_exactly(
    spark, awkward_exam, output, as_if_large
):
    exported_rows = jobs.export_database_script(
        spark, awkward_exam, output, run_id="r"
    ).collect()
    parts = read_script_parts(output)
    assert len(parts) > 5 and all(map(sqlite3.complete_statement, parts))
    assert max(part.count("INSERT") for part in parts) < 300

    exam = Exam(spark, awkward_exam)
    actual = restore_from_script("".join(parts))
    expected = {
        f"tbl_{table}": count_normalized_rows(exam.table(table).collect())
        for table in INPUT_TABLES
    }
    results = Ranking.open(spark, output).results.select(*RESULT_COLUMNS).collect()
    expected_results = Counter(
        (*row[:-2], row[-2] or "-", row[-1] or "-") for row in results
    )
    assert actual == expected | {"tbl_final_results": expected_results}

    parsed_tables = {table: Counter() for table in TABLES}
    with closing(sqlite3.connect(":memory:")) as connection:
        for table, values_text, row_count, zscore in exported_rows:
            first, *rest = connection.execute(f"SELECT {values_text}").fetchone()
            scores = [zscore] if table == "tbl_final_results" else []
            parsed_tables[table][(first, *scores, *rest)] = row_count
    assert parsed_tables == actual


def test_empty_tables_are_declared_with_their_types(spark, empty_exam, output):
    assert (
        jobs.export_database_script(spark, empty_exam, output, run_id="r").collect()
        == []
    )
    (script,) = read_script_parts(output)
    assert restore_from_script(script) == dict.fromkeys(TABLES, Counter())
    column_definitions = [
        '"zscore" REAL',
        '"subject1_part1" REAL',
        '"island_rank" INTEGER',
    ]
    assert all(
        column in script for column in [*column_definitions, '"sub1_p1_datetime" TEXT']
    )
    assert (
        script.count("BEGIN") == 1
        and script.endswith("COMMIT;\n")
        and "KEY" not in script
    )


def test_restart_completes_script_from_original_snapshot(
    spark, golden_exam, empty_exam, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(runs, "deliver", lambda *_: 1 / 0)
        jobs.export_database_script(spark, golden_exam, output, run_id="r")
    jobs.export_database_script(spark, empty_exam, output, run_id="r")
    tables = restore_from_script("".join(read_script_parts(output)))
    assert (tables["tbl_students"].total(), tables["tbl_final_results"].total()) == (
        14,
        13,
    )


def test_formats_values_as_sqlite_literals(spark):
    expected = {
        "65D": "65",
        "-0.25D": "-0.25",
        "-0.0D": "0",
        "1.5e-7D": "0.00000015",
        "double('-inf')": "-9e999",
        "double('nan')": "NULL",
        "double(NULL)": "NULL",
        "9007199254740993L": "9007199254740993",
        "TIMESTAMP_NTZ '2025-03-09 02:30:00'": "'2025-03-09 02:30:00'",
        "TIMESTAMP_NTZ '2025-03-03 07:05:00.25'": "'2025-03-03 07:05:00.250000'",
        "string(NULL)": "NULL",
        "''": "''",
        "'NULL'": "'NULL'",
        r"' O\'Neil\\\n'": "' O''Neil\\\n'",
    }
    values_df = spark.range(1).selectExpr(
        *(f"{expr} AS c{i}" for i, expr in enumerate(expected))
    )
    literals = values_df.select(
        *(literal(name, data_type) for name, data_type in values_df.dtypes)
    ).first()
    assert list(literals) == list(expected.values())
