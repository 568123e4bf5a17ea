"""Export an exam's input tables and results as an SQL script for SQLite."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.functions import sqlite
from meritflow.functions.cells import UNRANKED
from meritflow.functions.constants import constant_table
from meritflow.ranking.snapshots import Snapshot
from meritflow.schemas import (
    DATABASE_PREFIX,
    INPUT_TABLES,
    RANK_COLUMNS,
    RESULT_COLUMNS,
)
from meritflow.sinks.names import SheetPath
from meritflow.sinks.runs import RunFolder, require_no_faults

_SCRIPT_PATH = SheetPath("database", extension=".sql")
_SCRIPT_HEADER = "-- The exam's tables and results, for SQLite. Parts run in the order of their names."

# File in the run folder that records which snapshot the script is generated from.
_SNAPSHOT_FILE = "_snapshot.json"


def export_database_script(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Write ``database.sql``, which rebuilds the four input tables and the results in SQLite.

    The script drops, creates and populates the tables in one transaction, preserving duplicate
    rows. Null ranks are written as a dash. A large script is split on statement boundaries into a
    folder of part files. All tables come from one input snapshot, and a restart with the same run
    id resumes from that snapshot even if the input has since changed.

    The result has one row per table and distinct ``values_text`` (a row's SQL literals, excluding
    the z-score), with the number of ``copies`` written and the ``zscore`` parsed from its literal.
    """
    run = RunFolder(spark, output, run_id)
    snapshot = _get_run_snapshot(run, Exam.open(spark, source))
    tables = {DATABASE_PREFIX + table: snapshot.table(table) for table in INPUT_TABLES}
    results_df = snapshot.ranking.table("final_results")
    tables[f"{DATABASE_PREFIX}final_results"] = results_df.select(*RESULT_COLUMNS)

    statements_df = _build_statements(tables)
    order = ["section", "sort_key", "stored_at"]
    run.publish(
        statements_df,
        _SCRIPT_PATH,
        line=F.col("sql"),
        heading=F.lit(_SCRIPT_HEADER),
        order=order,
    )
    require_no_faults(run.reconcile(_SCRIPT_PATH.template + _SCRIPT_PATH.extension))
    values_df = reduce(
        DataFrame.union, (_format_value_tuples(name, df) for name, df in tables.items())
    )
    return values_df.groupBy("table_name", "values_text").agg(
        F.expr("count(1) AS copies"), F.expr("max(zscore) AS zscore")
    )


def _get_run_snapshot(run: RunFolder, exam: Exam) -> Snapshot:
    if run.folder.exists(_SNAPSHOT_FILE):
        return Snapshot.open(
            run.spark, run.output, run.folder.read_json(_SNAPSHOT_FILE)["number"]
        )
    snapshot = Snapshot.take(exam, run.output)
    run.folder.write_json(_SNAPSHOT_FILE, {"number": snapshot.version.number})
    return snapshot


def _build_statements(tables: dict[str, DataFrame]) -> DataFrame:
    """Build the script's ``sql`` statements by section, with each table's first column as sort key.

    A hash of the source file name and row index breaks ties between identical rows, so any number
    of duplicates can be split across part files, and the split is deterministic across restarts.
    """
    static_sql = ["BEGIN TRANSACTION;"]
    insert_dfs = []
    for name, df in tables.items():
        static_sql.append(sqlite.recreate_table_sql(name, df.dtypes))
        values = F.concat_ws(",", *_to_sql_literals(df).values())
        insert_dfs.append(
            df.select(
                F.lit(2 * len(static_sql) - 1).alias("section"),
                F.concat(
                    F.lit(f'INSERT INTO "{name}" VALUES ('), values, F.lit(");")
                ).alias("sql"),
                F.col(df.columns[0]).alias("sort_key"),
                F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(
                    "stored_at"
                ),
            )
        )
    static_sql_df = constant_table(
        insert_dfs[0].sparkSession,
        [
            {"section": 2 * i, "sql": sql}
            for i, sql in enumerate([*static_sql, "COMMIT;"])
        ],
        "section int, sql string, sort_key bigint, stored_at bigint",
    )
    return reduce(DataFrame.unionByName, insert_dfs, static_sql_df)


def _format_value_tuples(table_name: str, df: DataFrame) -> DataFrame:
    literals = _to_sql_literals(df)
    zscore = literals.pop("zscore", F.lit("NULL"))
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws(",", *literals.values()).alias("values_text"),
        zscore.try_cast("double").alias("zscore"),
    )


def _to_sql_literals(df: DataFrame) -> dict[str, Column]:
    return {
        name: sqlite.literal(
            name, dtype, f"'{UNRANKED}'" if name in RANK_COLUMNS else "NULL"
        )
        for name, dtype in df.dtypes
    }
