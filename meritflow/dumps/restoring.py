"""Restore dump files as a database would, and audit every value that is stored as null."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.dumps.importing import Layout, load_dumps
from meritflow.dumps.outline import TABLE_KEY
from meritflow.exam import Exam, ExamSource
from meritflow.functions.constants import constant, constant_table
from meritflow.sources.text_dumps import TextDumpSource
from meritflow.storage.files import Folder
from meritflow.storage.scratch import resolve_output_folder
from meritflow.storage.versions import Version, Versions

_MISSING_VALUES_SCHEMA = """
    dump_file string, table_name string, column_name string, unlisted boolean, is_null boolean,
    unfit struct<line_no: bigint, tuple_no: int, literal: string>, n_values bigint
"""


def restore_dump_files(
    spark: SparkSession, source: ExamSource | Sequence[str], output: str | None = None
) -> DataFrame:
    """Load dump text files with column defaults applied, and return data quality counts.

    ``source`` is a file, a folder, a glob or a list of those, or any source with ``dump_lines``.
    Loading works as in ``import_sql_dump``, except that columns omitted from a statement get their
    declared default. ``CURRENT_TIMESTAMP`` resolves to the load time. Defaults never replace an
    explicit ``NULL`` or a value that is invalid for its column type.

    For each column, the result counts total rows, rows whose statement omitted the column, rows
    with an invalid value, and all nulls. Use ``read_invalid_values`` to list the invalid values.
    """
    output = resolve_output_folder(spark, output)
    if isinstance(source, (str, os.PathLike, Sequence)):
        paths = [source] if isinstance(source, (str, os.PathLike)) else source
        source = TextDumpSource([os.fspath(path) for path in paths])
    lines = Exam.open(spark, source).table("dump_lines")
    ledger = load_dumps(lines, output, fill_defaults=True, audit=_store_missing_values)
    conditions = {
        "n_unlisted": "unlisted",
        "n_unfit": "unfit IS NOT NULL",
        "n_null": "is_null",
    }
    join_keys = [*TABLE_KEY, "column_name"]
    sums = (
        F.expr(f"sum(if({cond}, n_values, 0)) AS {name}")
        for name, cond in conditions.items()
    )
    return (
        ledger.selectExpr(
            *TABLE_KEY, "explode(columns.name) AS column_name", "loaded AS n_rows"
        )
        .join(
            _read_missing_values(spark, output).groupBy(*join_keys).agg(*sums),
            join_keys,
            "left",
        )
        .fillna(0)
    )


def read_invalid_values(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw invalid values that were restored as null, with their file, line and column."""
    invalid_values = _read_missing_values(spark, output).filter("unfit IS NOT NULL")
    return invalid_values.select(*TABLE_KEY, "column_name", "unfit.*")


def _store_missing_values(layout: Layout, version: Version) -> None:
    """Store each invalid value, plus per-column counts of the other null or omitted values."""
    column_names = [column.name for column in layout.columns]
    null_checks = ", ".join(f"value{i} IS NULL" for i in range(len(column_names)))
    is_invalid = "is_null AND lower(literal) != 'null'"
    missing_values = (
        layout.typed(*TABLE_KEY, "line_no", "tuple_no", "listed")
        .selectExpr("*", f"posexplode(array({null_checks})) AS (i, is_null)")
        .selectExpr("*", "listed[i] AS literal")
        .filter("is_null OR literal IS NULL")
        .groupBy(
            *TABLE_KEY,
            F.get(constant(column_names, "array<string>"), "i").alias("column_name"),
            F.expr("literal IS NULL AS unlisted"),
            "is_null",
            F.expr(f"if({is_invalid}, (line_no, tuple_no, literal), NULL) AS unfit"),
        )
        .agg(F.expr("count(1) AS n_values"))
    )
    version.store(f"gaps/{layout.name}", missing_values)


def _read_missing_values(spark: SparkSession, output: str) -> DataFrame:
    versions = Versions(spark, f"{output}/imports").committed()
    folders = (Folder(spark, version.path) for version in versions)
    paths = [folder.path("gaps") for folder in folders if folder.exists("gaps")]
    if not paths:
        return constant_table(spark, [], _MISSING_VALUES_SCHEMA)
    return spark.read.schema(_MISSING_VALUES_SCHEMA).parquet(
        *paths, recursiveFileLookup=True
    )
