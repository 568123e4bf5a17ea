"""Per-table input checks: column profiling and key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.schemas import INPUT_TABLES

TABLE_KEYS = {
    "students": "index_no",
    "marks": "index_no",
    "exam_centres": "centre_id",
    "exam_districts": "district_id",
    "mark_entries": "entry_id",
}


def scan_tables(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Read the four input tables with their declared schemas and profile every column.

    Run this first on a new data delivery: it fails with a descriptive error if a table or column
    is missing or a column has an incompatible type.
    """
    exam = Exam.open(spark, source)
    exam.prefetch(*INPUT_TABLES)
    return _union_findings(
        {name: profile_columns(exam.table(name)) for name in INPUT_TABLES}
    )


def check_unique_keys(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Return the duplicate key values in each table.

    ``n_versions`` is 1 for exact duplicates, and higher when the rows differ.
    """
    exam = Exam.open(spark, source)
    exam.prefetch(*TABLE_KEYS)
    return _union_findings(
        {
            name: find_duplicate_keys(exam.table(name), [key]).withColumnRenamed(
                key, "key_value"
            )
            for name, key in TABLE_KEYS.items()
        }
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and maximum string length in a single scan."""
    metrics = [
        f"""named_struct(
                'column_name', '{name}', 'n_rows', count(1), 'n_null', count(1) - count({name}),
                'max_length', {f"max(length({name}))" if dtype == "string" else "int(NULL)"})"""
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(f"array({', '.join(metrics)}) AS figures").selectExpr(
        "inline(figures)"
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with ``n_rows`` and ``n_versions``, ignoring keys containing nulls."""
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*df.columns)
        .agg(F.expr("count(1) AS _copies"))
        .groupBy(*key_cols)
        .agg(F.expr("sum(_copies) AS n_rows"), F.expr("count(1) AS n_versions"))
        .filter("n_rows > 1")
    )


def _union_findings(findings: dict[str, DataFrame]) -> DataFrame:
    labelled = (
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in findings.items()
    )
    return reduce(DataFrame.unionByName, labelled)
