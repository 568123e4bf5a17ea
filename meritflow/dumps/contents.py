"""Inspect the tuples, strings, literals and schemas of SQL dumps without importing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.dumps.outline import (
    TABLE_KEY,
    parse_column_lines,
    build_outline,
    parse_statements,
    parse_table_definitions,
)
from meritflow.dumps.tuples import quarantined, split_tuples
from meritflow.exam import Exam, ExamSource
from meritflow.functions import mysql
from meritflow.storage.scratch import materialize, resolve_output_folder
from meritflow.storage.versions import replace_table


def dump_schema(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Return the columns of every dumped table with their target type and primary key flag."""
    outline = build_outline(Exam.open(spark, source).table("dump_lines"))
    normalized_name = mysql.folded(F.col("declared.name"))
    in_primary_key = F.array_contains(
        F.transform("primary_key", mysql.folded), normalized_name
    )
    return (
        parse_table_definitions(outline)
        .selectExpr("*", "posexplode(columns) AS (i, declared)")
        .select(
            *TABLE_KEY,
            F.expr("i + 1 AS column_no"),
            F.expr("declared.name AS column_name"),
            F.expr("declared.type AS target_type"),
            in_primary_key.alias("in_primary_key"),
        )
    )


def dump_rows(
    spark: SparkSession, source: ExamSource, output: str | None = None
) -> DataFrame:
    """Return every data tuple in the dumps with its table, SQL verb and raw literals.

    A line truncated mid-tuple yields no tuples and is written to ``<output>/dump_quarantine``.
    """
    lines = Exam.open(spark, source).table("dump_lines")
    outline = build_outline(lines)
    parsed = split_tuples(lines, outline, parse_statements(outline))
    tuples = materialize(
        parsed.withColumn("text", F.expr("nvl2(fault, text, NULL)")).drop("listed")
    )
    replace_table(
        quarantined(tuples), f"{resolve_output_folder(spark, output)}/dump_quarantine"
    )
    return tuples.filter("fault IS NULL").select(
        "dump_file", "line_no", "tuple_no", "table_name", "verb", "fields"
    )


def dump_unescape(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Decode every string literal in the dumps that contains an escape sequence or a quote."""
    lines = Exam.open(spark, source).table("dump_lines")
    escaped_lines = lines.filter(mysql.may_contain_escape(F.col("line")))
    return (
        _parse_valid_tuples(escaped_lines, build_outline(lines))
        .selectExpr(
            "dump_file", "line_no", "tuple_no", "posexplode(fields) AS (i, literal)"
        )
        .filter(F.col("literal").rlike(r"(?s)\A'[^'\\]*+['\\]."))
        .select(
            "dump_file",
            "line_no",
            "tuple_no",
            F.expr("i + 1 AS field_no"),
            mysql.unquote(F.col("literal")).alias("decoded"),
        )
    )


def dump_literals(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Convert the dumps' hex literals and bit defaults to 64-bit integers, flagging truncation."""
    lines = Exam.open(spark, source).table("dump_lines")
    outline = build_outline(lines)
    literal = F.col("literal")
    hex_literals = (
        _parse_valid_tuples(lines.filter("contains(line, '0x')"), outline)
        .selectExpr(
            "dump_file", "line_no", "tuple_no", "posexplode(fields) AS (i, literal)"
        )
        .filter(mysql.is_hex(literal))
        .select(
            "dump_file",
            "line_no",
            F.expr(
                "row_number() OVER (PARTITION BY dump_file, line_no ORDER BY tuple_no, i)"
            ),
            F.lit("hex"),
            literal,
            mysql.hex_value(literal).cast("bigint"),
            mysql.is_long_hex(literal),
        )
    )
    default = F.col("declared_default")
    bit_defaults = (
        parse_column_lines(outline)
        .filter(default.rlike(r"\A[bB]'[01]++'\z"))
        .select(
            "dump_file",
            "line_no",
            F.lit(1),
            F.lit("bit"),
            default,
            mysql.bit_value(default).cast("bigint"),
            mysql.is_long_bits(default),
        )
    )
    return hex_literals.union(bit_defaults).toDF(
        "dump_file", "line_no", "ordinal", "kind", "literal", "int_value", "shortened"
    )


def _parse_valid_tuples(lines: DataFrame, outline: DataFrame) -> DataFrame:
    """Parse the valid tuples in ``lines``, which may be a subset as ``outline`` has the context."""
    return split_tuples(lines, outline, parse_statements(outline)).filter(
        "fault IS NULL"
    )
