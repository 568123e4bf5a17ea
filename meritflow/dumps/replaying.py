"""Replay SQL dumps with primary and unique keys enforced, and report key violations."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.dumps.importing import load_dumps, read_tuple_outcomes
from meritflow.dumps.keys import ALL_KEYS, Replay, with_keys
from meritflow.dumps.outline import TABLE_KEY, build_outline, parse_table_definitions
from meritflow.dumps.tuples import validate_tuples
from meritflow.errors import MissingTableError
from meritflow.exam import Exam, ExamSource
from meritflow.operators.joins import lookup_join
from meritflow.schemas import DUMP_TABLES
from meritflow.storage.scratch import materialize, resolve_output_folder


def replay_dump_with_keys(
    spark: SparkSession, source: ExamSource, output: str | None = None
) -> DataFrame:
    """Load the sitting and registry dumps with all keys enforced, and return each tuple's outcome.

    Statements are applied in order. Values are compared after casting to the column type. Text is
    compared exactly, ignoring the key's prefix length and collation. The ``outcome`` is one of:

    * ``rejected``: the tuple has the wrong number of fields;
    * ``refused``: the insert conflicts with a key value of an existing row;
    * ``displaced``: the row was deleted by the ``REPLACE`` at ``by_line_no`` and ``by_tuple_no``;
    * ``loaded``: the row is in the stored table.

    Tables and quarantine are written as in ``import_sql_dump``, and no dump is loaded twice.
    """
    output = resolve_output_folder(spark, output)
    ledger = load_dumps(
        _read_all_lines(Exam.open(spark, source)), output, keys=ALL_KEYS
    )
    dump_files = materialize(ledger.select("dump_file").distinct())
    return lookup_join(
        read_tuple_outcomes(spark, output), dump_files, ["dump_file"], "semi"
    )


def dump_key_violations(spark: SparkSession, source: ExamSource) -> DataFrame:
    """Return the primary and unique key values that would cause a duplicate key error on insert.

    Of a value's ``n_inserts``, ``n_refused`` conflicted with an existing row, which indicates a
    corrupt or hand-edited dump. Keys are compared as in ``replay_dump_with_keys``: a value can be
    reused once its row is replaced, and a refused row never reserves any key values.
    """
    lines = _read_all_lines(Exam.open(spark, source))
    outline = build_outline(lines)
    definitions = materialize(with_keys(parse_table_definitions(outline), outline))
    no_columns = F.array().cast("array<string>")
    tuples = validate_tuples(lines, outline, definitions, no_columns)
    replay = Replay(materialize(tuples.drop("key", "text", "literals")))
    conflicts = replay.clashes().withColumn("refused", F.lit(True)).hint("merge")
    violations = (
        replay.claims.join(conflicts, [*TABLE_KEY, "turn", "value"], "left")
        .groupBy(*TABLE_KEY, "key_no", "key_values")
        .agg(
            F.expr("count_if(NOT replaces) AS n_inserts"),
            F.expr("count(refused) AS n_refused"),
            F.expr("min(line_no) AS first_line_no"),
            F.expr("max(line_no) AS last_line_no"),
        )
        .filter("n_refused > 0")
    )
    keys = definitions.selectExpr(*TABLE_KEY, "posexplode(keys) AS (key_no, key)")
    return lookup_join(materialize(violations), keys, [*TABLE_KEY, "key_no"]).select(
        *TABLE_KEY,
        "key.is_primary",
        "key.key_columns",
        *violations.columns[len(TABLE_KEY) + 1 :],
    )


def _read_all_lines(exam: Exam) -> DataFrame:
    """Union the lines of all dump tables available in the source."""
    dfs = []
    for table in DUMP_TABLES:
        with suppress(MissingTableError):
            dfs.append(exam.table(table))
    if not dfs:
        raise MissingTableError(f"the source has none of the tables {DUMP_TABLES}")
    return reduce(DataFrame.union, dfs)
