"""Generate literals and table DDL in the SQLite dialect."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

from meritflow.functions.cells import format_plain_number

# Spark-to-SQLite type mapping. Unlisted types are stored as TEXT.
_COLUMN_TYPES = {"int": "INTEGER", "bigint": "INTEGER", "double": "REAL"}

# SQLite parses an out-of-range number as infinity and does not support NaN.
_INFINITY = "9e999"


def literal(column: str, dtype: str, null_literal: str = "NULL") -> Column:
    """Format a value of Spark type ``dtype`` as a SQLite literal that round-trips exactly.

    Numbers use their shortest non-scientific form, and timestamps include fractional seconds only
    if nonzero. Strings are escaped by doubling quotes, the only escape SQLite supports.
    """
    value = F.col(column)
    if dtype == "double":
        formatted = (
            F.when(F.abs(value) < inf, format_plain_number(column))
            .when(value == inf, _INFINITY)
            .when(value == -inf, f"-{_INFINITY}")
        )
    elif dtype in _COLUMN_TYPES:
        formatted = value.cast("string")
    else:
        text = f"CAST({column} AS string)"
        if dtype == "timestamp_ntz":
            text = f"if(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
        formatted = F.expr(
            f"char(39) || replace({text}, char(39), repeat(char(39), 2)) || char(39)"
        )
    return F.coalesce(formatted, F.lit(null_literal))


def recreate_table_sql(table: str, columns: Sequence[tuple[str, str]]) -> str:
    """Build DDL to drop and recreate a table, omitting key constraints to allow duplicate rows."""
    column_defs = (
        f'  "{name}" {_COLUMN_TYPES.get(dtype, "TEXT")}' for name, dtype in columns
    )
    body = ",\n".join(column_defs)
    return f'DROP TABLE IF EXISTS "{table}";\nCREATE TABLE "{table}" (\n{body}\n);'
