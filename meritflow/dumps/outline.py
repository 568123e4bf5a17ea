"""Parse the structure of SQL dumps: table definitions, statements and non-data sections.

Parsing a line depends on the preceding lines: an ``INSERT`` inside a trigger is code, and a bare
tuple belongs to the most recent statement. The *outline* resolves this context by forward-filling
state within each file. It uses only the structural lines, skipping the bulk of the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.functions.mysql import (
    NAME,
    QUOTED,
    QUOTED_NAME,
    folded,
    name_text,
    extract_names,
    target_type,
)
from meritflow.operators.fill import forward_fill
from meritflow.storage.scratch import materialize

TABLE_KEY = ("dump_file", "table_name")

# A matching line starts a statement even if the rest of its header cannot be parsed.
STATEMENT_START = r"(?i)\A(?:INSERT|REPLACE)\b"

# Capture groups: the table name and the optional column list.
STATEMENT_HEADER = (
    rf"{STATEMENT_START}\s*+(?:(?:LOW_PRIORITY|HIGH_PRIORITY|DELAYED|IGNORE|INTO)\b\s*+)*+"
    rf'(?:{NAME}\.)?({NAME})\s*+(\((?:[^`")]++|{QUOTED_NAME})*+\))?\s*+VALUES?(?=\s*+(?:\(|\z))'
)

# A line starting with VALUES continues an unparseable header and is quarantined with it.
TUPLE_LINE = r"(?i)\A\s*+(?:\((?!\s*+PARTITION\b)|VALUES?\s*+\()"

_TRIGGER_START = r"(?is)\A/\*(?>.*?\bCREATE\b).*?\bTRIGGER\b"
_TRIGGER_END = r"(?i)\A\s*+END\s*+\*/\s*+;;|\*/\s*+;;\s*+\z"
_VIEW_STUB_START = r"(?is)\A/\*.*?\bCREATE\s++TABLE\b"
_TABLE_START = (
    r"(?i)\ACREATE\s++(?:TEMPORARY\s++)?TABLE\b\s*+(?:(?:IF\s++NOT\s++EXISTS\b|/\*.*?\*/)\s*+)?"
    rf"(?:{NAME}\.)?({NAME})"
)

# Keywords that start a non-column line in a CREATE TABLE block.
_NON_COLUMN_KEYWORDS = (
    "PRIMARY|UNIQUE|KEY|INDEX|FULLTEXT|SPATIAL|CONSTRAINT|FOREIGN|CHECK|PARTITION"
)
_COLUMN = rf"(?i)\A\s++(?!(?:{_NON_COLUMN_KEYWORDS})\b)({NAME})\s*+(\w*+)\s*+(?:\(([\d\s,]*+)\))?"
_KEY = (
    rf"(?i)\A\s++(?:CONSTRAINT\s++(?:{NAME}\s++)?)?"
    rf'(PRIMARY|UNIQUE)\b(?:[^(`"]++|{QUOTED_NAME})*+'
)
_KEY_COLUMNS = rf'\(((?:[^()`"]++|{QUOTED_NAME}|\(\d++\))*+)\)'

# Matches a literal or current-time default, unless an operator makes it part of an expression.
_DEFAULT = (
    rf"""(?i)\A\s*+{NAME}(?:{QUOTED_NAME}|{QUOTED}|(?!\bDEFAULT\b)[^`"'])*+DEFAULT[\s(]*+"""
    rf"(b?(?:{QUOTED})++|[+-]?[\d.][\w.+-]*+"
    r"|(?:NULL|TRUE|FALSE|CURRENT_TIMESTAMP|LOCALTIME\w*+|NOW)\b)"
    r"(?![\s()\d]*+(?:[+*|]|-(?!-)|/(?!\*)))"
)


def build_outline(lines: DataFrame) -> DataFrame:
    """Return each dump's structural lines with the parser state in effect from each ``position``.

    ``statement`` is set on header lines, ``definition`` on indented lines, ``opens`` on the first
    line of a ``CREATE TABLE`` block, ``table_name`` throughout that block, and ``hidden`` inside a
    trigger or a view stub. ``position`` is the line number. A trigger includes its closing line, so
    its end is marked by an extra row at ``line_no + 0.5``.
    """
    line = F.col("line")
    header = F.struct(
        F.expr("if(left(line, 1) IN ('R', 'r'), 'REPLACE', 'INSERT') AS verb"),
        F.regexp_extract(line, STATEMENT_HEADER, 1).alias("table_name"),
        F.regexp_extract(line, STATEMENT_HEADER, 2).alias("listed"),
    )
    markers = {
        "statement": F.when(line.rlike(STATEMENT_START), header),
        "definition": F.when(line.rlike(r"\A\s++[^(]"), line),
        "opens": F.when(
            line.rlike(_TABLE_START), F.regexp_extract(line, _TABLE_START, 1)
        ),
        "in_stub": F.when(line.startswith(")"), False).when(
            line.rlike(_VIEW_STUB_START), True
        ),
        "in_trigger": F.when(line.rlike(_TRIGGER_START), True),
        "ends_trigger": F.when(line.contains(";;") & line.rlike(_TRIGGER_END), True),
    }
    marked = materialize(
        lines.withColumns(markers).drop("line").dropna("all", subset=[*markers])
    )
    trigger_ends = marked.filter("ends_trigger").selectExpr(
        "dump_file", "line_no + 0.5D AS position", "false AS in_trigger"
    )
    # Any unindented structural line ends a CREATE TABLE block; '' means outside any table.
    block = F.coalesce(name_text(F.col("opens")), F.when(F.isnull("definition"), ""))
    line_events = marked.withColumns(
        {"position": F.expr("double(line_no)"), "block": block}
    )
    events = line_events.unionByName(trigger_ends, allowMissingColumns=True)
    states = forward_fill(
        events, ["dump_file"], "position", ["in_trigger", "in_stub", "block"]
    )
    return materialize(
        states.selectExpr(
            "* EXCEPT (in_trigger, ends_trigger, in_stub, block)",
            "nullif(block, '') AS table_name",
            "in_trigger IS TRUE OR in_stub IS TRUE AS hidden",
        )
    )


def parse_column_lines(outline: DataFrame) -> DataFrame:
    """Parse each column's ``column_name``, ``target_type`` and ``declared_default`` (or '')."""
    return (
        _filter_table_blocks(outline)
        .filter(F.col("definition").rlike(_COLUMN))
        .withColumns(
            {
                "name": F.regexp_extract("definition", _COLUMN, 1),
                "declared": folded(F.regexp_extract("definition", _COLUMN, 2)),
                "digits": F.regexp_extract("definition", _COLUMN, 3),
            }
        )
        .select(
            *TABLE_KEY,
            "line_no",
            name_text(F.col("name")).alias("column_name"),
            target_type("declared", "digits").alias("target_type"),
            F.regexp_extract("definition", _DEFAULT, 1).alias("declared_default"),
        )
    )


def parse_key_lines(outline: DataFrame) -> DataFrame:
    """Parse primary and unique key definitions into ``is_primary`` and ``key_columns``."""
    pattern = _KEY + _KEY_COLUMNS
    return (
        _filter_table_blocks(outline)
        .filter(F.col("definition").rlike(pattern))
        .select(
            *TABLE_KEY,
            "line_no",
            F.regexp_extract("definition", pattern, 1)
            .rlike("(?i)PRIMARY")
            .alias("is_primary"),
            extract_names(F.regexp_extract("definition", pattern, 2)).alias(
                "key_columns"
            ),
        )
    )


def parse_table_definitions(outline: DataFrame) -> DataFrame:
    """Return one row per table with its ``columns`` and ``primary_key``.

    Each column has a ``name``, a ``type`` and a raw ``default``. The collected arrays stay small
    because MySQL limits a table to 4,096 columns.
    """
    ddl_rows = (
        _filter_table_blocks(outline)
        .filter("opens IS NOT NULL")
        .select(*TABLE_KEY)
        .unionByName(parse_column_lines(outline), allowMissingColumns=True)
        .unionByName(parse_key_lines(outline), allowMissingColumns=True)
    )
    col_defs = """array_sort(collect_list((line_no, column_name, target_type, declared_default))
                             FILTER (WHERE column_name IS NOT NULL))"""
    col_struct = (
        "(c.column_name name, c.target_type type, c.declared_default `default`)"
    )
    return ddl_rows.groupBy(*TABLE_KEY).agg(
        F.expr(f"transform({col_defs}, c -> {col_struct}) AS columns"),
        F.expr(
            "flatten(collect_list(key_columns) FILTER (WHERE is_primary)) AS primary_key"
        ),
    )


def parse_statements(outline: DataFrame) -> DataFrame:
    """Parse each data statement's ``verb``, ``table_name`` and column list (``listed``).

    ``table_name`` is null if the statement header cannot be parsed.
    """
    return outline.filter("statement IS NOT NULL AND NOT hidden").select(
        "dump_file",
        "line_no",
        "statement.verb",
        name_text(F.expr("nullif(statement.table_name, '')")).alias("table_name"),
        extract_names(F.col("statement.listed")).alias("listed"),
    )


def _filter_table_blocks(outline: DataFrame) -> DataFrame:
    return outline.filter("table_name IS NOT NULL AND NOT hidden")
