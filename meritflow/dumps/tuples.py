"""Parse dump data lines into tuples, then validate, deduplicate and cast them to table rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritflow.dumps.outline import (
    STATEMENT_HEADER,
    STATEMENT_START,
    TABLE_KEY,
    TUPLE_LINE,
    parse_statements,
)
from meritflow.functions.mysql import (
    comparable_value,
    extract_fields,
    folded,
    literal_text,
    extract_tuples,
    typed_value,
)
from meritflow.operators.fill import forward_fill
from meritflow.operators.joins import lookup_join, measure_table_bytes
from meritflow.storage.scratch import materialize

# Reason codes for quarantined lines and tuples.
CUT_LINE = "cut_line"
NO_STATEMENT = "no_statement"
UNREADABLE_STATEMENT = "unreadable_statement"
UNKNOWN_TABLE = "unknown_table"
FIELD_COUNT = "field_count"


def split_tuples(lines: DataFrame, outline: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per tuple, with ``tuple_no``, raw ``fields`` and its statement's columns.

    ``headers`` has one row per statement in ``outline``. A line that yields no tuples because it
    is truncated, precedes all statements or belongs to an unparsable statement produces one row
    with a ``fault``. ``text`` holds the tuple or the invalid line. Filters on statement columns
    are pushed down and applied before splitting.
    """
    header_cols = [
        column for column in headers.columns if column not in ("dump_file", "line_no")
    ]
    starts = headers.select(
        "dump_file", "line_no", F.struct(*header_cols).alias("statement")
    )
    fault_sql = f"""CASE WHEN statement IS NULL THEN '{NO_STATEMENT}'
                     WHEN statement.table_name IS NULL THEN '{UNREADABLE_STATEMENT}'
                     WHEN try_element_at(tuples, -1) = '' THEN '{CUT_LINE}' END"""
    return (
        _extract_data_lines(lines, outline, starts)
        .withColumn(
            "tuples", extract_tuples(F.regexp_replace("line", STATEMENT_HEADER, ""))
        )
        # The generator blocks predicate pushdown, so filtering on fault does not re-split lines.
        .selectExpr("*", f"explode(array({fault_sql})) AS fault")
        .selectExpr(
            "*", "posexplode(if(fault IS NULL, tuples, array(line))) AS (i, text)"
        )
        .select(
            "dump_file",
            "line_no",
            "statement.*",
            "fault",
            "text",
            F.expr("if(fault IS NULL, i + 1, NULL) AS tuple_no"),
            F.when(F.isnull("fault"), extract_fields("text")).alias("fields"),
        )
    )


def validate_tuples(
    lines: DataFrame,
    outline: DataFrame,
    definitions: DataFrame,
    target_cols: Column,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Validate tuples against their table definition and reorder their fields.

    ``target_cols`` is an expression over ``definitions`` giving the column names to load, or null
    to skip a table. Each tuple gets those fields as ``literals`` (null for columns its statement
    omits) and its primary ``key``. Names are resolved once per statement, not per tuple.
    ``passthrough_cols`` are copied from ``definitions`` to the output.

    If ``definitions`` has a ``keys`` column, each tuple also gets ``key_values`` for every key and
    retains its ``text`` in case it is rejected.
    """
    keys = ["keys"] if "keys" in definitions.columns else []
    tables = definitions.select(
        *TABLE_KEY,
        *passthrough_cols,
        *keys,
        F.transform("columns.name", folded).alias("declared"),
        F.transform("primary_key", folded).alias("primary_key"),
        F.transform(target_cols, folded).alias("wanted"),
    )
    names = F.when(F.size("listed") > 0, F.transform("listed", folded)).otherwise(
        F.col("declared")
    )
    headers = (
        lookup_join(parse_statements(outline), tables, TABLE_KEY, "left")
        .withColumn("named", names)
        .withColumns({"keys": F.transform("keys", _key_parts)} if keys else {})
        .selectExpr(
            "dump_file",
            "line_no",
            "table_name",
            "verb",
            *passthrough_cols,
            *keys,
            "if(declared IS NULL, NULL, size(named)) AS width",
            "transform(wanted, name -> int(array_position(named, name)) - 1) AS places",
            "transform(primary_key, name -> int(array_position(named, name)) - 1) AS key_places",
        )
    )
    tuples = split_tuples(lines, outline, headers).filter(
        "places IS NOT NULL OR width IS NULL"
    )
    can_drop_text = "size(fields) = width" + (" AND verb = 'REPLACE'" if keys else "")
    return (_with_key_values(tuples) if keys else tuples).selectExpr(
        *TABLE_KEY,
        "line_no",
        "tuple_no",
        "verb",
        *passthrough_cols,
        *(["key_values"] if keys else []),
        f"""CASE WHEN fault IS NOT NULL THEN fault
                 WHEN width IS NULL THEN '{UNKNOWN_TABLE}'
                 WHEN size(fields) != width THEN '{FIELD_COUNT}' END AS fault""",
        f"if({can_drop_text}, NULL, if(fault IS NULL, '(' || text, text)) AS text",
        "transform(places, place -> get(fields, place)) AS literals",
        "contains(text, '0x') AS may_hold_hex",
        # Normalize integers so that 7 and 007 are the same key.
        """transform(key_places, place -> coalesce(
               string(try_cast(get(fields, place) AS bigint)),
               nullif(get(fields, place), 'NULL'))) AS key""",
    )


def quarantined(tuples: DataFrame) -> DataFrame:
    """Return the quarantined lines and tuples with their location and reason code."""
    return tuples.filter("fault IS NOT NULL").select(
        *TABLE_KEY, "line_no", "tuple_no", "fault", "text"
    )


class KeyConflicts:
    """Find and resolve duplicate primary keys in the materialized ``validated`` tuples.

    The last ``REPLACE`` takes precedence, or the first ``INSERT`` if there is none. Resolution
    uses only keys and positions to avoid shuffling tuple values. ``repeated`` has one row per
    duplicate key, with its ``n_versions``.
    """

    _KEY = (*TABLE_KEY, "key")
    _PRECEDENCE = "if(verb = 'REPLACE', 1, -1) * (CAST(line_no AS decimal(19, 0)) * 4294967296 + tuple_no)"

    def __init__(self, validated: DataFrame) -> None:
        self.repeated = materialize(
            validated.filter("fault IS NULL AND size(key) > 0")
            .filter("NOT exists(key, part -> part IS NULL)")
            .groupBy(*self._KEY)
            .agg(
                F.expr(f"max({self._PRECEDENCE}) AS winner"),
                F.expr("count(1) AS n_versions"),
            )
            .filter("n_versions > 1")
        )
        self._bytes = measure_table_bytes(self.repeated)

    def survivors(self, validated: DataFrame) -> DataFrame:
        """Deduplicate valid tuples by primary key, keeping all that lack a complete key."""
        valid = validated.filter("fault IS NULL")
        deduped = self.with_versions(valid).filter(
            f"winner IS NULL OR winner = {self._PRECEDENCE}"
        )
        return deduped.select(
            *TABLE_KEY, "line_no", "tuple_no", "literals", "n_versions"
        )

    def superseded(self) -> DataFrame:
        """Count the tuples dropped by deduplication in each table that has duplicates."""
        return self.repeated.groupBy(*TABLE_KEY).agg(
            F.expr("sum(n_versions - 1) AS superseded")
        )

    def with_versions(self, tuples: DataFrame) -> DataFrame:
        """Add the key's ``n_versions`` to every tuple, including superseded ones."""
        joined = lookup_join(
            tuples, self.repeated, self._KEY, "left", known_bytes=self._bytes
        )
        return joined.fillna(1, ["n_versions"])


def to_typed_rows(
    tuples: DataFrame, schema: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Cast ``literals`` to typed columns. ``schema`` maps names to types in the same order."""
    typed_cols = (
        typed_value(f"get(literals, {i})", f"get(_texts, {i})", dtype)
        for i, dtype in enumerate(schema.values())
    )
    decoded = tuples.withColumn("_texts", F.transform("literals", literal_text))
    return decoded.select(*keep, *typed_cols).toDF(*keep, *schema)


def _key_parts(key: Column) -> Column:
    """Return each key column's index in ``named`` (as ``place``) and its ``type``."""

    def build_part(name: Column, dtype: Column) -> Column:
        index = F.array_position("named", folded(name)).cast("int") - 1
        return F.struct(index.alias("place"), dtype.alias("type"))

    return F.zip_with(key["key_columns"], key["types"], build_part)


def _with_key_values(tuples: DataFrame) -> DataFrame:
    def resolve(part: Column) -> Column:
        literal = F.get("fields", part["place"])
        return F.struct(
            literal.alias("literal"),
            literal_text(literal).alias("text"),
            part.type.alias("type"),
        )

    value_sql = comparable_value("part.literal", "part.text", "part.type")
    resolved = tuples.withColumn(
        "keys", F.transform("keys", lambda key: F.transform(key, resolve))
    )
    return resolved.selectExpr(
        "*",
        f"transform(keys, parts -> transform(parts, part -> {value_sql})) AS key_values",
    )


def _extract_data_lines(
    lines: DataFrame, outline: DataFrame, starts: DataFrame
) -> DataFrame:
    """Return the data lines, each with its ``statement``.

    Header lines can be megabytes long, so they are joined directly to their statement. Only
    continuation lines go through a window, which buffers many rows at once.
    """
    join_keys = ["dump_file", "line_no"]
    header_lines = lines.filter(F.col("line").rlike(STATEMENT_START)).repartition(
        *join_keys
    )
    events = (
        lines.filter(F.col("line").rlike(TUPLE_LINE))
        .unionByName(starts, allowMissingColumns=True)
        .withColumn("position", F.expr("double(line_no)"))
        .unionByName(
            outline.select("dump_file", "position", "hidden"), allowMissingColumns=True
        )
    )
    filled = forward_fill(events, ["dump_file"], "position", ["statement", "hidden"])
    tuple_lines = filled.filter("line IS NOT NULL AND hidden IS NOT TRUE").drop(
        "position", "hidden"
    )
    return header_lines.join(starts, join_keys).unionByName(tuple_lines)
