"""Import SQL dumps using each table's declared types, and reconcile the tuple counts.

Each run adds a version under ``<output>/imports`` for the dumps that have not been loaded yet:

* ``tables/<layout>/dumped_file=../dumped_table=..``: one Parquet table per dump and table;
* ``quarantine``: truncated lines, unparseable statements, and rejected or refused tuples, with
  their file and line;
* ``shortened_literals``: hex values that were truncated to 64 bits;
* ``ledger``: per-table counts, and columns with their declared and stored types;
* ``outcomes``: the outcome of each tuple, if unique keys were enforced;
* ``dumps``: a checksum of each dump, used to detect changes after it was loaded.

An interrupted run commits nothing, so the next run reloads the same dumps from scratch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meritflow.concurrency import for_each, run_concurrently
from meritflow.dumps.keys import PRIMARY_KEYS, Replay, enforces_all_keys, with_keys
from meritflow.dumps.outline import TABLE_KEY, build_outline, parse_table_definitions
from meritflow.dumps.tuples import (
    CUT_LINE,
    FIELD_COUNT,
    KeyConflicts,
    validate_tuples,
    quarantined,
    to_typed_rows,
)
from meritflow.errors import InputError, MissingTableError
from meritflow.exam import Exam, ExamSource
from meritflow.functions import mysql
from meritflow.functions.checksums import checksum
from meritflow.functions.constants import constant, constant_table
from meritflow.operators.joins import lookup_join
from meritflow.schemas import DATABASE_PREFIX
from meritflow.sources.tables import Source
from meritflow.storage.scratch import materialize, resolve_output_folder, scratch_scope
from meritflow.storage.versions import Version, Versions

logger = logging.getLogger(__name__)

_COUNT_COLUMNS = ("tuples", "cut_lines", "rejected", "superseded", "loaded")
_DUMPS_SCHEMA = (
    "dump_file string, checksum string, with_defaults boolean, all_keys boolean"
)

# Named to avoid collisions: a dumped table may have its own table_name column.
_PARTITION_COLUMNS = ("dumped_file", "dumped_table")


def import_sql_dump(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    keys: str = PRIMARY_KEYS,
) -> DataFrame:
    """Load the dumps not yet in ``output`` and return the ledger for all input dumps.

    For each table, ``tuples = rejected + superseded + loaded``: a tuple is rejected for a field
    count mismatch, superseded by another with the same primary key, or loaded. Lines truncated
    mid-tuple yield no tuples and are counted separately. A dump that has changed since it was
    loaded raises ``InputError``.

    If ``keys`` is ``all``, unique keys are also enforced, as in ``replay_dump_with_keys``.
    """
    lines = Exam.open(spark, source).table("dump_lines")
    ledger = load_dumps(lines, resolve_output_folder(spark, output), keys=keys)
    return ledger.selectExpr(*TABLE_KEY, "size(columns) AS n_columns", *_COUNT_COLUMNS)


@dataclass(frozen=True)
class Layout:
    """The deduplicated ``tuples`` of all tables with the same ``columns``, ignoring column order.

    Each tuple's ``literals`` are aligned with ``columns``, which are sorted by name.
    """

    name: str
    columns: list[Row]
    tuples: DataFrame

    def typed(self, *keep: str) -> DataFrame:
        """Return the ``keep`` columns followed by a typed ``value<i>`` for each of ``columns``."""
        literals = F.col("literals")
        if any(column.default for column in self.columns):
            defaults = constant(
                [column.default for column in self.columns], "array<string>"
            )
            literals = F.zip_with(
                literals, defaults, lambda raw, default: F.coalesce(raw, default)
            )
        filled = self.tuples.withColumns(
            {"listed": F.col("literals"), "literals": literals}
        )
        return to_typed_rows(
            filled, {f"value{i}": c.type for i, c in enumerate(self.columns)}, keep
        )


def load_dumps(
    lines: DataFrame,
    output: str,
    *,
    fill_defaults: bool = False,
    keys: str = PRIMARY_KEYS,
    audit: Callable[[Layout, Version], object] | None = None,
) -> DataFrame:
    """Load the dumps not yet in ``output`` and return the stored ledger for all input dumps.

    The ``audit`` callback runs per layout and can write to the new version before it is committed.
    """
    spark = lines.sparkSession
    imports = _get_import_versions(lines.sparkSession, output)
    all_keys = enforces_all_keys(keys)
    incoming = lines.groupBy("dump_file").agg(
        checksum(["line_no", "line"]).alias("checksum"),
        F.lit(fill_defaults).alias("with_defaults"),
        F.lit(all_keys).alias("all_keys"),
    )
    if not (paths := _get_committed_paths(imports, "dumps")):
        return _import_version(lines, incoming, imports, fill_defaults, all_keys, audit)
    existing = spark.read.schema(_DUMPS_SCHEMA).parquet(*paths).fillna(False)
    incoming = materialize(incoming)
    changed = incoming.join(existing, "dump_file", "semi").join(
        existing, incoming.columns, "anti"
    )
    if dump := changed.first():
        raise InputError(
            f"{output} holds {dump.dump_file} with other lines, defaults or keys; "
            "load it under another name or into another folder"
        )
    new_dumps = materialize(incoming.join(existing, "dump_file", "anti"))
    if not new_dumps.isEmpty():
        new_lines = lookup_join(lines, new_dumps, ["dump_file"], "semi")
        _import_version(new_lines, new_dumps, imports, fill_defaults, all_keys, audit)
    return _read_stored_table(spark, imports, "ledger").join(
        incoming, "dump_file", "semi"
    )


def read_tuple_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the outcome of each tuple in the dumps that were loaded with all keys enforced."""
    imports = _get_import_versions(spark, output)
    replay_versions = [
        v for v in imports.committed() if imports.record(v).get("all_keys")
    ]
    if not replay_versions:
        raise MissingTableError(
            f"no dump has been loaded into {output} under all its keys"
        )
    return spark.read.parquet(
        *(f"{version.path}/outcomes" for version in replay_versions)
    )


def read_imported_table(
    spark: SparkSession, output: str, dump_file: str, table: str
) -> DataFrame:
    """Read an imported table with its columns in their declared order."""
    ledger = _read_stored_table(spark, _get_import_versions(spark, output), "ledger")
    table_filter = (F.col("dump_file") == dump_file) & (F.col("table_name") == table)
    entry = None if ledger is None else ledger.filter(table_filter).first()
    if entry is None:
        raise MissingTableError(f"no table {table!r} of dump {dump_file!r} in {output}")
    schema = ", ".join(
        f"{_quote_identifier(c.name)} {c.stored_type}" for c in entry["columns"]
    )
    if not entry.loaded:
        return constant_table(spark, [], schema)
    file_key, table_key = _PARTITION_COLUMNS
    return (
        spark.read.schema(f"{schema}, {file_key} string, {table_key} string")
        .parquet(f"{output}/imports/{entry.version}/tables/{entry.layout}")
        .filter((F.col(file_key) == dump_file) & (F.col(table_key) == table))
        .drop(*_PARTITION_COLUMNS)
    )


@dataclass(frozen=True)
class ImportedDump(Source):
    """An exam source backed by an imported dump. Missing tables fall back to ``otherwise``."""

    output: str
    dump_file: str
    otherwise: Source | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        try:
            return read_imported_table(
                spark, self.output, self.dump_file, DATABASE_PREFIX + table
            )
        except MissingTableError:
            if self.otherwise is None:
                raise
            return self.otherwise.read(spark, table)


def _get_import_versions(spark: SparkSession, output: str) -> Versions:
    return Versions(spark, f"{output}/imports")


def _read_stored_table(
    spark: SparkSession, imports: Versions, table: str
) -> DataFrame | None:
    """Read ``table`` across all committed imports, or return ``None`` if there are none."""
    paths = _get_committed_paths(imports, table)
    return spark.read.parquet(*paths) if paths else None


def _get_committed_paths(imports: Versions, table: str) -> list[str]:
    return [f"{version.path}/{table}" for version in imports.committed()]


def _import_version(
    lines: DataFrame,
    dumps: DataFrame,
    imports: Versions,
    fill_defaults: bool,
    all_keys: bool,
    audit: Callable[[Layout, Version], object] | None,
) -> DataFrame:
    """Load ``lines`` as a new version and return its ledger.

    The tuples are materialized before the final write. Tables that share a layout are written by
    one job, so the job count scales with the number of distinct schemas, not the number of dumps.
    """
    spark = lines.sparkSession
    version = imports.begin()
    with scratch_scope(spark):
        outline, _ = run_concurrently(
            spark, lambda: build_outline(lines), lambda: version.store("dumps", dumps)
        )
        definitions = materialize(
            _with_layouts(parse_table_definitions(outline), fill_defaults)
        )
        keyed_defs = (
            materialize(with_keys(definitions, outline)) if all_keys else definitions
        )
        tuples = validate_tuples(
            lines, outline, keyed_defs, F.col("by_name.name"), ["layout"]
        )
        validated = materialize(tuples, partition_by=["layout"])
        resolver = Replay(validated) if all_keys else KeyConflicts(validated)
        if all_keys:
            validated = materialize(
                resolver.with_outcome(validated.drop("key")), partition_by=["layout"]
            )

        def load_layout(schema: Row) -> None:
            deduplicated = resolver.survivors(
                validated.filter(F.col("layout") == schema.layout)
            )
            layout = Layout(schema.layout, sorted(schema.declared), deduplicated)
            _write_layout(layout, schema.declared, version)
            if audit:
                audit(layout, version)

        hex_candidates = validated.filter("may_hold_hex")
        schemas = definitions.groupBy("layout").agg(F.expr("min(columns) AS declared"))
        ledger, *_ = run_concurrently(
            spark,
            lambda: version.store(
                "ledger", _count_tuples(definitions, validated, resolver, version)
            ),
            lambda: for_each(
                spark,
                load_layout,
                schemas.filter("size(declared) > 0").toLocalIterator(),
            ),
            lambda: _store_rejects(validated, resolver, version),
            lambda: _report_truncated_hex(
                resolver.survivors(hex_candidates), definitions, version
            ),
        )
    imports.commit(version, {"all_keys": all_keys})
    return ledger


def _with_layouts(definitions: DataFrame, fill_defaults: bool) -> DataFrame:
    """Resolve each column's stored type and default, and add the schema hash as ``layout``."""
    now = datetime.now().isoformat(" ", "seconds")

    def resolve_column(column: Column) -> Column:
        default = mysql.default_literal(
            column["default"] if fill_defaults else F.lit(""), now
        )
        stored_type = mysql.storable_type(column["type"])
        return column.withField("default", default).withField(
            "stored_type", stored_type
        )

    return (
        definitions.withColumn("columns", F.transform("columns", resolve_column))
        .selectExpr("*", "array_sort(columns) AS by_name")
        .selectExpr("*", "sha1(to_json(by_name)) AS layout")
    )


def _write_layout(layout: Layout, declared: list[Row], version: Version) -> None:
    for column in declared:
        if column.stored_type != column.type:
            logger.warning(
                "column %s is %s, which Spark cannot hold; its numbers are stored as text",
                column.name,
                column.type,
            )
    positions = {column.name: i for i, column in enumerate(layout.columns)}
    value_cols = (
        F.col(f"value{positions[column.name]}").alias(column.name)
        for column in declared
    )
    partition_cols = (
        F.col(key).alias(name) for key, name in zip(TABLE_KEY, _PARTITION_COLUMNS)
    )
    # Rebalance so that large tables are split across tasks and small tables produce a single file.
    df = (
        layout.typed(*TABLE_KEY)
        .hint("rebalance", *TABLE_KEY)
        .select(*value_cols, *partition_cols)
    )
    df.write.parquet(
        f"{version.path}/tables/{layout.name}", partitionBy=list(_PARTITION_COLUMNS)
    )


def _store_rejects(
    validated: DataFrame, resolver: KeyConflicts | Replay, version: Version
) -> None:
    if isinstance(resolver, Replay):
        outcomes = validated.filter("tuple_no IS NOT NULL").select(
            "dump_file",
            "line_no",
            "tuple_no",
            "table_name",
            "outcome",
            "by_line_no",
            "by_tuple_no",
        )
        version.store("outcomes", outcomes)
        validated = resolver.set_aside(validated)
    version.store("quarantine", quarantined(validated))


def _count_tuples(
    definitions: DataFrame,
    validated: DataFrame,
    resolver: KeyConflicts | Replay,
    version: Version,
) -> DataFrame:
    input_counts = validated.groupBy(*TABLE_KEY).agg(
        F.expr("count(tuple_no) AS tuples"),
        F.expr(f"count_if(fault = '{CUT_LINE}') AS cut_lines"),
        F.expr(f"count_if(fault = '{FIELD_COUNT}') AS rejected"),
    )
    return (
        definitions.drop("by_name")
        .join(input_counts, list(TABLE_KEY), "left")
        .join(resolver.superseded(), list(TABLE_KEY), "left")
        .fillna(0)
        .withColumn("loaded", F.expr("tuples - rejected - superseded"))
        .withColumn("version", F.lit(version.name))
    )


def _report_truncated_hex(
    loaded: DataFrame, definitions: DataFrame, version: Version
) -> None:
    """Record the loaded hex values truncated to 64 bits. Binary columns are never truncated."""
    long_values = loaded.selectExpr(
        *TABLE_KEY, "line_no", "posexplode(literals) AS (i, literal)"
    ).filter(mysql.is_long_hex(F.col("literal")) & mysql.is_hex(F.col("literal")))
    truncated = (
        lookup_join(long_values, definitions.select(*TABLE_KEY, "by_name"), TABLE_KEY)
        .filter("by_name[i].type != 'binary'")
        .selectExpr(*TABLE_KEY, "line_no", "by_name[i].name AS column_name", "literal")
    )
    if count := version.store("shortened_literals", truncated).count():
        logger.warning(
            "%d hex values were cut to 64 bits; see %s/shortened_literals",
            count,
            version.path,
        )


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
