"""Publish stored tables as stable catalog views that switch between runs atomically.

A catalog updates one entry at a time, so tables pointing directly at files would expose a mix of
two runs during an update. Instead, every published view selects from a single *hub* view that
unions the current run's tables. Altering the hub switches all views at once. Catalyst prunes the
unused union branches, so querying a view is still a pruned scan of a single table.

The hub view and each run's tables live in the internal database ``<database>_runs``.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession

from meritflow.errors import InputError

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at ``path``, with ``columns`` given as (name, type) pairs."""

    path: str
    columns: Sequence[tuple[str, str]]
    partition_by: str | None = None


@dataclass(frozen=True)
class Relation:
    """A named view that selects ``columns`` from a stored ``table``, filtered by ``matching``."""

    name: str
    table: str
    columns: Sequence[str]
    matching: Mapping[str, str] = field(default_factory=dict)


def validate_catalog_names(names: Iterable[str]) -> None:
    """Reject invalid catalog identifiers and case-insensitive duplicates."""
    seen = set()
    for name in names:
        if not re.fullmatch(r"\w+", name, re.ASCII) or name.lower() in seen:
            raise InputError(
                f"{name!r} is not a distinct name of letters, digits and underscores"
            )
        seen.add(name.lower())


def publish_relations(
    spark: SparkSession,
    database: str,
    tables: Mapping[str, StoredTable],
    relations: Sequence[Relation],
) -> None:
    """Publish ``relations`` as views in ``database``, leaving other entries unchanged.

    View changes are rolled back on failure. A table with a conflicting name is renamed rather
    than dropped, since dropping it might delete its files.
    """
    validate_catalog_names([database])
    validate_catalog_names(relation.name for relation in relations)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        logger.warning(
            "this catalog ends with the application; configure a metastore to keep it"
        )
    runs_db = f"`{database}_runs`"
    run_id = uuid4().hex[:12]
    for db_name in (f"`{database}`", runs_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db_name}")
    for name, table in tables.items():
        _register_table(spark, f"{runs_db}.{name}_{run_id}", table)

    column_types = {
        column: dtype for table in tables.values() for column, dtype in table.columns
    }
    branches = []
    for name, table in tables.items():
        table_columns = dict(table.columns)
        select_exprs = (
            c if c in table_columns else f"CAST(NULL AS {dtype}) AS {c}"
            for c, dtype in column_types.items()
        )
        branches.append(
            f"SELECT '{name}' AS origin, {', '.join(select_exprs)} FROM {runs_db}.{name}_{run_id}"
        )

    hub_view = f"{runs_db}.current_run"
    with ExitStack() as undo:
        _define(spark, hub_view, "\nUNION ALL\n".join(branches), undo)
        for relation in relations:
            filters = {"origin": relation.table, **relation.matching}
            predicate = " AND ".join(
                f"{column} = {_sql_string_literal(value)}"
                for column, value in filters.items()
            )
            query = f"SELECT {', '.join(relation.columns)} FROM {hub_view} WHERE {predicate}"
            _define(spark, f"`{database}`.{relation.name}", query, undo)
        undo.pop_all()


def _register_table(spark: SparkSession, name: str, table: StoredTable) -> None:
    columns_ddl = ", ".join(map(" ".join, table.columns))
    location = _sql_string_literal(table.path)
    partition_clause = (
        f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )
    if table.partition_by:
        spark.catalog.recoverPartitions(name)


def _define(spark: SparkSession, name: str, query: str, undo: ExitStack) -> None:
    """Create or update view ``name`` from ``query`` and register rollback steps on ``undo``."""
    if spark.catalog.tableExists(name):
        metadata = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if previous_query := metadata.get("View Text"):
            if previous_query != query:
                spark.sql(f"ALTER VIEW {name} AS {query}")
                undo.callback(spark.sql, f"ALTER VIEW {name} AS {previous_query}")
            return
        backup_name = f"{name}_replaced_{uuid4().hex[:8]}"
        spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
        undo.callback(spark.sql, f"ALTER TABLE {backup_name} RENAME TO {name}")
        logger.warning("the table %s is now called %s", name, backup_name)
    spark.sql(f"CREATE VIEW {name} AS {query}")
    undo.callback(spark.sql, f"DROP VIEW {name}")


def _sql_string_literal(text: str) -> str:
    return "'{}'".format(re.sub(r"['\\{]", r"\\\g<0>", text))
