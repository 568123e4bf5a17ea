"""Enforce the primary and unique key constraints of dumped tables in statement order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritflow.dumps.outline import TABLE_KEY, parse_key_lines
from meritflow.errors import require_known
from meritflow.functions.mysql import folded
from meritflow.operators.conflicts import Conflicts
from meritflow.operators.joins import lookup_join
from meritflow.storage.scratch import materialize

# Key enforcement modes for a load.
PRIMARY_KEYS, ALL_KEYS = "primary", "all"

# Quarantine reason for an insert that violates a key constraint.
DUPLICATE_KEY = "duplicate_key"


def enforces_all_keys(keys: str) -> bool:
    """Validate the ``keys`` option and return whether it includes unique keys."""
    require_known("choice of keys", [keys], (PRIMARY_KEYS, ALL_KEYS))
    return keys == ALL_KEYS


def with_keys(definitions: DataFrame, outline: DataFrame) -> DataFrame:
    """Add each table's ``keys``, with the fields ``is_primary``, ``key_columns`` and ``types``."""
    column_names = F.transform("columns.name", folded)
    declared_keys = (
        parse_key_lines(outline)
        .groupBy(*TABLE_KEY)
        .agg(F.expr("sort_array(collect_set((is_primary, key_columns))) AS keys"))
    )

    def get_type(name: Column) -> Column:
        return F.get(
            "columns.type", F.array_position(column_names, folded(name)).cast("int") - 1
        )

    typed_keys = F.transform(
        "keys", lambda k: k.withField("types", F.transform(k.key_columns, get_type))
    )
    return definitions.join(declared_keys, list(TABLE_KEY), "left").withColumn(
        "keys", typed_keys
    )


class Replay:
    """Resolve key conflicts by replaying tuples as a database would.

    The ``validated`` tuples must be materialized and have a ``key_values`` column.

    Rows conflict if the values of any key are all non-null and equal. An ``INSERT`` that conflicts
    with an existing row is refused. A ``REPLACE`` deletes every conflicting row, which also frees
    that row's other key values. Only hashes of the key values are shuffled, not the full tuples.
    """

    _PLACE = ("dump_file", "line_no", "tuple_no")

    def __init__(self, validated: DataFrame) -> None:
        self._stride = validated.selectExpr("coalesce(max(tuple_no), 0) + 1").first()[0]
        key_json_expr = f"to_json(({', '.join(TABLE_KEY)}, key_no, key_values))"
        self.claims = (
            validated.filter("fault IS NULL")
            .selectExpr(
                *TABLE_KEY,
                "line_no",
                f"line_no * {self._stride} + tuple_no AS turn",
                "verb = 'REPLACE' AS replaces",
                "posexplode(key_values) AS (key_no, key_values)",
            )
            .filter("NOT exists(key_values, part -> part IS NULL)")
            .withColumn("value", F.expr(f"unhex(sha2({key_json_expr}, 256))"))
        )
        key_hashes = materialize(
            self.claims.select(*TABLE_KEY, "turn", "replaces", "value")
        )
        self._conflicts = Conflicts.resolve(key_hashes, TABLE_KEY)
        self._losers = materialize(
            self._conflicts.losers().selectExpr(
                *TABLE_KEY,
                *self._place_of("turn", ""),
                *self._place_of("displaced_by", "by_"),
            )
        )

    def with_outcome(self, validated: DataFrame) -> DataFrame:
        """Add each row's ``outcome``, plus ``by_line_no`` and ``by_tuple_no`` for displaced rows.

        This is the only join between the tuples and the superseded rows, so materialize the result
        for downstream steps. ``text`` is retained only for quarantined rows.
        """
        superseded = self._losers.selectExpr("* EXCEPT (table_name)", "true AS lost")
        outcome = """CASE WHEN fault IS NOT NULL THEN 'rejected' WHEN lost IS NULL THEN 'loaded'
                          WHEN by_line_no IS NULL THEN 'refused' ELSE 'displaced' END"""
        return (
            lookup_join(validated.drop("key_values"), superseded, self._PLACE, "left")
            .withColumn("outcome", F.expr(outcome))
            .withColumn(
                "text", F.expr("if(outcome IN ('rejected', 'refused'), text, NULL)")
            )
            .drop("lost")
        )

    def survivors(self, outcomes: DataFrame) -> DataFrame:
        """Filter the output of :meth:`with_outcome` to the rows that remain in the final table."""
        return outcomes.filter("outcome = 'loaded'")

    def superseded(self) -> DataFrame:
        """Count the refused or displaced tuples per table, omitting tables that have none."""
        return self._losers.groupBy(*TABLE_KEY).agg(F.expr("count(1) AS superseded"))

    def set_aside(self, outcomes: DataFrame) -> DataFrame:
        """Set a duplicate key ``fault`` on refused rows in the output of :meth:`with_outcome`."""
        fault = f"if(outcome = 'refused', '{DUPLICATE_KEY}', fault)"
        return outcomes.withColumn("fault", F.expr(fault))

    def clashes(self) -> DataFrame:
        """Return the :attr:`claims` that conflicted with an existing row.

        Each is identified by its table, ``turn`` (sequence number) and ``value`` (key hash).
        """
        return self._conflicts.clashes()

    def _place_of(self, seq_col: str, prefix: str) -> tuple[str, str]:
        line_expr = f"{seq_col} div {self._stride}"
        tuple_expr = f"int({seq_col} % {self._stride})"
        return f"{line_expr} AS {prefix}line_no", f"{tuple_expr} AS {prefix}tuple_no"
