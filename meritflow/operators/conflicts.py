"""Resolve conflicts among ordered inserts and replacements on a table with several unique keys.

Each write *claims* one value per unique key. A replacement is always accepted and deletes any row
that holds one of its values. An insert is rejected if one of its values is already held. This
module reproduces the result of applying the writes sequentially, but distributes the work.

An accepted row remains until the next replacement that claims one of its values, regardless of
other writes. Each write's *lifetime* can therefore be precomputed, leaving only the question of
which inserts are accepted. That is resolved iteratively. First, all inserts are screened in
parallel: an insert within the lifetime of an accepted conflicting write is rejected, and one
outside the lifetimes of all conflicting writes is accepted. The rest form dependency chains with no
general shortcut: resolving them amounts to finding the lexicographically first maximal independent
set of a graph. They are replayed in order, with independent groups running in parallel. If a group
is too large for one task, each iteration replays only its earliest inserts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.operators.components import connected_components
from meritflow.operators.joins import lookup_join
from meritflow.operators.ranks import with_ranks
from meritflow.operators.running import with_preceding_max
from meritflow.settings import REPLAY_ROWS
from meritflow.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Conflicts:
    """Writes that share a key value with another write, and the rejected inserts among them."""

    scope: Sequence[str]
    lives: DataFrame
    refused: DataFrame

    @classmethod
    def resolve(cls, claims: DataFrame, scope: Sequence[str]) -> Conflicts:
        """Resolve conflicts in materialized ``claims``, which has one row per write and unique key.

        The ``scope`` columns identify the table, ``turn`` orders its writes, and ``replaces`` flags
        replacements. The binary ``value`` is equal exactly when claims conflict, so it never
        matches across tables.
        """
        lifetimes = materialize(_compute_write_lifetimes(claims, scope))
        accepted = lifetimes.filter("replaces")
        pending = lifetimes.filter("NOT replaces")
        rejected_dfs = []
        while True:
            screened = materialize(_screen_pending_inserts(accepted, pending, scope))
            batch, deferred = _split_next_batch(
                screened.filter("size(taken) = 0").drop("taken"), scope
            )
            replayed = materialize(_replay_inserts(batch))
            rejected_dfs += [
                screened.filter("size(taken) > 0"),
                replayed.filter("NOT enters"),
            ]
            if deferred is None or deferred.filter("NOT enters").isEmpty():
                break
            accepted = replayed.unionByName(deferred).filter("enters")
            pending = deferred.filter("NOT enters")
        rejected = reduce(
            DataFrame.union, (df.select(*scope, "turn") for df in rejected_dfs)
        )
        return cls(scope, lifetimes, rejected)

    def losers(self) -> DataFrame:
        """Return the ``turn`` of each write that was replaced or rejected.

        ``displaced_by`` is the turn of the replacing write, or null for a rejected insert.
        """
        return (
            self._judged()
            .filter(f"refused OR until < {_MAX_LONG}")
            .selectExpr(*self.scope, "turn", "if(refused, NULL, until) AS displaced_by")
        )

    def clashes(self) -> DataFrame:
        """Return every conflicting ``value`` for the ``turn`` of each rejected insert."""
        writes = materialize(self._judged())
        screened = _screen_pending_inserts(
            writes.filter("NOT refused"), writes.filter("refused"), self.scope
        )
        return screened.selectExpr(*self.scope, "turn", "explode(taken) AS value")

    def _judged(self) -> DataFrame:
        rejected = self.refused.withColumn("refused", F.lit(True)).hint("merge")
        return self.lives.join(rejected, [*self.scope, "turn"], "left").fillna(
            False, ["refused"]
        )


def _compute_write_lifetimes(claims: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute each conflicting write's end of lifetime (``until``) and its contested ``slots``.

    A slot is a key value over the interval up to its next replacement. No row holds a value past
    a replacement, so claims in different slots cannot conflict.
    """
    duplicates = materialize(
        claims.groupBy("value").count().filter("count > 1").select("value")
    )
    conflicting = materialize(lookup_join(claims, duplicates, ["value"], "semi"))
    max_exprs = {"ends": "if(replaces, -turn, NULL)"}
    return (
        with_preceding_max(conflicting, max_exprs, group=["value"], order="-turn")
        .withColumn("ends", F.expr(f"coalesce(-ends, {_MAX_LONG})"))
        .groupBy(*scope, "turn", "replaces")
        .agg(
            F.expr("min(ends) AS until"), F.expr("collect_list((value, ends)) AS slots")
        )
    )


def _screen_pending_inserts(
    accepted: DataFrame, pending: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Check ``pending`` inserts for conflicts with earlier writes.

    ``taken`` lists the values held by accepted writes, and ``enters`` flags the inserts that are
    certain to be accepted.
    """
    write_cols = [*scope, "turn", "until"]
    held_slots = accepted.selectExpr(*write_cols, "true AS holds", "inline(slots)")
    all_slots = held_slots.union(
        pending.selectExpr(*write_cols, "false", "inline(slots)")
    )
    max_exprs = {"held_until": "if(holds, until, NULL)", "wanted_until": "until"}
    return (
        with_preceding_max(all_slots, max_exprs, group=["value", "ends"], order="turn")
        .filter("NOT holds")
        .groupBy(*write_cols)
        .agg(
            F.expr("sort_array(collect_list((value, ends))) AS slots"),
            F.expr("collect_list(value) FILTER (WHERE held_until > turn) AS taken"),
            F.expr("count_if(wanted_until > turn) = 0 AS enters"),
        )
    )


def _split_next_batch(
    inserts: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Assign conflicting inserts to the same ``group`` and select the next batch to replay.

    Return each group's earliest inserts and the deferred remainder, which is None if no table
    exceeds the replay limit.
    """
    max_rows = REPLAY_ROWS.of(inserts.sparkSession)
    if inserts.groupBy(*scope).count().filter(F.col("count") > max_rows).isEmpty():
        return inserts.withColumn("group", F.xxhash64(*scope)), None
    nodes = inserts.withColumn("node", F.expr("xxhash64(slots[0])"))
    edges = nodes.selectExpr(
        "node AS a", "explode(transform(slots, s -> xxhash64(s))) AS b"
    )
    labeled = lookup_join(
        nodes, materialize(connected_components(edges)), ["node"], "left"
    )
    grouped = materialize(
        labeled.selectExpr(*inserts.columns, "coalesce(component, node) AS group")
    )
    ranked = materialize(
        with_ranks(
            grouped, {"place": []}, group=["group"], order=["turn"], spread="turn"
        )
    )
    in_batch = F.col("place") <= max_rows
    return ranked.filter(in_batch).drop("place"), ranked.filter(~in_batch).drop("place")


def _replay_inserts(inserts: DataFrame) -> DataFrame:
    ordered = inserts.repartition("group").sortWithinPartitions("group", "turn")
    return ordered.mapInArrow(_resolve_inserts_in_order, inserts.schema)


def _resolve_inserts_in_order(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Set ``enters`` to whether each insert is accepted. Input must be sorted by group and turn."""
    current_group, held_until = None, {}
    for batch in batches:
        accepted_flags = []
        columns = (
            batch[name].to_pylist() for name in ("group", "turn", "until", "slots")
        )
        for group, turn, until, slots in zip(*columns):
            if group != current_group:
                current_group, held_until = group, {}
            values = [slot["value"] for slot in slots]
            accepted_flags.append(
                all(held_until.get(value, turn) <= turn for value in values)
            )
            if accepted_flags[-1]:
                held_until.update(dict.fromkeys(values, until))
        field_index = batch.schema.get_field_index("enters")
        yield batch.set_column(
            field_index, "enters", pa.array(accepted_flags, pa.bool_())
        )
