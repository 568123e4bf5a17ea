"""Shard rows by consistent hashing with bounded loads, using only built-in Spark functions.

Each shard has many *virtual nodes* on a hash ring. A key is assigned to the first node clockwise
from its hash whose shard still has capacity. See Mirrokni, Thorup and Zadimoghaddam,
"Consistent Hashing with Bounded Loads", 2018.

All keys on the *arc* preceding a node share a probe sequence, so assignments are computed from
per-arc key counts. No other data is collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.errors import InputError, require_positive
from meritflow.functions.constants import constant_table
from meritflow.llm.tables import count_rows_by_group, row_hash, with_hash_ordered_index
from meritflow.storage.scratch import materialize


@dataclass(frozen=True)
class HashRing:
    """Hash ring of ``shards`` shards, each allowed to exceed the mean load by a ``slack`` fraction.

    With zero slack, shard sizes differ by at most one row. Increasing ``slack`` or
    ``virtual_nodes`` reduces overflow, so fewer keys move when shards or rows are added.
    """

    shards: int
    virtual_nodes: int = 128
    slack: float = 0.0

    def __post_init__(self) -> None:
        require_positive(shards=self.shards, virtual_nodes=self.virtual_nodes)
        if self.slack < 0:
            raise InputError(f"slack must not be negative, not {self.slack}")

    def nodes(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return ``(position, shard)`` for each virtual node, in clockwise order.

        Adding a shard does not move existing nodes.
        """
        shard_expr = f"id div {self.virtual_nodes}"
        replica_expr = f"id % {self.virtual_nodes}"
        node_ids = spark.range(self.shards * self.virtual_nodes, numPartitions=1)
        node_positions = node_ids.selectExpr(
            f"xxhash64({shard_expr}, {replica_expr})", shard_expr
        )
        return sorted(map(tuple, node_positions.collect()))

    def capacities(self, n_rows: int) -> list[int]:
        """Return the maximum number of rows for each shard."""
        if self.slack:
            return [ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` (zero-based index in the shard) and ``hops`` (full nodes skipped).

    The input is evaluated once, materialized, counted and shuffled, so pass a narrow DataFrame if
    only the assignment is needed. The result does not depend on how ``df`` is partitioned.

    Null is treated as a regular key. Rows with equal keys start at the same node and overflow as
    usual, so the load bound holds even if a hot key has a third of the rows. Load is measured in
    rows, regardless of text length. Existing ``shard``, ``slot`` and ``hops`` columns are replaced
    and all others are preserved. Empty input gives empty output.
    """
    positions, node_shards = zip(*ring.nodes(df.sparkSession))
    payload = df.drop("shard", "slot", "hops")
    hashed = payload.select(
        F.struct("*").alias("row"),
        F.xxhash64(key).alias("position"),
        row_hash(payload).alias("lot"),
    )
    with_arcs = materialize(_with_arc(hashed, positions).drop("position"))
    arc_sizes = count_rows_by_group(with_arcs, "arc", len(positions))
    # Each assignment exhausts an arc or fills a shard, so the ring size bounds this table.
    assignments = constant_table(
        df.sparkSession,
        list(
            _assign_key_ranges(node_shards, arc_sizes, ring.capacities(sum(arc_sizes)))
        ),
        "arc int, first bigint, end bigint, shard int, first_slot bigint, hops int",
    )
    return (
        with_hash_ordered_index(with_arcs, "arc", arc_sizes)
        .join(F.broadcast(assignments), "arc")
        .filter("place >= first AND place < end")
        .selectExpr("row.*", "shard", "first_slot + place - first AS slot", "hops")
    )


def write_shards(df: DataFrame, ring: HashRing, path: str, key: str = "doc_id") -> None:
    """Write each shard to a new ``shard=<n>`` Parquet directory, with files and rows in slot order.

    Rows are range-partitioned by shard and slot, so a shard is not limited to a single task. Nulls,
    empty and long texts, duplicate rows and other columns are handled as in :func:`assign_shards`.
    No directory is created for an empty shard.
    """
    sort_cols = ("shard", "slot")
    sharded = assign_shards(df, ring, key).repartitionByRange(*sort_cols)
    sharded.sortWithinPartitions(*sort_cols).write.parquet(path, partitionBy="shard")


def _with_arc(df: DataFrame, nodes: Sequence[int]) -> DataFrame:
    """Add ``arc``, the index of the first node at or after each row's ``position``.

    This is a binned range join: the ring is divided into roughly one equal-width sector per node,
    so an equi-join on the sector leaves only a few candidate arcs per row.
    """
    shift = 64 - len(nodes).bit_length()
    lower_bounds = [-(2**63), *(node + 1 for node in nodes)]
    upper_bounds = [*nodes, 2**63 - 1]
    arcs = [
        {"sector": sector, "arc": arc % len(nodes), "low": low, "high": high}
        for arc, (low, high) in enumerate(zip(lower_bounds, upper_bounds))
        for sector in range(low >> shift, (high >> shift) + 1)
    ]
    arc_lookup = constant_table(
        df.sparkSession, arcs, "sector long, arc int, low long, high long"
    )
    return (
        df.withColumn("sector", F.shiftright("position", shift))
        .join(F.broadcast(arc_lookup), "sector")
        .filter("position >= low AND position <= high")
        .drop("sector", "low", "high")
    )


def _assign_key_ranges(
    node_shards: Sequence[int], arc_sizes: Sequence[int], capacities: Sequence[int]
) -> Iterator[dict[str, int]]:
    """Yield a shard assignment for each range of an arc's keys, probing clockwise in lockstep.

    Keys with fewer hops take priority, so overflow never displaces a key from its home node.
    """
    loads = [0] * len(capacities)
    assigned = [0] * len(arc_sizes)
    pending_arcs, hops = range(len(arc_sizes)), 0
    while pending_arcs := [
        arc for arc in pending_arcs if assigned[arc] < arc_sizes[arc]
    ]:
        for arc in pending_arcs:
            shard = node_shards[(arc + hops) % len(node_shards)]
            if n_keys := min(
                arc_sizes[arc] - assigned[arc], capacities[shard] - loads[shard]
            ):
                first, end = assigned[arc], assigned[arc] + n_keys
                yield dict(
                    arc=arc,
                    first=first,
                    end=end,
                    shard=shard,
                    first_slot=loads[shard],
                    hops=hops,
                )
                assigned[arc], loads[shard] = end, loads[shard] + n_keys
        hops += 1
