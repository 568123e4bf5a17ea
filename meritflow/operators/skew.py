"""Detect skewed groups and split them into task-sized pieces by range partitioning or salting.

Split points come from a sample and only affect which task processes each row. An unrepresentative
sample can unbalance tasks, but never changes the result.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meritflow.functions.constants import constant
from meritflow.operators.search import with_bucket_index
from meritflow.settings import MAX_TASK_ROWS, SMALL_TABLE_ROWS

# Helper columns added by slicing and salting.
SLICE = "_slice"
TASK = "_task"
IS_CUT = "_is_cut"
SALT = "_salt"

SAMPLES_PER_PIECE = 32

# Larger samples are sorted on the executors and downsampled to two keys per planned task.
MAX_COLLECTED_SAMPLE = 500_000
_THINNED_PER_PIECE = 2

# A table just above the small-table threshold is split into at most this many pieces.
_MIN_PIECES = 8


def target_piece_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per piece: half an average shuffle partition, clamped to limits."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_rows = total_rows // (
        2 * max(num_partitions, spark.sparkContext.defaultParallelism)
    )
    min_rows = 1 + SMALL_TABLE_ROWS.of(spark) // _MIN_PIECES
    return min(max(target_rows, min_rows), MAX_TASK_ROWS.of(spark))


def repartition_for_fanout(rows: DataFrame, factor: int, key: str) -> DataFrame:
    """Repartition materialized rows before each is expanded into ``factor`` rows.

    Spark sizes tasks by input bytes, which does not account for fan-out.
    """
    total_rows = rows.count() * factor
    return rows.repartition(
        1 + total_rows // target_piece_rows(rows.sparkSession, total_rows), key
    )


@dataclass(frozen=True)
class SlicePlan:
    """A plan for range-partitioning a table's skewed groups along an ascending sort order.

    ``cut_groups`` holds the hashes of the skewed groups. ``cuts`` maps each range's inclusive upper
    boundary, in sort order, to the number of tasks allocated to that range. A boundary falls either
    inside a skewed group or at the end of any other group.
    """

    group: Sequence[str]
    order: Sequence[str]
    cut_groups: list[int]
    cuts: dict[tuple, int]

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        *,
        total_rows: int | None = None,
        piece_rows: int | None = None,
    ) -> SlicePlan:
        """Build a plan by sampling ``rows``. An upper bound in ``total_rows`` skips the count."""
        keys = rows.select(_group_hash(group), *map(F.expr, order))
        sample, samples_per_piece = _sample_keys(keys, total_rows, piece_rows)
        skewed = _find_skewed_groups(sample, samples_per_piece)
        sort_keys = [tuple(key) if key[0] in skewed else key[:1] for key in sample]
        sort_keys.sort(
            key=lambda sort_key: [(value is not None, value) for value in sort_key]
        )
        cuts = (
            Counter(sort_keys[samples_per_piece - 1 : -1 : samples_per_piece])
            if skewed
            else {}
        )
        return cls(group, order, sorted(skewed), cuts)

    def to_record(self) -> dict:
        """Serialize to a JSON-compatible dict so that a later job can reproduce the slices."""
        return json.loads(
            json.dumps(vars(self) | {"cuts": list(self.cuts.items())}, default=str)
        )

    @classmethod
    def from_record(cls, record: dict) -> SlicePlan:
        """Deserialize a plan produced by :meth:`to_record`."""
        return cls(
            **record | {"cuts": {tuple(cut): tasks for cut, tasks in record["cuts"]}}
        )

    def is_cut(self) -> Column:
        """Return a predicate for whether a row's group may span several slices."""
        return _is_in_hashes(_group_hash(self.group), self.cut_groups)

    def apply(self, rows: DataFrame, spread: str = "0") -> DataFrame:
        """Add the ``SLICE``, ``TASK`` and ``IS_CUT`` columns.

        Within a group, ``SLICE`` increases with the sort order, and equal keys share a slice. Each
        slice maps to one ``TASK``, except that a hot key too large for one task gets its own slice,
        which is distributed across several tasks by hashing the expression ``spread``.
        """
        if not self.cuts:
            return rows.selectExpr(
                "*", f"0 AS {SLICE}", f"0 AS {TASK}", f"false AS {IS_CUT}"
            )
        # Give all rows of a non-skewed group the same key so that no boundary can split it.
        fields = (
            f"if({IS_CUT}, {expr}, NULL) AS order{i}"
            for i, expr in enumerate(self.order)
        )
        key = F.struct(
            _group_hash(self.group).alias("group_hash"), *map(F.expr, fields)
        )
        keyed = rows.withColumn(IS_CUT, self.is_cut()).withColumn("_key", key)
        key_type = keyed.schema["_key"].dataType
        boundaries = [dict(zip(key_type.names, cut)) for cut in self.cuts]
        *first_tasks, last_task = accumulate(self.cuts.values(), initial=0)
        task_spans = [
            {
                "task": task,
                "tasks": num_tasks,
                "frequent_key": boundary if num_tasks > 1 else None,
            }
            for task, num_tasks, boundary in zip(
                first_tasks, self.cuts.values(), boundaries
            )
        ]
        span_type = f"array<struct<task int, tasks int, frequent_key {key_type.simpleString()}>>"
        is_hot_key = "_key <=> _span.frequent_key"
        task_offset = f"if({is_hot_key}, int(pmod(xxhash64({spread}), _span.tasks)), 0)"
        return (
            with_bucket_index(keyed, "_key", boundaries, "_below")
            .withColumn("_span", F.get(constant(task_spans, span_type), "_below"))
            .selectExpr(
                "* EXCEPT (_key, _below, _span)",
                f"2 * _below + int({is_hot_key}) AS {SLICE}",
                f"coalesce(_span.task, {last_task}) + {task_offset} AS {TASK}",
            )
        )

    def shuffle(self, sliced: DataFrame) -> DataFrame:
        """Repartition by ``TASK`` so that a window by group and task needs no further shuffle.

        Hash partitioning the slices would send several to the same task and leave other tasks idle.
        """
        if not self.cuts:
            return sliced.repartition(*self.group, TASK)
        return sliced.repartitionById(sum(self.cuts.values()) + 1, TASK)


@dataclass(frozen=True)
class SaltPlan:
    """The number of salt buckets for each skewed group, keyed by group hash."""

    group: Sequence[str]
    pieces: dict[int, int]

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        piece_rows: int | None = None,
        *,
        total_rows: int | None = None,
    ) -> SaltPlan:
        """Build a plan by sampling ``rows``. An upper bound in ``total_rows`` skips the count."""
        sample, samples_per_piece = _sample_keys(
            rows.select(_group_hash(group)), total_rows, piece_rows
        )
        return cls(group, _find_skewed_groups(sample, samples_per_piece))

    def deal(self, rows: DataFrame, spread: Column) -> DataFrame:
        """Assign each row a ``SALT``: the integer ``spread`` modulo its group's bucket count."""
        return self._with_pieces(rows).withColumn(
            SALT, F.pmod(spread, SALT).cast("int")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every ``SALT`` value of its group."""
        return self._with_pieces(rows).withColumn(
            SALT, F.expr(f"explode(sequence(0, {SALT} - 1))")
        )

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        hashes = sorted(self.pieces)
        group_hash = _group_hash(self.group)
        index = F.array_position(constant(hashes, "array<bigint>"), group_hash).cast(
            "int"
        )
        counts = constant([self.pieces[value] for value in hashes], "array<int>")
        pieces = F.when(
            _is_in_hashes(group_hash, hashes), F.element_at(counts, index)
        ).otherwise(1)
        return rows.withColumn(SALT, pieces)


def _sample_keys(
    keys: DataFrame, total_rows: int | None, piece_rows: int | None
) -> tuple[list[Row], int]:
    """Return a sample of ``keys`` (empty for a small table) and the number of samples per piece."""
    spark = keys.sparkSession
    total_rows = keys.count() if total_rows is None else total_rows
    if total_rows <= (piece_rows or SMALL_TABLE_ROWS.of(spark)):
        return [], 1
    piece_rows = piece_rows or target_piece_rows(spark, total_rows)
    samples_per_piece = min(SAMPLES_PER_PIECE, piece_rows)
    sample = keys.sample(fraction=samples_per_piece / piece_rows, seed=0)
    if total_rows * samples_per_piece // piece_rows <= MAX_COLLECTED_SAMPLE:
        return sample.collect(), samples_per_piece
    stride = max(samples_per_piece // _THINNED_PER_PIECE, 1)
    key_cols = [f"key{i}" for i in range(len(keys.columns))]
    ordered = sample.toDF(*key_cols).orderBy(*key_cols)
    # Start mid-stride to compensate, on average, for the partial stride that ends each partition.
    numbered = ordered.withColumn("place", F.monotonically_increasing_id() % 2**33)
    downsampled = numbered.filter(F.col("place") % stride == stride // 2)
    return downsampled.drop("place").collect(), samples_per_piece // stride


def _find_skewed_groups(sample: list[Row], samples_per_piece: int) -> dict[int, int]:
    """Map group hash (each key's first field) to piece count for groups larger than one piece."""
    counts = Counter(key[0] for key in sample)
    return {
        group: ceil(n / samples_per_piece)
        for group, n in counts.items()
        if n > samples_per_piece
    }


def _group_hash(group: Sequence[str]) -> Column:
    """Hash the group key to a fixed width. Colliding groups are simply split the same way."""
    return F.xxhash64(F.lit(0), *group)


def _is_in_hashes(value: Column, hashes: list[int]) -> Column:
    return value.isin(hashes) if hashes else F.lit(False)
