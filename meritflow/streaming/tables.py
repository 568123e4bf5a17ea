"""Parquet table sinks with exactly-once micro-batch writes.

Each batch is stored as a version numbered by its batch ID, so replays are idempotent. Other
applications can read these tables at any time with :func:`read_stream_table`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.errors import MissingTableError
from meritflow.functions.constants import constant_table
from meritflow.storage.files import Folder
from meritflow.storage.versions import Version, Versions

# Tombstone column: a change row with this set to true deletes its key from the table.
REMOVED = "removed"

COMPACT_EVERY = 16

_METADATA_FILE = "_table.json"


class AppendTable:
    """An append-only table with tiered compaction.

    Every 16 batches are compacted into one part, every 16 such parts into a larger one, and so on.
    Both the number of parts read and the number of times a row is rewritten grow logarithmically.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._spark, self._schema = spark, schema
        self._batches = Versions(spark, root)
        # Compacted part n contains the ``_span(n)`` batches before batch n.
        self._merged = Versions(spark, f"{root}/merged")
        _write_metadata_if_absent(Folder(spark, root), schema=schema)

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's rows and read them back."""
        if batch_id and batch_id % COMPACT_EVERY == 0:
            self._compact(batch_id)
        return _read_versions(
            self._spark, [self._batches.write(rows, batch_id)], self._schema
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        return _read_versions(self._spark, self._parts(0, before), self._schema)

    def _parts(self, first: int, end: int | None) -> list[Version]:
        """Return the fewest versions that cover the batch range ``[first, end)``."""
        if end is None:
            end = latest.number + 1 if (latest := self._batches.latest()) else 0
        parts = []
        while end > first:
            compacted = self._merged.find(end) if _span(end) > 1 else None
            parts.append(compacted or self._batches.find(end - 1))
            end -= _span(end) if compacted else 1
        return [part for part in parts if part]

    def _compact(self, batch_id: int) -> None:
        """Compact recent parts, retaining them for in-flight readers until the next compaction."""
        retained = self._parts(0, batch_id)
        recent_df = _read_versions(
            self._spark, self._parts(batch_id - _span(batch_id), batch_id), self._schema
        )
        retained.append(self._merged.write(recent_df.hint("rebalance"), batch_id))
        self._merged.discard_except(retained)
        self._batches.discard_except(retained)


class UpsertTable:
    """A merge-on-read table with one row per key, supporting inserts, updates and deletes.

    Each batch writes only its changed rows. Readers merge those changes with the latest snapshot,
    and periodic snapshots limit how many must be merged. Key comparison is null-safe. For each key,
    the row from the latest batch is kept or, if ``latest_by`` is given, the row with the greatest
    values in those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        latest_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._key = key
        self._latest_by = latest_by
        # Snapshot n contains the table state before batch n.
        self._snapshots = Versions(spark, f"{root}/snapshots")
        self._changes = Versions(spark, f"{root}/changes")
        _write_metadata_if_absent(
            Folder(spark, root), schema=schema, key=key, latest_by=latest_by
        )

    def is_seeded(self) -> bool:
        return self._snapshots.latest() is not None

    def seed(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial snapshot, before the first batch."""
        self._snapshots.write(rows, 0)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, which must contain at most one row per key."""
        if batch_id and batch_id % COMPACT_EVERY == 0:
            self._compact(batch_id)
        self._changes.write(
            changes_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state at the start of batch ``before``."""
        end = float("inf") if before is None else before
        snapshot = list(
            islice((v for v in self._snapshots.newest_first() if v.number <= end), 1)
        )
        start = snapshot[0].number if snapshot else 0
        since_snapshot = takewhile(
            lambda version: version.number >= start, self._changes.newest_first()
        )
        batches = [version for version in since_snapshot if version.number < end]
        base_df = _read_versions(self._spark, snapshot, self._schema)
        if not batches:
            return base_df
        changes_df = _read_versions(
            self._spark, batches, f"{self._schema}, {REMOVED} boolean, batch_id bigint"
        )
        changed_keys_df = changes_df.select(F.struct(*self._key).alias("_changed"))
        join_condition = F.struct(*self._key) == F.col("_changed")
        compare_with_snapshot = bool(self._latest_by and snapshot)
        if compare_with_snapshot:
            matched_df = base_df.join(changed_keys_df, join_condition, "semi")
            changes_df = changes_df.unionByName(matched_df, allowMissingColumns=True)
        if compare_with_snapshot or len(batches) > 1:
            latest_row = F.max_by(
                F.struct("*"), F.struct(*self._latest_by, "batch_id")
            ).alias("last")
            changes_df = changes_df.groupBy(*self._key).agg(latest_row).select("last.*")
        unchanged_df = base_df.join(changed_keys_df, join_condition, "anti")
        return unchanged_df.union(
            changes_df.filter(f"{REMOVED} IS NOT TRUE").select(*base_df.columns)
        )

    def _compact(self, batch_id: int) -> None:
        """Write a snapshot, retaining the previous one and its changes for in-flight readers."""
        self._snapshots.write(self.read(before=batch_id), batch_id)
        self._snapshots.discard_before(batch_id - COMPACT_EVERY)
        self._changes.discard_before(batch_id - COMPACT_EVERY)


def read_stream_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the streaming output table at ``root`` as of its last committed batch."""
    folder = Folder(spark, root)
    if not folder.exists(_METADATA_FILE):
        raise MissingTableError(f"no stream keeps a table at {root}")
    metadata = folder.read_json(_METADATA_FILE)
    table_cls = UpsertTable if "key" in metadata else AppendTable
    return table_cls(spark, root, **metadata).read()


def _span(batch_id: int) -> int:
    """Return the largest power of ``COMPACT_EVERY`` that divides a positive ``batch_id``."""
    span = 1
    while batch_id % (span * COMPACT_EVERY) == 0:
        span *= COMPACT_EVERY
    return span


def _write_metadata_if_absent(folder: Folder, **description: object) -> None:
    if not folder.exists(_METADATA_FILE):
        folder.write_json(_METADATA_FILE, description)


def _read_versions(
    spark: SparkSession, versions: Sequence[Version], schema: str
) -> DataFrame:
    if not versions:
        return constant_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*(version.path for version in versions))
