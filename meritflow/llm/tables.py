"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meritflow.functions.constants import constant
from meritflow.operators.joins import lookup_join
from meritflow.settings import BROADCAST_BYTES, MAX_TASK_ROWS
from meritflow.storage.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_saved_settings: WeakKeyDictionary[SparkSession, list[str | None]] = WeakKeyDictionary()
_settings_lock = Lock()

# Slices are hash-partitioned, so each task needs several for balance. More only add count rows.
_SLICES_PER_TASK = 8

_KEYS_PER_CELL = 4
_BYTES_PER_BROADCAST_CELL = 48


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build the join key between decisions and documents, allowing for null or duplicate ids.

    Keys sort by id, with nulls last. Rows share a key only if both id and text match.
    """
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_hash(df: DataFrame, leave_out: Sequence[str] = ()) -> Column:
    """Compute a uniform 64-bit hash for ordering rows of any schema deterministically."""
    names = [name.replace("`", "``") for name in df.columns if name not in leave_out]
    return F.xxhash64(
        F.struct(F.lit(0), *(f"`{name}`" for name in names)).cast("string")
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely not in ``keys`` and possible matches.

    ``keys`` must be a materialized single-column table. Neither output is shuffled. The possible
    matches include Bloom filter false positives. The filter is capped at the broadcast size limit,
    so the false positive rate rises as ``keys`` grows beyond it.
    """
    max_cells = BROADCAST_BYTES.of(df.sparkSession) // _BYTES_PER_BROADCAST_CELL
    n_cells = 1 + min(keys.count() // _KEYS_PER_CELL, max_cells)
    hash_col, cell_col, bits_col = (
        unique_column_name(df, name) for name in ("mark", "cell", "bits")
    )
    cell_index = F.expr(f"pmod(shiftright({hash_col}, 18), {n_cells})")
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = (
        keys.select(F.xxhash64(*keys.columns).alias(hash_col))
        .groupBy(cell_index.alias(cell_col))
        .agg(F.expr(f"bit_or({bit_mask}) AS {bits_col}"))
    )
    hashed = df.withColumn(hash_col, F.xxhash64(key)).withColumn(cell_col, cell_index)
    probed = hashed.join(
        F.broadcast(bloom_filter), hashed[cell_col] == bloom_filter[cell_col], "left"
    )
    might_match = F.expr(f"(({bit_mask}) & ~{bits_col}) <=> 0")
    return tuple(
        probed.filter(cond).drop(hash_col, cell_col, bits_col)
        for cond in (~might_match, might_match)
    )


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in the materialized ``lookup_df``, plus false positives.

    See :func:`split_by_bloom_filter`.
    """
    return split_by_bloom_filter(df, F.col(key), lookup_df.select(key))[1]


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per :func:`document_key` marked ``kept`` in ``decisions``.

    Every row must have a decision, keyed by ``doc``. Only dropped or duplicate rows need a shuffle.
    """
    affected = materialize(
        decisions.groupBy("doc")
        .agg(F.expr("any(kept) AS kept"), F.expr("count(1) AS copies"))
        .filter("copies > 1 OR NOT kept")
    )
    unaffected, candidates = split_by_bloom_filter(
        docs, document_key(), affected.select("doc")
    )
    key_col = unique_column_name(docs, "doc")
    row_number_col = unique_column_name(docs, "copy")
    dedup_window = Window.partitionBy(key_col).orderBy(
        row_hash(docs, leave_out=["text"])
    )
    dropped_keys = affected.filter("NOT kept").select(F.col("doc").alias(key_col))
    # Materialized key fields are nullable. Cast up front, as a cast in the join would add a shuffle.
    return unaffected.union(
        candidates.withColumn(
            key_col, document_key().cast(dropped_keys.schema[key_col].dataType)
        )
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .join(dropped_keys, key_col, "anti")
        .drop(key_col, row_number_col)
    )


def count_rows_by_group(df: DataFrame, group_col: str, n_groups: int) -> list[int]:
    """Return the row count for each ``group_col`` value in ``range(n_groups)``."""
    counts = dict(df.groupBy(group_col).count().collect())
    return [counts.get(value, 0) for value in range(n_groups)]


def with_hash_ordered_index(
    df: DataFrame, group_col: str, sizes: Sequence[int]
) -> DataFrame:
    """Add ``place``, the zero-based row index within each ``group_col`` group.

    Rows are ordered by the ``lot`` column, a :func:`row_hash`. Each group is split into hash ranges
    based on its entry in ``sizes``. The ranges are counted first and then numbered independently.
    The result does not depend on the range boundaries.
    """
    spark = df.sparkSession
    target_slices = _SLICES_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    slice_size = min(1 + sum(sizes) // target_slices, MAX_TASK_ROWS.of(spark))
    n_slices = F.get(
        constant([1 + size // slice_size for size in sizes], "array<bigint>"), group_col
    )
    sliced = df.withColumn(
        "slice", F.shiftright((F.shiftright("lot", 32) + 2**31) * n_slices, 32)
    )
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("slice"))
    counts = sliced.groupBy(group_col, "slice").count()
    offsets = materialize(
        counts.select(
            group_col, "slice", (running_total - F.col("count")).alias("place")
        )
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(group_col, "slice").orderBy("lot")
    )
    with_offsets = lookup_join(sliced, offsets, [group_col, "slice"])
    return with_offsets.withColumn("place", F.col("place") + slice_row_number - 1).drop(
        "slice"
    )


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``place``, the zero-based row number within each group, and ``group_size``.

    ``df`` must be materialized and ``group_col`` must be non-null. Each range partition is sorted
    and numbered independently, then offset by the sizes of the preceding ranges. This spreads large
    groups across tasks, even when many rows tie on the sort key.
    """
    partitioned = df.withColumn("part", F.spark_partition_id()).repartitionByRange(
        group_col, *order_by, "part"
    )
    index_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    ordered = materialize(
        partitioned.sortWithinPartitions(group_col, *order_by).withColumns(index_cols)
    )
    offsets = (
        ordered.groupBy(group_col, "part")
        .agg(F.expr("count(1) AS size"), F.expr("max(place) + 1 AS end"))
        .selectExpr(
            group_col,
            "part",
            f"sum(size) OVER (PARTITION BY {group_col} ORDER BY part) - end AS shift",
            f"sum(size) OVER (PARTITION BY {group_col}) AS group_size",
        )
    )
    with_offsets = lookup_join(ordered, materialize(offsets), [group_col, "part"])
    return with_offsets.withColumn("place", F.expr("place + shift")).drop(
        "part", "shift"
    )


def self_cleaning(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to run eagerly and leave only its result on disk.

    Intermediate materialized tables are deleted when the function exits. Each table's shuffle files
    are deleted as soon as that table is written.
    """

    @wraps(steps)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with _eager_shuffle_cleanup(df.sparkSession), scratch_scope(df.sparkSession):
            return caller_context.run(materialize, steps(df, *args, **kwargs))

    return wrapper


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup for the session.

    If contexts overlap, the last to exit restores the value saved by the first. A previously unset
    config is unset again, so later jobs do not mistake its default for an explicit setting.
    """
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP, None)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _settings_lock:
            previous_value = _saved_settings[spark].pop()
            if previous_value is None:
                spark.conf.unset(_SHUFFLE_CLEANUP)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
