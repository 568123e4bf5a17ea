"""Intermediate tables in the cluster's shared checkpoint folder.

A DataFrame reused by several downstream steps is materialized there once as Parquet. This truncates
its lineage, survives executor loss, and allows column pruning for each reader.
"""

from __future__ import annotations

import atexit
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from meritflow.errors import InputError
from meritflow.storage.files import Folder, unique_name, write_and_read

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_session_scratch_dirs: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session may use its warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | PathLike | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    if output:
        return str(output).rstrip("/")
    return f"{get_shared_folder(spark)}/meritflow/{unique_name('output')}"


def materialize(
    rows: DataFrame,
    *,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back, using ``session`` if given."""
    spark = session or rows.sparkSession
    scratch_dir = _current_scope.get() or _get_session_scratch_dir(spark)
    return write_and_read(
        rows, f"{scratch_dir}/{unique_name('table')}", partition_by, spark
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits.

    DataFrames backed by those tables must not be used afterwards. Job outputs are never deleted.
    """
    path, cleanup = _create_scratch_dir(spark)
    token = _current_scope.set(path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        cleanup()


def _get_session_scratch_dir(spark: SparkSession) -> str:
    """Return the folder for tables created outside any scope. It is deleted at process exit."""
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _session_scratch_dirs:
        _session_scratch_dirs[shared_dir], cleanup = _create_scratch_dir(spark)
        atexit.register(cleanup)
    return _session_scratch_dirs[shared_dir]


def _create_scratch_dir(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    parent = Folder(spark, f"{get_shared_folder(spark)}/meritflow")
    name = parent.reserve("scratch")
    return parent.path(name), partial(parent.discard, name)
