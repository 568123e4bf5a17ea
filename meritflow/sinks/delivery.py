"""Write sorted lines to named files, publishing each file atomically.

Spark's built-in writers choose their own file names and rename every folder from one machine on
commit. Here each task stages its files outside the run folder and moves them to their final paths,
so any number of files can be published in parallel. Existing files are never overwritten, since a
retried task would write the same bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from posixpath import dirname
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

from meritflow.concurrency import for_each
from meritflow.errors import IncompleteRunError
from meritflow.settings import TASKS_PUBLISH
from meritflow.storage.files import Folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deliver(
    lines: DataFrame, files: DataFrame, target: Folder, staging: Folder
) -> None:
    """Write ``lines`` to the planned ``files`` in ``target`` via a new folder in ``staging``.

    Both DataFrames identify files by ``file_key``. A file's lines must be contiguous and sorted
    within one partition, with the file name (``file``) and size (``n_bytes``) on the first row.
    """
    drafts = staging.reserve("_staging")
    try:
        staging.make_folder(drafts)
        if TASKS_PUBLISH.of(lines.sparkSession) and (
            store := staging.arrow_store(drafts)
        ):
            paths = (f"{staging.arrow_path()}/{drafts}", target.arrow_path())
            payload_df = lines.selectExpr("file", "n_bytes", "line || char(10) AS line")
            result_df = payload_df.mapInArrow(
                partial(_write_files, store, *paths), "file string"
            )
            if size_mismatches := result_df.collect():
                raise IncompleteRunError(
                    f"{size_mismatches[0].file} is not of the size recorded for it"
                )
        else:
            _write_and_move(
                lines, files, target, Folder(lines.sparkSession, staging.path(drafts))
            )
    finally:
        staging.discard(drafts)


def _write_files(
    store: FileSystem, drafts: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Publish a task's files. On the first size mismatch, yield the file name and stop."""
    for (file, expected_size), chunks in groupby(
        _iter_file_chunks(batches), itemgetter(0)
    ):
        staged_path = f"{drafts}/{uuid4().hex}"
        final_path = f"{target}/{file}"
        if (actual_size := store.get_file_info(final_path).size) is None:
            with store.open_output_stream(staged_path, compression=None) as stream:
                actual_size = sum(stream.write(chunk) for _, chunk in chunks)
            if actual_size == expected_size:
                store.create_dir(dirname(final_path))
                store.move(staged_path, final_path)
        if actual_size != expected_size:
            yield pa.record_batch({"file": [file]})
            return


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Buffer]]:
    """Yield ``((file name, expected size), bytes)`` for each file in each batch."""
    current_file = None
    for batch in batches:
        boundaries = sorted(
            {0, *pc.indices_nonzero(batch["file"].is_valid()).to_pylist(), len(batch)}
        )
        for start, end in pairwise(boundaries):
            if batch["file"][start].is_valid:
                current_file = (
                    batch["file"][start].as_py(),
                    batch["n_bytes"][start].as_py(),
                )
            chunk_lines = pa.ListArray.from_arrays(
                [start, end], batch["line"].cast(pa.binary())
            )
            yield current_file, pc.binary_join(chunk_lines, b"")[0].as_buffer()


def _write_and_move(
    lines: DataFrame, files: DataFrame, target: Folder, drafts: Folder
) -> None:
    """Write files with Spark, then move them into place. Fallback for Hadoop-only file systems."""
    lines.select("file_key", "line").write.partitionBy("file_key").text(
        drafts.path("files")
    )
    make_folder = cache(target.make_folder)

    def move_file(entry: Row) -> None:
        if target.exists(entry.file):
            raise IncompleteRunError(
                f"{entry.file} is there already, but not from this run"
            )
        (staged_path,) = drafts.glob(f"files/file_key={entry.file_key}/part-*")
        make_folder(dirname(entry.file))
        drafts.rename(staged_path, entry.file, into=target)

    for_each(
        lines.sparkSession,
        move_file,
        files.select("file_key", "file").toLocalIterator(),
    )
