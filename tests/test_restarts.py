"""Tests that an export restarted after any failure writes each row once, under the same name."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meritflow import jobs
from meritflow.errors import IncompleteRunError
from meritflow.settings import SINGLE_FILE_ROWS, TASKS_PUBLISH
from meritflow.sinks import runs
from meritflow.storage.files import Folder
from meritflow.storage.versions import Versions


def stop(*_) -> None:
    raise RuntimeError("made to stop")


def fail_before_commit(spark, patch) -> None:
    patch.setattr(Versions, "commit", stop)


def fail_before_file_writes(spark, patch) -> None:
    patch.setattr(runs, "deliver", stop)


def fail_during_tasks(spark, patch) -> None:
    original_deliver = runs.deliver
    failing_expr = F.expr(
        "if(file_key % 3 = 0 AND file IS NULL, raise_error('made to stop'), line)"
    )

    def write_partial_then_fail(lines_df, *args) -> None:
        original_deliver(lines_df.filter("file_key % 2 = 0"), *args)
        original_deliver(lines_df.withColumn("line", failing_expr), *args)

    patch.setattr(runs, "deliver", write_partial_then_fail)


def fail_during_file_moves(spark, patch) -> None:
    original_rename = Folder.rename
    move_counter = count()

    def rename_until_failure(folder, name, new_name, into=None) -> None:
        (stop if into and next(move_counter) >= 5 else original_rename)(
            folder, name, new_name, into
        )

    patch.setattr(Folder, "rename", rename_until_failure)
    spark.conf.set(TASKS_PUBLISH.key, 0)


def run_until_crash(spark, inject_failure, job, *args) -> None:
    """Simulate a crash by running a job with an injected failure and cleanup disabled."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made to stop"
    ):
        patch.setattr(Folder, "discard", lambda *_: None)
        inject_failure(spark, patch)
        job(spark, *args, run_id=inject_failure.__name__)
    spark.conf.unset(TASKS_PUBLISH.key)


@pytest.fixture(scope="module")
def exported(spark, awkward_exam, tmp_path_factory) -> str:
    """Return an output directory containing the successful baseline run ``whole``."""
    output = str(tmp_path_factory.mktemp("districts"))
    jobs.export_district_sheets(spark, awkward_exam, output, run_id="whole")
    return output


def test_district_export_fails_on_csv_not_listed_in_any_manifest(
    spark, awkward_exam, exported
):
    Path(exported, "untidy").mkdir()
    Path(exported, "untidy/north.csv").write_text("index_no\n")
    with pytest.raises(IncompleteRunError, match="north.csv is in no manifest"):
        jobs.export_district_sheets(spark, awkward_exam, exported, run_id="untidy")


def test_read_back_detects_csv_corruption_with_unchanged_file_size(
    spark, awkward_exam, exported
):
    csv_path = Path(exported, "whole/results/BIO/capital.csv")
    original_bytes = csv_path.read_bytes()
    csv_path.write_bytes(original_bytes.replace(b",W,", b",A,", 1))
    try:
        with pytest.raises(IncompleteRunError, match="capital.csv is damaged"):
            jobs.export_district_sheets(spark, awkward_exam, exported, run_id="whole")
    finally:
        csv_path.write_bytes(original_bytes)
