"""Tests that streaming jobs match the reference after out-of-order batches, a crash and a restart."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from meritflow import InputError, jobs
from meritflow.storage import scratch
from meritflow.storage.versions import Versions
from meritflow.streaming import tables
from meritflow.streaming.feed import Feed, TriggerConfig
from meritflow.streaming.tables import AppendTable, UpsertTable, read_stream_table
from tests.compare import assert_matches_reference
from tests.exams import START, edge_case_tables, tuples_to_rows, write_exam, write_table

STREAMING_JOBS = [name for name in jobs.__all__ if name.startswith("streaming_")]


def crash_after_batch_write(patch: pytest.MonkeyPatch, failing_batch: int) -> None:
    """Inject a failure after a micro-batch is written but before Spark commits it to the checkpoint."""
    original_run = Feed.run

    def run_until_crash(feed, stream_df, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == failing_batch:
                raise RuntimeError("made to fail")

        original_run(feed, stream_df, write_then_crash)

    patch.setattr(Feed, "run", run_until_crash)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_matches_reference_after_crash_and_new_entries(
    spark, tmp_path, output, as_if_large, monkeypatch, name
):
    job = getattr(jobs, name)
    exam_tables = edge_case_tables()
    entries = exam_tables.pop("mark_entries")
    exam = write_exam(tmp_path / "exam", **exam_tables, mark_entries=entries[0::3])
    feed_dir = Path(exam, "mark_entries.parquet")
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)

    write_table(feed_dir / "part-1.parquet", "mark_entries", entries[1::3])
    expected_failure = pytest.raises(StreamingQueryException, match="made to fail")
    with monkeypatch.context() as patch, expected_failure:
        crash_after_batch_write(patch, failing_batch=1)
        job(spark, exam, output, pace=TriggerConfig(files_per_batch=1))

    write_table(feed_dir / "part-2.parquet", "mark_entries", entries[2::3])
    assert_matches_reference(
        job(spark, exam, output, pace=TriggerConfig(files_per_batch=1)), exam, name
    )


def test_reads_single_file_feed_and_quarantines_invalid_entries(
    spark, sample_exam, output
):
    current_df = jobs.streaming_marks_upsert(spark, sample_exam, output)
    assert_matches_reference(current_df, sample_exam, "streaming_marks_upsert")
    entries_df = spark.read.parquet(f"{sample_exam}/mark_entries.parquet")
    invalid_rows = (
        entries_df.filter("slot NOT IN (1, 2, 3) OR paper NOT IN (1, 2)")
        .distinct()
        .collect()
    )
    quarantine_df = read_stream_table(spark, f"{output}/marks_upsert/quarantine")
    assert sorted(quarantine_df.collect()) == sorted(invalid_rows) != []


def test_job_ingests_new_files_and_output_is_readable_while_running(
    spark, tmp_path, output
):
    feed_dir = tmp_path / "exam/mark_entries.parquet"
    feed_dir.mkdir(parents=True)
    trigger = TriggerConfig(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.streaming_entry_rate, spark, feed_dir.parent, output, pace=trigger
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            entry = tuples_to_rows(
                "mark_entries", (1, 1, 1, 1, None, 5, 7, START, START)
            )
            write_table(tmp_path / "arriving.parquet", "mark_entries", entry)
            (tmp_path / "arriving.parquet").rename(feed_dir / "arrived.parquet")
            query.processAllAvailable()
            hourly_rows = read_stream_table(
                spark, f"{output}/entry_rate/hourly"
            ).collect()
        finally:
            query.stop()
    assert (
        hourly_rows
        == future.result().collect()
        == [(5, START.replace(minute=0), 1, 1, 0)]
    )


def test_rejects_missing_feed_or_invalid_schema(spark, tmp_path):
    with pytest.raises(InputError, match="no table 'mark_entries'"):
        jobs.streaming_entry_rate(spark, tmp_path)
    write_table(tmp_path / "mark_entries.parquet", "marks", [])
    with pytest.raises(InputError, match="lacks the columns"):
        jobs.streaming_entry_rate(spark, tmp_path)


def test_subject_stats_are_published_before_any_entries_arrive(
    spark, golden_exam, output
):
    stats_df = jobs.streaming_subject_stats(spark, golden_exam, output)
    assert stats_df.filter("subject = 'maths'").first() == (
        "maths",
        6,
        50,
        20,
        3,
        0,
        0,
        0,
        3,
        1,
    )
    assert len(Versions(spark, f"{output}/subject_stats/published").committed()) == 1


def test_upsert_table_compacts_and_removes_only_its_own_files(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)

    def create_change_df(key, value, removed=False):
        return spark.sql(
            f"SELECT int({key}) AS key, {value} AS value, {removed} AS removed"
        )

    UpsertTable(spark, output, "key int, value int", ["key"]).upsert(
        create_change_df("NULL", 0), 0
    )
    table = UpsertTable(spark, output, "key int, value int", ["key"])
    changes = [(1, 1), (2, 2), ("NULL", 3), (1, 4, True), (2, 5), (3, 6)]
    for batch_id, row in enumerate(changes, start=1):
        table.upsert(create_change_df(*row), batch_id)
    assert dict(table.read().collect()) == {None: 3, 2: 5, 3: 6}
    assert dict(table.read(before=4).collect()) == {None: 3, 1: 1, 2: 2}
    retained_versions = Versions(spark, f"{output}/changes").committed()
    assert [version.number for version in retained_versions] == [0, 4, 5, 6]


def test_append_table_compacts_batches(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 2)
    table = AppendTable(spark, output, "id bigint")
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 8, 9, 10):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    stored_df = read_stream_table(spark, output)
    assert sorted(row.id for row in stored_df.collect()) == list(range(11))
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 3
    assert table.read(before=10).count() == 10
    assert [version.number for version in Versions(spark, output).committed()][-3:] == [
        8,
        9,
        10,
    ]
    assert len(Versions(spark, output).committed()) < 6


def test_new_session_uses_rocksdb_state_store_only_for_stateful_jobs(
    spark, awkward_exam, output
):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    jobs.streaming_entry_rate(session, awkward_exam, output)
    assert "RocksDB" in Path(output, "entry_rate/checkpoint/offsets/0").read_text()
    assert "RocksDB" not in session.conf.get(provider_key)
    jobs.streaming_marks_upsert(session, awkward_exam, output)
    assert not Path(output, "marks_upsert/checkpoint/state").exists()


def test_single_entry_does_not_materialize_full_cohort(
    spark, tmp_path, output, monkeypatch
):
    exam_tables = edge_case_tables()
    del exam_tables["mark_entries"][1:]
    exam = write_exam(tmp_path / "exam", **exam_tables)
    row_counts = []
    original_write_and_read = scratch.write_and_read

    def spy_write_and_read(*args):
        stored_df = original_write_and_read(*args)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "write_and_read", spy_write_and_read)
    assert jobs.streaming_top_national(spark, exam, output).count() > 0
    assert max(row_counts) <= 60
