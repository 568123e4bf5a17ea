"""Streaming source and micro-batch runner for the mark entry feed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.exam import Exam, ExamSource
from meritflow.session import state_on_disk
from meritflow.storage.scratch import resolve_output_folder, scratch_scope


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default a job processes all available data and then stops.

    ``files_per_batch`` splits a backlog into smaller batches. With an ``interval`` such as
    ``"30 seconds"`` the job polls for new entries until its query is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class Feed:
    """Reads the entry feed for one job, whose state is stored in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        source: ExamSource,
        output: str | None,
        job_name: str,
        pace: TriggerConfig | None = None,
    ) -> None:
        self.spark = spark
        self.exam = Exam.open(spark, source)
        self.folder = f"{resolve_output_folder(spark, output)}/{job_name}"
        self._pace = pace or TriggerConfig()

    def entries(self) -> DataFrame:
        """Return the raw entry stream, including duplicates."""
        max_files = self._pace.files_per_batch
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        return self.exam.source.read_stream(self.spark, "mark_entries", options)

    def distinct_entries(self, *columns: str) -> DataFrame:
        """Deduplicate entries across batches, selecting only ``columns`` if given.

        Each entry is emitted in the first batch that contains it. ``dropDuplicates`` would send all
        copies of an entry to one task, whereas an aggregate combines them before the shuffle. In a
        stream, ``current_timestamp`` is the batch timestamp and is preserved on replay, so an entry
        is new if and only if all its copies have the same timestamp.
        """
        entries_df = self.entries()
        output_columns = list(columns or entries_df.columns)
        return (
            entries_df.withColumn("_batch_time", F.current_timestamp())
            .groupBy(*dict.fromkeys(["entry_id", *output_columns]))
            .agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
            .filter("_is_new")
            .select(*output_columns)
        )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Run the query, calling ``process_batch`` with each batch's new or changed rows and ID.

        After a failure Spark replays the unfinished batch with the same ID, so ``process_batch``
        must be idempotent: it must overwrite its output for that ID, as this package's tables do.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        interval = self._pace.interval
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_with_cleanup)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with state_on_disk(stream_df.sparkSession):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
