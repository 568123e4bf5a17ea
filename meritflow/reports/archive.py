"""Archive the stages of a ranking run as JSON, with control totals for auditing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from meritflow.concurrency import run_concurrently
from meritflow.errors import InputError, require_known
from meritflow.exam import Exam, ExamSource
from meritflow.plans.summaries import control_totals
from meritflow.ranking.run import STAGE_COLUMNS, get_or_create_matching_ranking
from meritflow.sinks.documents import (
    new_export_path,
    read_documents,
    write_documents_to,
)
from meritflow.storage.files import Folder
from meritflow.storage.scratch import resolve_output_folder


def archive_ranking_run(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    stages: Sequence[str] = tuple(STAGE_COLUMNS),
) -> DataFrame:
    """Write the selected ranking stages as JSON, read them back and return control totals.

    All stages come from a single stored ranking that matches the current input. They are written
    to a new folder ``<output>/json/archive-<time>``, followed by run metadata in ``ranking.json``.
    The result has a row count, a null count and a ``control_total`` for each column. The control
    total is the sum of absolute values, or the sum of lengths for string columns.
    """
    selected_stages = list(
        dict.fromkeys([stages] if isinstance(stages, str) else stages)
    )
    require_known("stage", selected_stages, STAGE_COLUMNS)
    if not selected_stages:
        raise InputError("an archive needs at least one stage")
    output = resolve_output_folder(spark, output)
    ranking = get_or_create_matching_ranking(Exam.open(spark, source), output)
    archive = Folder(spark, new_export_path(output, "archive"))
    stage_dfs = ranking.stages()

    def archive_stage(stage: str) -> DataFrame:
        write_documents_to(stage_dfs[stage], archive.path(stage))
        archived_df = read_documents(
            spark, archive.path(stage), stage_dfs[stage].schema
        )
        return control_totals(archived_df).selectExpr(f"'{stage}' AS stage", "*")

    totals_dfs = run_concurrently(
        spark, *(partial(archive_stage, stage) for stage in selected_stages)
    )
    archive.write_json("ranking.json", {"stages": selected_stages, **ranking.record})
    return reduce(DataFrame.union, totals_dfs)
