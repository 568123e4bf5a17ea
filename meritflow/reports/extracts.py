"""CSV and JSON extracts of the stored results for downstream systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.errors import InputError, require_known
from meritflow.exam import ExamSource
from meritflow.functions.marks import grades_earned
from meritflow.ranking.run import STAGE_COLUMNS, get_or_create_ranking
from meritflow.reports.results import printed_ranks
from meritflow.schemas import RANK_COLUMNS, SLOTS, TOTAL_COLUMNS
from meritflow.sinks.documents import read_documents, write_documents
from meritflow.sinks.sheets import Export
from meritflow.storage.scratch import resolve_output_folder

EXTRACT_COLUMNS = ("name", "index_no", *TOTAL_COLUMNS, "subject2_result", *RANK_COLUMNS)

SLIP_SCHEMA = """
    index_no bigint, name string, stream string, zscore double,
    subjects array<string>, results array<string>, island_rank bigint, district_rank bigint
"""


def export_results_csv(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    run_id: str | None = None,
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Export all results to ``results.csv`` and return the data lines read back from the file.

    Each ``line`` is returned with its parsed ``index_no``, or null if that column was excluded.
    """
    require_known("column", leave_out, EXTRACT_COLUMNS)
    columns = [column for column in EXTRACT_COLUMNS if column not in leave_out]
    if len(columns) < 2:
        raise InputError("an extract needs at least two columns")
    export = Export(spark, output, run_id)
    results_df = get_or_create_ranking(spark, source, export.output).results
    export.write(
        results_df,
        "results",
        columns=columns,
        order=["index_no"],
        formats=printed_ranks(),
    )
    index_no = F.lit(None)
    if "index_no" in columns:
        # Only the leading name field can contain a comma, so index fields from the end of the line.
        index_no = F.expr(
            f"split_part(line, ',', {columns.index('index_no') - len(columns)})"
        )
    records_df = export.read_lines("results.csv").filter(
        F.col("line") != ",".join(columns)
    )
    return records_df.select(index_no.cast("bigint").alias("index_no"), "line")


def export_stage_json(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    stage: str | None = None,
) -> DataFrame:
    """Write one JSON result slip per candidate under ``<output>/json``, and read the slips back.

    If ``stage`` is given, export that stage of the stored ranking instead.
    """
    output = resolve_output_folder(spark, output)
    if stage is not None:
        require_known("stage", [stage], STAGE_COLUMNS)
        stage_df = get_or_create_ranking(spark, source, output).stages()[stage]
        return read_documents(
            spark, write_documents(stage_df, output, stage), stage_df.schema
        )
    slips_df = get_or_create_ranking(spark, source, output).results.select(
        "index_no",
        "name",
        "stream",
        "zscore",
        F.array_compact(F.array(*(f"subject{slot}" for slot in SLOTS))).alias(
            "subjects"
        ),
        grades_earned().alias("results"),
        *RANK_COLUMNS,
    )
    return read_documents(
        spark, write_documents(slips_df, output, "result-slips"), SLIP_SCHEMA
    )
