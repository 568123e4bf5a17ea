"""Export all district office reports and summarise the written files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.concurrency import run_concurrently
from meritflow.exam import Exam, ExamSource
from meritflow.functions.cells import cell_at
from meritflow.ranking.run import get_or_create_ranking
from meritflow.reports import directory, results
from meritflow.sinks.runs import require_no_faults
from meritflow.sinks.sheets import Export
from meritflow.storage.scratch import materialize


def export_district_sheets(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Export every district's result and contact lists, and return one summary row per sheet.

    Result lists go to ``results/<stream>/<district in lower case>.csv`` in the run's folder, and
    contact lists to ``<district>/<stream>.csv`` in its ``directory`` subfolder. Each sheet is read
    back to get its row count, its minimum and maximum index number, and its first national rank.
    A restart writes any missing sheets. A corrupt or unexpected sheet fails the run.
    """
    exam = Exam.open(spark, source)
    export = Export(spark, output, run_id)

    def export_result_lists() -> DataFrame:
        results.write_district_results(
            export, get_or_create_ranking(spark, exam, export.output)
        )
        sheets_df = _inspect_sheets(
            export, results.DISTRICT_PATH.root, results.DISTRICT_COLUMNS
        )
        return sheets_df.selectExpr("'report_district_results' AS report", "*")

    def export_contact_lists() -> DataFrame:
        directory.write_directory(export, exam.roster, exam.curriculum)
        sheets_df = _inspect_sheets(export, directory.PATH.root, directory.COLUMNS)
        rel_path = F.substr("path", F.lit(len(f"{directory.PATH.root}/") + 1))
        return sheets_df.withColumn("path", rel_path).selectExpr(
            "'report_directory' AS report", "*"
        )

    summary_dfs = run_concurrently(spark, export_result_lists, export_contact_lists)
    require_no_faults(export.reconcile().filter("path IS NULL"))
    return DataFrame.union(*summary_dfs)


def _inspect_sheets(export: Export, folder: str, columns: Sequence[str]) -> DataFrame:
    """Validate the sheets in a folder and compute their summary statistics in a single scan."""

    def parse_bigint(column: str) -> Column:
        cell = (
            cell_at("line", columns.index(column)) if column in columns else F.lit(None)
        )
        return cell.try_cast("bigint")

    index_no = parse_bigint("index_no")
    data_row_position = F.when(F.col("line") != ",".join(columns), F.col("position"))
    aggregations = [
        F.min(index_no).alias("min_index_no"),
        F.max(index_no).alias("max_index_no"),
        F.min_by(parse_bigint("island_rank"), data_row_position).alias("first_rank"),
    ]
    file_stats_df = materialize(export.read_back(folder, aggregations))
    require_no_faults(file_stats_df)
    return file_stats_df.groupBy("path").agg(
        F.expr("sum(rows_found) AS n_rows"),
        F.expr("min(min_index_no) AS min_index_no"),
        F.expr("max(max_index_no) AS max_index_no"),
        F.expr("min_by(first_rank, file) AS first_rank"),
    )
