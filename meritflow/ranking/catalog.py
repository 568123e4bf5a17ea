"""Publish a ranking run to the catalog so that any SQL session can query it by name."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from meritflow.concurrency import run_concurrently
from meritflow.exam import Exam, ExamSource
from meritflow.functions.text import STREAM_SLUG_SEPARATORS
from meritflow.plans.summaries import control_totals
from meritflow.ranking.run import STAGE_COLUMNS
from meritflow.ranking.snapshots import Snapshot
from meritflow.schemas import (
    DATABASE_PREFIX,
    INPUT_TABLES,
    LABELLED_GRADES,
    RANK_COLUMNS,
    RESULT_COLUMNS,
    TABLES,
)
from meritflow.scheme import Scheme
from meritflow.sinks.catalog import (
    Relation,
    StoredTable,
    publish_relations,
    validate_catalog_names,
)
from meritflow.storage.scratch import materialize, resolve_output_folder
from meritflow.storage.versions import Versions

_SUBJECT_VIEWS = {
    "final_marks": ("index_no", "part1", "part2", "total"),
    "zscore": ("index_no", "zscore", "result"),
}
_STREAM_VIEWS = {
    "zscore_final": ("index_no", "zscore", *LABELLED_GRADES),
    "stream_ranking": ("index_no", *RANK_COLUMNS),
}


def publish_results_catalog(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    database_name: str = "exam_results",
) -> DataFrame:
    """Rank the cohort and publish the inputs, stages and results as persistent catalog relations.

    The database gets the four inputs and the results as ``tbl_<table>``, plus ``final_marks``. Each
    subject gets ``final_marks_<subject>`` and ``zscore_<subject>``, and each stream with a result
    gets ``zscore_final_<stream>`` and ``stream_ranking_<stream>``. All relations share one input
    snapshot and switch to a new run together once it is written. Other relations are unaffected.

    Returns the row count, null count and ``control_total`` (as in ``archive_ranking_run``) for each
    relation and column, read back through a separate session.
    """
    exam = Exam.open(spark, source)
    output = resolve_output_folder(spark, output)
    relations = _build_relations(exam.scheme)
    validate_catalog_names([database_name])
    validate_catalog_names(relation.name for relation in relations)
    tables = _prepare_stored_tables(Snapshot.take(exam, output), output)
    publish_relations(spark, database_name, tables, relations)

    reader_session = spark.newSession()

    def summarize(name: str) -> DataFrame:
        df = reader_session.table(f"`{database_name}`.{name}").drop("stream")
        return control_totals(df).selectExpr(f"'{name}' AS relation_name", "*")

    totals = run_concurrently(
        spark, *(partial(summarize, relation.name) for relation in relations)
    )
    return materialize(reduce(DataFrame.union, totals).coalesce(1), session=spark)


def _build_relations(scheme: Scheme) -> list[Relation]:
    char_map = str.maketrans(dict.fromkeys(STREAM_SLUG_SEPARATORS, "_"))
    slugs = {
        stream: stream.lower().translate(char_map)
        for stream in scheme.curriculum.with_result
    }
    return [
        *(
            Relation(DATABASE_PREFIX + table, table, list(TABLES[table]))
            for table in INPUT_TABLES
        ),
        Relation("final_marks", "final_marks", STAGE_COLUMNS["final_marks"]),
        Relation(
            f"{DATABASE_PREFIX}final_results",
            "final_results",
            [*RESULT_COLUMNS, "stream"],
        ),
        *(
            Relation(
                f"{stage}_{subject}", "subject_scores", columns, {"subject": subject}
            )
            for subject in scheme.codes
            for stage, columns in _SUBJECT_VIEWS.items()
        ),
        *(
            Relation(f"{stage}_{slug}", "final_results", columns, {"stream": stream})
            for stream, slug in slugs.items()
            for stage, columns in _STREAM_VIEWS.items()
        ),
    ]


def _prepare_stored_tables(snapshot: Snapshot, output: str) -> dict[str, StoredTable]:
    """Write intermediate stages to ``<output>/stages``; return input, stage and result tables."""
    ranking = snapshot.ranking
    versions = Versions(snapshot.ranking.spark, f"{output}/stages")
    version = versions.begin()
    subject_cols = dict.fromkeys(
        column for view in _SUBJECT_VIEWS.values() for column in view
    )
    scores = ranking.scoring.subject_scores.select(*subject_cols, "subject")
    totals, scores = run_concurrently(
        ranking.spark,
        lambda: version.store("final_marks", ranking.stages()["final_marks"]),
        lambda: version.store("subject_scores", scores, ["subject"]),
    )
    versions.commit(version, {"snapshot": snapshot.version.number})
    table_specs = [
        *(
            (snapshot.version, table, snapshot.table(table), None)
            for table in INPUT_TABLES
        ),
        (version, "final_marks", totals, None),
        (version, "subject_scores", scores, "subject"),
        (ranking.version, "final_results", ranking.table("final_results"), "stream"),
    ]
    return {
        name: StoredTable(f"{table_version.path}/{name}", df.dtypes, partition_by)
        for table_version, name, df, partition_by in table_specs
    }
