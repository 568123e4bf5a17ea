"""Ranking pipeline: compute and store results from the roster and raw marks.

Each run writes a new version under ``<output>/rankings`` with three tables:

* ``candidate_marks``: the roster joined to the resolved marks, from which every stage is derived;
* ``final_results``: scores, grades and ranks, denormalized with each candidate's name, district and
  marks so that reports need no joins. It is partitioned by stream and each file is sorted by rank,
  so top-N queries skip nearly all of the data;
* ``conflicting_marks``: the marks rows that were excluded because they conflict.

A release run also writes ``paper_versions``, the differing entries shown on the centre sheets.

The new version replaces the previous one only after all its tables are written. It records a
fingerprint of the input columns it depends on, so that later jobs can detect stale results. The
fingerprint and row counts are collected as observed metrics while ``candidate_marks`` is written.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meritflow.concurrency import run_concurrently
from meritflow.errors import InputError, MissingTableError, require_known
from meritflow.exam import Exam, ExamSource
from meritflow.fingerprints import ColumnsByTable, Fingerprints
from meritflow.functions.checksums import checksum, merged_checksum, partial_checksum
from meritflow.functions.marks import DIVISIONS
from meritflow.operators.joins import row_size_expr
from meritflow.plans.marks import (
    CANDIDATE_IDENTITY_COLUMNS,
    candidate_marks,
    conflicting_rows,
    paper_versions,
    with_totals,
)
from meritflow.plans.scoring import Scoring
from meritflow.plans.summaries import diff_results
from meritflow.schemas import (
    LABELLED_GRADES,
    MARK_COLUMNS,
    RANK_COLUMNS,
    RESULT_COLUMNS,
    TIME_COLUMNS,
    TOTAL_COLUMNS,
)
from meritflow.scheme import Scheme
from meritflow.sinks.documents import write_log
from meritflow.storage.files import timestamp
from meritflow.storage.scratch import resolve_output_folder
from meritflow.storage.versions import Version, Versions

logger = logging.getLogger(__name__)

# Roster columns stored with the results, and the additional columns used in release reports.
ATTRIBUTES = ("name", "medium", "district_id_ranking", "district_ranking")
_RELEASE_ATTRIBUTES = ("centre_id", "school", "email", "telephone")
_STORED_COLUMNS = (*RESULT_COLUMNS, "stream", *ATTRIBUTES, *MARK_COLUMNS)

# Input columns that the stored results and a full release depend on, respectively.
RANKED_INPUT = {
    "students": ("index_no", "subject_group_id", *ATTRIBUTES),
    "marks": ("index_no", *MARK_COLUMNS),
}
RELEASED_INPUT = {
    "students": RANKED_INPUT["students"] + _RELEASE_ATTRIBUTES,
    "marks": RANKED_INPUT["marks"] + TIME_COLUMNS,
}

_COUNT_CONDITIONS = {
    "students": "registered",
    "marks_without_student": "NOT registered",
    "with_conflicting_marks": "conflicting",
}

STAGE_COLUMNS = {
    "final_marks": ("index_no", *TOTAL_COLUMNS, *MARK_COLUMNS),
    "subject_marks": ("index_no", "subject", "slot", "part1", "part2", "total"),
    "subject_scores": ("index_no", "subject", "total", "zscore", "result"),
    "stream_scores": ("index_no", "stream", "zscore", *LABELLED_GRADES),
    "stream_ranks": ("index_no", "stream", *RANK_COLUMNS),
    "final_results": RESULT_COLUMNS,
}


@dataclass
class Ranking:
    """A stored ranking run, with the rules and norms that it used."""

    spark: SparkSession
    version: Version
    record: dict

    @classmethod
    def open(
        cls, spark: SparkSession, output: str, number: int | None = None
    ) -> Ranking:
        """Load ranking version ``number`` from ``output``, defaulting to the latest."""
        version_store = _ranking_versions(spark, output)
        version = (
            version_store.latest() if number is None else version_store.find(number)
        )
        if version is None:
            raise InputError(
                f"no such ranking is stored in {output}; run final_results first"
            )
        return cls(spark, version, version_store.record(version))

    @cached_property
    def scheme(self) -> Scheme:
        return Scheme.from_record(self.record["rules"])

    @cached_property
    def scoring(self) -> Scoring:
        return Scoring(
            self.table("candidate_marks"),
            self.scheme,
            self.record["division"],
            known_norms=self.record["subject_norms"],
        )

    @cached_property
    def results(self) -> DataFrame:
        """The stored results, with each candidate's totals."""
        return with_totals(self.table("final_results"), self.record["division"])

    def table(self, name: str) -> DataFrame:
        """Read one of the run's stored tables."""
        require_known("table", [name], self.record["tables"])
        reader = self.spark.read.schema(self.record["tables"][name])
        return reader.parquet(f"{self.version.path}/{name}")

    def stages(self) -> dict[str, DataFrame]:
        """Return all stages by name. Each is a shuffle-free projection of a stored table."""
        intermediate_stages = {
            "final_marks": self.scoring.totals,
            "subject_marks": self.scoring.subject_marks,
            "subject_scores": self.scoring.subject_scores,
        }
        return {
            name: intermediate_stages.get(name, self.results).selectExpr(*columns)
            for name, columns in STAGE_COLUMNS.items()
        }

    def register_stages(self) -> None:
        """Register each stage as a temporary view, replacing any existing view of the same name."""
        for name, stage_df in self.stages().items():
            stage_df.createOrReplaceTempView(name)


def rank_exam(
    exam: Exam,
    output: str,
    division: str = "real",
    previous_ranking: Ranking | None = None,
    *,
    for_release: bool = False,
) -> Ranking:
    """Rank an exam and commit the run as the current version.

    If ``previous_ranking`` is given, also write a ``changes`` table with the diff against it.
    If ``for_release`` is set, also store the extra roster and marks data that release reports need.
    """
    require_known("division", [division], DIVISIONS)
    spark, started_at = exam.spark, timestamp()
    exam.list_files(*RANKED_INPUT)
    scheme, roster, marks = run_concurrently(
        spark, lambda: exam.scheme, lambda: exam.roster, lambda: exam.table("marks")
    )
    version_store = _ranking_versions(spark, output)
    version = version_store.begin()

    tracked_inputs = {"inputs": RANKED_INPUT}
    if for_release:
        tracked_inputs["released_inputs"] = RELEASED_INPUT
    joined_df, observation = _observe_candidates(
        roster, marks, tracked_inputs, for_release
    )
    candidates = version.store("candidate_marks", joined_df)
    metrics = {name: row.asDict() for name, row in observation.get.items()}
    scoring = Scoring(candidates, scheme, division)
    sizes = metrics["sizes"]
    table_builders = {
        "final_results": partial(_results_by_rank, scoring),
        "conflicting_marks": partial(
            conflicting_rows, marks, candidates, sizes["conflicting"]
        ),
    }
    if for_release:
        table_builders["paper_versions"] = partial(
            paper_versions, marks, candidates, scheme.curriculum, sizes["varies"]
        )

    def write_table(table: str) -> DataFrame:
        return version.store(
            table,
            table_builders[table](),
            ["stream"] if table == "final_results" else [],
        )

    stored = run_concurrently(
        spark,
        *(partial(write_table, table) for table in table_builders),
        *(
            partial(Fingerprints(exam, output).remember, tracked_inputs[n], metrics[n])
            for n in tracked_inputs
        ),
    )
    tables = {"candidate_marks": candidates, **dict(zip(table_builders, stored))}
    if previous_ranking:
        changes = diff_results(previous_ranking.results, tables["final_results"])
        tables["changes"] = version.store("changes", changes)

    record = {
        "started_at": started_at,
        "finished_at": timestamp(),
        "folder": version.path,
        **{
            name: {"rules": scheme.fingerprint(), **metrics[name]}
            for name in tracked_inputs
        },
        "corrected_inputs": previous_ranking and previous_ranking.record.get("inputs"),
        "division": division,
        "counts": metrics["counts"],
        "subject_norms": scoring.norms,
        "rules": scheme.to_record(),
        "tables": {
            name: ", ".join(map(" ".join, df.dtypes)) for name, df in tables.items()
        },
    }
    version_store.commit(version, record)
    write_log(spark, output, "ranking", record)
    return Ranking(spark, version, record)


def get_or_create_ranking(
    spark: SparkSession, source: ExamSource, output: str
) -> Ranking:
    """Return the current ranking under ``output``, ranking ``source`` first if none exists.

    Log a warning if the roster, marks or rules in ``source`` differ from those the ranking was
    computed or corrected from. The check is skipped if ``source`` lacks these tables.
    """
    exam = Exam.open(spark, source)
    if not _ranking_versions(spark, output).latest():
        return rank_exam(exam, output)
    ranking = Ranking.open(spark, output)
    with suppress(MissingTableError):
        known_fingerprints = (
            ranking.record.get("inputs"),
            ranking.record.get("corrected_inputs"),
        )
        if Fingerprints(exam, output).of(RANKED_INPUT) not in known_fingerprints:
            logger.warning(
                "the results in %s are from other input; rerun final_results", output
            )
    return ranking


def get_or_create_matching_ranking(
    exam: Exam, output: str, *, for_release: bool = False
) -> Ranking:
    """Return the latest ranking in ``output`` with a matching input fingerprint, or create one."""
    version_store = _ranking_versions(exam.spark, output)
    key, columns = (
        ("released_inputs", RELEASED_INPUT) if for_release else ("inputs", RANKED_INPUT)
    )
    get_current_fingerprint = cache(partial(Fingerprints(exam, output).of, columns))
    for version in version_store.newest_first():
        record = version_store.record(version)
        if key in record and record[key] == get_current_fingerprint():
            return Ranking(exam.spark, version, record)
    return rank_exam(exam, output, for_release=for_release)


def final_results(
    spark: SparkSession,
    source: ExamSource,
    output: str | None = None,
    *,
    division: str = "real",
) -> DataFrame:
    """Rank the cohort, replace the stored results and return them.

    Each candidate whose stream has a result gets a composite z-score, a grade per subject and, in
    a ranked stream, a national (``island_rank``) and a district rank. The run writes a JSON log to
    ``<output>/logs`` and registers its stages as temporary views.
    """
    ranking = rank_exam(
        Exam.open(spark, source), resolve_output_folder(spark, output), division
    )
    ranking.register_stages()
    return ranking.results.selectExpr(*RESULT_COLUMNS)


def _ranking_versions(spark: SparkSession, output: str) -> Versions:
    return Versions(spark, f"{output}/rankings")


def _observe_candidates(
    roster: DataFrame,
    marks: DataFrame,
    tracked_inputs: Mapping[str, ColumnsByTable],
    for_release: bool,
) -> tuple[DataFrame, Observation]:
    """Join the roster to the marks and return the result with an observation populated on write.

    The observed metrics are the row ``counts``, the checksums of ``tracked_inputs``, and the
    ``sizes`` of the lookup tables used to fetch the stored rows of flagged candidates.

    All metrics are observed after the join, with the marks side supplying partial checksums. Spark
    counts each final-stage task once, but counts a shuffle map task again if its executor is lost.
    """
    counts = (
        F.expr(f"count_if({cond}) AS {name}")
        for name, cond in _COUNT_CONDITIONS.items()
    )
    partial_checksums = {}
    metrics = [F.struct(*counts).alias("counts")]
    for name, columns in tracked_inputs.items():
        partial_checksums |= partial_checksum(columns["marks"], name)
        roster_columns = [
            "stream" if c == "subject_group_id" else c for c in columns["students"]
        ]
        roster_checksum = checksum(roster_columns, where="registered").alias("students")
        metrics.append(
            F.struct(roster_checksum, merged_checksum(name).alias("marks")).alias(name)
        )
    attributes = ATTRIBUTES + _RELEASE_ATTRIBUTES if for_release else ATTRIBUTES
    joined_df = candidate_marks(
        roster,
        marks,
        attributes,
        orphans=True,
        entry_times=for_release,
        figures=partial_checksums,
    )
    sizes = (
        F.expr(
            f"sum(if({flag}, {row_size_expr(joined_df.select(*columns))}, 0)) AS {flag}"
        )
        for flag, columns in (
            ("conflicting", ["index_no"]),
            ("varies", CANDIDATE_IDENTITY_COLUMNS),
        )
        if flag in joined_df.columns
    )
    metrics.append(F.struct(*sizes).alias("sizes"))
    observation = Observation()
    return (
        joined_df.observe(observation, *metrics).drop(*partial_checksums),
        observation,
    )


def _results_by_rank(scoring: Scoring) -> DataFrame:
    results = scoring.results().selectExpr(*_STORED_COLUMNS)
    return results.sortWithinPartitions("stream", "island_rank")
