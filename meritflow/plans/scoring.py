"""Compute z-scores, grades and ranks from candidates' marks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritflow.concurrency import run_concurrently
from meritflow.exam import Exam
from meritflow.functions.constants import constant, lookup
from meritflow.functions.marks import grade_by_cutoff
from meritflow.functions.statistics import population_stddev, zscore
from meritflow.operators.joins import lookup_join
from meritflow.operators.ranks import with_ranks
from meritflow.plans.marks import explode_subjects, candidate_marks, with_totals
from meritflow.schemas import SLOTS, TOTAL_COLUMNS
from meritflow.scheme import GRADES, PASS_GRADES, Scheme
from meritflow.storage.scratch import materialize

# Partition columns for each rank, in addition to the stream.
RANK_GROUPS = {"island_rank": [], "district_rank": ["district_id_ranking"]}

_CUTOFF_FIELDS = ", ".join(f"{grade} double" for grade in GRADES)
_SHARE_FIELDS = ", ".join(f"{grade} double" for grade in PASS_GRADES)
_NORM_SCHEMA = "struct<mean double, sd double>"


def exam_candidates(exam: Exam, *attributes: str | Column) -> DataFrame:
    """Return an exam's students with their marks and the given roster attributes."""
    exam.prefetch("students", "marks")
    return candidate_marks(exam.roster, exam.table("marks"), attributes)


def exam_subject_marks(exam: Exam, *attributes: str | Column) -> DataFrame:
    """Return marks per candidate and subject, unmaterialized, for jobs that read them only once."""
    candidates, curriculum = run_concurrently(
        exam.spark, lambda: exam_candidates(exam, *attributes), lambda: exam.curriculum
    )
    return explode_subjects(with_totals(candidates), curriculum)


def subject_norms(
    subject_marks: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-subject ``enrolled`` and ``sat`` counts and the ``mean`` and ``sd`` of totals."""
    return subject_marks.groupBy(*group_cols, "subject").agg(
        F.expr("count(1) AS enrolled"),
        F.expr("count(total) AS sat"),
        F.expr("avg(total) AS mean"),
        population_stddev("total").alias("sd"),
    )


def compute_norms(subject_marks: DataFrame) -> dict[str, dict]:
    """Collect :func:`subject_norms` into a dict keyed by subject. The scheme bounds its size."""
    return {row.subject: row.asDict() for row in subject_norms(subject_marks).collect()}


def with_subject_zscore(subject_marks: DataFrame, norms: dict[str, dict]) -> DataFrame:
    """Add each total's ``zscore`` using the given norms."""
    return (
        subject_marks.withColumn("_norm", lookup("subject", norms, _NORM_SCHEMA))
        .withColumn("zscore", zscore("total", "_norm.mean", "_norm.sd"))
        .drop("_norm")
    )


def subject_cutoffs(scheme: Scheme) -> Column:
    """Return the cut-offs for a row's ``subject`` as a struct with one field per grade."""
    cutoffs = {
        subject.code: dict(zip(GRADES, subject.cutoffs)) for subject in scheme.subjects
    }
    return lookup("subject", cutoffs, f"struct<{_CUTOFF_FIELDS}>")


def subject_shares(scheme: Scheme) -> Column:
    """Return cumulative quotas for a row's ``subject`` as a struct with a field per pass grade."""
    shares = {
        subject.code: dict(zip(PASS_GRADES, subject.shares))
        for subject in scheme.subjects
    }
    return lookup("subject", shares, f"struct<{_SHARE_FIELDS}>")


def with_subject_grade(subject_marks: DataFrame, scheme: Scheme) -> DataFrame:
    """Add ``result``, the grade for each total based on the subject's cut-offs."""
    return (
        subject_marks.withColumn("_cutoffs", subject_cutoffs(scheme))
        .withColumn("result", grade_by_cutoff("total", "_cutoffs"))
        .drop("_cutoffs")
    )


def with_slot_grades(totals: DataFrame, scheme: Scheme) -> DataFrame:
    """Filter to candidates eligible for a result, and add each slot's subject label and grade.

    Both are null for a slot that the stream does not use.
    """
    by_code = {
        s.code: dict(zip(GRADES, s.cutoffs), label=s.label) for s in scheme.subjects
    }
    rule_cols, grade_cols = {}, {}
    for slot, total in zip(SLOTS, TOTAL_COLUMNS):
        rule = f"_rule{slot}"
        by_stream = {
            s.name: by_code.get(s.slots[slot - 1]) for s in scheme.curriculum.streams
        }
        rule_cols[rule] = lookup(
            "stream", by_stream, f"struct<label string, {_CUTOFF_FIELDS}>"
        )
        grade_cols[f"subject{slot}"] = F.expr(f"{rule}.label")
        grade_cols[f"subject{slot}_result"] = F.when(
            F.isnotnull(rule), grade_by_cutoff(total, rule)
        )
    return (
        totals.filter(F.col("stream").isin(scheme.curriculum.with_result))
        .withColumns(rule_cols)
        .withColumns(grade_cols)
        .drop(*rule_cols)
    )


@dataclass
class Scoring:
    """Scoring stages for one exam, built on the materialized output of ``candidate_marks``.

    Subject norms need a full pass over the cohort before z-scores can be computed, and ranks need
    another, so ``candidates`` should be materialized to avoid recomputation. Its other columns are
    passed through to every stage. ``known_norms`` skips the first pass by reusing the
    :attr:`norms` recorded by an earlier run.
    """

    candidates: DataFrame
    scheme: Scheme
    division: str = "real"
    known_norms: dict[str, dict] | None = None

    @classmethod
    def of(cls, exam: Exam, *attributes: str | Column) -> Scoring:
        """Score an exam, keeping the given roster attributes."""
        candidates, scheme = run_concurrently(
            exam.spark, lambda: exam_candidates(exam, *attributes), lambda: exam.scheme
        )
        return cls(materialize(candidates), scheme)

    @cached_property
    def totals(self) -> DataFrame:
        return with_totals(self.candidates, self.division)

    @cached_property
    def subject_marks(self) -> DataFrame:
        return explode_subjects(self.totals, self.scheme.curriculum)

    @cached_property
    def norms(self) -> dict[str, dict]:
        return (
            compute_norms(self.subject_marks)
            if self.known_norms is None
            else self.known_norms
        )

    @cached_property
    def subject_scores(self) -> DataFrame:
        """:attr:`subject_marks` with each total's ``zscore`` and ``result``."""
        return with_subject_grade(
            with_subject_zscore(self.subject_marks, self.norms), self.scheme
        )

    @cached_property
    def composites(self) -> DataFrame:
        """:attr:`totals` with per-slot z-scores ``z1`` to ``z3`` and their mean, ``zscore``."""
        slot_norms = {}
        for slot in SLOTS:
            subjects = {
                s.name: s.slots[slot - 1] for s in self.scheme.curriculum.streams
            }
            by_stream = {
                name: self.norms.get(code, {})
                for name, code in subjects.items()
                if code
            }
            slot_norms[f"_norm{slot}"] = lookup("stream", by_stream, _NORM_SCHEMA)
        return _with_composite_zscore(self.totals.withColumns(slot_norms))

    @cached_property
    def rankable(self) -> DataFrame:
        """The rows of :attr:`composites` that are eligible for ranking."""
        return self.composites.filter(self._is_rankable())

    def ranked(self, *ranks: str, sizes: dict[str, str] | None = None) -> DataFrame:
        """Return :attr:`rankable` with the given ranks from ``RANK_GROUPS``. Ties leave gaps."""
        max_rows = sum(norm["sat"] for norm in self.norms.values()) // len(SLOTS)
        return _rank_by_zscore(
            self.rankable, ["stream"], ranks, sizes=sizes, total_rows=max_rows
        )

    def results(self, ranks: Sequence[str] = tuple(RANK_GROUPS)) -> DataFrame:
        """Return the composite z-score, labels, grades and ranks of each candidate with a result.

        Ranks are null for unranked candidates.
        """
        unranked = self.composites.filter(~self._is_rankable())
        all_candidates = self.ranked(*ranks).unionByName(
            unranked, allowMissingColumns=True
        )
        # Recomputing the totals is cheaper than shuffling them along with the marks.
        return with_slot_grades(with_totals(all_candidates, self.division), self.scheme)

    def _is_rankable(self) -> Column:
        """Build a predicate for candidates in a ranked stream who have a composite z-score.

        Checks the totals rather than ``zscore``. Catalyst would push a ``zscore`` filter down to
        the scan with the whole formula inlined, generating a method too large for the JIT compiler.
        """
        nonzero_sd_codes = {code for code, norm in self.norms.items() if norm["sd"]}
        streams = self.scheme.curriculum.streams
        scorable = [
            s.name
            for s in streams
            if s.ranked and nonzero_sd_codes.issuperset(s.subjects)
        ]
        has_all_totals = " AND ".join(f"{total} IS NOT NULL" for total in TOTAL_COLUMNS)
        return F.col("stream").isin(scorable) & F.expr(has_all_totals)


def results_by_cohort(
    candidates: DataFrame, scheme: Scheme, cohort: Sequence[str]
) -> DataFrame:
    """Compute :meth:`Scoring.results` for multiple exams, identified by the ``cohort`` columns.

    Each exam is standardised and ranked independently. The number of exams is unbounded, so norms
    are joined as a table rather than inlined as literals, as they are for a single exam.
    """
    totals = with_totals(candidates)
    streams = [
        {"stream": s.name, "subjects": s.slots} for s in scheme.curriculum.streams
    ]
    streams_array = constant(
        streams, "array<struct<stream string, subjects array<string>>>"
    )
    slot_norms = (
        subject_norms(explode_subjects(totals, scheme.curriculum), cohort)
        .groupBy(*cohort)
        .agg(F.expr("map_from_entries(collect_list((subject, (mean, sd)))) AS norms"))
        .select("*", F.inline(streams_array))
        .selectExpr(
            *cohort, "stream", *(f"norms[subjects[{s - 1}]] AS _norm{s}" for s in SLOTS)
        )
    )
    group_cols = [*cohort, "stream"]
    composites = materialize(
        _with_composite_zscore(lookup_join(totals, materialize(slot_norms), group_cols))
    )
    is_rankable = F.col("stream").isin(scheme.curriculum.ranked) & F.isnotnull("zscore")
    ranked = _rank_by_zscore(
        composites.filter(is_rankable), group_cols, list(RANK_GROUPS)
    )
    all_candidates = ranked.unionByName(
        composites.filter(~is_rankable), allowMissingColumns=True
    )
    return with_slot_grades(all_candidates, scheme)


def _with_composite_zscore(totals: DataFrame) -> DataFrame:
    """Replace ``_norm1`` to ``_norm3`` (null for unused slots) with z-scores and their mean.

    The composite is null if the candidate was absent for any subject. Scores are summed in slot
    order, so equal totals produce exactly the same composite and tie.
    """
    zscore_cols = {
        f"z{slot}": zscore(total, f"_norm{slot}.mean", f"_norm{slot}.sd")
        for slot, total in zip(SLOTS, TOTAL_COLUMNS)
    }
    sum_expr = " + ".join(f"if(_norm{slot} IS NULL, 0, z{slot})" for slot in SLOTS)
    count_expr = " + ".join(f"int(_norm{slot} IS NOT NULL)" for slot in SLOTS)
    return (
        totals.withColumns(zscore_cols)
        .selectExpr("*", f"try_divide({sum_expr}, {count_expr}) AS zscore")
        .drop(*(f"_norm{slot}" for slot in SLOTS))
    )


def _rank_by_zscore(
    scores: DataFrame, group_cols: Sequence[str], ranks: Sequence[str], **options
) -> DataFrame:
    rank_groups = {name: RANK_GROUPS[name] for name in ranks}
    return with_ranks(
        scores,
        rank_groups,
        group=group_cols,
        order=["-zscore"],
        spread="index_no",
        **options,
    )
