"""Summaries and comparisons shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.functions.constants import constant_table
from meritflow.schemas import GRADE_COLUMNS, RANK_COLUMNS
from meritflow.scheme import GRADES, Scheme

GRADE_COUNT_COLUMNS = tuple(f"grade_{grade.lower()}" for grade in GRADES)

# The expression summed for a control total, by data type. Integers are summed exactly, as decimals.
_MAGNITUDE_EXPRS = {
    "string": "length({})",
    "double": "abs({})",
    **dict.fromkeys(("int", "bigint"), "abs(CAST({} AS decimal(20, 0)))"),
}


def fill_missing_subjects(
    summary: DataFrame, scheme: Scheme, counts: Sequence[str]
) -> DataFrame:
    """Add rows for subjects with no candidates to a per-subject summary.

    Their ``counts`` are 0 and other metrics are null. The scheme bounds both sides of the join.
    """
    subject_rows = [{"subject": code} for code in scheme.codes]
    subjects = constant_table(summary.sparkSession, subject_rows, "subject string")
    return subjects.join(F.broadcast(summary), "subject", "left").fillna(
        0, list(counts)
    )


def count_by_subject_total(subject_marks: DataFrame) -> DataFrame:
    """Count ``candidates`` by subject and total, including null totals.

    Totals have low cardinality, so this small histogram can replace the full cohort wherever only
    their distribution matters.
    """
    return subject_marks.groupBy("subject", "total").agg(
        F.expr("count(1) AS candidates")
    )


def diff_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the old and new values for candidates whose grades or ranks changed."""

    def select_with_prefix(results: DataFrame, prefix: str) -> DataFrame:
        return results.selectExpr(
            "index_no",
            f"concat_ws(',', {', '.join(GRADE_COLUMNS)}) AS {prefix}_results",
            *(f"{rank} AS {prefix}_{rank}" for rank in RANK_COLUMNS),
        )

    diff_cols = ("results", *RANK_COLUMNS)
    return (
        select_with_prefix(old, "old")
        .join(select_with_prefix(new, "new"), "index_no", "full")
        .filter(" OR ".join(f"NOT old_{name} <=> new_{name}" for name in diff_cols))
        .select(
            "index_no",
            *(f"{prefix}_{name}" for name in diff_cols for prefix in ("old", "new")),
        )
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and sum of absolute values or string lengths.

    ``control_total`` is null for other data types, such as timestamps.
    """

    def build_total_expr(name: str, dtype: str) -> str:
        template = _MAGNITUDE_EXPRS.get(dtype)
        return f"coalesce(sum({template.format(name)}), 0)" if template else "NULL"

    metrics = ", ".join(
        f"""struct('{name}' AS column_name,
                   count(1) AS n_rows,
                   count_if({name} IS NULL) AS n_null,
                   double({build_total_expr(name, dtype)}) AS control_total)"""
        for name, dtype in df.dtypes
    )
    return df.selectExpr(f"array({metrics}) AS figures").selectExpr("inline(figures)")
