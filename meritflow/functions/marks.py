"""Compute totals and grades from paper marks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from meritflow.errors import require_known
from meritflow.schemas import GRADE_COLUMNS, PAPERS, SLOTS
from meritflow.scheme import ABSENT, FAIL, GRADES, PASS_GRADES

LOWEST_MARK = 0
HIGHEST_MARK = 100

# Division modes for averaging two papers: exact, truncated toward zero, or truncated only when both
# marks are integers. These match SQL database behaviour for float, integer and decimal columns.
DIVISIONS = ("real", "integer", "per_value")


def total(part1: str, part2: str, division: str = "real") -> Column:
    """Average two paper marks. One null mark counts as 0; the result is null if both are null."""
    require_known("division", [division], DIVISIONS)
    mean = f"(coalesce({part1} + {part2}, {part1}, {part2}) / 2)"
    truncated = f"({mean} - {mean} % 1)"
    both_integers = f"coalesce({part1} % 1, 0) = 0 AND coalesce({part2} % 1, 0) = 0"
    exprs = (mean, truncated, f"if({both_integers}, {truncated}, {mean})")
    return F.expr(exprs[DIVISIONS.index(division)])


def get_division_mode(stored_type: DataType) -> str:
    """Return the division mode that reproduces database totals for marks of ``stored_type``."""
    if isinstance(stored_type, IntegralType):
        return "integer"
    return "per_value" if isinstance(stored_type, DecimalType) else "real"


def in_range(mark: str) -> Column:
    """Check whether a mark is in the valid range, returning null for a null mark."""
    return F.expr(f"{mark} >= {LOWEST_MARK} AND {mark} <= {HIGHEST_MARK}")


def is_known_paper() -> Column:
    """Check whether an entry has a valid ``slot`` and ``paper``."""
    return F.expr(f"slot IN {SLOTS} AND paper IN {PAPERS}")


def grade_by_cutoff(total_mark: str, cutoffs: str) -> Column:
    """Return the highest grade whose cut-off in the ``cutoffs`` struct is met, otherwise AB."""
    cases = (
        f"WHEN {total_mark} >= {cutoffs}.{grade} THEN '{grade}'" for grade in GRADES
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE '{ABSENT}' END")


def grade_by_share(tile: str, shares: str) -> Column:
    """Return the highest grade whose cumulative share in the ``shares`` struct is >= ``tile``."""
    cases = (f"WHEN {tile} <= {shares}.{grade} THEN '{grade}'" for grade in PASS_GRADES)
    return F.expr(
        f"CASE WHEN {tile} IS NULL THEN '{ABSENT}' {' '.join(cases)} ELSE '{FAIL}' END"
    )


def grades_earned() -> Column:
    """Return a result's non-null grades as an array in slot order."""
    return F.expr(f"array_compact(array({', '.join(GRADE_COLUMNS)}))")


def has_grade(*grades: str) -> Column:
    """Check whether any of a result's grade columns matches one of ``grades``."""
    in_list = ", ".join(f"'{grade}'" for grade in grades)
    return F.expr(
        " OR ".join(f"({column} IN ({in_list})) IS TRUE" for column in GRADE_COLUMNS)
    )
