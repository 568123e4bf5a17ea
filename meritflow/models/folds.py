"""Assign students to cross-validation folds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_fold(n_folds: int) -> Column:
    """Hash ``index_no`` to a fold number that is stable across runs and a student's rows."""
    return F.expr(f"int(pmod(xxhash64(index_no), {n_folds}))")
