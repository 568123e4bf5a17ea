"""Score, grade, rank and report on exam cohorts with Apache Spark."""

from meritflow.errors import InputError
from meritflow.exam import Exam
from meritflow.scheme import STANDARD_SCHEME, Curriculum, Scheme, Stream, Subject

__all__ = [
    "STANDARD_SCHEME",
    "Curriculum",
    "Exam",
    "InputError",
    "Scheme",
    "Stream",
    "Subject",
]
