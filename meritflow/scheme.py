"""The scoring rules of an exam: which subjects each stream takes, and how totals are graded.

Rules are treated as configuration. They are validated once and inlined into query plans as
literals, so applying them never requires a join.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from hashlib import sha256
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Row

from meritflow.errors import InputError, require_known
from meritflow.schemas import SLOTS
from meritflow.settings import MAX_RULES

# Grades from best to worst; W is a fail. AB is assigned when none of these grades applies.
GRADES = ("A", "B", "C", "S", "W")
PASS_GRADES = GRADES[:-1]
FAIL = GRADES[-1]
ABSENT = "AB"


@dataclass(frozen=True)
class Subject:
    """A subject with the minimum total per grade and the target percentage per pass grade."""

    code: str
    label: str
    cutoffs: tuple[float, ...]
    quotas: tuple[float, ...]

    def __post_init__(self) -> None:
        is_complete = len(self.cutoffs) == len(GRADES) and len(self.quotas) == len(
            PASS_GRADES
        )
        if not is_complete or None in (
            self.code,
            self.label,
            *self.cutoffs,
            *self.quotas,
        ):
            raise InputError(
                f"subject {self.code!r} lacks its code, label, a cut-off or a quota"
            )
        if any(better < worse for better, worse in pairwise(self.cutoffs)):
            raise InputError(
                f"the cut-offs of subject {self.code!r} must fall from A to W"
            )
        if min(self.quotas) <= 0 or sum(self.quotas) > 100:
            raise InputError(
                f"the quotas of subject {self.code!r} must be positive percentages"
            )

    @property
    def shares(self) -> tuple[float, ...]:
        """Cumulative quotas: the target percentage of candidates at or above each pass grade."""
        return tuple(accumulate(self.quotas))


@dataclass(frozen=True)
class Stream:
    """A subject combination. ``slots`` holds a subject code, or ``None``, for each slot."""

    name: str
    slots: tuple[str | None, ...]
    has_result: bool = True
    ranked: bool = False

    def __post_init__(self) -> None:
        if (
            not self.name
            or len(self.slots) != len(SLOTS)
            or None in (self.has_result, self.ranked)
        ):
            raise InputError(f"stream {self.name!r} lacks its name, a slot or a flag")
        if not self.subjects or (self.ranked and None in self.slots):
            raise InputError(f"stream {self.name!r} is missing a subject")
        if len(set(self.subjects)) < len(self.subjects):
            raise InputError(f"stream {self.name!r} takes a subject twice")
        if self.ranked and not self.has_result:
            raise InputError(f"stream {self.name!r} is ranked but has no result")

    @property
    def subjects(self) -> tuple[str, ...]:
        return tuple(code for code in self.slots if code is not None)


@dataclass(frozen=True)
class Curriculum:
    """All streams of an exam."""

    streams: tuple[Stream, ...]

    def __post_init__(self) -> None:
        _require_distinct("stream", self.names)

    @property
    def names(self) -> list[str]:
        return [stream.name for stream in self.streams]

    @property
    def with_result(self) -> list[str]:
        """Names of the streams whose candidates get a final result."""
        return [stream.name for stream in self.streams if stream.has_result]

    @property
    def ranked(self) -> list[str]:
        """Names of the streams whose candidates are ranked."""
        return [stream.name for stream in self.streams if stream.ranked]

    @property
    def subjects(self) -> list[str]:
        """Codes of the subjects included in at least one stream."""
        return sorted({code for stream in self.streams for code in stream.subjects})


@dataclass(frozen=True)
class Scheme:
    """A curriculum together with the grading rules of its subjects."""

    curriculum: Curriculum
    subjects: tuple[Subject, ...]

    def __post_init__(self) -> None:
        _require_distinct("subject", self.codes)
        require_known("subject", self.curriculum.subjects, self.codes)

    @property
    def codes(self) -> list[str]:
        return [subject.code for subject in self.subjects]

    def to_record(self) -> dict:
        """Convert the rules to a JSON-serialisable dict."""
        return {
            "streams": [asdict(stream) for stream in self.curriculum.streams],
            "subjects": [asdict(subject) for subject in self.subjects],
        }

    def fingerprint(self) -> str:
        """Return a SHA-256 digest of the rules, independent of rule order and numeric type."""
        record = json.loads(json.dumps(self.to_record()), parse_int=float)
        rules_json = sorted(
            json.dumps(rule) for rules in record.values() for rule in rules
        )
        return sha256("".join(rules_json).encode()).hexdigest()

    @classmethod
    def from_record(cls, record: dict) -> Scheme:
        """Build a scheme from the output of :meth:`to_record`."""
        streams = tuple(
            Stream(**_lists_to_tuples(stream)) for stream in record["streams"]
        )
        subjects = tuple(
            Subject(**_lists_to_tuples(subject)) for subject in record["subjects"]
        )
        return cls(Curriculum(streams), subjects)


def read_curriculum(stream_rules_df: DataFrame) -> Curriculum:
    """Build the curriculum from a ``stream_rules`` table."""
    streams = (
        Stream(
            row.stream,
            _get_prefixed_fields(row, "subject", SLOTS),
            row.has_result,
            row.ranked,
        )
        for row in _collect_rule_rows(stream_rules_df)
    )
    return Curriculum(tuple(sorted(streams, key=lambda stream: stream.name)))


def read_subjects(subject_rules_df: DataFrame) -> tuple[Subject, ...]:
    """Read the subjects from a ``subject_rules`` table."""
    subjects = (
        Subject(
            code=row.subject,
            label=row.label,
            cutoffs=_get_prefixed_fields(row, "cutoff_", GRADES),
            quotas=_get_prefixed_fields(row, "quota_", PASS_GRADES),
        )
        for row in _collect_rule_rows(subject_rules_df)
    )
    return tuple(sorted(subjects, key=lambda subject: subject.code))


def _collect_rule_rows(rules_df: DataFrame) -> list[Row]:
    max_rows = MAX_RULES.of(rules_df.sparkSession)
    rows = rules_df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise InputError(
            f"a rule table may hold at most {max_rows} rows; see {MAX_RULES.key}"
        )
    return rows


def _get_prefixed_fields(row: Row, prefix: str, suffixes: tuple) -> tuple:
    return tuple(row[f"{prefix}{suffix}".lower()] for suffix in suffixes)


def _lists_to_tuples(fields: dict) -> dict:
    return {
        key: tuple(item) if isinstance(item, list) else item
        for key, item in fields.items()
    }


def _require_distinct(kind: str, names: list[str]) -> None:
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise InputError(f"{kind} defined more than once: {duplicates}")


# Default rules for databases and dumps that have no rule tables: the streams with their slots,
# then each subject's label, its cut-offs for A, B, C, S, W and its quotas for A, B, C, S.
_STANDARD_QUOTAS = (5.5, 10, 22, 32)
STANDARD_SCHEME = Scheme(
    Curriculum(
        (
            Stream("MATHS", ("maths", "physics", "chemistry"), ranked=True),
            Stream("BIO", ("bio", "physics", "chemistry"), ranked=True),
            Stream("ICT (MATHS)", ("maths", "physics", "ict"), ranked=True),
            Stream("BIO_PHYSICS_ICT", ("bio", "physics", "ict")),
            Stream("Agri (BIO)", ("bio", None, "chemistry")),
            Stream("BIO_CHEMISTRY_ICT", ("bio", None, "chemistry")),
            Stream("ICT ONLY", (None, None, "ict")),
            Stream("Other", (None, None, "ict"), has_result=False),
        )
    ),
    (
        Subject("bio", "Biology", (67, 57, 45, 30, 0), _STANDARD_QUOTAS),
        Subject("chemistry", "Chemistry", (65, 54, 40, 28, 0), _STANDARD_QUOTAS),
        Subject("ict", "ICT", (65, 55, 45, 36, 0), _STANDARD_QUOTAS),
        Subject("maths", "Combined Mathematics", (68, 57, 47, 32, 0), _STANDARD_QUOTAS),
        Subject("physics", "Physics", (68, 56, 45, 28, 0), _STANDARD_QUOTAS),
    ),
)
