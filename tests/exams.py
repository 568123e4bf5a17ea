"""Small exam datasets for tests. All names, addresses, numbers and marks are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meritflow.schemas import MARK_COLUMNS, TABLES, TIME_COLUMNS
from meritflow.scheme import STANDARD_SCHEME

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Shortly before the DST gap in the test session's time zone.
START = datetime(2025, 3, 9, 1, 30)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_exam(folder: Path, **tables: list[dict]) -> str:
    """Write an exam dataset, defaulting to the standard rules. Other omitted tables are empty."""
    rules = {
        "stream_rules": [
            (s.name, *s.slots, s.has_result, s.ranked)
            for s in STANDARD_SCHEME.curriculum.streams
        ],
        "subject_rules": [
            (s.code, s.label, *s.cutoffs, *s.quotas) for s in STANDARD_SCHEME.subjects
        ],
    }
    for table in TABLES:
        rows = tables.get(table, tuples_to_rows(table, *rules.get(table, [])))
        write_table(folder / f"{table}.parquet" / "part-0.parquet", table, rows)
    return str(folder)


def tuples_to_rows(table: str, *rows: tuple) -> list[dict]:
    """Convert tuples in schema order to dicts. Omitted trailing columns are written as null."""
    return [dict(zip(TABLES[table], row)) for row in rows]


def golden_tables() -> dict[str, list[dict]]:
    """Return a golden dataset of 14 candidates whose results can be computed by hand.

    Every subject has mean 50 and standard deviation 20, except ICT with 55 and 10. Candidate 6 has
    no marks row, and marks row 99 has no matching candidate.
    """
    students = [
        (1, "MATHS", 5, "english"),
        (2, "MATHS", 5, "tamil"),
        (3, "MATHS", 9, "tamil"),
        (4, "MATHS", 5, "tamil"),
        (5, "MATHS", 5, "English"),
        (6, "MATHS", 5, "tamil"),
        (7, "BIO", 9, "tamil"),
        (8, "BIO", 5, "english"),
        (9, "ICT (MATHS)", 11, "english"),
        (10, "Agri (BIO)", 9, "tamil"),
        (11, "BIO_CHEMISTRY_ICT", 9, "tamil"),
        (12, "BIO_PHYSICS_ICT", 9, "tamil"),
        (13, "ICT ONLY", 5, "english"),
        (14, "Other", 5, "tamil"),
    ]
    districts = {5: "Capital", 9: "North", 11: "Hills"}
    return {
        "students": tuples_to_rows(
            "students",
            *(
                (
                    i,
                    f"Pupil {i}",
                    stream,
                    district,
                    districts[district],
                    district,
                    district,
                    medium,
                )
                for i, stream, district, medium in students
            ),
        ),
        "marks": tuples_to_rows(
            "marks",
            (1, 80, 60, 70, 70, 75, 65, START + timedelta(hours=1)),
            (2, 60, 80, 90, 50, 70, 70, START),
            (3, 30, 30, 120, 20, 40, 20),
            (4, 60, None, None, 60, 30, 30),
            (5, 70, 70, None, None, 25, 35),
            (7, 60, 60, 70, 70, 70, 70),
            (8, 0, 20, 30, 30, 30, 30),
            (9, 30, 30, 30, 30, 65, 65),
            (10, 60, 60, 99, 99, 70, 70),
            (11, 50, 70, 88, 88, None, None),
            (12, 60, 60, 30, 30, 45, 45),
            (13, None, None, None, None, 40, 50),
            (14, None, None, None, None, 60, 70),
            (99, 100, 100, 100, 100, 100, 100),
        ),
        "exam_centres": tuples_to_rows(
            "exam_centres",
            (5, " St. Mary/Hall, 2 ", 5),
            (9, None, 9),
            (11, "Annex", 11),
        ),
        "exam_districts": tuples_to_rows(
            "exam_districts",
            (5, "Capital", "T1"),
            (5, "Capital", "T2"),
            (6, "Coast", "T3"),
            (7, "Plains", None),
            (9, "North", "T4"),
            (11, "Hills", "NO"),
        ),
    }


def edge_case_tables(n_students: int = 600, seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case exam tables, skewed so hot keys and values cover a third of the rows."""
    rng = random.Random(seed)
    student_ids = [2**33 + 3 * i for i in range(n_students)]
    return {
        "students": [_edge_case_student(rng, student_id) for student_id in student_ids],
        "marks": _edge_case_marks(rng, student_ids),
        "mark_entries": _edge_case_entries(rng, student_ids),
        "exam_centres": tuples_to_rows(
            "exam_centres",
            (1, "\tÉcole, Hall/East\n", 5),
            (2, "ÉCOLE  Hall East ", 5),
            (3, None, 2),
            (4, "..", None),
        ),
        "exam_districts": tuples_to_rows(
            "exam_districts",
            (5, "Capital", "1"),
            (5, "Capital", "1"),
            (5, "CAPITAL", "NO"),
            (2, None, "2"),
            (3, "../Up", "no"),
            (4, "Empty", ""),
            (None, "Abroad", None),
        ),
    }


def _edge_case_student(rng: random.Random, student_id: int) -> dict:
    streams = [*STANDARD_SCHEME.curriculum.names, "maths", "BIO ", "", None]
    schools = [
        "Hill School",
        " hill\tSCHOOL ",
        "Hil School",
        "Hlil School",
        "Vale",
        " ",
        None,
    ]
    names = [
        "Plain",
        "Last, First",
        'Nick "N" Name',
        " padded ",
        "two\r\nlines",
        "a\\",
        "",
        "NULL",
    ]
    return {
        "index_no": student_id,
        "name": rng.choice([*names, "#tag", "கமல 🎓", None]),
        "subject_group_id": rng.choice(["MATHS", "BIO", rng.choice(streams)]),
        "district_id_ranking": rng.choice([5, 5, 2, 3, 77, None]),
        "district_ranking": rng.choice(
            ["Capital", "Capital", "capital", "../Up", "", None]
        ),
        "district_id_sitting": rng.choice([5, 2, 77, None]),
        "centre_id": rng.choice([1, 1, 2, 3, 4, 88, None]),
        "medium": rng.choice(["english", "tamil", "tamil", "Tamil", None]),
        "school": rng.choice(
            ["Private Candidate", rng.choice(schools), rng.choice(schools)]
        ),
        "email": rng.choice(
            [" Office@example.org", f"p{rng.randrange(150)}@example.org", "none"]
        ),
        "telephone": rng.choice(
            [f"+999 {rng.randrange(600):04d}", "0000000", "12-34", None]
        ),
    }


def _edge_case_mark(rng: random.Random) -> float | None:
    return (
        rng.choice([None, -1, 0, 100, 125.5])
        if rng.random() < 0.15
        else rng.randrange(201) / 2
    )


def _edge_case_marks(rng: random.Random, student_ids: list[int]) -> list[dict]:
    def make_row(student_id: int, marks: list | None = None) -> dict:
        timestamps = (
            rng.choice([None, START + timedelta(hours=rng.randrange(99))])
            for _ in TIME_COLUMNS
        )
        marks = marks or [_edge_case_mark(rng) for _ in MARK_COLUMNS]
        return dict(zip(TABLES["marks"], [student_id, *marks, *timestamps]))

    tied_marks = [71, 70, 64.5, 66, 58, 61]
    rows = [
        make_row(n, tied_marks if rng.random() < 0.35 else None)
        for n in student_ids[5:]
        if rng.random() < 0.95
    ]
    rows += [make_row(student_ids[0]) for _ in range(len(student_ids) // 2)]
    rows += [make_row(student_ids[1], tied_marks) for _ in range(len(student_ids) // 4)]
    rows += [
        make_row(student_ids[2], [None] * 6),
        make_row(student_ids[3], tied_marks),
        make_row(student_ids[3], [None, *tied_marks[1:]]),
    ]
    return [*rows, *rng.sample(rows, 30), make_row(1), make_row(2), make_row(2)]


def _edge_case_entries(rng: random.Random, student_ids: list[int]) -> list[dict]:
    hot_key_marks = [50, 50, 50, 59.5, 60, None]

    def make_entry(entry_id: int) -> dict:
        random_key = tuple(
            map(rng.choice, ([1, *student_ids[:150]], [1, 2, 3] * 9 + [4], [1, 2]))
        )
        is_hot_key = rng.random() < 0.35
        index_no, slot, paper = (student_ids[7], 1, 2) if is_hot_key else random_key
        entered_at = START + timedelta(minutes=15 * rng.randrange(400))
        return {
            "entry_id": entry_id,
            "index_no": index_no,
            "slot": slot,
            "paper": 0 if rng.random() < 0.02 else paper,
            "mark": rng.choice(hot_key_marks) if is_hot_key else _edge_case_mark(rng),
            "centre_id": rng.choice([1, 1, 2, None]),
            "clerk_id": rng.choice([7, 7, 8, 9, None]),
            "entered_at": entered_at,
            "received_at": entered_at
            + timedelta(minutes=rng.choice([-5, 1, 60, 61, 50_000])),
        }

    entries = [make_entry(entry_id) for entry_id in range(len(student_ids))]
    entries += [entries[0]] * (len(student_ids) // 2) + rng.sample(entries, 40)
    rng.shuffle(entries)
    return entries
