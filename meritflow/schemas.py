"""Input table schemas and derived column names.

A marks row has three *slots*. The candidate's stream determines the subject in each slot, and
every subject has two *papers*.
"""

SLOTS = (1, 2, 3)
PAPERS = (1, 2)
SLOT_PAPERS = tuple((slot, paper) for slot in SLOTS for paper in PAPERS)

# The languages in which the exam is offered.
MEDIUMS = ("english", "tamil")


def mark_column(slot: int, paper: int) -> str:
    """Return the name of the mark column for a slot and paper."""
    return f"subject{slot}_part{paper}"


def other_paper_column(slot: int, paper: int) -> str:
    """Return the name of the mark column for the other paper in the same slot."""
    return mark_column(slot, sum(PAPERS) - paper)


def time_column(slot: int, paper: int) -> str:
    """Return the name of the mark entry timestamp column for a slot and paper."""
    return f"sub{slot}_p{paper}_datetime"


MARK_COLUMNS = tuple(mark_column(*slot_paper) for slot_paper in SLOT_PAPERS)
TIME_COLUMNS = tuple(time_column(*slot_paper) for slot_paper in SLOT_PAPERS)
TOTAL_COLUMNS = tuple(f"subject{slot}_total" for slot in SLOTS)
GRADE_COLUMNS = tuple(f"subject{slot}_result" for slot in SLOTS)
LABELLED_GRADES = tuple(
    f"subject{slot}{suffix}" for slot in SLOTS for suffix in ("", "_result")
)
RANK_COLUMNS = ("island_rank", "district_rank")
RESULT_COLUMNS = ("index_no", "zscore", *LABELLED_GRADES, *RANK_COLUMNS)

# Tables in the exam office's database and its dumps, and the table name prefix used there.
INPUT_TABLES = ("students", "marks", "exam_centres", "exam_districts")
DATABASE_PREFIX = "tbl_"

# Tables of raw dump lines from other exam sittings and from the registration offices.
DUMP_TABLES = ("dump_lines", "registry_dump_lines")

TABLES = {
    "students": {
        "index_no": "bigint",
        "name": "string",
        "subject_group_id": "string",
        "district_id_ranking": "bigint",
        "district_ranking": "string",
        "district_id_sitting": "bigint",
        "centre_id": "bigint",
        "medium": "string",
        "school": "string",
        "email": "string",
        "telephone": "string",
    },
    "marks": {
        "index_no": "bigint",
        **dict.fromkeys(MARK_COLUMNS, "double"),
        **dict.fromkeys(TIME_COLUMNS, "timestamp_ntz"),
    },
    "mark_entries": {
        "entry_id": "bigint",
        "index_no": "bigint",
        "slot": "int",
        "paper": "int",
        "mark": "double",
        "centre_id": "bigint",
        "clerk_id": "bigint",
        "entered_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    **dict.fromkeys(
        DUMP_TABLES, {"dump_file": "string", "line_no": "bigint", "line": "string"}
    ),
    "exam_centres": {
        "centre_id": "bigint",
        "centre_name": "string",
        "district_id": "bigint",
    },
    "exam_districts": {
        "district_id": "bigint",
        "district": "string",
        "telephone": "string",
    },
    "stream_rules": {
        "stream": "string",
        **{f"subject{slot}": "string" for slot in SLOTS},
        "has_result": "boolean",
        "ranked": "boolean",
    },
    "subject_rules": {
        "subject": "string",
        "label": "string",
        **{f"cutoff_{grade}": "double" for grade in "abcsw"},
        **{f"quota_{grade}": "double" for grade in "abcs"},
    },
}


def schema_ddl(table: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in TABLES[table].items())
