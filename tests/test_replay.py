"""Compare imports of dumps with unique keys to a row-by-row replay. All dumps are synthetic."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import pytest

from meritflow import InputError, jobs
from meritflow.dumps import keys
from meritflow.dumps.importing import read_imported_table
from meritflow.operators.running import with_preceding_max
from meritflow.settings import REPLAY_ROWS
from meritflow.sources.text_dumps import TextDumpSource
from meritflow.storage.versions import Versions
from tests.compare import assert_matches_reference

MARKS_DDL = """CREATE TABLE `tbl_marks` (
  `index_no` bigint NOT NULL,
  `card` varchar(40) COLLATE utf8mb4_general_ci DEFAULT NULL,
  `hall` int,
  `desk` bigint,
  PRIMARY KEY (`index_no`),
  unique key `by (card)` (`Card`(2)) USING BTREE,
  UNIQUE KEY `place` (`hall`,`desk`),
  KEY `plain` (`hall`)
);""".splitlines()
KEY_COLUMN_INDICES = {("index_no",): [0], ("Card",): [1], ("hall", "desk"): [2, 3]}

# SQL literals mapped to their parsed values.
CARD_LITERALS = {
    "NULL": None,
    "'NULL'": "NULL",
    "''": "",
    "7": "7",
    "'7'": "7",
    "'07'": "07",
}
CARD_LITERALS |= {
    "'o''x'": "o'x",
    r"'o\'x'": "o'x",
    "'abc'": "abc",
    "'ABC'": "ABC",
    "'abc '": "abc ",
}
DESK_LITERALS = {"NULL": None, "'x'": None, "1": 1, "'01'": 1, "0x01": 1}
DESK_LITERALS |= {str(number): number for number in (2**53, 2**53 + 1, 2, 3, 4, 5)}


class WriteOperation(NamedTuple):
    verb: str
    literals: tuple
    row: tuple | None


def generate_random_writes(seed: int, size: int) -> list[WriteOperation]:
    """Generate random writes, mostly inserts; about a third share a placeholder card value."""
    rng, writes = random.Random(seed), []
    cards = CARD_LITERALS | {f"'c{i}'": f"c{i}" for i in range(size // 4)}
    for _ in range(size):
        key = rng.randrange(size // 2)
        hall = rng.randrange(size // 10)
        desk = rng.choice([*DESK_LITERALS])
        card = "''" if rng.random() < 1 / 3 else rng.choice([*cards])
        literals = (key, card, hall, desk)
        row = (key, cards[card], hall, DESK_LITERALS[desk])
        verb = "REPLACE" if rng.random() < 0.2 else "INSERT"
        is_malformed = rng.random() < 0.03
        writes.append(
            WriteOperation(verb, literals[:3], None)
            if is_malformed
            else WriteOperation(verb, literals, row)
        )
    return writes


def generate_conflict_chain(size: int) -> list[WriteOperation]:
    """Generate inserts that each conflict only with the previous one, so all depend on the first."""
    rows = [(i // 2, f"c{(i + 1) // 2}", i, 1) for i in range(size)]
    return [
        WriteOperation("INSERT", (row[0], f"'{row[1]}'", *row[2:]), row) for row in rows
    ]


def write_dump(
    path: Path, writes: list[WriteOperation]
) -> dict[tuple[int, int], WriteOperation]:
    """Write up to three tuples per line and return the writes keyed by line and tuple number."""
    statements, writes_by_position = [], {}
    for write in writes:
        if (
            not statements
            or statements[-1][0] != write.verb
            or len(statements[-1][1]) == 3
        ):
            statements.append((write.verb, []))
        statements[-1][1].append(f"({','.join(map(str, write.literals))})")
        writes_by_position[len(MARKS_DDL) + len(statements), len(statements[-1][1])] = (
            write
        )
    lines = (
        f"{verb} INTO `tbl_marks` VALUES {','.join(tuples)};"
        for verb, tuples in statements
    )
    path.write_text(
        "\n".join([*MARKS_DDL, *lines, "INSERT INTO `tbl_marks` VALUES (1,'cut"])
    )
    return writes_by_position


def replay_reference(
    writes_by_position: dict[tuple, WriteOperation],
) -> tuple[dict, dict, Counter]:
    """Replay writes in order and return outcomes, final rows and violation counts per key value."""
    outcomes = {}
    current_rows = {}
    violation_counts = Counter()
    for position, (verb, _, row) in writes_by_position.items():
        conflicts = [
            (existing_position, (key, tuple(str(row[i]) for i in columns)))
            for existing_position, existing_row in current_rows.items()
            for key, columns in KEY_COLUMN_INDICES.items()
            if row
            and all(row[i] is not None and row[i] == existing_row[i] for i in columns)
        ]
        if row is None or (conflicts and verb == "INSERT"):
            outcomes[position] = ("refused" if row else "rejected", None, None)
            violation_counts.update(value for _, value in conflicts)
            continue
        for existing_position in {
            existing_position for existing_position, _ in conflicts
        }:
            del current_rows[existing_position]
            outcomes[existing_position] = ("displaced", *position)
        current_rows[position], outcomes[position] = row, ("loaded", None, None)
    return outcomes, current_rows, violation_counts


def build_expected_outcomes(dumps: dict[str, dict]) -> list[tuple]:
    return sorted(
        (name, *position, "tbl_marks", *outcome)
        for name, writes_by_position in dumps.items()
        for position, outcome in replay_reference(writes_by_position)[0].items()
    )


@pytest.fixture(scope="module")
def dumped(tmp_path_factory) -> tuple[TextDumpSource, dict[str, dict]]:
    folder = tmp_path_factory.mktemp("keyed")
    writes = {
        "a.sql": generate_random_writes(1, 600),
        "b.sql": generate_random_writes(2, 60),
        "c.sql": generate_conflict_chain(130),
    }
    return TextDumpSource(str(folder)), {
        name: write_dump(folder / name, writes[name]) for name in writes
    }


def test_outcomes_tables_and_quarantine_match_reference_after_failed_commit(
    spark, dumped, output, monkeypatch
):
    source, dumps = dumped
    initial_df = jobs.replay_dump_with_keys(
        spark, TextDumpSource(f"{source.path}/b.sql"), output
    )
    assert sorted(initial_df.collect()) == build_expected_outcomes(
        {"b.sql": dumps["b.sql"]}
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Versions, "commit", lambda *_: 1 / 0)
        jobs.replay_dump_with_keys(spark, source, output)
    outcomes = sorted(jobs.replay_dump_with_keys(spark, source, output).collect())
    assert outcomes == build_expected_outcomes(dumps)

    for name, writes_by_position in dumps.items():
        stored_rows = read_imported_table(spark, output, name, "tbl_marks").collect()
        assert Counter(map(tuple, stored_rows)) == Counter(
            replay_reference(writes_by_position)[1].values()
        )
    imports = Versions(spark, f"{output}/imports").committed()
    quarantined = spark.read.parquet(
        *(f"{version.path}/quarantine" for version in imports)
    ).collect()
    outcome_counts = Counter(row.outcome for row in outcomes)
    assert len(outcome_counts) == 4 and all(
        row.text and row.line_no for row in quarantined
    )
    assert Counter(row.fault for row in quarantined) == {
        "cut_line": 3,
        "field_count": outcome_counts["rejected"],
        "duplicate_key": outcome_counts["refused"],
    }
    with pytest.raises(InputError, match="other lines, defaults or keys"):
        jobs.import_sql_dump(spark, source, output)


def test_conflict_chains_exceeding_task_row_limit_match_reference(
    spark, dumped, as_if_large
):
    spark.conf.set(REPLAY_ROWS.key, 51)
    try:
        outcomes = jobs.replay_dump_with_keys(spark, dumped[0]).collect()
    finally:
        spark.conf.unset(REPLAY_ROWS.key)
    assert sorted(outcomes) == build_expected_outcomes(dumped[1])


def test_replay_uses_one_lookup_join_for_all_outputs(spark, dumped, monkeypatch):
    def spy_lookup_join(*args, **kwargs):
        join_calls.append(args)
        return original_join(*args, **kwargs)

    join_calls, original_join = [], keys.lookup_join
    monkeypatch.setattr(keys, "lookup_join", spy_lookup_join)
    assert sorted(
        jobs.replay_dump_with_keys(spark, dumped[0]).collect()
    ) == build_expected_outcomes(dumped[1])
    assert len(join_calls) == 1


def test_key_violation_counts_match_reference(spark, dumped):
    actual = {
        (row.dump_file, (tuple(row.key_columns), tuple(row.key_values))): row.n_refused
        for row in jobs.dump_key_violations(spark, dumped[0]).collect()
    }
    assert actual == {
        (name, value): violation_count
        for name, writes_by_position in dumped[1].items()
        for value, violation_count in replay_reference(writes_by_position)[2].items()
    }


def test_latest_marks_enforce_unique_keys_when_requested(spark, dumped):
    source, dumps = dumped
    latest_df = jobs.dump_replace_latest(spark, source, keys="all")
    version_counts = Counter(
        (name, w.row[0]) for name in dumps for w in dumps[name].values() if w.row
    )
    actual = latest_df.select(
        "dump_file", "index_no", "line_no", "n_versions"
    ).collect()
    assert sorted(actual) == sorted(
        (name, row[0], line_no, version_counts[name, row[0]])
        for name, writes_by_position in dumps.items()
        for (line_no, _), row in replay_reference(writes_by_position)[1].items()
    )
    with pytest.raises(InputError, match="unknown choice of keys"):
        jobs.dump_replace_latest(spark, source, keys="some")


def test_replay_without_unique_keys_matches_default_import(spark, sample_exam):
    lines_df = spark.read.parquet(f"{sample_exam}/dump_lines.parquet")
    source = {"dump_lines": lines_df.filter(~lines_df.line.rlike(r"(?i)\A\s+UNIQUE"))}
    ledger_df = jobs.import_sql_dump(spark, source, keys="all")
    assert_matches_reference(ledger_df, sample_exam, "import_sql_dump")


def test_running_max_propagates_across_partitions_of_a_large_group(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id % 50) AS lot",
        "if(id % 7 = 0, id * 37 % 500, NULL) AS x",
    )
    actual = sorted(
        with_preceding_max(df, {"most": "x"}, group=["lot"], order="id").collect()
    )
    for lot in {row.lot for row in actual}:
        group_rows = [row for row in actual if row.lot == lot]
        running_max = accumulate(
            (-1 if row.x is None else row.x for row in group_rows), max, initial=-1
        )
        assert [-1 if row.most is None else row.most for row in group_rows] == [
            *running_max
        ][:-1]
    assert len(actual) == 900
