"""Test consistent hashing with bounded loads: balance, clockwise probing and key reassignment."""

from bisect import bisect_left
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meritflow import InputError
from meritflow.llm.sharding import HashRing, assign_shards, write_shards
from meritflow.llm.tables import row_hash
from meritflow.settings import BROADCAST_BYTES, MAX_TASK_ROWS
from tests.llm.corpora import (
    assert_preserves_columns,
    create_documents_df,
    normalise_row_order,
    edge_case_documents,
    get_executed_plan,
)


def create_keys_df(spark, count: int, partitions: int = 4):
    ids_df = spark.range(count, numPartitions=partitions)
    return ids_df.selectExpr("id AS doc_id", "xxhash64(id) AS position")


def get_shard_sizes(rows) -> list[int]:
    """Return the size of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in sorted(slots_by_shard)]


@pytest.mark.parametrize("slack", [0, 0.05])
def test_assigns_each_key_to_first_node_with_capacity(spark, slack):
    ring = HashRing(7, virtual_nodes=8, slack=slack)
    positions, owners = zip(*ring.nodes(spark))
    rows = assign_shards(create_keys_df(spark, 5000), ring).collect()
    loads = get_shard_sizes(rows)
    capacities = ring.capacities(5000)
    assert sum(loads) == 5000 and all(
        load <= capacity for load, capacity in zip(loads, capacities)
    )
    assert slack or max(loads) - min(loads) == 1
    assert any(row.hops for row in rows)
    for row in rows:
        start_node = bisect_left(positions, row.position)
        *skipped, assigned = (
            owners[(start_node + hop) % len(owners)] for hop in range(row.hops + 1)
        )
        assert assigned == row.shard and all(
            loads[shard] == capacities[shard] for shard in skipped
        )


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignment_matches_sequential_reference(spark, slack):
    ring = HashRing(5, virtual_nodes=4, slack=slack)
    keys_df = create_keys_df(spark, 700)
    positions, owners = zip(*ring.nodes(spark))
    hashed_rows = keys_df.withColumn("lot", row_hash(keys_df)).collect()
    pending = sorted(
        (bisect_left(positions, p) % len(owners), tiebreaker, key)
        for key, p, tiebreaker in hashed_rows
    )
    loads, expected, hops = Counter(), {}, 0
    while pending := [entry for entry in pending if entry[2] not in expected]:
        for start_node, _, key in pending:
            shard = owners[(start_node + hops) % len(owners)]
            if loads[shard] < ring.capacities(700)[shard]:
                expected[key] = shard, loads[shard], hops
                loads[shard] += 1
        hops += 1
    assert {
        row.doc_id: row[2:] for row in assign_shards(keys_df, ring).collect()
    } == expected


def test_assigns_all_rows_of_nondeterministic_input(spark):
    uuid_df = spark.range(5000).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS doc_id"
    )
    assert get_shard_sizes(assign_shards(uuid_df, HashRing(8)).collect()) == [625] * 8


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    def get_assignments(count: int, ring: HashRing) -> dict[int, int]:
        return dict(
            assign_shards(create_keys_df(spark, count), ring)
            .select("doc_id", "shard")
            .collect()
        )

    before = get_assignments(20_000, HashRing(16))
    for after, max_fraction in (
        (get_assignments(20_000, HashRing(17)), 0.15),
        (get_assignments(21_000, HashRing(16)), 0.03),
    ):
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_fraction * len(before)


def test_balances_edge_cases_and_hot_key_regardless_of_partitioning(spark):
    documents = [*edge_case_documents(), *((77, f"copy {i % 50}") for i in range(150))]
    documents += [(100 + i, "") for i in range(300)]
    baseline_rows = assign_shards(
        create_documents_df(spark, documents, 1), HashRing(5)
    ).collect()
    session = spark.newSession()
    session.conf.set(MAX_TASK_ROWS.key, 1)
    session.conf.set(BROADCAST_BYTES.key, 0)
    partitioned_df = assign_shards(
        create_documents_df(session, documents, 6).selectExpr("*", "'old' AS slot"),
        HashRing(5),
    )
    assert Counter(get_shard_sizes(baseline_rows)) == {93: 4, 92: 1}
    assert normalise_row_order(partitioned_df.collect()) == normalise_row_order(
        baseline_rows
    )
    assert_preserves_columns(partitioned_df.drop("shard", "slot", "hops"), documents)


def test_writes_shards_in_slot_order_without_python_udfs(spark, tmp_path):
    assert "Python" not in get_executed_plan(
        assign_shards(create_keys_df(spark, 10), HashRing(3))
    )
    write_shards(create_keys_df(spark, 90), HashRing(3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(Path(tmp_path, f"shards/shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_handles_empty_input_and_rejects_zero_shards(spark, output):
    write_shards(create_documents_df(spark, []), HashRing(4), output)
    assert not list(Path(output).glob("shard=*"))
    assert assign_shards(create_documents_df(spark, []), HashRing(4)).collect() == []
    with pytest.raises(InputError, match="shards"):
        HashRing(0)
