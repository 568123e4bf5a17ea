"""Compare the distributed operators with plain window functions, joins and brute-force results."""

import random
from datetime import timedelta
from itertools import pairwise, permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meritflow.operators import jumps, skew
from meritflow.operators.changes import build_change_history
from meritflow.operators.components import connected_components
from meritflow.operators.fill import forward_fill
from meritflow.operators.joins import measure_table_bytes, salted_join
from meritflow.operators.jumps import find_jump_pairs
from meritflow.operators.ranks import top_n_with_ties, with_ranks, with_running_count
from meritflow.operators.search import with_bucket_index
from meritflow.operators.skew import SALT, SLICE, TASK, SaltPlan, SlicePlan
from meritflow.operators.spelling import find_best_fuzzy_matches
from tests.compare import assert_same_rows
from tests.exams import START


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 6,000 skewed rows with some nulls: half share one group and a third share one score."""
    return spark.range(0, 6000, 1, 4).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', nullif(string(id % 37), '3')) AS lot",
        "nullif(id % 5, 4) AS part",
        "if(id % 3 = 0, 50D, pmod(xxhash64(id), 900) / 9) AS score",
    )


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_slices_are_balanced_despite_group_and_value_skew(skewed):
    slice_plan = SlicePlan.plan(skewed, ["lot"], ["-score"], piece_rows=200)
    sliced_df = slice_plan.shuffle(slice_plan.apply(skewed, "id"))
    assert (
        sliced_df.groupBy("lot", SLICE, TASK).count().agg(F.max("count")).first()[0]
        < 2 * 200
    )
    assert (
        sliced_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3 * 200
    )


def test_salting_splits_only_the_hot_key(skewed):
    salted_df = SaltPlan.plan(skewed, ["lot"], piece_rows=200).deal(
        skewed, F.xxhash64("id")
    )
    assert (
        salted_df.groupBy("lot", SALT).count().agg(F.max("count")).first()[0] < 2 * 200
    )
    assert salted_df.filter(f"lot != 'hot' AND {SALT} != 0").isEmpty()


@pytest.mark.parametrize("piece_rows", [7, 300, 10_000])
def test_sliced_ranks_match_window_ranks(skewed, piece_rows):
    ranked_df = with_ranks(
        skewed,
        {"in_lot": [], "in_part": ["part"]},
        group=["lot"],
        order=["-score"],
        spread="id",
        sizes={"in_part": "part_size"},
        piece_rows=piece_rows,
    )
    expected_df = skewed.selectExpr(
        "*",
        "rank() OVER (PARTITION BY lot ORDER BY score DESC)",
        "rank() OVER (PARTITION BY lot, part ORDER BY score DESC)",
        "count(1) OVER (PARTITION BY lot, part)",
    )
    assert sorted(ranked_df.collect()) == sorted(expected_df.collect())


def test_running_counts_match_window_sums(skewed):
    counts_df = skewed.groupBy("lot", "score").agg(F.expr("count(1) AS n"))
    expected_df = counts_df.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY lot ORDER BY score DESC)",
        "sum(n) OVER (PARTITION BY lot)",
    )
    actual_df = with_running_count(
        counts_df, "n", group=["lot"], order=["-score"], piece_rows=90
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_with_ties_keeps_all_rows_of_a_large_tie(skewed, limit):
    filtered_df = skewed.filter("score <= 50 OR id = 2")
    expected_df = filtered_df.selectExpr(
        "*", "rank() OVER (PARTITION BY lot ORDER BY score DESC) AS place"
    )
    actual = top_n_with_ties(filtered_df, ["lot"], "score", limit, "place").collect()
    assert sorted(actual) == sorted(expected_df.filter(f"place <= {limit}").collect())
    assert len(actual) >= 2000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(skewed, how):
    lookup_df = (
        skewed.selectExpr("lot", "length(lot) AS width")
        .distinct()
        .filter("NOT lot <=> '7'")
    )
    joined_df = salted_join(skewed, lookup_df, ["lot"], how, piece_rows=100)
    expected_df = skewed.join(lookup_df, "lot", how).select(*joined_df.columns)
    assert sorted(joined_df.collect()) == sorted(expected_df.collect())


def test_measure_table_bytes_reports_uncompressed_size(spark):
    assert (
        measure_table_bytes(spark.range(100).selectExpr("repeat('a', 10000) AS text"))
        > 1_000_000
    )


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 13])
def test_bucket_index_counts_boundaries_below_key(spark, count):
    boundaries = sorted([3, 3, *range(0, 33, 3)][:count])
    for key, bucket_index in with_bucket_index(
        spark.range(-1, 33), "id", boundaries, "position"
    ).collect():
        assert bucket_index == sum(boundary < key for boundary in boundaries)


def test_forward_fill_matches_window_function(spark):
    lines_df = spark.range(1, 3000).selectExpr("explode(array('a', 'b')) AS file", "id")
    df = lines_df.selectExpr(
        "*",
        "if(xxhash64(id, file) % 400 = 0, id, NULL) AS rare",
        "if(id % 7 = 0, -id, NULL) AS often",
    )
    window_sql = "IGNORE NULLS OVER (PARTITION BY file ORDER BY id)"
    expected_df = df.selectExpr(
        "file", "id", f"last(rare) {window_sql}", f"last(often) {window_sql}"
    )
    filled_df = forward_fill(df, ["file"], "id", ["rare", "often"])
    assert sorted(filled_df.collect()) == sorted(expected_df.collect())


def test_change_history_is_unaffected_by_slice_size_and_duplicates(spark):
    df = spark.range(1200).selectExpr(
        "least(id % 4, 1) AS key",
        "id div 3 AS time",
        "id AS serial",
        "nullif(pmod(xxhash64(id div if(id < 600, 50, 2)), 3), 0) AS value",
    )
    with_duplicates_df = df.union(df.filter("serial % 10 = 0"))
    unsliced_df, sliced_df = (
        build_change_history(
            input_df,
            ["key"],
            value="value",
            time="time",
            tiebreak="serial",
            piece_rows=size,
        )
        for input_df, size in ((df, 10_000), (with_duplicates_df, 5))
    )
    assert sorted(sliced_df.collect()) == sorted(unsliced_df.collect())


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(1000), 1000)
    star = [(2500, leaf) for leaf in range(2000, 2500)]
    edges = [*pairwise(chain), *star, (-1, -2), (-2, -3), (-3, -1)]
    a, b = zip(*edges)
    by_component = connected_components(create_df(spark, a=a, b=b)).groupBy("component")
    actual = (
        by_component.agg(F.min("node"), F.max("node"), F.count("node"))
        .drop("component")
        .collect()
    )
    assert sorted(actual) == [(-3, -1, 3), (0, 999, 1000), (2000, 2500, 501)]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", "a", "b", " ", "🎓"])
        text = text[:position] + replacement + text[position + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("block_probes", [1, 128])
def test_best_fuzzy_matches_agree_with_brute_force(spark, block_probes):
    rng = random.Random(3)
    base_names = ["a", "abab", "aaaaaaaa", "ba central college", "ab central college"]
    names = {
        add_typos(rng, rng.choice(base_names), rng.randrange(4)) for _ in range(260)
    }
    weights = {name: rng.randrange(1, 5) for name in sorted(names)}
    expected = []
    for name, weight in weights.items():
        candidates = (other for other in weights if abs(len(other) - len(name)) <= 2)
        scored = (
            (-weights[other], edit_distance(name, other), other) for other in candidates
        )
        _, distance, match = min(entry for entry in scored if entry[1] <= 2)
        expected.append((name, weight, match, distance))
    texts_df = create_df(spark, text=list(weights), weight=list(weights.values()))
    assert sorted(find_best_fuzzy_matches(texts_df, block_probes).collect()) == expected


def test_fuzzy_matching_handles_edits_at_both_ends_of_long_text(spark):
    long_text = "".join(random.Random(5).choices("abc ", k=20_000))
    texts_df = create_df(
        spark,
        text=[long_text, f"x{long_text[:-1]}", f"xy{long_text}z"],
        weight=[3, 2, 1],
    )
    matches_df = find_best_fuzzy_matches(texts_df).select(
        "weight", F.col("match") == long_text, "distance"
    )
    assert sorted(matches_df.collect()) == [(1, False, 0), (2, True, 2), (3, True, 0)]


def test_jump_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jumps, "_CELLS_PER_LANE", 3)
    rng = random.Random(9)
    marks = [0.5, 10, 10.5, -9.5, 50]
    rows = [
        (i, rng.choice("aab"), rng.choice(marks), rng.randrange(90), rng.random() < 0.3)
        for i in range(240)
    ]
    expected = [
        (low[0], high[0])
        for low, high in permutations(rows, 2)
        if low[1] == high[1] and high[2] - low[2] >= 10 and abs(high[3] - low[3]) <= 24
        if low[4] or high[4]
    ]
    serials, keys, values, hours, is_new = zip(*rows)
    timestamps = [START + timedelta(hours=hour) for hour in hours]
    df = spark.createDataFrame(
        pa.table(
            {
                "serial": serials,
                "paper": keys,
                "mark": values,
                "at": timestamps,
                "fresh": is_new,
            }
        ),
        "serial bigint, paper string, mark double, at timestamp_ntz, fresh boolean",
    )
    pairs_df = find_jump_pairs(
        df,
        ["paper"],
        value="mark",
        time="at",
        is_new="fresh",
        jump=10,
        window_minutes=24 * 60,
        piece_rows=2,
    )
    assert sorted(pairs_df.select("low.serial", "high.serial").collect()) == expected


def test_slices_stay_near_target_size_when_sample_exceeds_collect_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_COLLECTED_SAMPLE", 1000)
    df = spark.range(0, 200_000, 1, 4).selectExpr("id", "id % 2 AS lot")
    sliced_df = SlicePlan.plan(df, ["lot"], ["-id"], piece_rows=1000).apply(df)
    sizes = [row[1] for row in sliced_df.groupBy(TASK).count().collect()]
    assert 180 < len(sizes) < 220 and max(sizes) < 2000
