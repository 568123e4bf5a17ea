"""Check the query plan properties that performance at scale depends on."""

import re

import pytest

from meritflow import STANDARD_SCHEME, Exam, jobs
from meritflow.operators.joins import lookup_join
from meritflow.plans.scoring import Scoring
from meritflow.settings import BROADCAST_BYTES
from meritflow.storage.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_both_rank_windows_share_one_shuffle_of_sliced_candidates(
    spark, awkward_exam, as_if_large, plan_of
):
    plan = plan_of(
        Scoring.of(Exam(spark, awkward_exam), "district_id_ranking").results()
    )
    ranking_windows = [
        line for line in plan.splitlines() if "Window" in line and "rank(" in line
    ]
    assert len(ranking_windows) == 2
    assert all(
        re.search(r"\[_slice#\d+, _task#\d+, stream#", line) for line in ranking_windows
    )
    assert plan.count("REPARTITION") == 1
    assert not re.search("Join|SinglePartition|Python", plan)


def test_subject_marks_shuffles_each_table_once_and_prunes_columns(
    spark, sample_exam, as_if_large, plan_of
):
    marks_df = jobs.subject_marks(spark, sample_exam)
    assert plan_of(marks_df).count("Exchange") == 2
    students_schema, marks_schema = re.findall(
        r"ReadSchema: (.*)", plan_of(marks_df, "formatted")
    )
    assert students_schema == "struct<index_no:bigint,subject_group_id:string>"
    assert "datetime" not in marks_schema


def test_lookup_is_broadcast_only_within_size_limit(spark, as_if_large, plan_of):
    facts_df = spark.range(10)
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 100) AS name")
    for limit, is_broadcast in ((10_000, True), (1_000, False)):
        spark.conf.set(BROADCAST_BYTES.key, limit)
        assert (
            "Broadcast" in plan_of(lookup_join(facts_df, lookup_df, ["id"]))
        ) == is_broadcast


def test_large_lookup_is_not_broadcast_despite_small_file_size(
    spark, as_if_large, plan_of
):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lookup_df = materialize(
        spark.range(1000).selectExpr("id", "repeat('x', 100) AS name")
    )
    for key_expr in ("id", "least(id, 7)"):
        facts_df = spark.range(1000).selectExpr(f"{key_expr} AS id")
        assert "Broadcast" not in plan_of(
            lookup_join(facts_df, lookup_df, ["id"], "left")
        )


def test_tables_bucketed_by_index_number_are_joined_without_a_shuffle(
    spark, golden_exam, as_if_large, plan_of
):
    spark.sql("CREATE DATABASE bucketed")
    for table in ("students", "marks"):
        df = Exam(spark, golden_exam).table(table)
        df.write.bucketBy(4, "index_no").saveAsTable(f"bucketed.{table}")
    exam = Exam(spark, "catalog:bucketed", STANDARD_SCHEME)
    assert "Exchange" not in plan_of(jobs.subject_marks(spark, exam))
