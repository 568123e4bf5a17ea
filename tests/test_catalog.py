"""Publishing a ranking run under stable catalog names and reading it from another session."""

import re
from dataclasses import replace

import pytest

from meritflow import STANDARD_SCHEME, Exam, InputError, jobs
from meritflow.scheme import Curriculum, Stream
from meritflow.sinks import catalog
from meritflow.sinks.catalog import Relation, StoredTable, publish_relations
from tests.compare import assert_matches_reference, assert_same_rows, get_reference_rows


@pytest.fixture(scope="module")
def published(spark, awkward_exam, empty_exam, tmp_path_factory):
    """Publish an empty run, replace it with a populated one and yield the new summary."""
    output = str(tmp_path_factory.mktemp("catalog") / "office's files")
    first = jobs.publish_results_catalog(
        spark, empty_exam, output, database_name="office"
    )
    assert {(row.n_rows, row.control_total) for row in first.collect()} == {
        (0, 0),
        (0, None),
    }
    second = jobs.publish_results_catalog(
        spark, awkward_exam, output, database_name="office"
    )
    assert first.count() == second.count()
    yield second
    spark.sql("DROP DATABASE office CASCADE")


def test_published_relations_match_reference(awkward_exam, published):
    assert_matches_reference(published, awkward_exam, "publish_results_catalog")


def test_sql_join_from_another_session_scans_only_required_data(
    spark, awkward_exam, published, capsys
):
    joined_df = spark.newSession().sql(
        """SELECT index_no, island_rank, result FROM office.stream_ranking_ict__maths_
           JOIN office.zscore_ict USING (index_no)"""
    )
    scores, ranked = (
        get_reference_rows(awkward_exam, n) for n in ("subject_scores", "stream_ranks")
    )
    grades = {
        row["index_no"]: row["result"] for row in scores if row["subject"] == "ict"
    }
    ranks = {
        r["index_no"]: r["island_rank"] for r in ranked if r["stream"] == "ICT (MATHS)"
    }
    joined_df.explain("formatted")
    assert_same_rows(
        joined_df.collect(), [(key, rank, grades[key]) for key, rank in ranks.items()]
    )
    plan = capsys.readouterr().out
    assert (
        "Union" not in plan
        and plan.count("ReadSchema") == plan.count("PartitionFilters") == 2
    )


def test_publish_is_atomic_and_preserves_unrelated_tables(spark, tmp_path, monkeypatch):
    def publish(row_count: int, *names: str) -> None:
        spark.range(row_count).write.parquet(str(tmp_path / str(row_count)))
        tables = {
            "ids": StoredTable(str(tmp_path / str(row_count)), [("id", "bigint")])
        }
        publish_relations(
            spark, "shared", tables, [Relation(n, "ids", ["id"]) for n in names]
        )

    def get_row_counts() -> dict[str, int]:
        names = (table.name for table in reader.catalog.listTables("shared"))
        counts = {name: reader.table(f"shared.{name}").count() for name in names}
        return {re.sub("_replaced.*", "_aside", name): counts[name] for name in counts}

    def define_and_check(spark, name, *args) -> None:
        if name.endswith("fatal"):
            raise RuntimeError("made to stop")
        original_define(spark, name, *args)
        assert reader.table("shared.one").count() == reader.table("shared.two").count()

    reader = spark.newSession()
    original_define = catalog._define
    spark.sql("CREATE DATABASE shared")
    spark.range(7).write.saveAsTable("shared.one")
    spark.range(8).write.saveAsTable("shared.other")
    spark.sql("CREATE VIEW shared.two AS SELECT 'old' AS note")
    publish(2, "one", "two")
    assert get_row_counts() == {"one": 2, "two": 2, "other": 8, "one_aside": 7}

    monkeypatch.setattr(catalog, "_define", define_and_check)
    with pytest.raises(RuntimeError, match="made to stop"):
        publish(3, "one", "two", "new", "other", "fatal")
    assert get_row_counts() == {"one": 2, "two": 2, "other": 8, "one_aside": 7}
    publish(4, "one", "two")
    assert get_row_counts() == {"one": 4, "two": 4, "other": 8, "one_aside": 7}


@pytest.mark.parametrize(
    ("streams", "database"),
    [(["A B", "a_b"], "fine"), (["A-B"], "fine"), (["A"], "a.b")],
)
def test_invalid_names_are_rejected_before_reading_input(spark, streams, database):
    curriculum = Curriculum(
        tuple(Stream(name, ("bio", None, None)) for name in streams)
    )
    exam = Exam(spark, {}, replace(STANDARD_SCHEME, curriculum=curriculum))
    with pytest.raises(InputError, match="distinct name"):
        jobs.publish_results_catalog(spark, exam, database_name=database)
