"""Test the helpers that apply filtering decisions to documents."""

import pytest

from meritflow.llm.tables import (
    document_key,
    filter_kept_documents,
    self_cleaning,
    split_by_bloom_filter,
)
from meritflow.storage.scratch import materialize
from tests.llm.corpora import (
    assert_preserves_columns,
    create_documents_df,
    get_executed_plan,
)


def test_filter_kept_documents_shuffles_text_once(spark, as_if_large):
    docs_df = materialize(
        create_documents_df(
            spark, [(1, "a"), (1, "a"), (1, "b"), (None, None), (2, "b")]
        )
    )
    decisions_df = docs_df.select(
        document_key().alias("doc"), (~docs_df.text.eqNullSafe("b")).alias("kept")
    )
    filtered_df = filter_kept_documents(docs_df, materialize(decisions_df))
    # Expect one exchange for the documents and one for the decision keys.
    assert get_executed_plan(filtered_df).count("Exchange hashpartitioning(doc") == 2
    assert_preserves_columns(filtered_df, [(1, "a"), (None, None)])


def test_bloom_filter_separates_unmatched_documents_with_few_false_positives(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    keys_df = materialize(
        docs_df.filter("doc_id % 10 = 0").select(document_key().alias("doc"))
    )
    splits = split_by_bloom_filter(docs_df, document_key(), keys_df)
    unmatched_ids, candidate_ids = (
        {row.doc_id for row in df.collect()} for df in splits
    )
    assert unmatched_ids ^ candidate_ids == set(range(20_000))
    assert candidate_ids >= set(range(0, 20_000, 10)) and len(candidate_ids) < 2400


@pytest.mark.parametrize("choice", [None, "false", "true"])
def test_self_cleaning_restores_shuffle_cleanup_config(spark, choice):
    session = spark.newSession()
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if choice is not None:
        session.conf.set(key, choice)

    @self_cleaning
    def run_nested_step(df):
        materialized_df = self_cleaning(lambda inner_df: inner_df)(df)
        assert session.conf.get(key) == "true"
        return materialized_df

    assert run_nested_step(session.range(3)).count() == 3
    assert session.conf.get(key, None) == choice
