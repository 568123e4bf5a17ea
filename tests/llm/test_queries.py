"""Test the corpus queries and pipeline on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meritflow.definitions import build_definition_query
from meritflow.llm import queries
from meritflow.llm.collocations import CollocationConfig
from meritflow.llm.urls import (
    ALLOW,
    BLOCK,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from tests.llm.corpora import (
    create_documents_df,
    normalise_row_order,
    edge_case_documents,
    generate_text,
)
from tests.llm.test_collocations import reference_collocations
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_sentence_pieces import load_reference_processor
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_substrings import find_repeats_reference
from tests.llm.test_tokens import tokenize_reference


@pytest.fixture(scope="module")
def sample(sample_exam) -> str:
    return str(Path(sample_exam).with_name("sf0.001"))


@pytest.fixture(scope="module")
def database(sample):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{sample}/{table}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def documents(database) -> list[tuple[int, str]]:
    return database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


def assert_matches_reference(result_df, database, definition_name: str) -> None:
    expected = database.sql(build_definition_query(definition_name))
    actual = result_df.select(*expected.columns).collect()
    assert normalise_row_order(actual) == normalise_row_order(expected.fetchall())


def test_quality_metrics_and_exact_duplicates_match_reference_sql(
    spark, sample, database
):
    quality_df = queries.repetition_quality(spark, sample)
    assert_matches_reference(quality_df, database, "repetition_counts")
    assert quality_df.filter("base_failed AND kept").isEmpty()
    assert_matches_reference(
        queries.exact_duplicates(spark, sample), database, "exact_duplicate_groups"
    )


def test_url_rules_match_reference_sql_and_model_classifies_unmatched(
    spark, sample, database
):
    classified_df = queries.url_verdicts(spark, sample)
    rule_verdicts_df = classified_df.withColumn(
        "verdict", F.expr("nvl2(rule, verdict, NULL)")
    )
    assert_matches_reference(rule_verdicts_df, database, "url_rule_matches")
    assert {row.verdict for row in classified_df.collect()} == {"allow", "block"}
    unmatched_counts = Counter(
        row.verdict for row in classified_df.filter("rule IS NULL").collect()
    )
    assert unmatched_counts["allow"] > 2 * unmatched_counts["block"]


def test_url_model_predicts_rule_labels_on_held_out_pages(spark, sample_exam):
    pages_df = spark.read.parquet(
        str(Path(sample_exam).with_name("sf0.1") / "pages.parquet")
    )
    labelled_df = label_by_rules(pages_df, queries.URL_RULES)
    is_held_out = F.crc32("url") % 4 == 0
    model = train_url_model(labelled_df.filter(~is_held_out), n_trees=6)
    for verdict, has_verdict in ((BLOCK, F.col("blocked")), (ALLOW, ~F.col("blocked"))):
        held_out_df = pages_df.join(
            labelled_df.filter(is_held_out & has_verdict), "url", "semi"
        )
        predictions = [
            row.verdict for row in classify_urls(held_out_df, [], model).collect()
        ]
        assert predictions.count(verdict) >= 0.95 * len(predictions) > 20


def test_detects_language_of_held_out_documents(spark, sample, database):
    languages = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = queries.document_languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    correct = [
        row.lang_pred == languages[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(languages) and sum(correct) >= 0.97 * len(correct) > 20
    )


def test_repeats_and_fingerprints_match_reference(spark, sample, documents):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in find_repeats_reference(documents, 200)
    ]
    assert sorted(queries.repeated_passages(spark, sample).collect()) == expected
    fingerprints = sorted(
        row[:2] for row in queries.simhash_components(spark, sample).collect()
    )
    assert fingerprints == [
        (doc_id, f"{reference_fingerprint(text):016x}") for doc_id, text in documents
    ]


def test_token_id_digests_match_reference_tokenizer(spark, sample, documents):
    doc_ids, texts = zip(*documents)
    tokenized = dict(zip(doc_ids, tokenize_reference(queries.TOKENIZER_FILE, texts)))
    assert sorted(queries.token_round_trip(spark, sample).collect()) == [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, (ids, decoded) in tokenized.items()
    ]
    pieces = queries.packed_pieces(spark, sample).collect()
    total_tokens = sum(len(ids) // 4 + 1 for ids, _ in tokenized.values())
    assert (
        total_tokens
        == sum(p.length for p in pieces)
        > 0.95 * 2048 * assert_valid_packing(pieces, 2048)
    )
    for piece in pieces:
        ids = tokenized[piece.doc_id][0] + b"\1\0\0\0"
        assert piece.ids_crc32 == zlib.crc32(ids[4 * piece.start :][: 4 * piece.length])


def test_sentence_piece_digests_match_reference_processor(spark, sample, documents):
    processor = load_reference_processor()
    expected = []
    for doc_id, text in documents:
        ids = processor.encode(text, add_eos=True)
        texts = " ".join(map(str, ids)), processor.decode(ids)
        expected.append(
            (doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert sorted(queries.sentence_piece_digests(spark, sample).collect()) == expected


def test_top_collocations_match_reference(spark, sample_exam):
    texts = duckdb.sql(
        f"SELECT lang, text FROM '{sample_exam}/documents.parquet'"
    ).fetchall()
    actual = sorted(queries.top_collocations(spark, sample_exam).collect())
    assert actual == reference_collocations(texts, CollocationConfig()) != []


def test_shards_are_balanced_and_include_document_metadata(spark, sample, documents):
    rows = sorted(queries.ring_shards(spark, sample).collect())
    expected = [
        (i, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows") for i, t in documents
    ]
    assert [row[:4] for row in rows] == expected
    loads = Counter(row.shard for row in rows)
    assert (
        sorted(loads) == list(range(16))
        and max(loads.values()) - min(loads.values()) <= 1
    )


def test_detects_all_licence_notices_in_sample(spark, sample, documents):
    expected_ids = {
        i for i, text in documents if "ed under" in text or "rights reserved" in text
    }
    rows = queries.licence_matches(spark, sample).collect()
    assert len(rows) == len(documents)
    assert {row.doc_id for row in rows if row.notices} == expected_ids != set()


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path, output):
    long_text = generate_text(40, 3000)
    passage = generate_text(41, 80)
    injected_docs = [
        (20, f"{generate_text(42, 10)}\n" * 9),
        (21, long_text),
        (22, long_text.replace("\n", "")),
        (23, f"{long_text} end"),
        (24, f"{generate_text(43, 30)}!{passage}"),
        (25, f"{passage}?{generate_text(44, 30)}"),
    ]
    docs_df = create_documents_df(
        spark, [*edge_case_documents(), *injected_docs]
    ).selectExpr("*", "-1L AS n_chars")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path), output).collect()

    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in (docs_df, *stage_dfs)
    ]
    assert [before - after for before, after in zip(id_counts, id_counts[1:])] == [
        Counter([1, 2, 3, 4, 5, None, 20]),
        Counter([6, 2**40, 22]),
        Counter([23]),
        Counter(),
    ]
    deduplicated = {
        row.doc_id: (row.text, row.n_chars) for row in stage_dfs[-1].collect()
    }
    assert deduplicated[21] == (long_text, -1)
    for doc_id, text in {
        24: f"{generate_text(43, 30)}!",
        25: f"?{generate_text(44, 30)}",
    }.items():
        assert deduplicated[doc_id] == (text, len(text))
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0) == id_counts[-1]
    )
    assert_valid_packing(pieces, 2048)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("exact_dedup", [1, 2, None, 6, 2**40]),
        ("simhash_dedup", [2, 3, None, 6, 2**40]),
        ("suffix_array_dedup", [6, 6, -8, 2**40]),
        ("packing", []),
    ],
)
def test_downstream_stage_handles_edge_cases_in_isolation(spark, name, dropped):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_documents_df(spark, edge_case_documents()), ""
    )
    output_rows = (
        (result_df.filter("start = 0") if name == "packing" else result_df)
        .select("doc_id")
        .collect()
    )
    input_counts = Counter(doc_id for doc_id, _ in edge_case_documents())
    assert Counter(row.doc_id for row in output_rows) == input_counts - Counter(dropped)


def test_pipeline_handles_empty_table(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
