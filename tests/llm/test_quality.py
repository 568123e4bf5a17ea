"""Test the repetition rules against brute-force n-gram and line counts."""

import random
import re
from collections import Counter

from meritflow.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from tests.llm.corpora import (
    assert_preserves_columns,
    create_documents_df,
    normalise_row_order,
    edge_case_documents,
    get_executed_plan,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_metrics(text: str | None) -> list[int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    line_chars = sum(map(len, lines))
    metrics = [
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
    ]
    metrics += [len(lines), line_chars]
    metrics += [len(lines) - len(set(lines)), line_chars - sum(map(len, set(lines)))]
    for n in range(5, 11):
        ngrams = list(zip(*(words[i:] for i in range(n))))
        counts = Counter(ngrams)
        covered = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(n)
        }
        metrics += [len(covered), sum(len(words[i]) for i in covered)]
    return metrics


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number:03d}" for number in range(start, end))


def test_metrics_match_reference_on_edge_cases_and_repetitive_text(spark):
    rng = random.Random(1)
    fragments = ["a ", "bb ", "é\n", "a\r\n", "\n\n", "c* "]
    noisy_docs = [
        (100 + i, "".join(rng.choices(fragments[: 2 + i % 5], k=i))) for i in range(150)
    ]
    documents = [*edge_case_documents(), *noisy_docs, (99, "x " * 30_000)]
    metrics_df = evaluate_quality(create_documents_df(spark, documents)).drop(
        "broken_rules", "kept"
    )
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in documents]
    assert normalise_row_order(metrics_df.collect()) == normalise_row_order(expected)


def test_rules_reject_only_beyond_threshold(spark):
    texts = {
        1: numbered_words(0, 19),
        2: numbered_words(0, 20),
        3: f"{numbered_words(0, 29)} {numbered_words(0, 5)}",
        4: f"{numbered_words(0, 28)} {numbered_words(0, 5)}",
        5: f"{numbered_words(0, 40)}\n" + "a_rather_long_menu_entry\n" * 4,
        6: None,
    }
    quality_df = evaluate_quality(create_documents_df(spark, texts.items()))
    assert dict(quality_df.select("doc_id", "broken_rules").collect()) == {
        1: ["min_words"],
        2: [],
        3: [],
        4: ["dup_5gram_chars"],
        5: ["dup_line_chars"],
        6: ["min_words"],
    }
    assert "Exchange" not in get_executed_plan(
        evaluate_quality(spark.sql("SELECT 1 doc_id, 'a' text"))
    )


def test_fraction_exactly_at_threshold_passes(spark):
    documents = [
        (size, f"{numbered_words(0, size - 15)} {numbered_words(0, 15)}")
        for size in (99, 100)
    ]
    filtered_df = drop_low_quality(
        create_documents_df(spark, documents), QualityRules(ngram_chars={})
    )
    assert_preserves_columns(filtered_df, documents[1:])


def test_drop_low_quality_preserves_clean_rows_and_columns(spark):
    clean_docs = [
        document for document in edge_case_documents() if len(document[1] or "") > 100
    ]
    assert_preserves_columns(
        drop_low_quality(create_documents_df(spark, edge_case_documents())), clean_docs
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []
