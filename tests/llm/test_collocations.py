"""Test collocation mining against reference n-gram counts. All text is synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meritflow.errors import InputError
from meritflow.llm import collocations
from meritflow.llm.collocations import (
    CollocationConfig,
    chunk_dictionary,
    mine_collocations,
)
from meritflow.llm.prefix_free import count_phrases, parse
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, edge_case_documents, generate_text

SCHEMA = pa.schema({"lang": "string", "text": "string"})
COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "n_words",
    "score",
]


def reference_counts(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                phrases = zip(*(words[offset:] for offset in range(size)))
                counts["und" if lang is None else lang].update(phrases)
    return counts


def reference_collocations(rows: list[tuple], config: CollocationConfig) -> list[tuple]:
    results = []
    for lang, freq in reference_counts(rows, config.max_words).items():
        n = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            p for p, count in freq.items() if len(p) > 1 and count >= config.min_count
        }
        subsumed = {
            p[i:j]
            for p in candidates
            for j in range(len(p) + 1)
            for i in range(j)
            if j - i < len(p) and 100 * freq[p] >= config.absorb_percent * freq[p[i:j]]
        }
        scored = []
        for p in candidates - subsumed:
            score, k = min(
                (1000 * freq[p] * n // (freq[p[:k]] * freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append((" ".join(p), freq[p], freq[p[:k]], freq[p[k:]], n, score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return sorted(results)


def to_arrow_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def table(spark, rows: list[tuple]):
    extra_cols = (F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES)
    return (
        spark.createDataFrame(to_arrow_table(rows))
        .repartition(3)
        .select("*", *extra_cols)
    )


def generate_corpus(seed: int, n_texts: int) -> list[tuple]:
    """Generate small-vocabulary texts with mixed separators. Two words differ only mid-word."""
    rng = random.Random(seed)
    words = ["a", "A", "b", "the", "É", "é", "😀", "～", "x y", "\0", "-"]
    words += ["abcdefgh1stuvwxyz", "abcdefgh2stuvwxyz"]
    separators = [" "] * 40 + [
        "\t",
        "  ",
        ". ",
        ",",
        " ;",
        ":",
        "!?",
        "\n",
        "\r\n",
        "\v",
        "\f",
    ]
    weights = [1 / rank for rank in range(1, len(words) + 1)]

    def make_text() -> str:
        sampled_words = rng.choices(words, weights, k=rng.randrange(60))
        return "".join(rng.choice(separators) + word for word in sampled_words)[
            rng.randrange(2) :
        ]

    return [
        (rng.choice(["en", "en", "", None, "und"]), make_text()) for _ in range(n_texts)
    ]


@pytest.mark.parametrize("period", [1, 2, 7, 1000])
@pytest.mark.parametrize("window", [1, 4])
def test_each_phrase_is_counted_in_exactly_one_chunk(window, period):
    rows = [(lang or "x", text) for lang, text in generate_corpus(period, 150)]
    rows += [("x", "la " * 500), ("x", ""), ("x", " . "), ("x", "")]
    chunks = pa.Table.from_batches(
        parse(to_arrow_table(rows).to_batches(50), window, period)
    )
    weighted_chunks = chunks.append_column("count", pa.repeat(1, chunks.num_rows))
    counts = defaultdict(Counter)
    for size in range(1, window + 2):
        for batch in count_phrases(weighted_chunks.to_batches(), size, None):
            for row in batch.to_pylist():
                counts[row["lang"]][tuple(row["text"].split(" ")[:-1])] += row["count"]
    assert counts == reference_counts(rows, window + 1)


def test_chunk_dictionary_deduplicates_shared_passage_at_any_offset(spark):
    passage = generate_text(1, 2000).replace("\n", " ")
    rows = [
        ("en", f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 3)}")
        for seed in range(2, 12)
    ]
    chunks = chunk_dictionary(table(spark, rows)).collect()
    assert sum(chunk.owned for chunk in chunks if chunk["count"] == 10) > 1800


def test_collocations_match_reference_on_edge_cases(spark):
    rows = generate_corpus(0, 400) + [
        ("odd", text) for _, text in edge_case_documents()
    ]
    rows += [("en", "Ever the same five words here")] * 200
    config = CollocationConfig(min_count=4, top=150, chunk_words=3)
    actual = mine_collocations(table(spark, rows), config).select(COLUMNS).collect()
    assert sorted(actual) == reference_collocations(rows, config)
    assert max(row.rank for row in actual) == 150


def test_saturated_filter_and_salted_joins_preserve_results(spark, as_if_large):
    rows = generate_corpus(1, 200)
    config = CollocationConfig(max_words=4, min_count=3, absorb_percent=60)
    actual = mine_collocations(table(spark, rows), config).select(COLUMNS).collect()
    assert sorted(actual) == reference_collocations(rows, config)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    bigram = 10**15 + 1
    left = 3 * 10**15 + 7
    right = 2 * 10**15 + 3
    other = 9 * 10**16 + 11
    chunks = [
        ("x y ", 2, bigram),
        ("x ", 1, left - bigram),
        ("y ", 1, right - bigram),
        ("z ", 1, other),
    ]
    chunks_df = spark.createDataFrame(chunks, "text string, owned int, count bigint")
    dictionary_df = chunks_df.withColumn("lang", F.lit("en"))
    monkeypatch.setattr(collocations, "chunk_dictionary", lambda *_: dictionary_df)
    n = left + right + other
    assert mine_collocations(table(spark, [])).select(COLUMNS).collect() == [
        ("en", 1, "x y", bigram, left, right, n, 1000 * bigram * n // (left * right))
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "?!")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(table(spark, rows)).select(COLUMNS).collect() == []


def test_rejects_invalid_config():
    for kwargs in ({"max_words": 1}, {"min_count": 0}):
        with pytest.raises(InputError):
            CollocationConfig(**kwargs)
