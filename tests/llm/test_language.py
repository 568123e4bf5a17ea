"""Test language identification against a reference n-gram frequency and backoff model."""

import math
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean

import pytest
import regex
from pyspark.sql import functions as F

from meritflow.llm.language import identify_languages, learn_frequencies
from tests.llm.corpora import create_documents_df, edge_case_documents, generate_text

# Syllables for three synthetic languages.
LANGUAGES = {
    "ka": "ka lo mi ren tus sha".split(),
    "zu": "zu ge ñu ol wy ren".split(),
    "ру": "да ни по ст ka".split(),
}
TRAINING_DATA = [
    *(
        (lang, generate_text(i, 80, syllables).title())
        for lang, syllables in LANGUAGES.items()
        for i in range(5)
    ),
    *(
        ("ka", "Twice, twice!"),
        ("ka", "Twice, twice!"),
        ("ka", None),
        ("zu", "12 ?"),
        (None, "qq"),
    ),
    ("zu", "".join(generate_text(9, 500, LANGUAGES["zu"]).split())),
]


def words_of(text: str | None) -> list[str]:
    tokens = regex.findall(r"[\pL\pM]+", "".join(c.lower()[0] for c in text or ""))
    return [token for token in tokens if regex.search(r"\pL", token)]


def extract_features(word: str, n: int) -> list[str]:
    return [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)] if n else [word]


def reference_frequencies(
    training_data: list[tuple] = TRAINING_DATA,
) -> dict[tuple, float]:
    word_counts = Counter(
        (lang, word) for lang, text in training_data if lang for word in words_of(text)
    )
    feature_counts = defaultdict(Counter)
    for (lang, word), count in word_counts.items():
        for n in range(5):
            for feature in extract_features(word, n):
                feature_counts[lang, n][feature] += count * (feature != " ")
    totals = {key: counts.total() for key, counts in feature_counts.items()}
    return {
        (*key, f): counts[f] / totals[key]
        for key, counts in feature_counts.items()
        for f in +counts
    }


def reference_predictions(
    texts: list[str | None], freqs: dict[tuple, float]
) -> list[tuple[str, float]]:
    unseen_freq = min(freqs.values()) / 10
    vocabulary = {key[1:] for key in freqs}
    langs = sorted({key[0] for key in freqs})

    @cache
    def get_log_probs(word: str) -> list[float]:
        backoff_levels = (
            [(n, f) for f in extract_features(word, n) if (n, f) in vocabulary]
            for n in (0, 4, 3, 2, 1)
        )
        features = next(filter(None, backoff_levels), [(0, "")])
        return [
            fmean(math.log(freqs.get((lang, *f), unseen_freq)) for f in features)
            for lang in langs
        ]

    def predict(words: list[str]) -> tuple[str, float]:
        means = [fmean(column) for column in zip(*map(get_log_probs, words))]
        return langs[means.index(max(means))], 1 / sum(
            math.exp(m - max(means)) for m in means
        )

    return [predict(words) if words else ("und", 0) for words in map(words_of, texts)]


@pytest.fixture(scope="module")
def frequencies(spark):
    training_df = spark.createDataFrame(TRAINING_DATA, "lang string, text string")
    return learn_frequencies(training_df.withColumn("count", F.lit("extra")))


def test_frequencies_match_reference(frequencies):
    actual = {tuple(row[:3]): row.share for row in frequencies.collect()}
    assert actual == pytest.approx(reference_frequencies())


@pytest.mark.parametrize("shipped_bytes", [0, 3000, 2**23])
def test_predictions_match_reference_on_edge_cases_and_unseen_words(
    spark, frequencies, shipped_bytes
):
    extra_texts = [
        "ren",
        "KALOMIRENTUSSHA",
        "xñx",
        "т",
        "qq",
        "42 !",
        "\u0301",
        "x" * 50_000,
        "zu,ka",
    ]
    documents = [*edge_case_documents(), *enumerate(extra_texts, start=100)]
    predictions = identify_languages(
        create_documents_df(spark, documents), frequencies, shipped_bytes
    ).collect()
    reference = reference_predictions(
        [text for _, text in documents], reference_frequencies()
    )
    expected = [
        (doc_id, *prediction) for (doc_id, _), prediction in zip(documents, reference)
    ]
    for actual_row, expected_row in zip(
        *(sorted(map(tuple, rows), key=str) for rows in (predictions, expected))
    ):
        assert actual_row == (*expected_row[:2], pytest.approx(expected_row[2]))
    assert len(predictions) == len(documents)
    assert (104, "ka", pytest.approx(1 / 3)) in predictions


def test_identifies_language_of_held_out_texts(spark, frequencies):
    langs = list(LANGUAGES) * 20
    documents = [
        (i, generate_text(1000 + i, 8, LANGUAGES[lang])) for i, lang in enumerate(langs)
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, documents), frequencies
    )
    assert [row.lang_pred for row in sorted(predictions_df.collect())] == langs


def test_empty_model_predicts_undetermined(spark):
    model = learn_frequencies(
        create_documents_df(spark, []).withColumn("lang", F.lit("ka"))
    )
    assert identify_languages(
        create_documents_df(spark, [(1, "ka")]), model
    ).collect() == [(1, "und", 0)]
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_collected_model_size_stays_within_broadcast_limit(
    spark, frequencies, monkeypatch
):
    collected_tables = []
    original_to_arrow = type(frequencies).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(frequencies), "toArrow", spy_to_arrow)
    assert (
        identify_languages(create_documents_df(spark, []), frequencies, 3000).collect()
        == []
    )
    assert 0 < sum(table.nbytes for table in collected_tables) <= 3000
