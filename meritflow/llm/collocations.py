"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance.

The corpus is first parsed into overlapping chunks, see :mod:`.prefix_free`. The *dictionary* stores
each distinct chunk with its count, so duplicate documents and passages are processed once and
weighted by that count. Phrases are then counted in the dictionary, one n-gram length at a time.

A phrase cannot be more frequent than its parts, so n-grams are prefiltered with a Bloom filter of
the frequent (n-1)-grams, which keeps most rare phrases out of the shuffle. The filter's size is
capped; a saturated filter yields more false positives but never changes a count.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.errors import InputError, require_positive
from meritflow.llm.language import UNDETERMINED
from meritflow.llm.prefix_free import PhraseFilter, count_phrases, filter_marks, parse
from meritflow.llm.tables import with_group_row_number, self_cleaning, text_or_empty
from meritflow.operators.joins import lookup_join, salted_join
from meritflow.settings import BROADCAST_BYTES
from meritflow.storage.scratch import materialize

_PHRASES_PER_CELL = 4
_BYTES_PER_CELL = 8


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is
    *absorbed* if a longer candidate contains it and has at least ``absorb_percent`` percent of its
    count. The ``top`` highest-ranked phrases are returned per language. ``chunk_words``, the mean
    distance between the parser's triggers, affects only performance.
    """

    max_words: int = 5
    min_count: int = 100
    absorb_percent: int = 100
    top: int = 2000
    chunk_words: int = 32

    def __post_init__(self) -> None:
        require_positive(**vars(self))
        if self.max_words < 2:
            raise InputError("a collocation has at least two words")


@self_cleaning
def mine_collocations(
    docs: DataFrame, settings: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top phrases per language: ``lang``, ``rank``, ``phrase``, counts and ``score``.

    Each two-way split of a phrase scores ``1000 * count * n_words / (left_count * right_count)``,
    computed exactly and rounded down, where ``n_words`` is the language's total word count. A
    phrase is scored by its lowest-scoring split, the first on a tie. Absorbed phrases are excluded.
    Phrases are ranked by descending score, then descending count, then byte order.

    Only A to Z are lowercased. Overlapping occurrences and duplicate rows are all counted. A null
    language becomes ``und``, null or empty texts have no words, and texts are never truncated.
    Other columns, including ``doc_id``, are ignored. Empty input produces empty output.
    """
    dictionary = chunk_dictionary(docs, settings)
    word_totals = dictionary.groupBy("lang").agg(
        F.expr("sum(owned * count) AS n_words")
    )
    phrases = materialize(find_frequent_phrases(dictionary, settings))
    scored = _find_weakest_splits(phrases, materialize(word_totals))
    filtered = scored.join(
        _find_absorbed_phrases(phrases, settings.absorb_percent),
        ["lang", "phrase"],
        "anti",
    )
    ranked = with_group_row_number(
        materialize(filtered), "lang", [F.desc("score"), F.desc("count"), "phrase"]
    )
    return ranked.filter(F.col("place") < settings.top).selectExpr(
        "lang", "place + 1 AS rank", *scored.columns[1:]
    )


def chunk_dictionary(
    docs: DataFrame, settings: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Materialize the distinct chunks per ``lang``: ``text``, ``owned`` positions and ``count``."""
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
        text_or_empty().alias("text"),
    )
    parse_fn = partial(
        parse, window=settings.max_words - 1, period=settings.chunk_words
    )
    chunks = texts.mapInArrow(parse_fn, "lang string, text string, owned int")
    return materialize(chunks.groupBy(*chunks.columns).count())


def find_frequent_phrases(
    dictionary: DataFrame, settings: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the frequent n-grams, including unigrams: ``lang``, ``phrase``, ``size``, ``count``.

    ``dictionary`` must have been built with the same or a larger ``max_words``.
    """
    ngram_dfs = []
    for size in range(1, settings.max_words + 1):
        bloom_filter = (
            _build_bloom_filter(ngram_dfs[-1], size - 1) if ngram_dfs else None
        )
        if bloom_filter and not bloom_filter.cells.any():
            break
        count_fn = partial(count_phrases, size=size, shorter=bloom_filter)
        counts = (
            dictionary.mapInArrow(count_fn, "lang string, text string, count bigint")
            .groupBy("lang", "text")
            .agg(F.sum("count").alias("count"), F.lit(size).alias("size"))
        )
        ngram_dfs.append(
            materialize(counts.filter(F.col("count") >= settings.min_count))
        )
    phrases = reduce(DataFrame.union, ngram_dfs)
    return phrases.selectExpr("lang", "rtrim(text) AS phrase", "size", "count")


def _build_bloom_filter(phrases: DataFrame, size: int) -> PhraseFilter:
    """Build a Bloom filter of the phrases.

    Only the filter's cells are collected to the driver, capped by the broadcast size limit.
    """
    max_cells = BROADCAST_BYTES.of(phrases.sparkSession) // _BYTES_PER_CELL
    cells = np.zeros(1 + min(phrases.count() // _PHRASES_PER_CELL, max_cells), np.int64)
    bitmask_fn = partial(filter_marks, size=size, n_cells=len(cells))
    bitmasks = phrases.select("lang", "text").mapInArrow(
        bitmask_fn, "cell bigint, bits bigint"
    )
    merged = bitmasks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return PhraseFilter(cells)


def _find_weakest_splits(phrases: DataFrame, word_totals: DataFrame) -> DataFrame:
    """Return each candidate with the counts and score of its lowest-scoring split."""
    splits = (
        phrases.filter("size > 1")
        .withColumn("cut", F.expr("explode(sequence(1, size - 1))"))
        .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)"))
    )
    for side in ("left", "right"):
        side_counts = phrases.selectExpr(
            "lang", f"phrase AS {side}", f"count AS {side}_count"
        )
        splits = materialize(
            salted_join(splits, side_counts, ["lang", side]).drop(side)
        )
    score = f"{_widen_count('count')} * 1000 * n_words div ({_widen_count('left_count')} * right_count)"
    return (
        lookup_join(splits, word_totals, ["lang"])
        .groupBy("lang", "phrase", "count")
        .agg(
            F.expr(
                f"min(({score} AS score, cut, left_count, right_count, n_words)) AS lowest"
            )
        )
        .select("lang", "phrase", "count", "lowest.*")
        .drop("cut")
    )


def _find_absorbed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Find phrases contained in a longer candidate with at least ``percent``% of their count.

    Only one-word extensions are checked, since no longer extension can be more frequent.
    """
    subphrases_sql = (
        "substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)"
    )
    outer_counts = (
        phrases.filter("size > 2")
        .selectExpr("lang", f"explode(array({subphrases_sql})) AS phrase", "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("outer_count"))
    )
    is_absorbed = (
        f"{_widen_count('outer_count')} * 100 >= {_widen_count('count')} * {percent}"
    )
    return phrases.join(outer_counts, ["lang", "phrase"]).filter(is_absorbed)


def _widen_count(count: str) -> str:
    """Return SQL that casts a count to decimal so that products can exceed 64 bits."""
    return f"CAST({count} AS decimal(19, 0))"
