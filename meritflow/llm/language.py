"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean over its longest known n-grams. See Jauhiainen, Lindén and Jauhiainen,
"HeLI, a Word-Based Backoff Method for Language Identification", 2016. A *word* is a lowercased
sequence of letters and combining marks that contains at least one letter.

The model is a table of all words and n-grams in the training data. Only the most frequent words are
shipped to the executors. Every other distinct word is scored once using joins, and its scores are
joined back to the documents that contain it.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.errors import require_positive
from meritflow.llm.batches import (
    lengths_to_bounds,
    bounds_to_parent_indices,
    expand_ranges,
    iter_row_blocks,
    split_words,
)
from meritflow.llm.tables import self_cleaning, text_or_empty
from meritflow.operators.joins import lookup_join, salted_join
from meritflow.storage.scratch import materialize

UNDETERMINED = "und"
WHOLE_WORD = 0

_BLOCK_BYTES = 2**23
_WORD_CHUNK_LENGTH = 1024

# Smoothing: a feature unseen in a language is this many times rarer than the model's rarest one.
_UNSEEN_RARITY = 10

# A gain is a feature's log-likelihood ratio against an unseen feature. Gains are fixed-point
# integers at this scale, so their sums are exact regardless of aggregation order.
_GAIN_SCALE = 2**24

# Words are selected for shipping in bands of similar gain. Each entry has a fixed overhead in
# addition to its string bytes.
_BAND_WIDTH = _GAIN_SCALE // 8
_BYTES_PER_ENTRY = 24

# Tasks emit three kinds of rows: a document's word count, its per-language gain from common words,
# and the rows in which a rare (not shipped) word occurs.
_RESULTS_SCHEMA = (
    "row bigint, doc_id bigint, n_words bigint, lang string, gain bigint, "
    "feature string, rows array<bigint>"
)


@self_cleaning
def learn_frequencies(labelled: DataFrame, max_ngram: int = 4) -> DataFrame:
    """Compute feature frequencies in ``text`` per ``lang``, as ``(lang, n, feature, share)`` rows.

    ``n`` is :data:`WHOLE_WORD` or the length of an n-gram of a space-padded word. ``share`` is the
    feature's relative frequency within its language and ``n``. Nothing is sampled or pruned. Rows
    with a null text or language are skipped, and duplicate rows are counted each time.
    """
    require_positive(max_ngram=max_ngram)
    texts = labelled.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = texts.mapInArrow(
        _count_words, "lang string, feature string, count bigint"
    )
    words = materialize(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )

    # Count only the longest n-gram at each position, then derive the shorter ones as its prefixes.
    ngrams = (
        _with_ngrams(words, max_ngram)
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .withColumn("n", F.expr("explode(sequence(1, length(ngram)))"))
        .groupBy("lang", "n", F.left("ngram", "n").alias("feature"))
        .agg(F.sum("count").alias("count"))
        .filter("feature != ' '")
    )
    counts = materialize(ngrams).unionByName(words.withColumn("n", F.lit(WHOLE_WORD)))
    totals = materialize(counts.groupBy("lang", "n").agg(F.sum("count").alias("total")))
    with_totals = lookup_join(counts, totals, ["lang", "n"])
    return with_totals.selectExpr("lang", "n", "feature", "count / total AS share")


@self_cleaning
def identify_languages(
    docs: DataFrame, frequencies: DataFrame, shipped_bytes: int = 2**23
) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and a ``score`` from 0 to 1.

    The score is the language's probability given the mean gains per word, so it does not grow with
    text length. ``frequencies`` is the stored output of :func:`learn_frequencies`. At most
    ``shipped_bytes`` of it are collected to the driver; this limit does not affect the results.

    Predictions use the full text and nothing else. Ties go to the language that sorts first. A text
    that is null or has no letters gets ``und`` with ``score`` 0, as does every text if the model is
    empty. Duplicate rows get identical results and null ids are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    n_languages, first_language, min_share, max_ngram = frequencies.selectExpr(
        "count(DISTINCT lang)", "min(lang)", "min(share)", "max(n)"
    ).first()
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    if not n_languages:
        return texts.selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    gain = F.log(F.col("share") * _UNSEEN_RARITY / min_share) * _GAIN_SCALE
    gains = frequencies.select(
        "n", "feature", "lang", gain.cast("bigint").alias("gain")
    )

    common_words = _CommonWords(
        _collect_most_common_words(
            gains.filter(F.col("n") == WHOLE_WORD), shipped_bytes
        )
    )
    indexed_texts = texts.withColumn("row", F.monotonically_increasing_id())
    results = materialize(
        indexed_texts.mapInArrow(common_words.examine, _RESULTS_SCHEMA)
    )
    rare_words = results.filter("feature IS NOT NULL").select("feature", "rows")
    rare_gains = _compute_word_gains(
        rare_words.select("feature").distinct(), gains, max_ngram
    )
    row_gains = salted_join(rare_words, rare_gains, ["feature"]).selectExpr(
        "explode(rows) AS row", "lang", "gain"
    )
    rankings = (
        row_gains.union(results.filter("lang IS NOT NULL").select(row_gains.columns))
        .groupBy("row", "lang")
        .agg(F.expr("-sum(gain) AS loss"))
        .groupBy("row")
        .agg(F.expr("sort_array(collect_list((loss, lang))) AS ranked"))
    )

    def odds_sql(loss: str) -> str:
        return f"exp((ranked[0].loss - {loss}) / {_GAIN_SCALE} / n_words)"

    zero_gain_odds = f"({n_languages} - size(ranked)) * {odds_sql('0')}"
    score = f"1 / aggregate(ranked, {zero_gain_odds}, (total, other) -> total + {odds_sql('other.loss')})"
    best_language = F.coalesce(F.expr("ranked[0].lang"), F.lit(first_language))
    doc_lengths = results.filter("n_words IS NOT NULL").select(
        "row", "doc_id", "n_words"
    )
    return doc_lengths.join(rankings, "row", "left").select(
        "doc_id",
        F.when(F.col("n_words") > 0, best_language)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.expr(f"if(n_words = 0, 0D, coalesce({score}, 1 / {n_languages})) AS score"),
    )


def _collect_most_common_words(words: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent words that fit in ``max_bytes``, with their per-language gains."""
    word_sizes = materialize(
        words.groupBy("feature").agg(
            F.expr(f"max(gain) div {_BAND_WIDTH} AS band"),
            F.expr(f"sum(octet_length(feature || lang) + {_BYTES_PER_ENTRY}) AS bytes"),
        )
    )
    # Gains are logarithmic, so there are at most a few hundred bands to collect.
    band_bytes = dict(word_sizes.groupBy("band").sum("bytes").collect())
    top_bands = [
        b
        for b in band_bytes
        if sum(band_bytes[other] for other in band_bytes if other >= b) <= max_bytes
    ]
    top_words = word_sizes.filter(F.col("band").isin(top_bands))
    return words.drop("n").join(top_words, "feature", "semi").toArrow()


def _compute_word_gains(
    words: DataFrame, gains: DataFrame, max_ngram: int
) -> DataFrame:
    """Look up each word's ``gain`` per ``lang``, backing off to the mean of its longest n-grams."""
    word_gains = gains.filter(F.col("n") == WHOLE_WORD).drop("n")
    # Reference words by id to avoid copying a long word into each of its n-gram rows.
    id_column = {"word": F.monotonically_increasing_id()}
    backoff_levels = [
        materialize(words.join(word_gains, "feature", "left").withColumns(id_column))
    ]
    for n in range(max_ngram, 0, -1):
        unscored = backoff_levels[-1].filter("lang IS NULL").select("word", "feature")
        if unscored.isEmpty():
            break
        ngram_gains = gains.filter(F.col("n") == n).selectExpr(
            "feature AS ngram", "lang", "gain"
        )
        # Rows with a null language count each word's known n-grams.
        counter_rows = ngram_gains.selectExpr("ngram", "NULL", "1").distinct()
        word_ngrams = materialize(_with_ngrams(unscored, n).drop("feature"))
        mean_gains = (
            salted_join(word_ngrams, ngram_gains.union(counter_rows), ["ngram"])
            .groupBy("word", "lang")
            .agg(F.sum("gain").alias("gain"))
            .withColumn(
                "known", F.expr("sum(nvl2(lang, 0, gain)) OVER (PARTITION BY word)")
            )
            .filter("lang IS NOT NULL")
            .selectExpr("word", "lang", "gain div known AS gain")
        )
        backoff_levels.append(materialize(unscored.join(mean_gains, "word", "left")))
    scored = reduce(DataFrame.unionByName, backoff_levels).filter("lang IS NOT NULL")
    return scored.select("feature", "lang", "gain")


def _with_ngrams(words: DataFrame, n: int) -> DataFrame:
    """Explode each space-padded word into one ``ngram`` per position; trailing ones are shorter.

    Very long words are first split into overlapping chunks to bound the size of the n-gram arrays.
    """
    chunk_pattern = (
        f"(?=(.{{1,{_WORD_CHUNK_LENGTH + n - 1}}})).{{1,{_WORD_CHUNK_LENGTH}}}"
    )
    chunks_sql = f"regexp_extract_all(' ' || feature || ' ', '{chunk_pattern}')"
    ngrams_sql = (
        f"slice(regexp_extract_all(ngram, '(?=(.{{1,{n}}}))'), 1, {_WORD_CHUNK_LENGTH})"
    )
    chunks = words.withColumn("ngram", F.explode(F.expr(chunks_sql)))
    return chunks.withColumn("ngram", F.explode(F.expr(ngrams_sql)))


class _CommonWords:
    """In-memory lookup table of per-language gains for frequent words, used on the executors."""

    def __init__(self, word_gains: pa.Table) -> None:
        words, langs = (
            word_gains[c].combine_chunks().dictionary_encode()
            for c in ("feature", "lang")
        )
        sort_order = np.argsort(words.indices.to_numpy(), kind="stable")
        self._words = words.dictionary
        self._bounds = lengths_to_bounds(np.bincount(words.indices))
        self._names = langs.dictionary
        self._langs = langs.indices.to_numpy()[sort_order]
        self._gains = word_gains["gain"].to_numpy()[sort_order]

    def examine(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield word counts, common-word gains and rare-word occurrences for ``text``."""
        for docs in iter_row_blocks(batches, _BLOCK_BYTES):
            vocab, word_ids, doc_indices = _words(docs["text"])
            common_ids = pc.index_in(vocab, self._words).fill_null(-1).to_numpy()
            is_rare = (common_ids < 0)[word_ids]
            totals = self._totals(
                common_ids[word_ids[~is_rare]], doc_indices[~is_rare], docs.num_rows
            )
            rows, langs = np.nonzero(totals)
            rare_row_ids = docs["row"].take(
                doc_indices[is_rare][np.argsort(word_ids[is_rare], kind="stable")]
            )
            bounds = lengths_to_bounds(np.bincount(word_ids)[common_ids < 0]).astype(
                np.int32
            )
            word_counts = np.bincount(doc_indices, minlength=docs.num_rows)
            result_parts = (
                {"row": docs["row"], "doc_id": docs["doc_id"], "n_words": word_counts},
                {
                    "row": docs["row"].take(rows),
                    "lang": self._names.take(langs),
                    "gain": totals[rows, langs],
                },
                {
                    "feature": vocab.filter(common_ids < 0),
                    "rows": pa.ListArray.from_arrays(bounds, rare_row_ids),
                },
            )
            results = pa.concat_tables(
                map(pa.table, result_parts), promote_options="default"
            )
            yield from results.to_batches()

    def _totals(
        self, word_ids: np.ndarray, doc_indices: np.ndarray, n_docs: int
    ) -> np.ndarray:
        """Sum the gains per document and language."""
        totals = np.zeros((n_docs, len(self._names)), np.int64)
        offsets = self._bounds[word_ids]
        ends = self._bounds[word_ids + 1]
        while len(offsets):
            flat_indices = doc_indices * len(self._names) + self._langs[offsets]
            np.add.at(totals.ravel(), flat_indices, self._gains[offsets])
            has_more = offsets + 1 < ends
            offsets = offsets[has_more] + 1
            ends = ends[has_more]
            doc_indices = doc_indices[has_more]
        return totals


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the vocabulary, plus each occurrence's word id and text index."""
    # The regex split is expensive, so run it only once per distinct whitespace-delimited token.
    tokens, token_bounds = split_words(texts.cast(pa.string()))
    encoded_tokens = tokens.dictionary_encode()
    parts = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM]+"
    )
    has_letter = pc.match_substring_regex(parts.values, r"\pL").to_numpy(
        zero_copy_only=False
    )
    encoded_words = parts.values.filter(has_letter).dictionary_encode()
    word_bounds = lengths_to_bounds(has_letter)[parts.offsets.to_numpy()]
    token_ids = encoded_tokens.indices.to_numpy()
    word_counts = np.diff(word_bounds)[token_ids]
    word_ids = encoded_words.indices.to_numpy()[
        expand_ranges(word_bounds[token_ids], word_counts)
    ]
    return (
        encoded_words.dictionary,
        word_ids,
        bounds_to_parent_indices(token_bounds).repeat(word_counts),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_row_blocks(batches, _BLOCK_BYTES):
        for language in batch["lang"].unique():
            vocab, word_ids, _ = _words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            languages = pa.repeat(language, len(vocab))
            counts = np.bincount(word_ids)
            yield pa.record_batch(
                {"lang": languages, "feature": vocab, "count": counts}
            )
