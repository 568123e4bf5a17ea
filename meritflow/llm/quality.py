"""Filter out repetitive documents by the fraction of their text in duplicate n-grams and lines.

Words are split on ASCII whitespace, and characters are counted as code points. The n-gram
thresholds are twice those in Rae et al., "Scaling Language Models: Methods, Analysis & Insights
from Training Gopher", 2021. Coverage here includes a duplicate's first occurrence, so the original
thresholds would reject a short document for repeating a single sentence.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritflow.errors import require_positive
from meritflow.llm.batches import (
    lengths_to_bounds,
    to_flat_bytes,
    is_run_start,
    bounds_to_parent_indices,
    mix64,
    split_words,
    iter_text_blocks,
)

SYMBOLS = b"#*$%&|<>"

_TEXT_METRICS = ("n_words", "word_chars", "n_symbols")
_LINE_METRICS = ("n_lines", "line_chars", "n_dup_lines", "dup_line_chars")
_BLOCK_BYTES = 2**20
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds: a minimum word count and maximum repetition percentages.

    ``ngram_words`` and ``ngram_chars`` map n-gram length to the maximum percentage of words and of
    word characters covered by n-grams that occur at least twice. ``line_chars`` is the maximum
    percentage of characters in lines that duplicate an earlier line.
    """

    min_words: int = 20
    ngram_words: Mapping[int, int] = field(default_factory=lambda: {8: 30})
    ngram_chars: Mapping[int, int] = field(
        default_factory=lambda: {5: 30, 6: 28, 7: 26, 8: 24, 9: 22, 10: 20}
    )
    line_chars: int = 20

    def measures(self, text: Column) -> Column:
        """Return the :func:`repetition_metrics` struct needed to evaluate these rules."""
        return repetition_metrics(text, {*self.ngram_words, *self.ngram_chars})

    def broken(self, metrics: Column) -> Column:
        """Return an array of the names of the rules that ``metrics`` violates."""
        ratio_rules = [
            *(
                (f"dup_{n}gram_words", "n_words", max_pct)
                for n, max_pct in self.ngram_words.items()
            ),
            *(
                (f"dup_{n}gram_chars", "word_chars", max_pct)
                for n, max_pct in self.ngram_chars.items()
            ),
            ("dup_line_chars", "line_chars", self.line_chars),
        ]
        too_short = F.when(metrics["n_words"] < self.min_words, "min_words")
        too_repetitive = [
            F.when(100 * metrics[dup_field] > max_pct * metrics[total_field], dup_field)
            for dup_field, total_field, max_pct in ratio_rules
        ]
        return F.array_compact(F.array(too_short, *too_repetitive))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``broken_rules`` and ``kept`` flag.

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows get
    identical results and null ids stay null. Null or empty text scores 0 on every metric and fails
    the minimum word count. A percentage exactly at its threshold passes. Other columns are
    ignored, and empty input produces empty output.
    """
    metrics_df = docs.select("doc_id", rules.measures(F.col("text")).alias("measures"))
    violations = rules.broken(F.col("measures")).alias("broken_rules")
    evaluated_df = metrics_df.select("doc_id", "measures.*", violations)
    return evaluated_df.withColumn("kept", F.size("broken_rules") == 0)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    return docs.filter(F.size(rules.broken(rules.measures(F.col("text")))) == 0)


def repetition_metrics(text: Column, ngram_lengths: Iterable[int]) -> Column:
    """Return a struct of counts computed over the full text.

    * ``n_words``, ``word_chars``, and ``n_symbols``, which counts characters in :data:`SYMBOLS`.
    * ``n_lines`` and ``line_chars`` for non-blank lines, and ``n_dup_lines`` and
      ``dup_line_chars`` for those that duplicate an earlier line.
    * For each length ``n``, ``dup_<n>gram_words`` and ``dup_<n>gram_chars`` for the words covered
      by any n-gram that occurs at least twice in the text, including its first occurrence.
    """
    lengths = sorted(set(ngram_lengths))
    require_positive(ngram_lengths=min(lengths, default=1))
    ngram_metrics = [
        f"dup_{n}gram_{unit}" for n in lengths for unit in ("words", "chars")
    ]
    names = [*_TEXT_METRICS, *_LINE_METRICS, *ngram_metrics]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in names))
    def measure_repetition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            metrics = _compute_word_metrics(texts, lengths) | _compute_line_metrics(
                texts
            )
            yield pa.StructArray.from_arrays(
                [metrics[n].astype(np.int64) for n in names], names
            )

    return measure_repetition(text)


def _compute_word_metrics(
    texts: pa.Array, lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    data, byte_bounds = to_flat_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    words, bounds = split_words(texts)
    text_indices = bounds_to_parent_indices(bounds)
    char_offsets = lengths_to_bounds(pc.utf8_length(words).to_numpy())
    metrics = {
        "n_words": np.diff(bounds),
        "word_chars": np.diff(char_offsets[bounds]),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_symbol[data]), byte_bounds)
        ),
    }
    for n, starts in _find_repeated_ngrams(
        mix64(_ids_within_text(words, text_indices)), lengths
    ):
        # Skip words covered by the previous n-gram to avoid double-counting overlaps.
        ends = starts + n
        clipped_starts = np.maximum(starts, np.concatenate([[0], ends])[:-1])
        coverage = {
            "words": ends - clipped_starts,
            "chars": char_offsets[ends] - char_offsets[clipped_starts],
        }
        for unit, counts in coverage.items():
            metrics[f"dup_{n}gram_{unit}"] = np.bincount(
                text_indices[starts], counts, len(texts)
            )
    return metrics


def _find_repeated_ngrams(
    word_hashes: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n, starts)`` for the repeated n-grams of each length. ``lengths`` must be ascending.

    An n-gram can only repeat if its prefix does, so each pass extends the previous rolling hashes.
    """
    padded = np.concatenate([word_hashes, np.zeros(max(lengths, default=0), np.uint64)])
    starts = np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    width = 0
    for n in lengths:
        for offset in range(width, n):
            hashes = hashes * _ROLLING_HASH_MULTIPLIER + padded[starts + offset]
        order = np.argsort(hashes)
        dup_indices = np.flatnonzero(~is_run_start(hashes[order]))
        repeated = np.union1d(order[dup_indices - 1], order[dup_indices])
        starts = starts[repeated]
        hashes = hashes[repeated]
        width = n
        yield n, starts


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(split.values)).to_numpy() > 0
    lines = split.values.filter(has_word)
    text_indices = bounds_to_parent_indices(split.offsets.to_numpy())[has_word]
    line_lengths = pc.utf8_length(lines).to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(_ids_within_text(lines, text_indices), return_index=True)[1]
    ] = False
    weights = (None, line_lengths, is_duplicate, line_lengths * is_duplicate)
    return {
        name: np.bincount(text_indices, w, len(texts))
        for name, w in zip(_LINE_METRICS, weights)
    }


def _ids_within_text(strings: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Assign a unique positive id to each distinct (text index, string) pair."""
    ids = strings.dictionary_encode().indices.to_numpy()
    return (1 + ids + (text_indices << 32)).astype(np.uint64)
