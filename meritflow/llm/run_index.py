"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for a block of strings.

The index stores a few integers per run of equal BWT symbols and nothing per byte, so duplicate
strings lengthen the runs without increasing the index size. See Gagie, Navarro and Prezza,
"Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded Space", 2020, and
Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References", 2021. Runs are
linked as in Nishimoto and Tabei, "Optimal-Time Queries on BWT-Runs Compressed Indexes", 2021.
"""

from collections.abc import Iterator

import numpy as np

from meritflow.llm.batches import lengths_to_bounds, is_run_start

# Symbol 0 is end-of-text padding, 1 ends a string, and bytes start at 2. Seven fit in an int64.
_SEPARATOR = 1
_SYMBOL_BITS = 9
_GRAM_LENGTH = 7

# Runs to scan before falling back to binary search. Most rows are this close to their linked run.
_RUNS_WALKED = 3


class RunLengthIndex:
    """An index of the strings ``data[bounds[i]:bounds[i + 1]]``, each with ``copies[i]`` copies.

    A *row* is a suffix in sorted order. For each run, the index stores its first row, plus the row
    and run it maps to under the LF mapping (extending the suffix one symbol to the left). The
    suffixes at both ends of each run are sampled to compute their longest common prefix (LCP) with
    the adjacent rows after that mapping.
    """

    def __init__(
        self, data: np.ndarray, bounds: np.ndarray, copies: np.ndarray
    ) -> None:
        self._lengths = np.diff(bounds)
        text = np.insert(data.astype(np.int16) + _SEPARATOR + 1, bounds[1:], _SEPARATOR)
        grams = _pack_grams(text)
        suffixes = _build_suffix_array(grams[: len(text)])
        string_ids = np.arange(len(copies)).repeat(self._lengths + 1)[suffixes]
        rows = lengths_to_bounds(copies[string_ids])
        bwt = text[suffixes - 1]

        heads = np.flatnonzero(is_run_start(bwt))
        tails = np.append(heads[1:], len(text)) - 1
        self._first_rows = np.append(rows[heads], rows[-1])
        symbol_order = np.argsort(bwt[heads], kind="stable")
        targets = lengths_to_bounds(np.diff(self._first_rows)[symbol_order])[:-1]
        self._targets, self._target_runs = np.empty((2, len(heads)), np.int64)
        self._targets[symbol_order], self._target_runs[symbol_order] = (
            targets,
            self._runs_of(targets),
        )

        # After LF mapping, a run's tail directly precedes the head of the next run in symbol order.
        prev_runs = symbol_order[:-1]
        next_runs = symbol_order[1:]
        samples = (suffixes[[tails[prev_runs], heads[next_runs]]] - 1) % len(text)
        self._match_at_head, self._match_at_tail = np.zeros((2, len(heads)), np.int64)
        self._match_at_head[next_runs] = self._match_at_tail[prev_runs] = (
            _common_prefix_lengths(grams, *samples)
        )

        # Separators sort first, so the first suffixes are the ends of the strings.
        self._end_rows = np.empty(len(copies), np.int64)
        self._end_rows[string_ids[: len(copies)]] = rows[: len(copies)]

    @property
    def n_runs(self) -> int:
        return len(self._targets)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream all strings backwards through the index, one byte of each per step.

        Yields string ids, a position in each string, and the length of the longest substring
        starting there that also occurs elsewhere. Within a run, adjacent suffixes stay adjacent, so
        both LCP values increase by one. At a run boundary, the sampled LCP is used instead.
        """
        string_ids = np.argsort(-self._lengths, kind="stable")
        lengths = self._lengths[string_ids]
        rows = self._end_rows[string_ids]
        runs = self._runs_of(rows)
        prev_lcp = next_lcp = np.zeros(len(string_ids), np.int64)
        for step in range(1, lengths.max(initial=0) + 1):
            n_active = np.count_nonzero(lengths >= step)
            rows = rows[:n_active]
            prev_lcp = prev_lcp[:n_active]
            next_lcp = next_lcp[:n_active]
            runs = self._walk(runs[:n_active], rows)
            offset_in_run = rows - self._first_rows[runs]
            at_tail = rows + 1 == self._first_rows[runs + 1]
            prev_lcp = np.where(
                offset_in_run == 0, self._match_at_head[runs], prev_lcp + 1
            )
            next_lcp = np.where(at_tail, self._match_at_tail[runs], next_lcp + 1)
            rows = self._targets[runs] + offset_in_run
            runs = self._target_runs[runs]
            match_lengths = np.minimum(np.maximum(prev_lcp, next_lcp), step)
            yield string_ids[:n_active], lengths[:n_active] - step, match_lengths

    def _walk(self, runs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Find each row's run by scanning forward from ``runs``, which must not be past the row."""
        end_rows = self._first_rows[1:]
        for _ in range(_RUNS_WALKED):
            runs = runs + (end_rows[runs] <= rows)
        unresolved = np.flatnonzero(end_rows[runs] <= rows)
        runs[unresolved] = self._runs_of(rows[unresolved])
        return runs

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_rows, rows, "right") - 1


def find_long_matches(
    data: np.ndarray, bounds: np.ndarray, copies: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(string_ids, starts, ends)`` spanning all repeats of at least ``min_length`` bytes."""
    # Pad each string with a leading slot so that spans in adjacent strings do not merge.
    offsets = bounds + np.arange(1, len(bounds) + 1)
    match_mask = np.zeros(offsets[-1], np.int8)
    for string_ids, positions, lengths in RunLengthIndex(
        data, bounds, copies
    ).matching_statistics():
        match_mask[offsets[string_ids] + positions] = lengths >= min_length
    starts, ends = (1 + np.flatnonzero(np.diff(match_mask))).reshape(-1, 2).T
    string_ids = np.searchsorted(offsets, starts, "right") - 1
    return (
        string_ids,
        starts - offsets[string_ids],
        ends - offsets[string_ids] + min_length - 1,
    )


def _pack_grams(text: np.ndarray) -> np.ndarray:
    """Bit-pack the n-gram at each position into an integer, including one position past the end."""
    padded = np.concatenate([text, np.zeros(_GRAM_LENGTH, text.dtype)])
    grams = np.zeros(len(text) + 1, np.int64)
    for offset in range(_GRAM_LENGTH):
        grams <<= _SYMBOL_BITS
        grams |= padded[offset : offset + len(grams)]
    return grams


def _build_suffix_array(keys: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first n-gram, then break ties using the ranks of later suffixes."""
    size, width = len(keys), _GRAM_LENGTH
    rank_bits = size.bit_length()
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    tied_rows = suffixes = np.arange(size)
    while len(tied_rows):
        key_order = np.argsort(keys)
        suffix_array[tied_rows] = suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        ranks[suffixes] = keys = 1 + np.maximum.accumulate(tied_rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        tied_rows = tied_rows[tied]
        suffixes = suffixes[tied]
        keys = keys[tied]
        for part in range(1, 63 // rank_bits):
            keys <<= rank_bits
            keys |= ranks[min(part * width, size) :].take(suffixes, mode="clip")
        width *= 63 // rank_bits
    return suffix_array


def _common_prefix_lengths(
    grams: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of distinct suffix positions."""
    place_values = 1 << _SYMBOL_BITS * np.arange(_GRAM_LENGTH)
    lcp = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    while len(pairs):
        diff_bits = grams[left] ^ grams[right]
        lcp[pairs] += _GRAM_LENGTH - np.searchsorted(place_values, diff_bits, "right")
        is_equal = diff_bits == 0
        pairs = pairs[is_equal]
        left = left[is_equal] + _GRAM_LENGTH
        right = right[is_equal] + _GRAM_LENGTH
    return lcp
