"""Splitting text as a merge-type SentencePiece model does, by a table over its prefixes.

Such a model keeps joining the two neighbours that spell the best-scoring piece, of equal ones the
leftmost. A row of pieces is what that yields exactly if every two neighbours are *compatible*:
merging their characters yields those two again. Each prefix of a text therefore has one last
piece, the one that ends there and is compatible with the last piece of what precedes it.

Unlike a list of merge rules, scores may tie, and a piece may outrank its own parts. So pairs are
tested by replaying how each of the two was formed, which holds for any scores.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

_PAIR_CACHE_SIZE = 2**18

# The merge steps that build a piece, each as (first symbol, last symbol, next merge score).
MergeHistory = tuple[tuple[str, str, float], ...]


def build_merge_histories(scores: Mapping[str, float]) -> dict[str, MergeHistory]:
    """Build merge histories for all pieces and their characters, omitting unreachable pieces."""
    histories = {}
    for piece in {*scores, *"".join(scores)}:
        symbols, steps = list(piece), []
        while not steps or steps[-1][2] > -inf:
            pair_scores = [
                scores.get(left + right, -inf) for left, right in pairwise(symbols)
            ]
            steps.append(
                (symbols[0], symbols[-1], best_score := max(pair_scores, default=-inf))
            )
            if best_score > -inf:
                idx = pair_scores.index(best_score)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        if symbols == [piece]:
            histories[piece] = tuple(steps)
    return histories


class PrefixTable:
    """A tokenizer built from piece ``scores`` and the output of :func:`build_merge_histories`."""

    def __init__(
        self, scores: Mapping[str, float], histories: Mapping[str, MergeHistory]
    ) -> None:
        self._scores, self._histories = scores, histories
        self._is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for piece in histories:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Tokenize ``text`` into pieces. Each out-of-vocabulary character becomes its own piece."""
        last_pieces: list[str | None] = [None] * (len(text) + 1)
        for last_char_idx, piece in self._automaton.iter(text):
            if last_pieces[end := last_char_idx + 1] is None:
                prev_piece = last_pieces[end - len(piece)]
                if prev_piece is None or self._is_compatible(prev_piece, piece):
                    last_pieces[end] = piece

        pieces, end = [], len(text)
        while end:
            pieces.append(piece := last_pieces[end] or text[end - 1])
            end -= len(piece)
        return pieces[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE builds both adjacent pieces without merging across their boundary."""
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        _, left_edge, left_score = next(left_steps)
        right_edge, _, right_score = next(right_steps)
        while (
            not left_score
            < self._scores.get(left_edge + right_edge, -inf)
            >= right_score
        ):
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                _, left_edge, left_score = next(left_steps)
            else:
                right_edge, _, right_score = next(right_steps)
        return False
