"""Byte-pair encoding by dynamic programming over the prefixes of a word.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding
their concatenated bytes yields the same two tokens. Each prefix therefore has a unique last token,
the one that ends there and is compatible with the last token of the preceding prefix. An automaton
over the vocabulary lists the tokens that end at each position, and backtracking from the end
recovers the encoding. See Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023.

Token IDs are assigned to the base symbols first, then to the result of each merge in rank order.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

_NONE = -1
_KEY_SHIFT = 32

# The vectorized path advances all words one symbol per step. For fewer words, a loop is faster.
_MIN_VECTORIZED_WORDS = 256


class PrefixEncoder:
    """A BPE encoder over ``n_symbols`` base symbols. ``merges`` are pairs of earlier token IDs."""

    def __init__(self, n_symbols: int, merges: Sequence[tuple[int, int]]) -> None:
        self._n_symbols = n_symbols
        self._n_tokens = n_symbols + len(merges)
        self._parts = np.array(
            [*((symbol, symbol) for symbol in range(n_symbols)), *merges]
        ).T
        self._merged = _PairTable(
            {pair: n_symbols + rank for rank, pair in enumerate(merges)}
        )

        # A token whose own bytes would be merged differently can never be part of an encoding.
        reachable = self._compatible(
            *self._parts, before=np.arange(self._n_tokens)
        ).tolist()
        vocab = [(symbol,) for symbol in range(n_symbols)]
        for left, right in merges:
            reachable[len(vocab)] &= reachable[left] and reachable[right]
            vocab.append(vocab[left] + vocab[right])
        self._lengths = np.array([len(token_symbols) for token_symbols in vocab])
        self._automaton = _SuffixAutomaton(
            [s if ok else () for s, ok in zip(vocab, reachable)]
        )

    def encode(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word ``symbols[bounds[i]:bounds[i + 1]]``; return flat tokens and bounds."""
        last_tokens = np.empty(len(symbols), np.int64)
        is_emitted = np.zeros(len(symbols), bool)
        longest_first = np.argsort(-np.diff(bounds), kind="stable")
        for word in longest_first[:_MIN_VECTORIZED_WORDS]:
            start, end = bounds[word : word + 2]
            last_tokens[start:end] = self._last_tokens_of_word(
                symbols[start:end].tolist()
            )
            while end > start:
                is_emitted[end - 1] = True
                end -= self._lengths[last_tokens[end - 1]]

        words = longest_first[_MIN_VECTORIZED_WORDS:]
        starts, ends = bounds[words], bounds[words + 1]
        self._fill_last_tokens(last_tokens, symbols, starts, ends - starts)
        while (active := ends > starts).any():
            starts, ends = starts[active], ends[active]
            is_emitted[ends - 1] = True
            ends = ends - self._lengths[last_tokens[ends - 1]]
        emitted = np.flatnonzero(is_emitted)
        return last_tokens[emitted], np.searchsorted(emitted, bounds)

    def _last_tokens_of_word(self, symbols: list[int]) -> list[int]:
        """Return the last token of each prefix of a single word."""
        last_tokens, compatibility_cache = [], {}
        for position, token in enumerate(self._automaton.longest_matches(symbols)):
            while (prev_position := position - self._lengths.item(token)) >= 0:
                pair = last_tokens[prev_position], token
                if pair not in compatibility_cache:
                    compatibility_cache[pair] = self._is_compatible(*pair)
                if compatibility_cache[pair]:
                    break
                token = self._automaton.next_shorter.item(token)
            last_tokens.append(token)
        return last_tokens

    def _fill_last_tokens(
        self,
        last_tokens: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Fill ``last_tokens`` for many words at once. Words must be sorted longest first."""
        states = np.zeros(len(starts), np.int64)
        for position in range(lengths.max(initial=0)):
            indices = starts[: np.count_nonzero(lengths > position)] + position
            states = self._automaton.advance(states[: len(indices)], symbols[indices])
            tokens = self._automaton.longest[states]
            while len(indices):
                last_tokens[indices] = tokens
                has_prev = self._lengths[tokens] <= position
                indices = indices[has_prev]
                tokens = tokens[has_prev]
                prev_tokens = last_tokens[indices - self._lengths[tokens]]
                codes, unique_pairs = pd.factorize(prev_tokens << _KEY_SHIFT | tokens)
                rejected = ~self._compatible(*np.divmod(unique_pairs, 1 << _KEY_SHIFT))[
                    codes
                ]
                indices = indices[rejected]
                tokens = self._automaton.next_shorter[tokens[rejected]]

    def _is_compatible(self, left: int, right: int) -> bool:
        """Check whether two tokens can be adjacent in an encoding.

        Undoes the merges on either side of the token boundary, latest first, and checks that no
        merge across the boundary would have taken priority.
        """
        before = self._n_tokens
        while not _NONE < self._merged.get(left, right) < before:
            if max(left, right) < self._n_symbols:
                return True
            if left > right:
                before, left = left, self._parts.item(1, left)
            else:
                # Merges of equal rank are applied left to right.
                before = right + 1
                right = self._parts.item(0, right)
        return False

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None
    ) -> np.ndarray:
        """Check many pairs for compatibility, counting only merges into IDs below ``before``."""
        is_compatible = np.zeros(len(left), bool)
        pair_indices = np.arange(len(left))
        before = self._n_tokens if before is None else before
        while len(pair_indices):
            merged = self._merged.get_all(left, right)
            no_cross_merge = (merged == _NONE) | (merged >= before)
            are_symbols = np.maximum(left, right) < self._n_symbols
            is_compatible[pair_indices[no_cross_merge & are_symbols]] = True
            active = np.flatnonzero(no_cross_merge & ~are_symbols)
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            split_left = left > right
            before = np.where(split_left, left, right + 1)
            left = np.where(split_left, self._parts[1][left], left)
            right = np.where(split_left, right, self._parts[0][right])
        return is_compatible


class _SuffixAutomaton:
    """An Aho-Corasick automaton that finds the tokens that are suffixes of the input so far.

    ``longest`` maps a state to its longest match, and ``next_shorter`` maps a token to the next
    shorter match.
    """

    def __init__(self, patterns: Sequence[tuple[int, ...]]) -> None:
        children: list[dict[int, int]] = [{}]
        token_by_state = {}
        for token, pattern in enumerate(patterns):
            state = 0
            for symbol in pattern:
                state = children[state].setdefault(symbol, len(children))
                if state == len(children):
                    children.append({})
            token_by_state[state] = token

        failure_links = [0] * len(children)
        longest = [_NONE] * len(children)
        self.next_shorter = np.full(len(patterns), _NONE)
        queue = deque(children[0].values())
        while queue:
            state = queue.popleft()
            longest[state] = token_by_state.get(state, longest[failure_links[state]])
            if state in token_by_state:
                self.next_shorter[token_by_state[state]] = longest[failure_links[state]]
            for symbol, child in children[state].items():
                suffix = failure_links[state]
                while symbol not in children[suffix]:
                    suffix = failure_links[suffix]
                failure_links[child] = children[suffix][symbol]
                queue.append(child)
        self._fallback = np.array(failure_links)
        self.longest = np.array(longest)
        self._edges = _PairTable(
            {
                (s, symbol): dst
                for s, edges in enumerate(children)
                for symbol, dst in edges.items()
            }
        )

    def longest_matches(self, symbols: list[int]) -> list[int]:
        """Return the longest token that ends at each position of a single word."""
        state, states = 0, []
        for symbol in symbols:
            while (next_state := self._edges.get(state, symbol)) == _NONE:
                state = self._fallback.item(state)
            states.append(state := next_state)
        return self.longest[states].tolist()

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each pair of state and input symbol."""
        next_states = self._edges.get_all(states, symbols)
        misses = np.flatnonzero(next_states == _NONE)
        if len(misses):
            next_states[misses] = self.advance(
                self._fallback[states[misses]], symbols[misses]
            )
        return next_states


class _PairTable:
    """A hash table from integer pairs to integers. Missing keys return ``_NONE``."""

    def __init__(self, entries: Mapping[tuple[int, int], int]) -> None:
        self._keys = pd.Index([a << _KEY_SHIFT | b for a, b in entries], dtype=np.int64)
        self._values = np.array([*entries.values(), _NONE])

    def get(self, first: int, second: int) -> int:
        return self._entries.get(first << _KEY_SHIFT | second, _NONE)

    def get_all(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(first << _KEY_SHIFT | second)]

    @cached_property
    def _entries(self) -> dict[int, int]:
        return dict(zip(self._keys.tolist(), self._values.tolist()))
