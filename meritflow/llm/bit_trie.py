"""A binary trie over 64-bit values with a vectorized self-join on Hamming distance."""

import numpy as np

from meritflow.llm.batches import is_run_start

_PAIRS_AT_ONCE = 2**16
_POWERS_OF_TWO = np.uint64(1) << np.arange(64, dtype=np.uint64)


class BitTrie:
    """One path-compressed trie for each bucket of distinct unsigned values.

    Nodes ``0`` to ``n - 1`` are the leaves in sorted order, and node ``n + i`` is the branch node
    between leaves ``i`` and ``i + 1``. Each node's ``ones`` and ``zeros`` masks hold the bits that
    are set and unset in every value of its subtree, which includes its entire prefix.
    """

    def __init__(self, values: np.ndarray, buckets: np.ndarray) -> None:
        order = np.lexsort((values, buckets))
        self.values = values[order]
        buckets = buckets[order]
        n_leaves = len(values)
        heights = np.searchsorted(
            _POWERS_OF_TWO, self.values[:-1] ^ self.values[1:], "right"
        )
        heights[buckets[:-1] != buckets[1:]] = 0
        self.height = np.concatenate([np.zeros(n_leaves, int), heights])
        self.ones, self.zeros = np.tile(self.values, 2), np.tile(~self.values, 2)
        self.first_leaf, self.last_leaf, self.left, self.right = np.tile(
            np.arange(n_leaves), (4, 2)
        )

        # Build bottom-up, tracking the largest subtree that starts or ends at each leaf.
        starting_at = np.arange(n_leaves)
        ending_at = np.arange(n_leaves)
        for height in np.unique(heights[heights > 0]):
            splits = np.flatnonzero(heights == height)
            branches = n_leaves + splits
            left = ending_at[splits]
            right = starting_at[splits + 1]
            self.left[branches], self.right[branches] = left, right
            self.ones[branches] = self.ones[left] & self.ones[right]
            self.zeros[branches] = self.zeros[left] & self.zeros[right]
            self.first_leaf[branches] = self.first_leaf[left]
            self.last_leaf[branches] = self.last_leaf[right]
            starting_at[self.first_leaf[branches]] = ending_at[
                self.last_leaf[branches]
            ] = branches

    def spanning_links(self, max_distance: int) -> np.ndarray:
        """Return the edges of a spanning forest over near-duplicate values in each bucket.

        The two subtrees of every branch node are traversed together. A node pair is pruned when
        its Hamming distance must exceed ``max_distance`` or all its leaves are already connected,
        which avoids quadratic work on large clusters of near-duplicates.
        """
        forest = _Forest(len(self.values))
        branches = np.flatnonzero(self.height)
        branches = branches[np.argsort(self.height[branches], kind="stable")]
        stack = [(self.left[branches], self.right[branches])]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_AT_ONCE:
                stack.append((a[_PAIRS_AT_ONCE:], b[_PAIRS_AT_ONCE:]))
                a, b = a[:_PAIRS_AT_ONCE], b[:_PAIRS_AT_ONCE]
            differing_bits = (self.ones[a] & self.zeros[b]) | (
                self.zeros[a] & self.ones[b]
            )
            within_distance = np.bitwise_count(differing_bits) <= max_distance
            a, b = a[within_distance], b[within_distance]
            are_leaves = (self.height[a] == 0) & (self.height[b] == 0)
            forest.connect(a[are_leaves], b[are_leaves])
            if not are_leaves.all():
                stack.append(self._descend(a[~are_leaves], b[~are_leaves], forest))
        return self.values[np.array(forest.links, int).reshape(-1, 2)]

    def _descend(
        self, a: np.ndarray, b: np.ndarray, forest: "_Forest"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand one node of each unconnected pair into its children.

        Prefers a node whose leaves span multiple components, then the higher node.
        """
        root_a = forest.common_tree(self.first_leaf[a], self.last_leaf[a])
        root_b = forest.common_tree(self.first_leaf[b], self.last_leaf[b])
        mixed_a, mixed_b = root_a < 0, root_b < 0
        expand_a = np.where(
            mixed_a == mixed_b, self.height[a] >= self.height[b], mixed_a
        )
        unconnected = mixed_a | (root_a != root_b)
        expanded = np.where(expand_a, a, b)[unconnected]
        other = np.where(expand_a, b, a)[unconnected]
        return np.column_stack(
            [self.left[expanded], self.right[expanded]]
        ).ravel(), other.repeat(2)


class _Forest:
    """A union-find structure over the leaves that records its spanning edges in ``links``."""

    def __init__(self, n_leaves: int) -> None:
        self.links: list[tuple[int, int]] = []
        self._tree = np.arange(n_leaves)
        self._run = np.arange(n_leaves)

    def common_tree(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the common root of each leaf range, or -1 if it spans multiple components."""
        return np.where(self._run[first] == self._run[last], self._tree[first], -1)

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        """Union each pair of leaves, recording only the edges that merge two components."""
        while (unconnected := self._tree[a] != self._tree[b]).any():
            a, b = a[unconnected], b[unconnected]
            # Attach each root to a single lower-numbered root so that no cycle can form.
            lower, higher = np.sort([self._tree[a], self._tree[b]], axis=0)
            order = np.argsort(lower, kind="stable")
            selected = order[np.unique(higher[order], return_index=True)[1]]
            self.links += zip(a[selected].tolist(), b[selected].tolist())
            self._tree[higher[selected]] = lower[selected]
            while not np.array_equal(roots := self._tree[self._tree], self._tree):
                self._tree = roots
            self._run = np.cumsum(is_run_start(self._tree))
