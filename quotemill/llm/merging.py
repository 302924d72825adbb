"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each leaf stores a pair's rank and position, and each internal node stores the minimum of its children, so the root is
the leftmost pair with the lowest rank. A merge updates three leaves and propagates each update to the root, so a word
of n symbols takes O(n log n) steps. Words of similar length are merged in vectorized NumPy batches, with one tree per
word. Batches too small to benefit, such as the occasional very long word, use the same algorithm one word at a time.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from quotemill.llm import arrays

# Tree nodes are encoded as ``rank << 32 | position``. This sentinel is greater than any valid node.
_NO_PAIR = np.iinfo(np.int64).max
_DELETED = -1

# Total number of leaves across the trees processed in one chunk.
_CHUNK_LEAVES = 2**16

_MIN_VECTORIZED_SIZE = 8


class MergeRules:
    """BPE merge rules in priority order. Each rule is a tuple of left, right and merged symbol ids."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left_ids, right_ids, self._mergers = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left_ids << 32 | right_ids)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word until no rule applies. Return the remaining symbols and their word offsets."""
        lengths = np.diff(offsets)
        merged = symbols.astype(np.int32)
        # Each tree has at least one padding leaf, which prevents merges across word boundaries.
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            words_at_depth = np.flatnonzero(depths == depth)
            for chunk in arrays.chunk_by_weight(
                np.full(len(words_at_depth), 2**depth), _CHUNK_LEAVES
            ):
                words = words_at_depth[chunk]
                symbol_indices = arrays.concat_ranges(offsets[words], lengths[words])
                padded_indices = arrays.concat_ranges(
                    np.arange(len(words)) << depth, lengths[words]
                )
                padded = np.full(len(words) << depth, _DELETED)
                padded[padded_indices] = symbols[symbol_indices]
                if len(words) >= _MIN_VECTORIZED_SIZE:
                    self._merge_side_by_side(padded, depth)
                else:
                    padded = np.concatenate(
                        [
                            self._merge_one(word)
                            for word in padded.reshape(len(words), -1).tolist()
                        ]
                    )
                merged[symbol_indices] = padded[padded_indices]
        keep_indices = np.flatnonzero(merged != _DELETED)
        return merged[keep_indices], np.searchsorted(keep_indices, offsets)

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_one(self, word: list[int]) -> list[int]:
        """Merge a single word padded to a power-of-two length. Tree node i has children 2i and 2i + 1."""
        size, ranks = len(word), self._ranks
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        tree = [_NO_PAIR] * (2 * size)

        def update_tree(pos: int) -> None:
            rank = ranks.get(word[pos] << 32 | word[next_pos[pos]])
            node = size + pos
            min_value = _NO_PAIR if rank is None else rank << 32 | pos
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        for pos in range(size - 1):
            update_tree(pos)
        while tree[1] != _NO_PAIR:
            rank, left = divmod(tree[1], 2**32)
            right = next_pos[left]
            word[left], word[right] = int(self._mergers[rank]), _DELETED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, max(prev_pos[left], 0)):
                update_tree(pos)
        return word

    def _merge_side_by_side(self, padded: np.ndarray, depth: int) -> None:
        """Merge a batch of words in place, each padded to ``2 ** depth``. Their trees are subtrees of one array."""
        size = len(padded)
        positions = np.arange(size)
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)
        tree = np.empty(2 * size, np.int64)
        tree[size:] = self._leaves(padded, positions, next_pos)
        for level in range(depth):
            children = tree[size >> level : 2 * size >> level]
            tree[size >> level + 1 : size >> level] = np.minimum(
                children[::2], children[1::2]
            )
        roots = np.arange(size >> depth, 2 * size >> depth)
        while len(roots := roots[tree[roots] != _NO_PAIR]):
            best_pairs = tree[roots]
            left = best_pairs & 0xFFFFFFFF
            right = next_pos[left]
            padded[left], padded[right] = self._mergers[best_pairs >> 32], _DELETED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            affected = np.concatenate([prev_pos[left], left])
            tree[size + affected], tree[size + right] = (
                self._leaves(padded, affected, next_pos[affected]),
                _NO_PAIR,
            )
            nodes = size + np.concatenate([affected, right])
            for _ in range(depth):
                min_values = np.minimum(tree[nodes], tree[nodes ^ 1])
                nodes >>= 1
                tree[nodes] = min_values

    def _leaves(
        self,
        padded: np.ndarray,
        left_positions: np.ndarray,
        right_positions: np.ndarray,
    ) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            padded[left_positions] << 32 | padded[right_positions]
        )
        return np.where(ranks < 0, _NO_PAIR, ranks << 32 | left_positions)
