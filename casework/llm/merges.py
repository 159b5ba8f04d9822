"""Vectorized application of byte-pair encoding (BPE) merges to batches of text pieces."""

import numpy as np

_SLOT_BITS = 20
# Fibonacci hashing: an odd multiplier near 2**32 / golden ratio that mixes bits well.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class MergeTable:
    """BPE merges as (left, right, merged) IDs in rank order. IDs and ranks must fit in 16 bits."""

    MAX_IDS = 2**16 - 2
    MAX_PIECE_LENGTH = 64

    def __init__(self, merges: np.ndarray) -> None:
        left, right, self._merged = merges.astype(np.uint16).T
        keys = _keys(left, right)
        self._none = len(keys)
        self._crowded = len(keys) + 1
        self._keys = np.append(keys, np.uint32(2**32 - 1))
        self._by_key = np.argsort(self._keys)
        self._sorted_keys = self._keys[self._by_key]
        # Hash table from pair to rank. The few pairs that collide fall back to binary search.
        self._slots = np.full(1 << _SLOT_BITS, self._none, np.uint16)
        self._slots[_slots(keys)] = np.arange(len(keys))
        self._slots[np.flatnonzero(np.bincount(_slots(keys)) > 1)] = self._crowded

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the pieces delimited by ``bounds`` and return token IDs and new bounds.

        Pieces of equal length are processed as the columns of a matrix, longest first. Each piece
        merges its lowest-ranked pair (leftmost on ties) and moves to the next shorter group. A
        piece is finished when it has no mergeable pair.
        """
        lengths = np.diff(bounds)
        initial_ranks = np.append(self._rank(symbols[:-1], symbols[1:]), np.uint16(0))
        initial_ranks[bounds[1:] - 1] = self._none
        result = np.empty_like(symbols)
        is_filled = np.zeros(len(symbols), bool)
        max_length = lengths.max(initial=0)
        starts = bounds[:0]
        ids = np.empty((max_length, 0), np.uint16)
        ranks = ids
        for length in range(max_length, 0, -1):
            positions = np.arange(length, dtype=np.int32)[:, None]
            new_starts = bounds[:-1][lengths == length]
            starts = np.append(starts, new_starts)
            ids = np.hstack([ids, symbols[new_starts + positions]])
            ranks = np.hstack([ranks, initial_ranks[new_starts + positions]])

            best_pair = (ranks * np.int32(self.MAX_PIECE_LENGTH) + positions).min(
                axis=0
            )
            is_done = best_pair >= self._none * self.MAX_PIECE_LENGTH
            output_idx = starts[is_done] + positions
            result[output_idx], is_filled[output_idx] = (
                ids.compress(is_done, axis=1),
                True,
            )
            active = np.flatnonzero(~is_done)
            rank, pos = np.divmod(best_pair[active], self.MAX_PIECE_LENGTH)
            starts = starts[active]
            ids, ranks = self._merge(
                ids.take(active, 1), ranks.take(active, 1), rank, pos
            )
        return result[is_filled], np.append(0, np.cumsum(is_filled))[bounds]

    def _merge(
        self, ids: np.ndarray, ranks: np.ndarray, rank: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair in each column and recompute the ranks of the two adjacent pairs."""
        shift_mask = (np.arange(len(ids) - 1, dtype=np.int32)[:, None] >= pos).astype(
            np.uint16
        )
        ids, ranks = (
            rows[:-1] + (rows[1:] - rows[:-1]) * shift_mask for rows in (ids, ranks)
        )
        stride = len(pos)
        flat_ids = ids.ravel()
        flat_ranks = ranks.ravel()
        merge_idx = pos * np.int64(stride) + np.arange(stride)
        flat_ids[merge_idx] = self._merged[rank]
        pair_idx = np.append(merge_idx[pos > 0] - stride, merge_idx[pos < len(ids) - 1])
        flat_ranks[pair_idx] = self._rank(
            flat_ids[pair_idx], flat_ids[pair_idx + stride]
        )
        return ids, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _keys(left, right)
        ranks = self._slots.take(_slots(keys))
        collisions = np.flatnonzero(ranks == self._crowded)
        ranks[collisions] = self._by_key[
            np.searchsorted(self._sorted_keys, keys[collisions])
        ]
        return np.where(self._keys.take(ranks) == keys, ranks, np.uint16(self._none))


def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint32) << 16 | right


def _slots(keys: np.ndarray) -> np.ndarray:
    return keys * _HASH_MULTIPLIER >> (32 - _SLOT_BITS)
